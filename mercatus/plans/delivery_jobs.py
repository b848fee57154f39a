"""Delivery jobs: each reads a folder of marketplace tables and returns one
report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import delivery as D
from ..sources.tables import Tables
from .settings import SETTINGS


def delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.delivery_stats(t["market_orders"], t["order_items"])


def delivery_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.delivery_by_state(t["market_orders"], t["customers"],
                               SETTINGS.delivery_bands)


def state_delivery_extremes(spark: SparkSession, tables_dir: str,
                            states: DataFrame | None = None) -> DataFrame:
    if states is None:
        states = delivery_by_state(spark, tables_dir)
    return D.state_delivery_extremes(states, SETTINGS.late_state_rate)


def delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.delay_summary(t["market_orders"], t["order_items"],
                           SETTINGS.severe_delay_days)


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.delay_histogram(t["market_orders"], t["order_items"])


def delay_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.delay_density(t["market_orders"], t["order_items"])


def review_delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.review_delay_regression(t["market_orders"], t["order_items"],
                                     t["order_reviews"])


def review_by_delay_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.review_by_delay_bin(t["market_orders"], t["order_items"],
                                 t["order_reviews"])


def review_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.review_penalty(t["market_orders"], t["order_items"],
                            t["order_reviews"], SETTINGS.severe_delay_days)


def review_delay_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.review_delay_sample(t["market_orders"], t["order_items"],
                                 t["order_reviews"], 5000)


def monthly_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.monthly_on_time(t["market_orders"], SETTINGS.window_start,
                             SETTINGS.on_time_end, SETTINGS.on_time_target_pct)


def on_time_trend(spark: SparkSession, tables_dir: str,
                  monthly: DataFrame | None = None) -> DataFrame:
    if monthly is None:
        monthly = monthly_on_time(spark, tables_dir)
    return D.on_time_trend(monthly,
                           SETTINGS.trend_before, SETTINGS.trend_since)


def volume_reliability(spark: SparkSession, tables_dir: str,
                       monthly: DataFrame | None = None) -> DataFrame:
    if monthly is None:
        monthly = monthly_on_time(spark, tables_dir)
    return D.volume_reliability(monthly, SETTINGS.volume_alert_r)


def delivery_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.delivery_kpis(t["market_orders"], SETTINGS.kpi_older,
                           SETTINGS.kpi_recent)


def category_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.category_late_rate(t["market_orders"], t["order_items"],
                                t["products"], t["category_names"])


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.seller_scorecard(t["market_orders"], t["order_items"],
                              t["order_reviews"], t["sellers"])


def review_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.review_text_profile(Tables(spark, tables_dir)["order_reviews"])


def delivery_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.delivery_stages(t["market_orders"], t["order_items"])

"""Revenue jobs: each reads a folder of marketplace tables and returns one
report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import master as M
from ..operators import revenue as R
from ..sources.tables import Tables
from .settings import SETTINGS


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.order_status_counts(t["market_orders"])


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.dataset_overview(t["market_orders"], t["order_payments"])


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.revenue_summary(t["market_orders"], t["order_items"],
                             t["order_payments"], t["customers"])


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.executive_kpis(t["market_orders"], t["order_payments"])


def monthly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.monthly_gmv(t["market_orders"], t["order_payments"],
                         SETTINGS.window_start, SETTINGS.window_end)


def gmv_highlights(spark: SparkSession, tables_dir: str,
                   monthly: DataFrame | None = None) -> DataFrame:
    if monthly is None:
        monthly = monthly_gmv(spark, tables_dir)
    return R.gmv_highlights(monthly, SETTINGS.highlight_year,
                            SETTINGS.marked_months)


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.category_revenue(t["order_items"], t["products"],
                              t["category_names"])


def top_categories(spark: SparkSession, tables_dir: str,
                   categories: DataFrame | None = None) -> DataFrame:
    if categories is None:
        categories = category_revenue(spark, tables_dir)
    return R.top_categories(categories, 15)


def category_value_leader(spark: SparkSession, tables_dir: str,
                          categories: DataFrame | None = None) -> DataFrame:
    if categories is None:
        categories = category_revenue(spark, tables_dir)
    return R.category_value_leader(categories, 50)


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.payment_mix(t["market_orders"], t["order_payments"])


def payment_mix_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.payment_mix_by_value(t["market_orders"], t["order_payments"])


def installment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.installment_profile(t["market_orders"], t["order_payments"])


def seller_lorenz_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.lorenz_curve(t["order_items"])


def seller_gini(spark: SparkSession, tables_dir: str,
                curve: DataFrame | None = None) -> DataFrame:
    if curve is None:
        curve = seller_lorenz_curve(spark, tables_dir)
    return R.gini(curve)


def seller_pareto_shares(spark: SparkSession, tables_dir: str,
                         curve: DataFrame | None = None) -> DataFrame:
    if curve is None:
        curve = seller_lorenz_curve(spark, tables_dir)
    return R.pareto_shares(curve)


def payments_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.payments_per_order(t["order_payments"])


def latest_review_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.latest_review(t["order_reviews"])


def order_delivery_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.delivery_timing(M.distinct_orders(t["market_orders"])).select(
        "order_id", "delivery_days", "estimated_days", "delay_days",
        "is_late")


def order_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.calendar_columns(M.distinct_orders(t["market_orders"])).select(
        "order_id", "order_month", "order_quarter", "order_year",
        "order_dayofweek")


def item_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.item_revenue_share(t["order_items"], t["order_payments"])


def product_categories_english(spark: SparkSession,
                               tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.product_categories(t["products"], t["category_names"])

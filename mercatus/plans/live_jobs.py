"""Live jobs: streaming aggregates over a folder of tables, with their state
and checkpoint below the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import Tables
from ..streaming import live as L
from .quality_jobs import output_base


def live_monthly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = L.stream_table(spark, tables_dir, "market_orders")
    payments = L.stream_table(spark, tables_dir, "order_payments")
    return L.live_monthly_gmv(spark, orders, payments,
                              output_base(spark, tables_dir, "live_gmv"))


def live_state_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = L.stream_table(spark, tables_dir, "market_orders")
    customers = Tables(spark, tables_dir)["customers"]
    return L.live_state_late_rate(
        spark, orders, customers,
        output_base(spark, tables_dir, "live_late_rate"))

"""Jobs about what people do after a purchase, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import customers as P
from ..sources.tables import Tables


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.customer_retention(t["market_orders"], t["order_payments"],
                                t["customers"])


def repeat_after_late_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.repeat_after_late_delivery(t["market_orders"], t["customers"])


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.category_affinity(t["market_orders"], t["order_items"], t["customers"],
                               t["products"], t["category_names"])


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.complaint_words(Tables(spark, tables_dir)["order_reviews"])

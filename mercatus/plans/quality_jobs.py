"""Ingestion, master and data-quality jobs over a folder of raw tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import master as M
from ..operators import quality as Q
from ..session import fresh_work_path, work_path
from ..sources.csv import read_master_csv, write_master_csv
from ..sources.ingest import ingest_tables
from ..sources.store import read_current, write_version
from ..sources.tables import RAW_TABLES, Tables


def dataset_key(tables_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def output_base(spark: SparkSession, tables_dir: str, table: str) -> str:
    return work_path(spark, "tables", dataset_key(tables_dir), table)


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {n: t[n] for n in RAW_TABLES}


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.table_shapes(_raw(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_profile(_raw(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_rows(_raw(spark, tables_dir))


def numeric_like_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.numeric_like_columns(_raw(spark, tables_dir))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan counts per relation; the orphan values are written as a side
    table next to the other outputs of this input folder."""
    values = Q.orphan_values(_raw(spark, tables_dir))
    base = output_base(spark, tables_dir, "orphan_key_values")
    write_version(values, base)
    return Q.orphan_keys(read_current(spark, base))


def column_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_coverage(M.build_master(Tables(spark, tables_dir)))


def join_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.join_row_counts(Tables(spark, tables_dir))


def ingest_marketplace_tables(spark: SparkSession,
                              tables_dir: str) -> DataFrame:
    target = output_base(spark, tables_dir, "typed")
    return ingest_tables(spark, tables_dir, target)


def build_order_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master partitioned by purchase year and read it back."""
    master = M.build_master(Tables(spark, tables_dir))
    base = output_base(spark, tables_dir, "order_master")
    write_version(master, base, partition_by=["order_year"])
    written = read_current(spark, base)
    return written.select(*M.MASTER_COLUMNS)


def written_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current written master of this input folder, built if absent."""
    base = output_base(spark, tables_dir, "order_master")
    try:
        return read_current(spark, base).select(*M.MASTER_COLUMNS)
    except FileNotFoundError:
        return build_order_master(spark, tables_dir)


def export_order_master_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole master as CSV for use outside Spark, and return what a
    reload of the files gives."""
    master = M.build_master(Tables(spark, tables_dir))
    path = fresh_work_path(spark, "order_master_csv")
    write_master_csv(master, path)
    return read_master_csv(spark, path, master.schema).select(
        "order_id", "order_item_id", "order_approved_at", "order_month",
        "order_quarter", "customer_zip_code_prefix", "review_comment_message",
        F.col("payment_value").cast("double").alias("payment_value"), "delay_days")


def order_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.order_contradictions(t["market_orders"], t["order_items"],
                                  t["order_payments"])

"""Ingestion: typed, deduplicated copies of the raw tables.

Each table is read with its declared schema, exact repeated rows are removed
and the result is written as a new committed version (see ``store``).  Row
counts are collected with ``observe`` during the write itself, so ingestion
makes one pass over each table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .store import read_current, write_version
from .tables import RAW_TABLES, SCHEMAS, read_table, without_copies

INGEST_REPORT_SCHEMA = ("table_name string, rows_read bigint, "
                        "rows_written bigint, repeated_rows bigint, "
                        "columns int")


def ingest_tables(spark: SparkSession, tables_dir: str, target: str,
                  names: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Write typed copies of ``names`` from ``tables_dir`` below ``target``
    and report rows read, written and removed as repeats per table."""
    report = []
    for name in names:
        raw = read_table(spark, tables_dir, name)
        seen, kept = Observation(), Observation()
        counted = raw.observe(seen, F.count(F.lit(1)).alias("n"))
        clean = without_copies(counted, name).observe(
            kept, F.count(F.lit(1)).alias("n"))
        write_version(clean, f"{target}/{name}", meta={"source": tables_dir})
        n_in, n_out = int(seen.get["n"]), int(kept.get["n"])
        report.append((name, n_in, n_out, n_in - n_out, len(raw.columns)))
    return spark.createDataFrame(report, INGEST_REPORT_SCHEMA)


def read_ingested(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current typed copy of one ingested table."""
    return read_current(spark, f"{target}/{name}", SCHEMAS.get(name))

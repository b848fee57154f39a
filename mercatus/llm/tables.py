"""Shared reading, saving and ordered numbering for the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.session import fresh_work_path
from mercatus.sources.tables import table_path

#: Rows that one task orders at a time in ``running_totals``.
ROWS_PER_RANGE = 100_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs a
    re-read and never the work behind the table.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "llm", name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def with_ids(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which tells documents apart by ``doc_id``, to all rows.

    Meanwhile a row without an id has one made from its text, and so has a row
    whose id also stands on another text, but for the text of least hash. Made
    ids lie above usual ones, so that such rows count as later documents, and
    rows with equal ids and texts share one. ``step`` must keep extra columns.
    """
    own, text, least = (unused_name(docs, x) for x in ("own_id", "hash", "least"))
    value = F.xxhash64("text")
    shared = saved(docs.where("doc_id is not null").groupBy(
        F.col("doc_id").alias(own)).agg(
        F.min(value).alias(least), F.max(value).alias(text)).where(
        F.col(least) != F.col(text)).drop(text), "shared-ids")
    made = F.xxhash64("doc_id", "text").bitwiseAND(
        F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    if docs.schema["doc_id"].dataType.simpleString() == "string":
        made = made.cast("string")
    keyed = docs.withColumn(text, F.coalesce("doc_id", made))
    if shared.take(1):
        keyed = docs.join(shared, F.col("doc_id") == F.col(own), "left").withColumn(
            text, F.when(F.col(least) != value, made).otherwise(
                F.coalesce("doc_id", made))).drop(own, least)
    keyed = keyed.withColumn(own, F.col("doc_id")).withColumn(
        "doc_id", F.col(text)).drop(text)
    return step(keyed).withColumn("doc_id", F.col(own)).drop(own)


def running_totals(df: DataFrame, group: str, key: str, value: Column,
                   total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same group that
    come earlier in a fixed pseudo-random order of ``key``.

    Rows are dealt by the hash of ``key`` into ranges of about
    ``ROWS_PER_RANGE`` rows; only a range is ever ordered in one task, and the
    sums of the ranges before it are added from a table with one row per range.
    A null group is a group of its own.
    """
    ranges = max(1, math.ceil(df.count() / ROWS_PER_RANGE))
    dealt = df.withColumn("_range", F.pmod(F.xxhash64(key, F.lit("range")),
                                           F.lit(ranges)).cast("int"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
              .select(F.col(group).alias("_group"), F.col("_range").alias("_at"),
                      F.coalesce(F.sum("_sum").over(before), F.lit(0))
                      .alias("_start")))
    inside = Window.partitionBy(group, "_range").orderBy(
        F.xxhash64(key), key).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt
            .withColumn("_inside", F.coalesce(F.sum(value).over(inside),
                                              F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col("_range") == F.col("_at")))
            .withColumn(total, F.col("_start") + F.col("_inside"))
            .drop("_range", "_inside", "_group", "_at", "_start"))

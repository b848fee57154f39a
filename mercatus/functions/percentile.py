"""Exact percentiles of columns that fit into no task.

Values are cut into ranges by size, and only the totals of the ranges move; they
tell which one holds the wanted place, and only that range is cut further. What is
moved and sorted in the end is a tiny part of the distinct values, however many
rows there are and however often one repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import stored
from .columns import BROADCAST_MAX_ROWS

#: Ranges for each factor of e, then parts of one such range.
RANGES_PER_E = 1000
PARTS = 100_000


def _size_range(x: Column) -> Column:
    """A number that rises with ``x``, equal within about a thousandth of it."""
    size = F.least(F.greatest(F.log(F.abs(x)), F.lit(-800.0)), F.lit(800.0))
    return (F.signum(x) * (F.floor(size * RANGES_PER_E)
                           + 1000 * RANGES_PER_E)).cast("long")


def exact_percentiles(df: DataFrame, value: str, fractions: Sequence[float],
                      by: Sequence[str] = (), weight: str | None = None
                      ) -> DataFrame:
    """``fraction`` and ``percentile`` for each group of ``by``.

    The percentile lies at place ``fraction * (n - 1)`` of the sorted values,
    interpolated between neighbours; with ``weight`` each row counts that many
    times. Nulls and NaN are left out; a group without values has no rows. The
    values are written below the shared folder at once and read three times.
    """
    n = F.lit(1) if weight is None else F.col(weight)
    keyed = df.select(F.struct(F.lit(0), *by).alias("group"), n.alias("n"),
                      F.col(value).cast("double").alias("x"))
    values = stored(keyed.where(F.col("x").isNotNull() & ~F.isnan("x")
                                & (F.col("n") > 0))).withColumn(
        "range", _size_range(F.col("x")))

    # Places between two values take a share of both.
    place = F.col("fraction") * (F.col("all") - 1)
    lower = F.floor(place)
    wanted = (_before(values.groupBy("group", "range").agg(
        F.sum("n").cast("long").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")),
        ["group"], "range")
        .withColumn("all", F.sum("n").over(Window.partitionBy("group")))
        .withColumn("fraction", F.explode(F.array(
            *[F.lit(float(f)) for f in fractions])))
        .withColumn("at", F.explode(F.array(
            F.struct(lower.alias("place"), (1 - place + lower).alias("share")),
            F.struct((lower + 1).alias("place"), (place - lower).alias("share")))))
        .select("group", "range", "low", "high", "before", "n",
                F.struct("group", "fraction", "at.*").alias("wanted")))
    wanted = stored(_holding(wanted).select(
        F.col("group").alias("of"), F.col("range").alias("inside"), "wanted",
        "low", "high", F.col("before").alias("start")))
    # Two rows for each fraction of a group, here and in the parts below.
    few = wanted.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    sent = F.broadcast if few else (lambda rows: rows)

    part = F.coalesce(F.floor(F.try_divide(F.col("x") - F.col("low"), F.col(
        "high") - F.col("low")) * PARTS), F.lit(0))
    near = values.join(sent(wanted), (F.col("group") == F.col("of")) & (
        F.col("range") == F.col("inside"))).select(
        "wanted", "start", part.alias("part"), "x", "n")
    parts = _holding(_before(near.groupBy("wanted", "start", "part").agg(
        F.sum("n").alias("n")), ["wanted"], "part", "start")).select(
        F.col("wanted").alias("of"), F.col("part").alias("inside"),
        F.col("before").alias("begin"))
    last = near.join(sent(parts), (F.col("wanted") == F.col("of")) & (
        F.col("part") == F.col("inside"))).groupBy("wanted", "begin", "x").agg(
        F.sum("n").alias("n"))
    found = _holding(_before(last, ["wanted"], "x", "begin"))
    return found.groupBy("wanted.group", "wanted.fraction").agg(F.sum(
        F.when(F.col("wanted.share") > 0, F.col("x") * F.col("wanted.share")))
        .alias("percentile")).select(
        *[F.col(f"group.{c}").alias(c) for c in by], "fraction", "percentile")


def _before(counts: DataFrame, group: Sequence[str], order: str,
            start: str | None = None) -> DataFrame:
    """Add ``before``: ``start`` and the sum of ``n`` over the rows of the same
    group with a lower ``order``."""
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy(*group).orderBy(
        order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.withColumn("before", earlier if start is None
                             else earlier + F.col(start))


def _holding(counts: DataFrame) -> DataFrame:
    """The rows whose values take up the wanted place."""
    place = F.col("wanted.place")
    return counts.where((F.col("before") <= place)
                        & (place < F.col("before") + F.col("n")))


def exact_percentile(df: DataFrame, value: str, fraction: float,
                     weight: str | None = None) -> Column:
    """One percentile of a whole column, as a literal; null without values."""
    row = exact_percentiles(df, value, [fraction], weight=weight).first()
    return F.lit(row and row["percentile"]).cast("double")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """The medians of several columns, as literals."""
    values = df.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("cell")).select("cell.*")
    found = {r["column"]: r["percentile"] for r in exact_percentiles(
        values, "value", [0.5], by=["column"]).collect()}
    return {c: F.lit(found.get(c)).cast("double") for c in columns}

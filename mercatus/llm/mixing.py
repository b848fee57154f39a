"""Mixing of sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercatus.llm.tables import running_totals, saved

#: No document is repeated more often than this.
MAX_COPIES = 3
#: Newton steps of the dual; from the start used here it converges
#: quadratically, so this is far more than double precision needs.
NEWTON_STEPS = 60


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source should give to the mix.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in
    code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share
    the total of all sizes. A source gives at most ``max_copies`` times its
    size; what it cannot give goes to the others by weight. That rule has one
    fixed point: ``min(max_copies * size, weight * level)`` with one level for
    all sources, found here from running sums over the sources in the order in
    which they reach their limit. The windows hold one row per source.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("_full_at", "_weight", "source")
    upto = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * F.lit(float(max_copies))
    ranked = (sizes
              .withColumn("_weight", ((F.row_number().over(in_order) - 1) % 3
                                      + 1).cast("double"))
              .withColumn("_full_at", limit / F.col("_weight"))
              .withColumn("_total", F.sum("source_size").over(everything))
              .withColumn("_weights", F.sum("_weight").over(everything)))
    # If all sources up to this one were full, the rest would share this level.
    level = ((F.col("_total") - F.sum(limit).over(upto) + limit)
             / (F.col("_weights") - F.sum("_weight").over(upto)
                + F.col("_weight")))
    return (ranked.withColumn("_level", level)
            .withColumn("_shared", -F.min(F.when(
                F.col("_full_at") >= F.col("_level"),
                F.struct("_full_at", (-F.col("_level")).alias("down"))))
                .over(everything)["down"])
            .withColumn("target", F.coalesce(
                F.least(limit, F.col("_weight") * F.col("_shared")), limit))
            .select("source", "source_size", "target"))


def balancing_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate``: how often the words of each source are taken.

    Among all rates that meet the targets, entropy balancing takes those
    closest to one in relative entropy, weighted by words. They are
    ``exp(dual)``, where the dual minimises
    ``sum(source_size * exp(dual)) - sum(target * dual)``. Each word counts in
    the constraint of one source, so the Hessian is diagonal and every source
    takes its own Newton steps, all sources in parallel. The start lies on the
    side from which Newton's method on a convex function cannot overshoot.
    """
    wanted = F.col("target") / F.col("source_size")
    step = lambda dual, _: dual - 1 + wanted * F.exp(-dual)
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
                       F.greatest(F.lit(0.0), wanted - 1), step)
    return targets.withColumn("rate", F.when(
        (F.col("source_size") > 0) & (F.col("target") > 0), F.exp(dual))
        .otherwise(F.lit(0.0)))


def mix_sources(docs: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (both of its source), ``copies`` and ``taken`` (copies times
    size). Each document gets the whole part of its source's rate. The words
    still missing come from one more copy of some documents, taken in a fixed
    pseudo-random order as long as they fit, then in two more passes from ever
    smaller documents, so a source ends close below its target. A document
    without words is taken once if its source is taken at all; a null text has
    no words, and null is a source of its own. Extra columns are ignored.
    """
    words = F.coalesce(F.regexp_count(
        "text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0))
    sized = saved(docs.select("doc_id", "source", words.alias("size")), "mix")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = saved(balancing_rates(source_targets(sizes, max_copies)),
                  "mix-rates")
    # A rate a hair off a whole number is that number.
    rate = F.least(F.col("rate"), F.lit(float(max_copies)))
    whole = F.floor(rate + 1e-9).cast("int")
    state = sized.withColumn("more", F.lit(0))
    for part in (1, 4, 4):
        given = state.groupBy("source").agg(
            F.sum(F.col("size") * F.col("more")).alias("given"))
        missing = given.join(rates, given["source"].eqNullSafe(rates["source"])
                             ).select(given["source"].alias("_source"),
                                      (F.col("source_size") * (rate - whole)
                                       - F.col("given")).alias("_missing"))
        fits = ((F.col("more") == 0) & (F.col("size") > 0)
                & (F.col("size") * part <= F.col("_missing")))
        joined = state.join(missing, F.col("source").eqNullSafe(F.col("_source")))
        state = saved(running_totals(
            joined, "source", "doc_id", F.when(fits, F.col("size")).otherwise(0),
            "_before").withColumn("more", F.when(
                fits & (F.col("_before") + F.col("size") <= F.col("_missing")), 1)
                .otherwise(F.col("more"))).select("doc_id", "source", "size",
                                                  "more"), "mix-copies")
    copies = F.when(F.col("size") == 0, (F.col("rate") > 0).cast("int")).otherwise(
        whole + F.col("more"))
    return (state.join(rates.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long")
                    .alias("taken")))

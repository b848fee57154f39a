"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.llm.tables import saved


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the least of them.

    With ``larger``, a node hands on its larger neighbours, else itself and its
    smaller ones. Alternating both turns every component into a star.
    """
    if larger:
        sides = links.select("a", "b").union(links.select("b", "a"))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"),
                             F.least("a", "b").alias("b"))
    least = sides.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("to"))
    moved = sides.join(least, F.col("a") == F.col("node"))
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"),
                                          F.col("to").alias("b"))
    else:
        out = moved.where("b <> to").select(F.col("b").alias("a"),
                                            F.col("to").alias("b")).union(
            least.select("node", "to"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every linked node.

    ``links`` holds pairs ``a``, ``b`` of ids of one type, in any order;
    repeats and links of a node to itself do no harm. Each round is a few
    aggregations and joins over the links and is written before the next; the
    number of rounds grows with the logarithm of the largest component.
    """
    now = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast(
            "decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return now.select(F.col("a").alias("node"),
                              F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        mark = found
        now = saved(_toward_least(_toward_least(now, True), False), "links")

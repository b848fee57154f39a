"""Exact search for the vectors with the highest inner product.

Candidates lie in shards. In each, a ball tree bounds from above what any vector
in a ball can score for a query: the query's product with the centre plus its
length times the radius. A query visits balls from the highest bound down and
stops below the k-th best score known so far, which it carries over from the
shards it has seen.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercatus.llm.tables import saved
from mercatus.llm.vectors import BLOCK_ROWS, block, finite_vectors, matrix

#: Vectors in a ball that is not split further.
LEAF = 64


class BallTree:
    """Nested balls over the rows of a matrix, each split in two across the
    direction between two distant rows."""

    def __init__(self, rows: np.ndarray) -> None:
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        todo = [(np.arange(len(rows)), -1, 0)]
        while todo:
            own, parent, side = todo.pop()
            points = rows[own]
            centre = points.mean(0)
            away = np.sqrt(((points - centre) ** 2).sum(1))
            at = len(self.centres)
            self.centres.append(centre)
            self.radii.append(float(away.max()))
            self.members.append(own)
            self.children.append(None)
            if parent >= 0:
                pair = list(self.children[parent] or (0, 0))
                pair[side] = at
                self.children[parent] = (pair[0], pair[1])
            if len(own) > LEAF and self.radii[at] > 0:
                one = points[away.argmax()]
                two = points[((points - one) ** 2).sum(1).argmax()]
                order = np.argsort(points @ (two - one), kind="stable")
                todo.append((own[order[:len(own) // 2]], at, 0))
                todo.append((own[order[len(own) // 2:]], at, 1))
        self.centre_rows = np.array(self.centres)
        self.radius = np.array(self.radii)

    def best(self, query: np.ndarray, ids: np.ndarray, rows: np.ndarray,
             own: object, k: int, floor: float) -> list[tuple[int, int]]:
        """Up to ``k`` pairs (score, id) of at least ``floor``, best first, ties
        to the smaller id, leaving out the id ``own``."""
        length = np.sqrt(query @ query)
        # Rounding must not hide a ball whose best score equals the bound.
        bound = (self.centre_rows @ query + length * self.radius) * (1 + 1e-9) + .01
        found: list[tuple[int, int]] = []
        todo = [(-bound[0], 0)]
        while todo:
            top, at = heappop(todo)
            if -top < floor:
                break
            pair = self.children[at]
            if pair:
                for child in pair:
                    if bound[child] >= floor:
                        heappush(todo, (-bound[child], child))
                continue
            inside = self.members[at]
            scores = rows[inside] @ query
            good = (scores >= floor) & (ids[inside] != own)
            found += zip(scores[good].tolist(), ids[inside][good].tolist())
            if len(found) >= k:
                found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
                floor = max(floor, found[-1][0])
        return sorted(found, key=lambda x: (-x[0], x[1]))[:k]


def top_products(table: DataFrame, is_query: Column, k: int = 5,
                 scale: int = 256) -> DataFrame:
    """The ``k`` best-scoring other vectors of every query.

    Components become ``floor(scale * x)``; a score is the inner product of two
    such vectors, exact while it stays below 2**53. ``table`` has ``vec_id`` and
    ``embedding``; rows for which ``is_query`` holds are the queries, all rows
    are candidates. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``,
    with fewer than ``k`` rows where there are fewer candidates. Vectors that are
    null, empty or not finite take no part; a shorter vector counts as if filled
    up with zeros. Rows with equal ids never match each other; they are one query,
    with the least of their vectors, and a candidate each.

    Shards are visited in waves, the first of one shard and each of the others
    twice as large as all before, and a wave starts from the scores of those
    before it. Queries meet the shards in blocks.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = finite_vectors(table)
    marked = table.where(is_query).select("vec_id").distinct()
    rows = saved(rows.select("id", whole.alias("vector")), "products")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = max(1, -(-count // BLOCK_ROWS))
    queries = saved(rows.join(marked, F.col("id") == F.col("vec_id"), "left_semi")
                    .groupBy("id").agg(F.min("vector").alias("vector"))
                    .withColumn("part", block(F.col("id"), -(-shards // 8))),
                    "queries")
    candidates = rows.withColumn("shard", block(F.col("id"), shards))
    parts = -(-shards // 8)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(held):
            ids = held["id"].to_numpy()
            points = matrix(held["vector"], width)
            tree = BallTree(points)
            for own, query, floor in zip(
                    asked["id"].to_pylist(), matrix(asked["vector"], width),
                    asked["floor"].to_pylist()):
                out += [(own, i, int(s)) for s, i in tree.best(
                    query, ids, points, own, k,
                    -np.inf if floor is None else floor)]
        return pa.table({name: pa.array([x[i] for x in out], pa.int64())
                         for i, name in enumerate(("query_id", "vec_id", "score"))})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = None
    first, last = 0, 1
    while first < shards:
        floors = queries.withColumn("floor", F.lit(None).cast("double"))
        if best is not None:
            kth = best.where(F.col("rank") == k).select(
                F.col("query_id").alias("asked"),
                F.col("score").cast("double").alias("floor"))
            floors = queries.join(kth, F.col("id") == F.col("asked"), "left").drop(
                "asked")
        wave = F.sequence(F.lit(first), F.lit(min(last, shards) - 1))
        asked = floors.withColumn("shard", F.explode(wave))
        held = candidates.where(F.col("shard").between(first, last - 1)).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        found = asked.groupBy("shard", "part").cogroup(
            held.groupBy("shard", "part")).applyInArrow(
            search, "query_id long, vec_id long, score long")
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = saved(found.withColumn("rank", F.row_number().over(order))
                     .where(F.col("rank") <= k), "best")
        first, last = last, last * 3
    return best.select("query_id", "rank", "vec_id", "score")

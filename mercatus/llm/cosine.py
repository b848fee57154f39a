"""Exact near-duplicate vectors by dual traversal of cover trees.

Vectors are compared as points on the unit sphere, where a cosine threshold is a
distance. A cover tree nests balls whose radii halve from level to level. Two
trees are walked together, and a pair of balls is dropped as soon as their
centres are farther apart than both covering radii and the distance allow. What
is left is compared in full, so exactly the pairs at the threshold are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.llm.graph import components
from mercatus.llm.tables import saved
from mercatus.llm.vectors import BLOCK_ROWS, block, finite_vectors, matrix

#: Balls with at most so many points are not split further.
LEAF = 128
#: Cells into which all vectors are dealt at most, and the vectors, lowest hash
#: of the id first, among which their centres are chosen.
MOST_CELLS = 512
CENTRE_SAMPLE = 4096
_SLACK = 1e-6


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled twice, so huge values do not overflow."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Deal all points to balls around some of them: the positions in each ball,
    or no balls if more than a sixteenth of the points would be centres."""
    most = len(points) // 16
    balls: list[np.ndarray] = []
    at, free = np.arange(len(points)), np.ones(len(points), bool)
    while free.any():
        if len(balls) > most:
            return []
        first = free.argmax()
        near = free & (_distances(points, points[first:first + 1])[:, 0] <= radius)
        near[first] = True
        balls.append(at[near])
        free &= ~near
        # Copying the points that are left costs more than measuring some in vain.
        if 2 * free.sum() < len(free):
            at, points, free = at[free], points[free], np.ones(free.sum(), bool)
    return balls


class CoverTree:
    """Balls over unit vectors; each level halves the radius of the one above.

    ``nodes`` holds (centre, covering radius, members, children). A ball is a
    leaf when it is small or when half its radius would leave most of its points
    alone, as then smaller balls have nothing to prune.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.nodes: list[tuple[np.ndarray, float, np.ndarray, list[int]]] = []
        self._add(points, np.arange(len(points)), 2.0)

    def _add(self, points: np.ndarray, own: np.ndarray, radius: float) -> int:
        away = _distances(points[own], points[own[:1]])[:, 0]
        at = len(self.nodes)
        children: list[int] = []
        self.nodes.append((points[own[0]], float(away.max()), own, children))
        while len(own) > LEAF and radius > _SLACK:
            radius /= 2
            balls = cover(points[own], radius)
            if len(balls) > 1:
                children += [self._add(points, own[x], radius) for x in balls]
            if len(balls) != 1:
                break
        return at


def close_blocks(left: CoverTree, right: CoverTree, reach: float
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves whose points may lie within ``reach`` of each other. A
    tree walked with itself gives each pair of leaves once."""
    same = left is right
    todo = [(0, 0)]
    while todo:
        a, b = todo.pop()
        ca, ra, own_a, below_a = left.nodes[a]
        cb, rb, own_b, below_b = right.nodes[b]
        if np.sqrt(((ca - cb) ** 2).sum()) > ra + rb + reach + _SLACK:
            continue
        if not below_a and not below_b:
            yield own_a, own_b
        elif same and a == b:
            todo += [(x, y) for i, x in enumerate(below_a) for y in below_a[i:]]
        elif below_a and (ra >= rb or not below_b):
            todo += [(x, b) for x in below_a]
        else:
            todo += [(a, y) for y in below_b]


def link(left: np.ndarray, right: np.ndarray | None, weights: np.ndarray,
         cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Weight linked to each point, and a component label for each point.

    Points are those of ``left``, then those of ``right``; with ``right``, only
    pairs across both count, else all pairs of different points of ``left``.
    """
    tree = CoverTree(left)
    other = tree if right is None else CoverTree(right)
    points = left if right is None else np.concatenate((left, right))
    shift = 0 if right is None else len(left)
    linked = np.zeros(len(points), np.int64)
    label = np.arange(len(points))
    for a, b in close_blocks(tree, other, float(np.sqrt(2 - 2 * cosine))):
        own = right is None and a is b
        b = b + shift
        for at in range(0, len(a), 1024):
            rows = a[at:at + 1024]
            near = points[rows] @ points[b].T >= cosine
            if own:
                near[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
            # Most points are near no other, and add nothing to the sums.
            some = near.any(1)
            rows, near = rows[some], near[some]
            linked[rows] += near @ weights[b]
            if not own:
                linked[b] += weights[rows] @ near
            for i in range(len(rows)):
                parts = np.unique(np.append(label[b[near[i]]], label[rows[i]]))
                if len(parts) > 1:
                    label[np.isin(label, parts)] = parts[0]
    return linked, label


def _centres(rows: DataFrame, cells: int, width: int) -> np.ndarray:
    """Distant vectors of a bounded sample, to be the centres of cells."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).select(
        "vector").toArrow()
    points = unit(matrix(sample["vector"], width))
    chosen = [0]
    away = _distances(points, points[:1])[:, 0]
    while len(chosen) < min(cells, len(points)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def near_vectors(table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``.

    ``table`` has ``vec_id`` and ``embedding``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (least ``vec_id`` reached by links) and ``kept`` (whether that is its own).
    Vectors that are null, empty, zero or not finite link with nothing; a shorter
    vector counts as if filled up with zeros. Extra columns are ignored.

    Equal vectors are compared once, with their number as weight. Every vector
    lives in the cell of its nearest centre and visits each later cell that can
    hold a vector within reach: one that is at most twice the reach farther than
    its own. Cells are cut into blocks, and one task compares two blocks.
    """
    rows = finite_vectors(table).where(F.exists("vector", lambda x: x != 0))
    same = saved(rows.groupBy("vector").agg(F.min("id").alias("id"),
                                            F.count("*").alias("weight")), "equal")
    count, width = same.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                            F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    centres = _centres(same, min(MOST_CELLS, -(-count // BLOCK_ROWS)), width)
    reach = float(np.sqrt(2 - 2 * cosine))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(unit(matrix(batch.column(0), width)), centres)
            home = away.argmin(1)
            near = away <= away.min(1)[:, None] + 2 * reach + _SLACK
            near &= np.arange(len(centres)) >= home[:, None]
            row, cell = np.nonzero(near)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(row)) for i in range(3)),
                 pa.array(cell, pa.int32()), pa.array(cell != home[row])],
                ["vector", "id", "weight", "cell", "visits"])

    placed = saved(same.mapInArrow(
        deal, "vector array<double>, id long, weight long, cell int, visits boolean"),
        "cells")
    blocks = lambda visits: F.ceil(F.count(F.when(F.col("visits") == visits, 1))
                                   / BLOCK_ROWS).cast("int")
    sizes = placed.groupBy("cell").agg(blocks(False).alias("homes"),
                                       blocks(True).alias("guests"))
    own = F.when(F.col("visits"), block(F.col("id"), F.greatest("guests", F.lit(1)))
                 ).otherwise(block(F.col("id"), F.greatest("homes", F.lit(1))))
    upto = lambda n: F.filter(F.sequence(F.lit(0), F.col(n)), lambda i: i < F.col(n))
    meets = F.when(F.col("visits"), F.transform(
        upto("homes"), lambda i: F.struct(F.lit(True).alias("across"), i.alias("a"),
                                          F.col("own").alias("b"),
                                          F.lit(1).alias("side")))).otherwise(
        F.concat(F.transform(upto("guests"), lambda i: F.struct(
            F.lit(True).alias("across"), F.col("own").alias("a"), i.alias("b"),
            F.lit(0).alias("side"))),
            F.transform(upto("homes"), lambda i: F.struct(
                F.lit(False).alias("across"), F.least(i, "own").alias("a"),
                F.greatest(i, "own").alias("b"),
                (F.col("own") > i).cast("int").alias("side")))))
    tasks = placed.join(F.broadcast(sizes), "cell").withColumn("own", own).select(
        "cell", "vector", "id", "weight", F.explode(meets).alias("at")).select(
        "cell", "vector", "id", "weight", "at.*")

    def compare(part: pa.Table) -> pa.Table:
        side = part["side"].to_numpy()
        order = np.argsort(side, kind="stable")
        across = part["across"][0].as_py() or part["a"][0] != part["b"][0]
        half = int((side == 0).sum())
        ids, weights = part["id"].to_numpy()[order], part["weight"].to_numpy()[order]
        found = np.zeros(len(ids), np.int64)
        label = np.arange(len(ids))
        if not across or 0 < half < len(ids):
            points = unit(matrix(part["vector"], width))[order]
            found, label = link(points[:half] if across else points,
                                points[half:] if across else None, weights, cosine)
        # The label of a component becomes one of its ids.
        hit = np.flatnonzero(found)
        return pa.table({"id": ids[hit], "links": found[hit], "to": ids[label[hit]]})

    found = saved(tasks.groupBy("cell", "across", "a", "b").applyInArrow(
        compare, "id long, links long, to long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (same.join(links, "id", "left")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("vector").alias("equal"), "weight", "links",
                     F.coalesce("component", "id").alias("component")))
    # Numbers are sorted much faster than arrays, so the join starts with hashes.
    placed_ids = rows.join(known, (F.xxhash64("vector") == F.xxhash64("equal"))
                           & (F.col("vector") == F.col("equal"))).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
        "component").dropDuplicates(["id"])
    component = F.coalesce("component", "vec_id")
    return table.select("vec_id").join(
        placed_ids, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))

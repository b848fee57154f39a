"""Removal of passages that an earlier document already has, line by line.

Runs of lines shared by documents propose pairs, each pair is aligned with
patience diff, and aligned common blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.llm.tables import saved, unused_name, with_ids

#: A common block with fewer words stays: greetings, headings and the like
#: repeat in documents that have nothing to do with each other.
BLOCK_WORDS = 5
#: How many times more earlier documents each further turn tries.
GROWTH = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, sorted by the first number, that rises in both."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [b]
        ends[pile:pile + 1] = [i]
    out = []
    at = ends[-1] if ends else -1
    while at >= 0:
        out.append(pairs[at])
        at = back[at]
    return out[::-1]


def aligned(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Pairs of line numbers that patience diff matches, in order.

    Equal lines at both ends of a stretch match. Between them, the lines that
    occur once on each side are the anchors: the longest run of them in the same
    order matches, and the stretches between anchors are treated alike.
    """
    out = []
    todo = [(0, len(later), 0, len(earlier))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        place = {x: i for i, x in enumerate(earlier[b:b_end], b) if there[x] == 1}
        anchors = _rising([(i, place[x]) for i, x in enumerate(later[a:a_end], a)
                           if here[x] == 1 and x in place])
        for i, j in anchors:
            todo.append((a, i, b, j))
            out.append((i, j))
            a, b = i + 1, j + 1
        if anchors:
            todo.append((a, a_end, b, b_end))
    return sorted(out)


def common_lines(later: list[int], earlier: list[int], words: list[int],
                 block_words: int) -> list[int]:
    """Line numbers of ``later`` in common blocks of enough words. A block is a
    run of lines that follow each other in both documents."""
    out: list[int] = []
    block: list[int] = []
    last = (-2, -2)
    for pair in [*aligned(later, earlier), (-9, -9)]:
        if pair != (last[0] + 1, last[1] + 1):
            if sum(words[i] for i in block) >= block_words:
                out += block
            block = []
        block.append(pair[0])
        last = pair
    return out


def runs(lines: np.ndarray, words: np.ndarray, gone: np.ndarray,
         block_words: int) -> np.ndarray:
    """Hashes of the shortest runs of lines with enough words, from each first
    line on and up to each last one, without those whose every line is ``gone``.

    Every line of a common block is in such a run that lies within the block.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    every = np.arange(len(total))
    end = np.searchsorted(total, total + block_words)
    start = np.searchsorted(total, total - block_words, "right") - 1
    start, end = (np.concatenate([every[end < len(total)], start[start >= 0]]),
                  np.concatenate([end[end < len(total)], every[start >= 0]]))
    stays = np.ones(len(lines), np.int64)
    stays[gone] = 0
    left = np.concatenate([[0], np.cumsum(stays)])
    still = left[end] > left[start]
    start, end = start[still], end[still]
    power = np.cumprod(np.full(len(total), _BASE))
    back = np.cumprod(np.full(len(total), _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        lines.view(np.uint64) * power[:-1], dtype=np.uint64)])
    return np.unique(((sums[end] - sums[start]) * back[start]).view(np.int64))


def _open_runs(held: DataFrame, block_words: int) -> DataFrame:
    """``doc_id`` and ``run`` for each of the ``runs`` of each document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [runs(*(batch.column(i)[row].values.to_numpy()
                            for i in (1, 2, 3)), block_words)
                     for row in range(len(batch))]
            source = np.repeat(np.arange(len(batch)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source)),
                 pa.array(np.concatenate(found))], ["doc_id", "run"])

    kind = held.schema["doc_id"].dataType.simpleString()
    return held.select("doc_id", "lines", "words", "gone").mapInArrow(
        find, f"doc_id {kind}, run long")


def _common(pairs: DataFrame, held: DataFrame, block_words: int) -> DataFrame:
    """``doc_id`` and ``line`` for each line that a document has in a common
    block with its ``other``; one null where there is none."""
    both = (pairs.join(held, "doc_id").join(
        held.select(F.col("doc_id").alias("other"),
                    F.col("lines").alias("others")), "other")
        .select("doc_id", "lines", "others", "words"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [common_lines(*(batch.column(i)[row].as_py()
                                    for i in (1, 2, 3)), block_words)
                     for row in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                ["doc_id", "lines"])

    kind = held.schema["doc_id"].dataType.simpleString()
    return both.mapInArrow(align, f"doc_id {kind}, lines array<int>").select(
        "doc_id", F.explode_outer("lines").alias("line"))


def repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id`` and ``lines``: numbers, from 0, of the lines to delete.

    These are the lines in common blocks with any earlier document, by
    ``doc_id``. Documents that share a run of lines with enough words are first
    paired with the first holder of the run. Where that leaves a line of the run,
    the other earlier holders follow in turns, each ``GROWTH`` times as large as
    the one before, until the run is deleted or all have been tried. So a common
    passage costs about one pair for each holder, and its first holder keeps it.
    Lines are compared without surrounding blanks; blank ones propose nothing.
    """
    block_words = max(block_words, 1)
    split = F.transform(F.split("text", "\n", -1), F.trim)
    held = saved(docs.where("text is not null and doc_id is not null").select(
        "doc_id", F.transform(split, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(split, lambda x: F.when(x == "", 0).otherwise(
            F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1)).alias("words")
    ).dropDuplicates(["doc_id"]), "lines")
    each = saved(_open_runs(held.withColumn(
        "gone", F.array().cast("array<int>")), block_words), "runs")
    shared = each.groupBy("run").agg(F.min("doc_id").alias("first"),
                                     F.count("*").alias("n")).where("n > 1")
    # A holder's place in the order of its run is drawn from its hash, which
    # needs no sorting of all holders of a common run in one task.
    place = F.col("n") * F.pmod(F.xxhash64("doc_id", F.lit("turn")),
                                F.lit(1 << 30)) / (1 << 30)
    holders = saved(each.join(shared, "run").select(
        "run", "doc_id", "first", F.when(F.col("doc_id") == F.col("first"), 0)
        .otherwise(F.greatest(F.lit(1), F.ceil(F.log(float(GROWTH), place))))
        .cast("int").alias("turn")), "holders")
    found = saved(_common(holders.where("turn > 0").select(
        "doc_id", F.col("first").alias("other")).distinct(), held, block_words),
        "common")

    def gone() -> DataFrame:
        return found.groupBy("doc_id").agg(F.collect_set("line").alias("gone"))

    for turn in range(1, (holders.agg(F.max("turn")).first()[0] or 0) + 1):
        others = holders.where(F.col("turn") == turn).select(
            "run", F.col("doc_id").alias("other"))
        pairs = _open_runs(held.join(gone(), "doc_id"), block_words).join(
            others, "run").where("other < doc_id").select("doc_id", "other")
        found = found.union(saved(_common(pairs.distinct(), held, block_words),
                                  "common"))
    return gone().where(F.size("gone") > 0).withColumnRenamed("gone", "lines")


def without_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS,
                           removed: str = "n_removed") -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``.

    All rows and columns stay, and a column ``removed`` gives the number
    of deleted lines. A null text stays as it is. A document whose every line is
    deleted keeps an empty text. Rows with equal ids and texts are edited alike.
    Rows without an id, and further texts under one id, count as later documents.
    Passages repeated inside one document stay.
    """
    gone, key = (unused_name(docs, f"{removed}_{x}") for x in ("at", "id"))

    def edited(docs: DataFrame) -> DataFrame:
        edits = repeated_lines(docs, block_words).select(
            F.col("doc_id").alias(key), F.col("lines").alias(gone))
        kept = F.filter(F.split("text", "\n", -1),
                        lambda _, i: ~F.array_contains(gone, i))
        return (docs.join(edits, F.col("doc_id") == F.col(key), "left")
                .withColumn("text", F.when(F.col(gone).isNull(), F.col("text"))
                            .otherwise(F.array_join(kept, "\n")))
                .withColumn(removed, F.coalesce(F.size(gone), F.lit(0)))
                .drop(gone, key))

    return with_ids(docs, edited)

"""Removal of long byte strings that occur more than once in a corpus.

A sparse suffix array is spread over tasks. Every window of ``length`` bytes
holds an anchor, the place of its least hashed k-gram, and equal windows have it
at the same offset. So all repeats of a window meet where the suffixes that start
at one anchor string are sorted. A stack scan over their common prefixes yields
the tree of prefix intervals, and in each interval the bytes to the left tell how
far its members can be extended together: where extensions differ, a maximal
repeat ends. All occurrences in an interval take part, not just neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.llm.tables import saved
from mercatus.llm.words import span_hashes, text_slices

LENGTH = 400
GRAM = 32
#: Different surroundings of one anchor that a task sorts at most. Beyond it the
#: windows themselves are counted, which needs no group to be in one place.
MOST_SURROUNDINGS = 100_000
_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, at: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and k-gram hashes of the anchors of all windows that lie within
    one text. Of equal k-grams in a window, the leftmost is the anchor."""
    width = length - GRAM + 1
    count = len(data) - GRAM + 1
    begins = np.arange(max(len(data) - length + 1, 0))
    text = np.searchsorted(at, begins, "right") - 1
    begins = begins[begins + length <= at[text + 1]]
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.arange(count)
    grams = span_hashes(data, start, start + GRAM)
    ranked = (grams & ~_PLACE) | start.astype(np.uint64)
    padded = np.full(-(-(count + width) // width) * width, ~np.uint64(0))
    padded[:count] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[begins], ahead[begins + width - 1]) & _PLACE
    place = least[np.flatnonzero(np.diff(least, prepend=~np.uint64(0)))]
    place = np.unique(place.astype(np.int64))
    return place, grams[place].view(np.int64)


def _padded(parts: list[bytes], width: int) -> np.ndarray:
    """Byte strings as rows, filled up with a byte that UTF-8 never uses."""
    return np.frombuffer(b"".join(x.ljust(width, b"\xff") for x in parts),
                         np.uint8).reshape(len(parts), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``a`` and of ``b``."""
    differ = (a != b) | (a == 255)
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """All (length, first, last) of the tree of common-prefix intervals, from
    the common prefixes of neighbours in a sorted list of suffixes."""
    stack: list[tuple[int, int]] = []
    for i, now in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > now:
            size, first = stack.pop()
            yield size, first, i
        if now >= 0 and (not stack or stack[-1][0] < now):
            stack.append((now, first))


def extents(anchor: np.ndarray, left: list[bytes], right: list[bytes],
            times: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes left and right of each anchor repeated strings of at least
    ``length`` bytes cover; zeros where there are none.

    ``left`` holds the bytes before the anchor in reverse, ``right`` those from
    it on. Rows that occurred several ``times`` repeat as a whole.
    """
    befores, afters = _padded(left, length - GRAM), _padded(right, length)
    reach = np.zeros((2, len(anchor)), np.int64)
    sizes = np.array([[len(x) for x in left], [len(x) for x in right]])
    whole = (times > 1) & (sizes.sum(0) >= length)
    reach[:, whole] = sizes[:, whole]
    order = np.argsort(np.ascontiguousarray(afters).view(f"S{length}").ravel(),
                       kind="stable")
    order = order[np.argsort(anchor[order], kind="stable")]
    rank = np.empty(len(anchor), np.int64)
    rank[np.argsort(np.ascontiguousarray(befores).view(
        f"S{length - GRAM}").ravel(), kind="stable")] = np.arange(len(anchor))
    common = _common(afters[order[1:]], afters[order[:-1]])
    common[anchor[order[1:]] != anchor[order[:-1]]] = 0

    def extend(size: np.ndarray | int, a: np.ndarray, b: np.ndarray) -> None:
        before = _common(befores[a], befores[b])
        long = before + size >= length
        size = np.broadcast_to(size, long.shape)[long]
        for side in (a[long], b[long]):
            np.maximum.at(reach[0], side, before[long])
            np.maximum.at(reach[1], side, size)

    pairs = []
    for size, first, last in prefix_intervals(common.tolist()):
        if size < GRAM:
            continue
        if last == first + 1:
            pairs.append((size, first, last))
            continue
        members = order[first:last + 1]
        members = members[np.argsort(rank[members])]
        extend(size, members[1:], members[:-1])
    if pairs:
        size, first, last = np.array(pairs).T
        extend(size, order[first], order[last])
    return reach[0], reach[1]


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in the order of their first column, cut only between its values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != key[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``doc_id``, ``place`` and the bytes around it, reversed on the
    left, for every anchor string that occurs more than once."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in text_slices(batch.column(1)):
                place, gram = anchors(data, at, length)
                text = np.searchsorted(at, place, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text + first)),
                    pa.array((place - at[text]).astype(np.int32)), pa.array(gram)],
                    ["doc_id", "place", "anchor"])

    marks = saved(docs.mapInArrow(
        mark, f"doc_id {kind}, place int, anchor long"), "anchors")
    often = marks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    hits = marks.join(often, "anchor", "left_semi").groupBy(
        F.col("doc_id").alias("hit")).agg(F.collect_list("place").alias("places"),
                                          F.collect_list("anchor").alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch.column(1)[row].as_py().encode()
                places = batch.column(2)[row].as_py()
                yield pa.RecordBatch.from_arrays([
                    batch.column(3)[row].values, pa.array(places, pa.int32()),
                    pa.array([text[max(p - length + GRAM, 0):p][::-1]
                              for p in places], pa.binary()),
                    pa.array([text[p:p + length] for p in places], pa.binary()),
                    pa.array([batch.column(0)[row].as_py()] * len(places),
                             batch.schema.field(0).type)],
                    ["anchor", "place", "left", "right", "doc_id"])

    return docs.join(hits, F.col("doc_id") == F.col("hit")).select(
        "doc_id", "text", "places", "anchors").mapInArrow(
        cut, f"anchor long, place int, left binary, right binary, doc_id {kind}")


def _window_extents(rows: DataFrame, length: int) -> DataFrame:
    """What ``extents`` finds, from counts of every window around an anchor.

    Equal windows have their anchor at the same offset. So the offset is counted
    too: a window that holds the anchor string twice is listed at both places,
    yet starts at one.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                left = batch.column(2)[i].as_py()[::-1]
                data = np.frombuffer(left + batch.column(3)[i].as_py(), np.uint8)
                start = np.arange(max(min(len(left), len(data) - length) + 1, 0))
                window = span_hashes(data, start, start + length).view(np.int64)
                same = [pa.array(np.full(len(start), batch.column(c)[i].as_py()))
                        for c in (0, 1, 4)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(window), pa.array(len(left) - start)],
                    ["anchor", "around", "times", "window", "before"])

    each = rows.select("anchor", "around", "left", "right", "times").mapInArrow(
        windows, "anchor long, around long, times long, window long, before long")
    window = ["anchor", "window", "before"]
    often = each.groupBy(*window).agg(F.sum("times").alias("n")).where(
        "n > 1").drop("n")
    return each.join(often, window).groupBy("anchor", "around").agg(
        F.max("before").cast("int").alias("before"),
        (length - F.min("before")).cast("int").alias("after"))


def repeated_spans(docs: DataFrame, length: int = LENGTH,
                   most: int = MOST_SURROUNDINGS) -> DataFrame:
    """``doc_id`` and ``spans`` (start and end in bytes, may overlap) of what
    strings of ``length`` bytes that start at several places cover.

    ``docs`` has ``doc_id``, without repeats, and ``text``, without nulls. Equal
    surroundings of an anchor are compared once.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    # Written once, so the texts do not move again when the places are joined.
    found = saved(_surroundings(docs, length).withColumn(
        "around", F.xxhash64("left", F.lit("|"), "right")), "surroundings", "zstd")
    each = found.groupBy("anchor", "around").agg(
        F.first("left").alias("left"), F.first("right").alias("right"),
        F.count("*").alias("times"))
    hot = found.select("anchor", "around").distinct().groupBy("anchor").agg(
        F.count("*").alias("n")).where(F.col("n") > most).select("anchor")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _sorted_groups(batches):
            before, after = extents(
                part["anchor"].to_numpy(), part["left"].to_pylist(),
                part["right"].to_pylist(), part["times"].to_numpy(), length)
            hit = np.flatnonzero(after)
            yield pa.RecordBatch.from_arrays([
                pa.array(part["anchor"].to_numpy()[hit]),
                pa.array(part["around"].to_numpy()[hit]),
                pa.array(before[hit].astype(np.int32)),
                pa.array(after[hit].astype(np.int32))],
                ["anchor", "around", "before", "after"])

    columns = ["anchor", "around", "left", "right", "times"]
    usual = each.join(hot, "anchor", "left_anti").select(*columns).repartition(
        "anchor").sortWithinPartitions("anchor").mapInArrow(
        scan, "anchor long, around long, before int, after int")
    reach = usual
    if hot.take(1):
        reach = usual.union(_window_extents(each.join(hot, "anchor", "left_semi"),
                                            length))
    return found.select("anchor", "around", "doc_id", "place").join(
        reach, ["anchor", "around"]).groupBy("doc_id").agg(F.collect_list(F.struct(
            (F.col("place") - F.col("before")).alias("start"),
            (F.col("place") + F.col("after")).alias("end"))).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also
    starts anywhere else, in the same text or another.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept`` (the other bytes, joined; a cut may fall
    inside a character) and ``kept_sha256``. A null text is empty. Texts that
    several rows share repeat as a whole and are searched once; rows that repeat
    a ``doc_id`` should hold the same text. Extra columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = saved(docs.where(F.octet_length(text) >= length).select(
        "doc_id", F.xxhash64(text).alias("one"), F.md5(text).alias("two")), "texts")
    classes = slim.groupBy("one", "two").agg(F.min("doc_id").alias("first"),
                                             F.count("*").alias("n"))
    copies = slim.join(classes.where("n > 1"), ["one", "two"])
    later = copies.where("doc_id <> first").select("doc_id")
    once = docs.where(F.octet_length(text) >= length).select("doc_id", "text").join(
        later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    edits = repeated_spans(once, length).select(F.col("doc_id").alias("id"), "spans")
    edits = edits.join(copies.select(F.col("doc_id").alias("id")), "id", "left_anti"
                       ).union(copies.select(F.col("doc_id").alias("id"), F.array(
                           F.struct(F.lit(0).alias("start"),
                                    F.lit(2 ** 31 - 1).alias("end")))).distinct())

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data = (text.as_py() or "").encode()
                gone = merged([(x["start"], min(x["end"], len(data)))
                               for x in spans or ()])
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(gone), kept,
                             hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, k) for x, k in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(
        edits, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, "
                "kept binary, kept_sha256 string")

"""Groups of equal texts, found with counting quotient filters.

Tasks count short fingerprints of their texts in quotient filters. Filters merge
without loss, because their entries are sorted: runs of equal quotients hold
rising remainders. Only texts whose fingerprint counts more than once in the
merged filters are moved and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.llm.bitmaps import bitmap, may_hold
from mercatus.llm.tables import saved
from mercatus.llm.words import LOWER, text_slices

#: Fingerprints that one filter holds, and about those that one task merges.
FILTER_ROWS = 1 << 20
#: Bits of a remainder; a filter slot holds one remainder or one count.
REMAINDER_BITS = 32
#: A group with more than this part of all rows is joined by broadcast. There are
#: at most as many such groups as this number.
LARGE_PART = 1000


def quotient_filter(prints: np.ndarray, quotients: int) -> bytes:
    """A filter of fingerprints, repeats included, whose quotients are below
    ``quotients``.

    It has one bit for each quotient that occurs, two bits for each slot (last of
    its run; counter) and the slots. A fingerprint that occurs more than once has
    a counter, with the number of repeats, in the slot after its remainder.
    """
    value, n = np.unique(prints, return_counts=True)
    quotient = value >> REMAINDER_BITS
    slot = np.arange(len(value)) + np.cumsum(n > 1) - (n > 1)
    slots = np.zeros(len(value) + int((n > 1).sum()), "<u4")
    slots[slot] = value & ((1 << REMAINDER_BITS) - 1)
    counter = np.zeros(len(slots), bool)
    counter[slot[n > 1] + 1] = True
    slots[counter] = n[n > 1] - 1
    last = np.zeros(len(slots), bool)
    last[slot[np.flatnonzero(np.diff(quotient, append=-1))]] = True
    occupied = np.zeros(quotients, bool)
    occupied[quotient] = True
    return b"".join(x.tobytes() for x in (
        np.packbits(occupied), np.packbits(last), np.packbits(counter), slots))


def entries(packed: bytes, quotients: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints of a filter, rising, and their counts."""
    raw = np.frombuffer(packed, np.uint8)
    head = -(-quotients // 8)
    slots = (len(raw) - head) * 8 // (8 * 4 + 2)
    while head + 2 * -(-slots // 8) + 4 * slots > len(raw):
        slots -= 1
    bits = -(-slots // 8)
    occupied = np.flatnonzero(np.unpackbits(raw[:head], count=quotients))
    last, counter = (np.unpackbits(raw[at:at + bits], count=slots).astype(bool)
                     for at in (head, head + bits))
    values = np.frombuffer(packed, "<u4", slots, head + 2 * bits).astype(np.int64)
    run = np.cumsum(last) - last
    n = np.ones(slots, np.int64)
    n[:-1] += np.where(counter[1:], values[1:], 0)
    own = ~counter
    return (occupied[run[own]] << REMAINDER_BITS) | values[own], n[own]


def merged(filters: list[bytes],
           quotients: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of several filters together, rising, with the sums of
    their counts."""
    found = [entries(x, quotients) for x in filters]
    value, at = np.unique(np.concatenate([x for x, _ in found]),
                          return_inverse=True)
    return value, np.bincount(at, np.concatenate([n for _, n in found]),
                              len(value)).astype(np.int64)


def _lowered(texts: pa.Array) -> Iterator[memoryview]:
    """The bytes of each text, A to Z lower-cased; none for a null."""
    for _, data, at in text_slices(texts):
        data = memoryview(LOWER[data])
        yield from (data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist()))


def _digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_sha256`` of every row; ``print``: the first 62 bits
    of the digest."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(x).digest() for x in _lowered(batch.column(1))]
            first = np.frombuffer(b"".join(x[:8] for x in found), ">u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.hex() for x in found], pa.string()),
                 pa.array((first >> 2).astype(np.int64))],
                ["doc_id", "text_sha256", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, text_sha256 string, print long")


def _repeated(prints: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """The fingerprints that occur more than once, and how many of the 62 bits of
    ``print`` they leave out.

    A fingerprint is a quotient, with about one bit for each row of a filter, and
    a remainder. The highest bits of the quotient say which task merges it.
    """
    segments = max(rows // FILTER_ROWS, 1).bit_length() - 1
    quotient = max(min(rows, FILTER_ROWS).bit_length(), 8) + segments
    cut = 62 - REMAINDER_BITS - quotient
    inside = quotient - segments + REMAINDER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def filters() -> pa.RecordBatch:
            value = np.sort(np.concatenate(held)) >> cut
            held.clear()
            segment, at = np.unique(value >> inside, return_index=True)
            packed = [quotient_filter(x & ((1 << inside) - 1),
                                      1 << (inside - REMAINDER_BITS))
                      for x in np.split(value, at[1:])]
            return pa.RecordBatch.from_arrays(
                [pa.array(segment), pa.array(packed, pa.binary())],
                ["segment", "filter"])

        for batch in batches:
            if len(batch):
                held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) >= FILTER_ROWS:
                yield filters()
        if held:
            yield filters()

    def merge(own: pa.Table) -> pa.Table:
        value, n = merged(own["filter"].to_pylist(),
                          1 << (inside - REMAINDER_BITS))
        return pa.table({"print": (own["segment"][0].as_py() << inside)
                         | value[n > 1]})

    return prints.select("print").mapInArrow(
        count, "segment long, filter binary").groupBy("segment").applyInArrow(
        merge, "print long"), cut


def _compared(docs: DataFrame, repeated: DataFrame, cut: int) -> DataFrame:
    """``text_sha256`` and ``texts``: how many different texts have it, for the
    texts with a repeated fingerprint. Copies are counted where they are read, so
    each task hands on one of each."""
    wanted = bitmap(repeated)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in _lowered(batch.column(0)):
                digest = hashlib.sha256(text)
                out.append((digest.hexdigest(), int.from_bytes(
                    digest.digest()[:8]) >> 2 >> cut, text))
            sha, value, text = zip(*out) if out else ((), (), ())
            value = np.array(value, np.int64)
            keep = np.flatnonzero(may_hold(wanted, value))
            yield pa.RecordBatch.from_arrays([
                pa.array([sha[i] for i in keep], pa.string()),
                pa.array(value[keep]),
                pa.array([bytes(text[i]) for i in keep], pa.binary())],
                ["text_sha256", "print", "text"])

    return (docs.select("text").mapInArrow(
        candidates, "text_sha256 string, print long, text binary")
        .groupBy("print", "text_sha256", "text").agg(F.count("*"))
        .join(repeated, "print", "left_semi")
        .groupBy("text_sha256").agg(F.count("*").alias("texts")))


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group the rows whose texts are equal after lower-casing A to Z.

    Returns a row for each row of ``docs``, which needs ``doc_id`` and ``text``:
    ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group), ``group_size``,
    ``kept`` and ``text_sha256``. One row of each group is kept. A null text is
    empty. A null ``doc_id`` comes before all others; rows that repeat a
    ``doc_id`` count each, and one of them can be kept. Other columns are ignored.

    Two different texts with one SHA-256 digest would stop the job; if none is
    found among the texts compared, equal digests mean equal texts.
    """
    rows = saved(_digests(docs).withColumn(
        "row", F.monotonically_increasing_id()), "digests")
    count = rows.count()
    repeated, cut = _repeated(rows, count)
    repeated = saved(repeated, "repeated-prints")
    compared = _compared(docs, repeated, cut)
    last = F.max(F.struct("doc_id", "row"))
    groups = saved(
        rows.withColumn("print", F.shiftright("print", cut))
        .join(repeated, "print", "left_semi")
        .groupBy("text_sha256").agg(F.count("*").alias("n"), last.alias("last"))
        .join(compared, "text_sha256").select(
            "text_sha256", "last", F.when(F.col("texts") == 1, F.col("n")).otherwise(
                F.raise_error(F.lit("different texts with one digest")))
            .alias("n")), "groups")
    large = groups.where(F.col("n") * LARGE_PART > count).select(
        F.col("text_sha256").alias("large"), F.struct("last", "n").alias("a"))
    small = groups.where(F.col("n") * LARGE_PART <= count).select(
        F.col("text_sha256").alias("small"), F.struct("last", "n").alias("b"))
    # Rows of large groups get keys that match nothing and spread evenly.
    key = F.when(F.col("a").isNull(), F.col("text_sha256")).otherwise(
        F.col("row").cast("string"))
    group = F.coalesce("a", "b")
    own = F.struct("doc_id", "row")
    return (rows.join(F.broadcast(large), F.col("text_sha256") == F.col("large"),
                      "left").withColumn("key", key)
            .join(small, F.col("key") == F.col("small"), "left")
            .select("doc_id",
                    F.when(group.isNull(), F.col("doc_id"))
                    .otherwise(group["last"]["doc_id"]).alias("keep_id"),
                    F.coalesce(group["n"], F.lit(1)).alias("group_size"),
                    (group.isNull() | group["last"].eqNullSafe(own)).alias("kept"),
                    "text_sha256"))

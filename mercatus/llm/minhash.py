"""Near-duplicate documents by MinHash bands and odd sketches.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least a threshold. Bands of MinHash samples propose pairs. An
odd sketch, the parity bitmap into which a document's samples are folded,
estimates each pair's similarity from the population count of an XOR, and pairs
far below the threshold go no further. Folded from all shingles instead of
samples, the same bitmap never shows more differences than two sets have, which
rules out most pairs just below the threshold for certain. The rest are
confirmed on full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercatus.llm.bitmaps import bitmap, may_hold
from mercatus.llm.graph import components
from mercatus.llm.tables import saved
from mercatus.llm.words import (LOWER, mix, span_hashes, text_slices,
                                word_spans)

#: A pair at similarity 0.8 shares no band with a chance of 3 in a million.
BANDS, ROWS = 32, 5
SKETCH_BITS = 512
#: Bits of the parity bitmap of all shingles.
PARITY_BITS = 1024
#: Estimates this far below the threshold are over five standard errors off.
MARGIN = 0.2
#: Shingles hashed at a time, so that memory does not follow a text's length.
BLOCK = 2048

_MASK = (1 << 64) - 1
_A, _B = (np.random.default_rng(11).integers(1, _MASK, (2, BANDS * ROWS),
                                             dtype=np.uint64))
_A |= np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``words``-word shingles of each text,
    lower-casing A to Z. A text with fewer words is one shingle; one without
    words has none."""
    for _, data, at in text_slices(texts):
        data = LOWER[data]
        start, end, text = word_spans(data, at)
        each = span_hashes(data, start, end)
        joined = each.copy()
        for k in range(1, words):
            after = np.concatenate((each[k:], np.zeros(min(k, len(each)),
                                                       np.uint64)))
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + after)
        ends = np.searchsorted(text, np.arange(len(at)))
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a >= words:
                yield np.unique(joined[a:b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in each[a:b]:
                    whole = mix(np.array([whole * np.uint64(31) ^ h]))[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


def parities(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bitmap of the places that an odd number of hashes fall on, as longs."""
    odd = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % bits,
                      minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of one set of shingle hashes."""
    least = np.full(BANDS * ROWS, _MASK, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        part = shingles[at:at + BLOCK, None] * _A + _B
        np.minimum(least, part.min(0), out=least)
    sample = mix(least + np.arange(BANDS * ROWS, dtype=np.uint64))
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in sample.reshape(BANDS, ROWS).T:
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + column)
    return bands.view(np.int64), parities(sample, SKETCH_BITS)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set, band keys, odd
    sketch and parities of all shingles of every document."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, one, two, bands, odd, whole = [], [], [], [], [], []
            with np.errstate(over="ignore"):
                for s in shingle_sets(batch.column(1), words):
                    count.append(len(s))
                    one.append(int(s.sum().view(np.int64)) if len(s) else 0)
                    two.append(int(mix(s ^ np.uint64(0xABCDEF)).sum()
                                   .view(np.int64)) if len(s) else 0)
                    b, o = signature(s)
                    bands.append(b)
                    odd.append(o)
                    whole.append(parities(s, PARITY_BITS))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(count, pa.int64()),
                pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(odd, pa.list_(pa.int64())),
                pa.array(whole, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "one", "two", "bands", "odd", "whole"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        signed, f"doc_id {kind}, n_shingles long, one long, two long, "
                "bands array<long>, odd array<long>, whole array<long>")


def _differing(left: Column, right: Column, bits: int) -> Column:
    return sum(F.bit_count(left[i].bitwiseXOR(right[i]))
               for i in range(bits // 64))


def _close(percent: int, left: Column, right: Column) -> Column:
    """Whether the sketches of two documents allow the wanted similarity.

    Samples that differ between the documents each flip one of the bits, so a
    similarity fixes how many bits are expected to differ. Of all shingles, at
    most ``(100 - percent) / (100 + percent)`` of both sets' sizes may differ,
    and as many bits of their parities at most.
    """
    differing = 2 * BANDS * ROWS * (1 - max(percent / 100 - MARGIN, 0.0))
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)
    return ((_differing(left["whole"], right["whole"], PARITY_BITS)
             * (100 + percent)
             <= (left["n_shingles"] + right["n_shingles"]) * (100 - percent))
            & (_differing(left["odd"], right["odd"], SKETCH_BITS)
               <= F.lit(float(most))))


def _similar(a: set, b: set, percent: int) -> bool:
    both = len(a & b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def exact_shingles(text: str, words: int) -> set:
    """The shingles of a text themselves, as tuples of words."""
    split = text.encode().translate(bytes(LOWER)).split()
    if len(split) < words:
        return {tuple(split)} if split else set()
    return set(zip(*(split[k:] for k in range(words))))


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int,
               percent: int) -> DataFrame:
    """The ``a``, ``b`` pairs whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, set()
        for batch in batches:
            keep = []
            for b, left, right in zip(*(batch.column(i) for i in (1, 2, 3))):
                if last != b.as_py():
                    last, own = b.as_py(), exact_shingles(right.as_py(), words)
                keep.append(_similar(exact_shingles(left.as_py(), words), own,
                                     percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = saved(pairs, "candidates")
    wanted = pairs.select("a").union(pairs.select("b")).distinct()
    held = bitmap(wanted.select(F.xxhash64("a")))

    def among(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(held, batch.column(2).to_numpy())))

    # Only texts that may be wanted are moved.
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id").alias("hash")
    ).mapInArrow(among, f"id {kind}, text string, hash long").join(
        wanted, F.col("id") == F.col("a"), "left_semi").dropDuplicates(["id"])
    return (pairs
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")),
                  "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")),
                  "b")
            .select("a", "b", "x", "y")
            .mapInArrow(check, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked when the intersection of their ``words``-word
    shingles is at least ``percent`` per cent of the union. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (least ``doc_id``
    that can be reached) and ``kept`` (``doc_id = component_id``). Documents
    with a null text or no words link with nothing. Rows that repeat a
    ``doc_id`` should hold the same text. Extra columns are ignored.

    Documents with equal sets become one before any pair is made. In each band
    bucket all members are first compared with its least one. Only where a
    bucket still holds several components are further pairs made, each with a
    member outside the bucket's largest component, so a large group of near
    copies costs about one comparison per member and band.
    """
    signed = saved(_signatures(docs, words), "signatures")
    sets = ["one", "two", "n_shingles"]
    texts = signed.where("n_shingles > 0")
    first = texts.groupBy(*sets).agg(
        F.min("doc_id").alias("doc"), F.min_by("bands", "doc_id").alias("bands"),
        F.min_by(F.struct("odd", "whole", "n_shingles"), "doc_id").alias("odd"))
    first = saved(first, "distinct-sets")
    buckets = first.select("doc", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(
        F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1")
    members = saved(buckets.join(shared, "bucket").select("bucket", "doc", "b"),
                    "buckets")
    odd = first.select("doc", "odd")

    def plausible(pairs: DataFrame) -> DataFrame:
        left = odd.select(F.col("doc").alias("a"), F.col("odd").alias("p"))
        right = odd.select(F.col("doc").alias("b"), F.col("odd").alias("q"))
        return pairs.join(left, "a").join(right, "b").where(
            _close(percent, F.col("p"), F.col("q"))).select("a", "b")

    stars = members.where("doc <> b").select(F.col("doc").alias("a"),
                                             "b").distinct()
    links = saved(_confirmed(plausible(stars), docs, words, percent), "stars")
    found = components(links)

    # Buckets whose members are not all connected yet.
    placed = members.join(found, F.col("doc") == F.col("node"), "left").select(
        "bucket", "doc", "b", F.coalesce("component", "doc").alias("part"))
    parts = placed.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    largest = parts.groupBy("bucket").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"),
        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    open_ = saved(placed.join(largest, "bucket").join(
        first.select("doc", "odd", "bands"), "doc"), "open-buckets")
    outside = open_.where("part <> main").select(
        "bucket", F.col("doc").alias("a"), F.col("part").alias("pa"),
        F.col("odd").alias("p"), F.col("bands").alias("ba"))
    everyone = open_.select("bucket", F.col("doc").alias("c"),
                            F.col("part").alias("pc"), F.col("b").alias("centre"),
                            "main", F.col("odd").alias("q"),
                            F.col("bands").alias("bc"))
    # Of all buckets that two documents share, the least one makes the pair.
    more = (outside.join(everyone, "bucket")
            .where((F.col("pa") != F.col("pc"))
                   & ((F.col("pc") == F.col("main")) | (F.col("a") > F.col("c")))
                   & (F.col("a") != F.col("centre"))
                   & (F.col("c") != F.col("centre"))
                   & _close(percent, F.col("p"), F.col("q"))
                   & (F.array_min(F.array_intersect("ba", "bc"))
                      == F.col("bucket")))
            .select("a", F.col("c").alias("b")))
    later = saved(_confirmed(more, docs, words, percent), "later-links")
    if later.take(1):
        found = components(links.union(later))
    groups = first.join(found, F.col("doc") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in sets],
        F.coalesce("component", "doc").alias("group"))
    same = [F.col(c) == F.col(f"_{c}") for c in sets]
    return signed.join(groups, same, "left").select(
        "doc_id", "n_shingles",
        F.coalesce("group", "doc_id").alias("component_id"),
        (F.coalesce("group", "doc_id") == F.col("doc_id")).alias("kept"))


def one_of_each_group(docs: DataFrame, words: int = 5,
                      percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate group,
    all columns unchanged; rows that repeat a ``doc_id`` become one."""
    gone = near_duplicates(docs, words, percent).where("not kept").select(
        "doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])

"""Document quality scores from a factorisation machine.

The machine scores a document from its hashed words and from statistics of its
structure. Besides a weight, every feature has a short latent vector, and the
inner product of two vectors weighs the pair. All pairs together cost linear
time, because their sum is half the difference between the square of the summed
vectors and the sum of the squared vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.llm.words import LOWER, span_hashes, text_slices, word_spans

#: Buckets of hashed words, and latent dimensions of each feature.
WORD_BUCKETS = 1 << 14
FACTORS = 8
#: Labelled documents that the fit reads at most; those with the lowest hash of
#: their id are taken, so a rerun takes the same ones.
TRAINING_ROWS = 12_000
#: Score from which a document counts as good.
GOOD_SCORE = 0.7
#: Bounds that cut each structure statistic into one-hot ranges.
RANGES = np.array([0.0, .005, .01, .02, .04, .07, .1, .15, .2, .3, .4, .5, .6,
                   .7, .8, .9, .97])
STATISTICS = 11
FEATURES = WORD_BUCKETS + STATISTICS * (len(RANGES) + 1)


def _shares(data: np.ndarray, at: np.ndarray, start: np.ndarray,
            end: np.ndarray, text: np.ndarray, words: np.ndarray,
            distinct: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, each scaled to 0 to 1."""
    size = np.maximum(np.diff(at), 1)
    count = np.maximum(words, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[at[1:]] - sums[at[:-1]]) / size

    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    mark = (data < 128) & ~letter & ~digit & ~space
    stop = (data == 44) | (data == 46)
    no_letter = np.bincount(text, ~letter[end - 1] & ~stop[end - 1],
                            len(words)) if len(start) else words * 0.0
    return np.stack([
        share(upper), share(digit), share(mark & ~stop), share(stop),
        share(data >= 128), share(space), share(data == 10) * 10,
        distinct / count, no_letter / count,
        size / count / 20, np.log2(count) / 20], axis=1)


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Sparse features of a string column, slice by slice: first row, then for
    every entry its text (counted from that row), feature and value, in order
    of texts. The word values of a text have length one as a vector; each
    statistic sets the feature of its range. No text lacks entries."""
    for first, data, at in text_slices(texts):
        rows = len(at) - 1
        start, end, text = word_spans(data, at)
        bucket = (span_hashes(LOWER[data], start, end)
                  % np.uint64(WORD_BUCKETS)).astype(np.int64)
        key, times = np.unique(text * WORD_BUCKETS + bucket, return_counts=True)
        owner = key // WORD_BUCKETS
        length = np.sqrt(np.bincount(owner, times.astype(float) ** 2, rows))
        stats = _shares(data, at, start, end, text,
                        np.bincount(text, minlength=rows),
                        np.bincount(owner, minlength=rows))
        ranges = (np.searchsorted(RANGES, stats, "right")
                  + np.arange(STATISTICS) * (len(RANGES) + 1) + WORD_BUCKETS)
        owners = np.concatenate((owner, np.repeat(np.arange(rows), STATISTICS)))
        order = np.argsort(owners, kind="stable")
        yield (first, owners[order],
               np.concatenate((key % WORD_BUCKETS, ranges.ravel()))[order],
               np.concatenate((times / length[owner],
                               np.full(ranges.size, 0.3)))[order])


@dataclass(frozen=True)
class FactorisationMachine:
    """Fitted weights: one for each feature, its latent vector, and the bias."""

    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def scores(self, owner: np.ndarray, feature: np.ndarray,
               value: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of texts whose entries lie together."""
        return _sigmoid(_forward(self.weights, self.vectors, self.bias, owner,
                                 feature, value)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(weights, vectors, bias, owner, feature, value):
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    scaled = vectors[feature] * value[:, None]
    summed = np.add.reduceat(scaled, begins)
    squares = np.add.reduceat(scaled * scaled, begins)
    linear = np.add.reduceat(weights[feature] * value, begins)
    return bias + linear + 0.5 * (summed ** 2 - squares).sum(1), summed, scaled


def fit_machine(examples: list[tuple[int, np.ndarray, np.ndarray]],
                epochs: int = 5, batch: int = 200, rate: float = 0.02,
                penalty: float = 1e-4) -> FactorisationMachine:
    """Fit on (label, features, values) examples by mini-batch Adam on the log
    loss. With no examples, every score is one half."""
    draw = np.random.default_rng(7)
    table = np.zeros((FEATURES, 1 + FACTORS))
    table[:, 1:] = draw.normal(0, 0.05, (FEATURES, FACTORS))
    first, second = np.zeros_like(table), np.zeros_like(table)
    labels = np.array([x[0] for x in examples], float)
    bias = 0.0
    if len(examples):
        good = np.clip(labels.mean(), 0.01, 0.99)
        bias = float(np.log(good / (1 - good)))
    steps = 0
    for _ in range(epochs if len(examples) else 0):
        order = draw.permutation(len(examples))
        for at in range(0, len(order), batch):
            chosen = [examples[i] for i in order[at:at + batch]]
            owner = np.repeat(np.arange(len(chosen)), [len(x[1]) for x in chosen])
            feature = np.concatenate([x[1] for x in chosen])
            value = np.concatenate([x[2] for x in chosen])
            raw, summed, scaled = _forward(table[:, 0], table[:, 1:], bias,
                                           owner, feature, value)
            slope = (_sigmoid(raw) - labels[order[at:at + batch]]) / len(chosen)
            pull = np.empty((len(feature), 1 + FACTORS))
            pull[:, 0] = slope[owner] * value
            pull[:, 1:] = (pull[:, :1]) * (summed[owner] - scaled)
            touched, where = np.unique(feature, return_inverse=True)
            gradient = penalty * table[touched]
            for k in range(1 + FACTORS):
                gradient[:, k] += np.bincount(where, pull[:, k], len(touched))
            steps += 1
            first[touched] = 0.9 * first[touched] + 0.1 * gradient
            second[touched] = 0.99 * second[touched] + 0.01 * gradient ** 2
            table[touched] -= (rate * first[touched] / (1 - 0.9 ** steps)
                               / (np.sqrt(second[touched] / (1 - 0.99 ** steps))
                                  + 1e-6))
            bias -= rate * float(slope.sum())
    return FactorisationMachine(table[:, 0].astype(np.float32),
                                table[:, 1:].astype(np.float32), bias)


def train_quality(docs: DataFrame, labels: DataFrame,
                  max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit the machine on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    in either are left out. At most ``max_rows`` documents are read, with all
    of their text, turned into features in tasks and fitted in one more task, so
    that Spark's driver receives nothing but the fitted weights.
    """
    chosen = (labels.where(F.col("quality").isNotNull()
                           & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("_quality", "text"))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_pylist()
            for first, owner, feature, value in text_features(batch.column(1)):
                ends = np.flatnonzero(np.diff(owner, append=-1)) + 1
                begins = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(label[first:first + len(ends)], pa.int32()),
                    pa.array([feature[a:b].astype("<i4").tobytes()
                              for a, b in zip(begins, ends)], pa.binary()),
                    pa.array([value[a:b].astype("<f4").tobytes()
                              for a, b in zip(begins, ends)], pa.binary()),
                ], ["label", "features", "values"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted, because the order in which a shuffle brings rows is open.
        examples = sorted(row for batch in batches for row in zip(
            *(column.to_pylist() for column in batch.columns)))
        if examples:
            machine = fit_machine([
                (label, np.frombuffer(f, "<i4"), np.frombuffer(v, "<f4"))
                for label, f, v in examples])
            yield pa.RecordBatch.from_pylist([{
                "weights": machine.weights.astype("<f4").tobytes(),
                "vectors": machine.vectors.astype("<f4").tobytes(),
                "bias": machine.bias}])

    found = (rows.mapInArrow(featured,
                             "label int, features binary, values binary")
             .repartition(1)
             .mapInArrow(fitted, "weights binary, vectors binary, bias double")
             .collect())
    if not found:
        return fit_machine([])
    return FactorisationMachine(
        np.frombuffer(found[0].weights, "<f4"),
        np.frombuffer(found[0].vectors, "<f4").reshape(-1, FACTORS), found[0].bias)


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row.

    Whole texts are scored; null and empty texts are scored by their structure
    alone. Rows that repeat a ``doc_id`` are scored each. Other columns play no
    part.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, *entries in text_features(batch.column(1)):
                score = machine.scores(*entries).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(score)), pa.array(score)],
                    ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, machine: FactorisationMachine,
              good: float = GOOD_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score ``good`` or more.

    Each row is judged by its own text, whether it has a ``doc_id`` or not. A copy
    scores like its original, so rows that repeat stay or go together.
    """
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, *entries in text_features(batch.column(at)):
                score = machine.scores(*entries).astype(float)
                yield batch.slice(first, len(score)).filter(pa.array(score >= good))

    return docs.mapInArrow(kept, docs.schema)

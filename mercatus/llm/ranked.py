"""Exact ranked search for texts by the terms that they share with queries.

Documents are searched shard by shard. Each term's posting list in a shard is
clustered into blocks of similar documents, and a block keeps the largest weight
that any of its documents has for each term. Those summaries bound from above
what a document of the block can score, so a block is only skipped when none of
its documents can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercatus.llm.tables import saved
from mercatus.llm.words import LOWER, spelled, text_slices, word_spans

#: Queries that are searched in one pass over the documents.
QUERIES_AT_ONCE = 1000
#: Weights that a shard holds: its documents times the terms of all queries.
SHARD_WEIGHTS = 16_000_000
#: Documents in a block, on average.
BLOCK_DOCUMENTS = 32
#: Dimensions in which documents are compared for clustering.
SKETCH = 16

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
_BETWEEN[0x80:] = False


def terms_of(texts: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Number of texts, terms and text number of each term, slice by slice.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    with A to Z lower-cased."""
    for _, data, at in text_slices(texts):
        data = LOWER[data]
        if len(data):
            start, end, text = word_spans(data, at, _BETWEEN)
            yield len(at) - 1, spelled(data, start, end), text
        else:
            yield len(at) - 1, pa.array([], pa.large_binary()), np.zeros(0, int)


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    ends = np.searchsorted(row, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(values, pa.int32()))


def _vectors(docs: DataFrame, known: list[bytes]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), ``term`` and ``tf``: which of the
    ``known`` terms each document has, and how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(known, pa.large_binary())
        for batch in batches:
            at = 0
            for rows, terms, text in terms_of(batch.column(1)):
                term = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
                pair = (text * len(known) + term)[term >= 0]
                pair.sort()
                first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])
                                       [:len(pair)])
                tf = np.diff(np.append(first, len(pair)))
                row, term = np.divmod(pair[first], max(len(known), 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, rows),
                    pa.array(np.bincount(text, minlength=rows)),
                    _lists(term, row, rows), _lists(tf, row, rows)],
                    ["doc_id", "n", "term", "tf"])
                at += rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n long, term array<int>, tf array<int>")


def _document_counts(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents have each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(),
                                 minlength=terms)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(terms)), pa.array(total)], ["term", "df"])

    out = np.zeros(terms, np.int64)
    for row in vectors.select("term").mapInArrow(
            count, "term long, df long").groupBy("term").agg(
            F.sum("df").alias("df")).collect():
        out[row.term] = row.df
    return out


class Shard:
    """The posting lists of some documents. ``weights`` has a row for each
    document and a column for each term; ``beside`` names, for each term, the
    terms that some query has together with it."""

    def __init__(self, weights: np.ndarray, beside: list[np.ndarray]) -> None:
        self.weights = weights
        self.beside = beside
        draw = np.random.default_rng(5).standard_normal((weights.shape[1], SKETCH))
        self.sketch = weights @ draw
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1), 1e-9)[:, None]
        self.most = weights.max(0, initial=0)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a term, the place where each block of them starts, and
        the blocks' summaries: the largest weight for each term beside it."""
        if term not in self.lists:
            own = np.flatnonzero(self.weights[:, term])
            start = np.zeros(1, int)
            if len(own) > BLOCK_DOCUMENTS:
                centres = self.sketch[own[::BLOCK_DOCUMENTS]]
                nearest = (self.sketch[own] @ centres.T).argmax(1)
                order = np.argsort(nearest, kind="stable")
                own, nearest = own[order], nearest[order]
                start = np.flatnonzero(np.append(True, nearest[1:] != nearest[:-1]))
            self.lists[term] = (own, start, np.maximum.reduceat(
                self.weights[np.ix_(own, self.beside[term])], start, axis=0))
        return self.lists[term]

    def candidates(self, terms: np.ndarray, worth: np.ndarray, k: int,
                   floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents, with their scores, that may be among the ``k`` best of a
        query: all that score at least ``floor`` or the k-th best found here.

        Lists are visited from the term that can add most to the one that can add
        least, until documents with only the terms left cannot reach the floor.
        """
        reach = self.most[terms] * worth
        order = np.argsort(-reach)
        terms, worth = terms[order], worth[order]
        left = np.cumsum(reach[order][::-1])[::-1]
        seen = np.zeros(len(self.weights), bool)
        rows, scores = [np.zeros(0, int)], [np.zeros(0)]
        for term, rest in zip(terms, left):
            if rest <= 0 or rest < floor:
                break
            own, start, summary = self.blocks(term)
            known = np.searchsorted(self.beside[term], terms)
            open_ = summary[:, known] @ worth >= floor
            held = own[np.repeat(open_, np.diff(np.append(start, len(own))))]
            held = held[~seen[held]]
            seen[held] = True
            score = self.weights[np.ix_(held, terms)] @ worth
            rows.append(held[score >= floor])
            scores.append(score[score >= floor])
            found = np.concatenate(scores)
            if len(found) >= k:
                floor = max(floor, np.partition(found, -k)[-k])
        rows, found = np.concatenate(rows), np.concatenate(scores)
        return rows[found >= floor], found[found >= floor]


def _ranking(asked: list[tuple], vectors: DataFrame, df: np.ndarray, k: int,
             documents: int, length: int) -> DataFrame:
    """``query``, ``doc_id``, ``score``: the best documents of each partition.
    ``asked`` has the term numbers of each query."""
    worth = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1)))
    step = max(64, SHARD_WEIGHTS // max(len(df), 1))
    together: list[list[np.ndarray]] = [[] for _ in df]
    for terms in asked:
        for term in terms:
            together[term].append(terms)
    beside = [np.unique(np.concatenate(x)) for x in together]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in asked]
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.slice(at, step)
                tf = some.column(3).flatten().to_numpy().astype(np.int64)
                sizes = pc.list_value_length(some.column(2)).to_numpy()
                row = np.repeat(np.arange(len(some)), sizes)
                m = 10 + 90 * some.column(1).to_numpy() * documents // length
                weights = np.zeros((len(some), len(df)), np.float32)
                weights[row, some.column(2).flatten().to_numpy()] = (
                    1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                shard = Shard(weights, beside)
                ids = some.column(0)
                for held, terms in zip(best, asked):
                    floor = -held[-1][0] if len(held) == k else 1
                    found, scores = shard.candidates(terms, worth[terms], k, floor)
                    if len(found):
                        held += [(-s, i is None, i) for s, i in zip(
                            scores.tolist(), ids.take(pa.array(found)).to_pylist())]
                        held.sort()
                        del held[k:]
        out = [(q, i, int(-s)) for q, held in enumerate(best) for s, _, i in held]
        query, doc, score = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            pa.array(query, pa.int32()), pa.array(doc, ids_type),
            pa.array(score, pa.int64())], ["query", "doc_id", "score"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    ids_type = pa.string() if kind == "string" else pa.int64()
    return vectors.mapInArrow(search, f"query int, doc_id {kind}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring documents for every query.

    ``docs`` has ``doc_id`` (a long or string) and ``text``, ``queries`` has
    ``item_id`` and ``text``. A term that ``df`` of ``N`` documents hold is worth
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document with ``n`` of all
    ``L`` terms has ``m = 10 + 90 * n * N div L``, and each term of the query that
    it holds ``tf`` times adds its worth times ``1000000000 * tf div (1000 * tf +
    8 * m)``. All of that is exact.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; fewer than
    ``k`` rows where fewer documents score above 0. Equal scores are ordered by
    ``doc_id``, null last. Null texts have no terms; repeated documents are ranked
    each; rows that repeat an ``item_id`` are one query with the terms of all.
    """
    groups = 1 + queries.count() // QUERIES_AT_ONCE
    order = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id"))
    out = None
    for group in range(groups):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group
                             ).select("item_id", "text").collect()
        held: dict[object, set[bytes]] = {}
        for row in rows:
            for _, terms, _ in terms_of(pa.array([row.text], pa.string())):
                held.setdefault(row.item_id, set()).update(terms.to_pylist())
        known = sorted(set().union(*held.values()))
        place = {term: i for i, term in enumerate(known)}
        vectors = saved(_vectors(docs, known), "term-vectors")
        documents, length = vectors.where("n > 0").agg(
            F.count("*"), F.sum("n")).first()
        asked = [np.array(sorted(place[t] for t in terms), int)
                 for terms in held.values()]
        found = _ranking(asked, vectors, _document_counts(vectors, len(known)), k,
                         documents, length or 1)
        items = docs.sparkSession.createDataFrame(
            list(enumerate(held)), f"number int, item_id "
            f"{queries.schema['item_id'].dataType.simpleString()}")
        ranked = (found.withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= k)
                  .join(F.broadcast(items), F.col("query") == F.col("number"))
                  .select("item_id", "rank", "doc_id", "score"))
        out = ranked if out is None else out.unionByName(ranked)
    return out

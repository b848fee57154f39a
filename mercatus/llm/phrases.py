"""Phrases whose words stand together more often than their parts suggest.

Phrases are counted in truncated suffix trees: every word starts a suffix, cut
after a few words. First words, or first pairs where one word is too frequent,
divide the suffixes into groups that fit a memory budget; each group's tree is
built by itself, and a phrase's count is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercatus.llm.bitmaps import bitmap, may_hold
from mercatus.llm.tables import saved
from mercatus.llm.words import (LOWER, mix, span_hashes, spelled, text_slices,
                                word_spans)

#: Suffixes whose tree one task builds at a time.
GROUP_SUFFIXES = 5_000_000
#: A word that starts more than this part of a group's suffixes is divided by the
#: words that follow it.
HEAVY_PART = 8
#: Text whose suffixes a task counts before it hands them on.
HELD_BYTES = 24_000_000

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[0x20, 0x09]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words_by_language(batches: Iterator[pa.RecordBatch]
                       ) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    """Language, words and numbers of the pieces that hold them, for stretches of
    about ``HELD_BYTES`` of text."""
    held: dict[str, tuple[list, list]] = {}
    size = pieces = 0

    def joined() -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
        for lang, (words, piece) in held.items():
            yield (lang, pa.chunked_array(words).dictionary_encode()
                   .combine_chunks(), np.concatenate(piece))
        held.clear()

    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).filter(pa.array(
                langs.indices.to_numpy() == code))
            for _, data, at in text_slices(texts):
                if not len(data):
                    continue
                data = LOWER[data]
                start, end, text = word_spans(data, at, _BETWEEN)
                words, piece = held.setdefault(lang, ([], []))
                words.append(spelled(data, start, end))
                ends = np.cumsum(_ENDS[data])[start] + text
                piece.append(ends + pieces)
                pieces += len(data) + len(at)
                size += len(data)
                if size > HELD_BYTES:
                    yield from joined()
                    size = 0
    yield from joined()


def _hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int64)[
        words.offset:words.offset + len(words) + 1]
    return span_hashes(np.frombuffer(words.buffers()[2], np.uint8),
                       ends[:-1], ends[1:])


def _word_hashes(words: pa.Array, lang: str) -> np.ndarray:
    """Hashes that tell equal words of different languages apart."""
    return _hashes(words) ^ mix(_hashes(pa.array([lang.encode()],
                                                 pa.large_binary())))


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``hash`` with the language, and its count ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _ in _words_by_language(batches):
            own = words.dictionary
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(own), pa.string()),
                own.cast(pa.large_string()).cast(pa.string()),
                pa.array(_word_hashes(own, lang).view(np.int64)),
                pa.array(np.bincount(words.indices.to_numpy(),
                                     minlength=len(own)))],
                ["lang", "word", "hash", "n"])

    return texts.mapInArrow(count, "lang string, word string, hash long, n long"
                            ).groupBy("lang", "word", "hash").agg(
        F.sum("n").alias("n"))


def _key(codes: list[np.ndarray], words: int) -> np.ndarray | None:
    """Rows of word numbers (-1 to ``words - 1``) as single numbers of the same
    order, or None if they are too large for that."""
    bits = words.bit_length()
    if bits * len(codes) > 63:
        return None
    key = np.zeros(len(codes[0]), np.int64)
    for code in codes:
        key = (key << bits) + (code + 1)
    return key


def suffix_tree(codes: list[np.ndarray], n: np.ndarray,
                words: int) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """The tree of suffixes that each occur ``n`` times. ``codes`` has an array
    for each depth: word numbers, or -1 from the end of a piece on.

    Returns the nodes of each depth as such arrays, with their counts: the totals
    of the leaves below them.
    """
    key = _key(codes, words)
    order = np.lexsort(codes[::-1]) if key is None else np.argsort(key)
    codes, n = [c[order] for c in codes], n[order]
    out = []
    new = np.arange(len(n)) == 0
    for depth, code in enumerate(codes, 1):
        new[1:] |= code[1:] != code[:-1]
        first = np.flatnonzero(new)
        out.append(([c[first] for c in codes[:depth]],
                    np.add.reduceat(n, first) if len(first) else n))
    return out


def leaves(codes: list[np.ndarray],
           words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The deepest nodes of ``suffix_tree`` for suffixes that occur once each."""
    key = _key(codes, words)
    if key is None:
        return suffix_tree(codes, np.ones(len(codes[0]), np.int64), words)[-1]
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    n = np.diff(np.append(first, len(key)))
    key = key[first]
    bits = words.bit_length()
    return [((key >> (bits * k)) & ((1 << bits) - 1)) - 1
            for k in reversed(range(len(codes)))], n


def _pack(arrays: list[np.ndarray], words: pa.Array) -> bytes:
    """Columns of small numbers and the words they stand for, compressed."""
    sink = pa.BufferOutputStream()
    # Bytes of equal weight side by side compress far better than whole numbers.
    planes = np.ascontiguousarray(np.stack(arrays).astype("<i4")[..., None]
                                  .view(np.uint8).transpose(0, 2, 1))
    batch = pa.record_batch({"planes": pa.array([planes.tobytes()],
                                                pa.large_binary()),
                             "words": pa.LargeListArray.from_arrays(
                                 pa.array([0, len(words)], pa.int64()), words)})
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(
            compression="zstd")) as to:
        to.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.Scalar, columns: int) -> tuple[np.ndarray, pa.Array]:
    batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    planes = np.frombuffer(batch["planes"][0].as_buffer(), np.uint8)
    planes = planes.reshape(columns, 4, -1).transpose(0, 2, 1)
    return (np.ascontiguousarray(planes).view("<i4")[..., 0],
            batch["words"][0].values)


def _suffixes(texts: DataFrame, most_words: int, groups: int,
              frequent: np.ndarray, heavy: set[int]) -> DataFrame:
    """``part``, ``lang`` and ``tree``: counted suffixes for each group, many at
    a time. A word that cannot be ``frequent`` ends a suffix like the end of a
    piece does."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long = np.fromiter(heavy, np.int64, len(heavy))
        for lang, words, piece in _words_by_language(batches):
            own = words.dictionary
            hashes = _word_hashes(own, lang)
            usual = may_hold(frequent, hashes)
            word = words.indices.to_numpy().astype(np.int64)
            word[~usual[word]] = -1
            codes = [word]
            for k in range(1, most_words):
                follows = np.full(len(word), -1, np.int64)
                if k < len(word):
                    follows[:-k] = np.where(
                        (piece[k:] == piece[:-k]) & (codes[-1][:-k] >= 0),
                        word[k:], -1)
                codes.append(follows)
            pairs = (codes[0] >= 0) & (codes[1] >= 0)
            codes, n = leaves([c[pairs] for c in codes], len(own))
            if not len(n):
                continue
            # A heavy first word is divided by the second.
            part = hashes[codes[0]]
            divided = np.isin(hashes.view(np.int64), long)[codes[0]]
            part[divided] = mix(part[divided] * _STEP
                                + hashes[codes[1][divided]])
            part = (part % np.uint64(groups)).astype(np.int32)
            order = np.argsort(part.astype(np.uint16) if groups < 1 << 16
                               else part, kind="stable")
            codes, n, part = [c[order] for c in codes], n[order], part[order]
            found, at = np.unique(part, return_index=True)
            trees = []
            for a, b in zip(at, [*at[1:], len(part)]):
                used = np.zeros(len(own) + 1, bool)
                for code in codes:
                    used[code[a:b]] = True
                used[-1] = False
                place = np.cumsum(used) - 1
                place[-1] = -1
                trees.append(_pack([*(place[c[a:b]] for c in codes), n[a:b]],
                                   own.filter(pa.array(used[:-1]))))
            yield pa.RecordBatch.from_arrays([
                pa.array(found), pa.array([lang] * len(found), pa.string()),
                pa.array(trees, pa.binary())], ["part", "lang", "tree"])

    return texts.mapInArrow(cut, "part int, lang string, tree binary")


def phrase_counts(docs: DataFrame, most_words: int = 3,
                  least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Counts of words and of phrases that occur at least ``least`` times.

    The first table has ``lang``, ``phrase``, ``words`` (their number) and
    ``f``; the second the number ``n`` of all word occurrences by ``lang``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = saved(word_counts(texts), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    usual = counted.where(F.col("n") >= least)
    frequent = bitmap(usual.select("hash"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    groups = 1 + total // GROUP_SUFFIXES
    # At most HEAVY_PART words for each group, whatever the corpus.
    heavy = {row.hash for row in counted.where(
        F.col("n") * HEAVY_PART > GROUP_SUFFIXES).select("hash").collect()}

    def count(trees: pa.Table) -> pa.Table:
        out = []
        for lang in trees["lang"].unique().to_pylist():
            columns, words = zip(*(
                _unpack(tree, most_words + 1) for tree in trees.filter(
                    pc.equal(trees["lang"], lang))["tree"]))
            coded = pa.chunked_array(words).dictionary_encode().combine_chunks()
            place = np.append(coded.indices.to_numpy(), -1)
            starts = np.cumsum([0, *map(len, words)])
            codes = [np.concatenate([
                place[np.where(c[k] < 0, -1, c[k] + at)]
                for c, at in zip(columns, starts)]) for k in range(most_words)]
            n = np.concatenate([c[-1] for c in columns]).astype(np.int64)
            spelling = coded.dictionary.cast(pa.large_string())
            for depth, (node, f) in enumerate(
                    suffix_tree(codes, n, len(spelling)), 1):
                good = (f >= least) & (node[-1] >= 0)
                if depth < 2 or not good.any():
                    continue
                phrase = pc.binary_join_element_wise(
                    *[spelling.take(pa.array(c[good])) for c in node],
                    pa.scalar(" ", pa.large_string()))
                out.append(pa.table({
                    "lang": pa.array([lang] * len(phrase), pa.string()),
                    "phrase": phrase.cast(pa.string()),
                    "words": pa.array([depth] * len(phrase), pa.int32()),
                    "f": pa.array(f[good])}))
        return pa.concat_tables(out) if out else pa.table({
            "lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()),
            "words": pa.array([], pa.int32()), "f": pa.array([], pa.int64())})

    phrases = _suffixes(texts, most_words, groups, frequent, heavy).groupBy(
        "part").applyInArrow(count, "lang string, phrase string, words int, f long")
    return saved(usual.select("lang", F.col("word").alias("phrase"),
                              F.lit(1).alias("words"), F.col("n").alias("f"))
                 .unionByName(phrases), "phrases"), totals


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10,
                 best: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``best`` phrases of each language.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation marks and
    line ends, and pieces into words at blanks and tabs. A phrase of 2 to
    ``most_words`` words that occurs ``a >= least`` times is cut in two where
    that scores lowest (ties: the shortest first part). With ``l`` and ``r``
    occurrences of the parts, the score is ``floor(1000000 * a * a / (l * r))``.
    A phrase goes if a longer one holds it and occurs at least
    ``covered_percent`` per cent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``, ordered by score, then ``a``, then phrase. A null
    text is empty, a null language ``und``; repeated rows count each; other
    columns are ignored.
    """
    counts, totals = phrase_counts(docs, most_words, least)
    longer = counts.where("words > 1").select(
        "lang", "phrase", F.split("phrase", " ").alias("word"), "words", "f")
    part = F.array_join(F.slice("word", F.col("start"), F.col("size")), " ")
    inner = (longer.where("words > 2")
             .withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(1, words - size + 1)")))
             .groupBy("lang", part.alias("phrase")).agg(F.max("f").alias("most")))
    open_ = longer.join(inner, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most")
                                  < covered_percent * F.col("f")))
    cut = open_.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        F.array_join(F.slice("word", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("word", F.col("k") + 1, F.col("words")), " ")
        .alias("right"))

    def sides(name: str, side: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(side),
                             F.col("f").alias(name))

    def exact(name: str) -> str:
        return f"cast({name} as decimal(15,0))"

    scored = (cut.join(sides("l", "left"), ["lang", "left"])
              .join(sides("r", "right"), ["lang", "right"])
              .withColumn("score", F.expr(
                  f"({exact('a')} * {exact('a')} * 1000000BD) "
                  f"div ({exact('l')} * {exact('r')})")))
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"),
                                               "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

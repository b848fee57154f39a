"""Byte-level BPE encoding and decoding.

A rank file gives every known byte string its id, which is also its merge rank.
A text is cut into pieces by a pattern, and each piece is encoded by itself:
starting from single bytes, the adjacent pair with the lowest rank is merged
until no pair is known. Texts are encoded where they are read and never moved.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The split pattern that belongs to the rank files, with white space written out,
# because libraries differ in what \s matches.
_SPACE = (r"\x09-\x0D\x20\x85\xA0"
          r"\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000")
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                 rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Pieces whose ids a task remembers at a time.
PIECES_HELD = 200_000
#: Characters of a stretch. A longer piece is encoded in stretches that overlap
#: by half, because the work of merging grows with the square of the length.
STRETCH = 64
#: Characters of the texts that are encoded before their ids are handed on.
TEXT_HELD = 4_000_000


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: base64 of the bytes, then the id."""
    return {base64.b64decode(a): int(b)
            for a, b in (line.split() for line in lines if line.strip())}


def stretches(piece: str) -> list[str]:
    """The overlapping stretches of a long piece, in order."""
    step = STRETCH // 2
    return [piece[a:a + STRETCH] for a in range(0, len(piece) - step, step)]


def _merged(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a few bytes: the leftmost pair of least rank is merged, again and
    again, until no pair is known."""
    rank, unknown = ranks.get, 1 << 32
    cuts = list(range(len(data) + 1))
    pairs = [rank(data[i:i + 2], unknown) for i in range(len(data) - 1)]
    while pairs and (least := min(pairs)) < unknown:
        at = pairs.index(least)
        del cuts[at + 1], pairs[at]
        if at:
            pairs[at - 1] = rank(data[cuts[at - 1]:cuts[at + 1]], unknown)
        if at < len(pairs):
            pairs[at] = rank(data[cuts[at]:cuts[at + 2]], unknown)
    return [ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])]


class PieceIds(dict):
    """Ids of pieces, as little-endian bytes, found when they are first asked
    for; those of a long piece are put together from its stretches.

    Ids are the encoding of their text exactly if each two neighbours are the
    encoding of theirs, since a first merge across any other border would happen
    between the two alone as well. So two encodings that overlap may be joined at
    any token that both have at the same place. Where two stretches share none,
    as in some periodic text, the second is encoded again from a token of the
    first on, and from ever earlier ones until that token comes out again.
    """

    def __init__(self, ids: dict[str, bytes], ranks: dict[bytes, int]) -> None:
        super().__init__(ids)
        self.ranks = ranks
        self.sizes: dict[int, int] = {}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if len(piece) <= STRETCH:
            whole = self.ranks.get(data)
            found = _merged(data, self.ranks) if whole is None else [whole]
            self[piece] = out = struct.pack(f"<{len(found)}i", *found)
            return out
        if not self.sizes:
            self.sizes.update((i, len(x)) for x, i in self.ranks.items())
        ids: list[int] = []
        starts: list[int] = []
        begin = 0
        for part in stretches(piece):
            found = np.frombuffer(self[part], "<i4").tolist()
            end = begin + len(part.encode())
            if not self._join(ids, starts, found, begin):
                back = 2
                while not self._join(ids, starts, _merged(
                        data[starts[-min(back, len(ids))]:end], self.ranks),
                        starts[-min(back, len(ids))]):
                    back *= 4
            begin += len(part[:STRETCH // 2].encode())
        self[piece] = out = np.array(ids, "<i4").tobytes()
        return out

    def _join(self, ids: list[int], starts: list[int], found: list[int],
              begin: int) -> bool:
        """Go on with the ids ``found`` from ``begin`` on, if a token is shared."""
        places = np.cumsum([begin, *map(self.sizes.__getitem__, found)]).tolist()
        if begin == 0:
            ids[:], starts[:] = found, places[:-1]
            return True
        for i, (token, place) in enumerate(zip(found, places)):
            at = bisect_left(starts, place)
            if at < len(ids) and starts[at] == place and ids[at] == token:
                ids[at:], starts[at:] = found[i:], places[i:-1]
                return True
        return False


def read_rank_file(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks in a file that Spark's driver can open, or else read by Spark."""
    if "://" not in path:
        with open(path, encoding="ascii") as lines:
            return read_ranks(list(lines))
    return read_ranks([row.value for row in spark.read.text(path).collect()])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` (``array<int>``) of every row, without special
    tokens. Null and empty texts have no ids; rows that repeat a ``doc_id`` are
    encoded each; other columns are ignored.

    Each task reads its share of the texts once and remembers the ids of pieces
    that it has met, up to ``PIECES_HELD`` of them. Long pieces (runs of letters,
    digits or marks) are encoded in stretches, so that the work grows with their
    length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN).findall
        known = PieceIds({}, ranks)

        def encoded(rows: pa.RecordBatch, ids: list[bytes]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            return pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])

        for batch in batches:
            start, size, ids = 0, 0, []
            for row, text in enumerate(batch.column(1), 1):
                text = text.as_py()
                ids.append(b"".join(map(known.__getitem__, split(text))))
                size += len(text)
                if len(known) > PIECES_HELD:
                    known.clear()
                if size > TEXT_HELD or row == len(batch):
                    yield encoded(batch.slice(start, row - start), ids)
                    start, size, ids = row, 0, []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias(
        "text")).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for: their pieces, joined.

    An unknown id is left out; no ids give no bytes; null stays null.
    """
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.from_json(F.lit(json.dumps(pieces, separators=(",", ":"))),
                        "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


@pandas_udf(StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: hashlib.sha256(
        np.asarray(x).astype("<u4").tobytes()).hexdigest())


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode all texts, decode the ids again and return, for every row,
    ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    return encode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))

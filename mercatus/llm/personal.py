"""Personal data in texts: fixed patterns, and a semi-Markov random field.

Patterns find addresses and numbers in their usual spelling. The random field
adds spellings that no pattern covers, such as a telephone number without its
plus sign. It scores whole spans of words, not single words, and dynamic
programming over spans of bounded length chooses boundaries and kinds together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind, end

#: Words that one span can hold.
MOST_WORDS = 5
#: Documents that the fit reads at most, those with the lowest hash of the id,
#: and stretches of text taken from them.
TRAINING_DOCS = 4000
TRAINING_STRETCHES = 1500

#: Common writings of dates, times, amounts and references, which are not personal.
ORDINARY = ("2019-10-20", "20.10.2019", "10/20/2019", "12:30", "1,000", "3.14",
            "2.0.1", "12", "1998-2004", "2019-10-20 12:30:00", "100 000 000",
            "10 20 30 40", "978-3-16-148410-0", "@home", "v1.2.3-4", "50%")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
                   "0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+")
_END = re.compile(r"\s")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    odd = digits[-1::-2]
    even = digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)
            ) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with all fitting characters before it and a host after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        start = at
        while host and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by start, then kind; each pattern takes the
    leftmost matches that do not overlap, and matches that fail a check go."""
    out = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255
               for x in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m.group())) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an at sign, as (start,
    end); nothing else can be part of a span."""
    run: list[tuple[int, int]] = []
    done = 0
    for hint in _HINT.finditer(text):
        if hint.start() < done:
            continue
        start = hint.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = _END.search(text, hint.end())
        end = end.start() if end else len(text)
        if run and text[run[-1][1]:start].strip():
            yield run
            run = []
        elif run and start - run[-1][1] > 2:
            yield run
            run = []
        run.append((start, end))
        done = end
    if run:
        yield run


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the marks of the sentence around it."""
    while end > start and not text[end - 1].isalnum():
        end -= 1
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    return start, end


_SHAPES = 30


def _shape(span: str, words: int) -> list[int]:
    """Features that hold for a whole candidate span, all below ``_SHAPES``."""
    digits = "".join(_DIGIT.findall(span[:64]))
    groups = re.split(r"[^0-9]+", span[:64].strip("+()"))
    letters = any(c.isalpha() for c in span[:256])
    on = [0, 1 + min(len(digits), 20) // 2, 12 + min(words, 5)]
    checks = (letters, "@" in span, bool(_HOST.search(span, span.find("@") + 1))
              and "@" in span, span.count(".") == 3 and len(groups) == 4,
              span[:1] == "+", "(" in span, "-" in span,
              len(digits) >= 12 and luhn(digits), len(span) > 40,
              bool(re.search(r"[^A-Za-z0-9@.+() -]", span[:256])),
              not letters and [len(x) for x in groups[-3:]] == [3, 3, 4])
    return on + [18 + i for i, x in enumerate(checks) if x]


def _segments(text: str, run: list[tuple[int, int]]
              ) -> Iterator[tuple[int, int, list[int]]]:
    for i in range(len(run)):
        for j in range(i + 1, min(i + MOST_WORDS, len(run)) + 1):
            start, end = _trimmed(text, run[i][0], run[j - 1][1])
            yield i, j, _shape(text[start:end], j - i)


#: Kind number of a word outside all spans; such a word stands alone.
_OUT = len(KINDS)


def _scores(weights: np.ndarray, on: list[int], words: int) -> np.ndarray:
    scores = weights[:, on].sum(1)
    if words > 1:
        scores[_OUT] = -np.inf
    return scores


def best_segments(text: str, run: list[tuple[int, int]],
                  weights: np.ndarray) -> list[Span]:
    """The best-scoring division of a run of words into spans and other words."""
    best = np.full(len(run) + 1, -np.inf)
    best[0] = 0
    back: list[tuple[int, int]] = [(0, _OUT)] * (len(run) + 1)
    for i, j, on in _segments(text, run):
        scores = _scores(weights, on, j - i)
        kind = int(scores.argmax())
        if best[i] + scores[kind] > best[j]:
            best[j] = best[i] + scores[kind]
            back[j] = (i, kind)
    out, at = [], len(run)
    while at:
        i, kind = back[at]
        if kind != _OUT:
            start, end = _trimmed(text, run[i][0], run[at - 1][1])
            out.append((start, kind, end))
        at = i
    return out[::-1]


def fit_field(examples: list[tuple[str, list[Span]]], epochs: int = 6,
              rate: float = 0.3, penalty: float = 1e-3) -> np.ndarray:
    """Weights of the field, by gradient steps on the conditional likelihood.

    An example is a stretch of text and its spans. The expected features come
    from sums over all divisions, forwards and backwards.
    """
    weights = np.zeros((_OUT + 1, _SHAPES))
    squares = np.full_like(weights, 1e-2)
    ready = []
    for text, spans in examples:
        for run in stretches(text):
            parts = list(_segments(text, run))
            truth = {}
            for start, kind, end in spans:
                held = [k for k, (a, b) in enumerate(run) if a < end and b > start]
                if held and held[-1] - held[0] < MOST_WORDS and not any(
                        a <= held[-1] and b > held[0] for a, b in truth):
                    truth[held[0], held[-1] + 1] = kind
            for k in range(len(run)):
                if not any(a <= k < b for a, b in truth):
                    truth[k, k + 1] = _OUT
            ready.append((len(run), parts, truth))
    for _ in range(epochs):
        for size, parts, truth in ready:
            scores = [_scores(weights, on, j - i) for i, j, on in parts]
            ahead, behind = np.full((2, size + 1), -np.inf)
            ahead[0] = behind[size] = 0
            for (i, j, _), s in zip(parts, scores):
                ahead[j] = np.logaddexp(ahead[j], ahead[i] + np.logaddexp.reduce(s))
            for (i, j, _), s in zip(parts[::-1], scores[::-1]):
                behind[i] = np.logaddexp(behind[i],
                                         behind[j] + np.logaddexp.reduce(s))
            slope = penalty * weights
            for (i, j, on), s in zip(parts, scores):
                slope[:, on] += np.exp(ahead[i] + s + behind[j] - ahead[size])[:, None]
                if (i, j) in truth:
                    slope[truth[i, j], on] -= 1
            squares += slope ** 2
            weights -= rate * slope / np.sqrt(squares)
    return weights


def _spellings(text: str, span: Span) -> list[tuple[str, list[Span]]]:
    """A span with a few letters around it, and other ways to write it."""
    start, kind, end = span
    found = text[start:end]
    forms = [found]
    if kind == KINDS.index("phone"):
        bare = found.lstrip("+")
        local = bare.split(" ", 1)[-1]
        forms += [bare, local, re.sub(r"[() -]+", "-", local).strip("-")]
    return [(f"on {x} on", [(3, kind, 3 + len(x))]) for x in forms]


def train_field(docs: DataFrame, max_docs: int = TRAINING_DOCS,
                max_stretches: int = TRAINING_STRETCHES) -> np.ndarray:
    """Fit the field on a bounded sample of the corpus.

    The patterns label the sample. Their finds are also learnt in other
    spellings, and other words with digits are learnt as belonging to no span.
    """
    has_hint = F.col("text").rlike("[0-9@]")
    chosen = docs.where(F.col("doc_id").isNotNull()).select("doc_id").distinct(
        ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for run in stretches(text):
                    start, end = run[0][0], run[-1][1]
                    if end - start < 200:
                        rows.append((text[start:end], [
                            [a - start, k, b - start] for a, k, b in spans
                            if a >= start and b <= end]))
            yield pa.RecordBatch.from_arrays([
                pa.array([x for x, _ in rows], pa.string()),
                pa.array([x for _, x in rows], pa.list_(pa.list_(pa.int32())))],
                ["text", "spans"])

    found = (docs.join(F.broadcast(chosen), "doc_id").where(has_hint).select("text")
             .mapInArrow(examples, "text string, spans array<array<int>>")
             .orderBy(F.xxhash64("text"), "text").limit(max_stretches).collect())
    out = []
    for row in found:
        spans = [(a, k, b) for a, k, b in row.spans]
        out.append((row.text, spans))
        for span in spans:
            out += _spellings(row.text, span)
    out += [(f"on {x} on", []) for x in ORDINARY] * (1 + len(out) // 100)
    return fit_field(out)


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and these with what the field adds beside them."""
    base = pattern_spans(text)
    more = [s for run in stretches(text) for s in best_segments(text, run, weights)
            if not any(a < s[2] and b > s[0] for a, _, b in base)]
    return base, sorted(base + more)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Personal data in every text.

    Returns one row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, found by the patterns; ``base_sha256``, the digest of those
    spans as text; ``spans``, all spans as ``kind:start:end`` in code points; and
    ``n_added``, those that the field added. A null or empty text has none.
    Extra columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(x.as_py() or "", weights) for x in batch.column(1)]
            counts = [pa.array([sum(k == kind for _, k, _ in base)
                                for base, _ in found], pa.int64())
                      for kind in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *counts,
                pa.array([hashlib.sha256(written(base).encode()).hexdigest()
                          for base, _ in found], pa.string()),
                pa.array([written(spans) for _, spans in found], pa.string()),
                pa.array([len(spans) - len(base) for base, spans in found],
                         pa.int64())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans",
                 "n_added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS)
        + ", base_sha256 string, spans string, n_added long")


def masked(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with every span replaced by its kind in square brackets."""
    def hide(text: str) -> str:
        out, done = [], 0
        for start, kind, end in all_spans(text, weights)[1]:
            if end > done:
                out += [text[done:start], f"[{KINDS[kind]}]"] if start >= done else []
                done = end
        return "".join(out) + text[done:]

    @pandas_udf("string")
    def hidden(texts: pd.Series) -> pd.Series:
        return texts.map(hide, na_action="ignore")

    return docs.withColumn("text", hidden("text"))

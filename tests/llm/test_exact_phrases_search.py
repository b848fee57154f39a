"""Equal texts, phrases and ranked search against brute force, on small rows made
up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercatus.llm import bitmaps, exact, phrases, ranked

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = ("doc_id long, text string, lang string, row int, n long, score long, "
          "print string")


def made_up_texts():
    draw = random.Random(7)
    usual = ["la", "Von", "ñu", "x1", "Über", "a-b", "o"]
    out = [None, "", " \t\n ", "?!", "one", "ONE", "\xa0", "É", "é", "a" * 5000]
    for i in range(60):
        out.append("".join(draw.choice(usual) + draw.choice(
            [" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(10 * i)))
    return out + out[3:30] + [x.upper() for x in out[40:50]]


@pytest.fixture(scope="module")
def rows():
    """With ties, copies and columns that clash with names in the operators."""
    return [(i, text, [None, "und", "de", "fr"][i % 4 if i % 9 else 2], i, -1, -1,
             "own") for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(3)
    parts = [draw.integers(0, 5 << exact.REMAINDER_BITS, 900) for _ in range(3)]
    parts[1][:300] = parts[0][:300]
    parts[2][:200] = parts[2][200]
    value, n = exact.merged([exact.quotient_filter(x, 5) for x in parts], 5)
    want = np.unique(np.concatenate(parts), return_counts=True)
    assert (value == want[0]).all() and (n == want[1]).all()


def test_bitmap_holds_every_value(spark):
    values = np.random.default_rng(4).integers(0, 1 << 62, 500)
    bits = bitmaps.bitmap(spark.createDataFrame(
        [(int(x),) for x in values], "value long"))
    assert bitmaps.may_hold(bits, values).all()
    assert bitmaps.may_hold(bits, values + 1).mean() < 0.1


def test_equal_texts(docs, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").translate(LOWER)].append(row[0])
    want = {(i, max(ids), len(ids), i == max(ids),
             hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert set(map(tuple, exact.equal_texts(docs).collect())) == want


def test_equal_texts_keep_one_of_repeated_or_unnamed_rows(spark):
    got = exact.equal_texts(spark.createDataFrame(
        [(1, "a"), (1, "A"), (1, "b"), (None, "c"), (None, "C"), (None, "d")],
        "doc_id long, text string")).collect()
    assert len(got) == 6
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(
        {r.text_sha256 for r in got})


def best_phrases(rows, most_words, least, best):
    """The same phrases by counting every run of words."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, most_words + 1):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i:i + k])] += 1
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in often.items() for i in range(len(p))
                for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k)
                               for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]],
                               f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right)
                in enumerate(sorted(scored)[:best], 1)}
    return out


@pytest.mark.parametrize("most_words, best", [(3, 2000), (4, 7)])
def test_phrases(docs, rows, most_words, best):
    got = phrases.collocations(docs, most_words=most_words, best=best)
    want = best_phrases(rows, most_words, 10, best)
    assert want and set(map(tuple, got.collect())) == want


def test_phrases_in_many_groups(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 900)
    monkeypatch.setattr(phrases, "HELD_BYTES", 3000)
    got = phrases.collocations(docs)
    assert set(map(tuple, got.collect())) == best_phrases(rows, 3, 10, 2000)


def test_suffixes_with_large_word_numbers():
    draw = np.random.default_rng(6)
    codes = [draw.integers(-1, 3, 400) for _ in range(3)]
    small, wide = phrases.leaves(codes, 4), phrases.leaves(codes, 1 << 40)
    assert all((a == b).all() for a, b in zip(small[0], wide[0]))
    assert (small[1] == wide[1]).all()


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      (text or "").translate(LOWER))


def best_documents(rows, queries, k):
    held = [(row[0], Counter(terms(row[1]))) for row in rows]
    held = [(i, c) for i, c in held if c]
    many, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in queries:
        found = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * many // length
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, i))
        out |= {(item, at, i, -score)
                for at, (score, i) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("weights, block", [(16_000_000, 32), (100, 2)])
def test_search(spark, docs, rows, monkeypatch, weights, block):
    monkeypatch.setattr(ranked, "SHARD_WEIGHTS", weights)
    monkeypatch.setattr(ranked, "BLOCK_DOCUMENTS", block)
    asked = [(1, "La von"), (2, "ÜBER über x1?"), (3, None), (4, "nowhere"),
             (5, "one ñu b o"), (6, "é"), (7, "É")]
    got = ranked.search(docs, spark.createDataFrame(
        asked, "item_id long, text string"), 10)
    assert set(map(tuple, got.collect())) == best_documents(rows, asked, 10)


def test_search_for_more_queries_than_one_pass_takes(spark, docs, rows,
                                                     monkeypatch):
    monkeypatch.setattr(ranked, "QUERIES_AT_ONCE", 2)
    asked = [(1, "La von"), (2, "x1"), (3, "one"), (4, "o")]
    got = ranked.search(docs, spark.createDataFrame(
        asked, "item_id long, text string"), 3)
    assert set(map(tuple, got.collect())) == best_documents(rows, asked, 3)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    asked = spark.createDataFrame([(1, "la")], "item_id long, text string")
    for out in (exact.equal_texts(none), phrases.collocations(none),
                ranked.search(none, asked), ranked.search(docs, asked.limit(0))):
        assert out.count() == 0

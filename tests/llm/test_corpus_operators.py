"""Corpus operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from mercatus.llm import (bpe, cosine, lines, minhash, mixing, personal, quality,
                          repeats, sharding, topk)

DOCS = "doc_id long, text string, source string, spans string, n_removed int"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeßé", k=draw.randint(1, 7)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = words(1, 300)
    near = long.split()
    near[50:52] = ["other", "words"]
    return {0: long, 1: long, 2: " ".join(near), 3: None, 4: "", 5: " \n\t ",
            6: "one", 7: "ONE", 8: words(2, 200) + "\n" + words(3, 120),
            9: words(4, 90) + "\n" + words(3, 120) + "\nend", 10: "x" * 900,
            11: words(5, 3000), 12: "a b  c\x00d 12  e's\r\n\r\n"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns that clash with names the operators might use."""
    return spark.createDataFrame(
        [(i, t, None if i == 6 else f"s{i % 3}", "own", -1)
         for i, t in texts.items()], DOCS).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    machine = quality.fit_machine([])
    for out in (lines.without_repeated_lines(none), repeats.without_repeats(none),
                minhash.near_duplicates(none), mixing.mix_sources(none),
                sharding.assign_shards(none, 3), bpe.encode(none, {b"a": 0}),
                quality.score_quality(none, machine),
                personal.personal_data(none, personal.fit_field([])),
                topk.top_products(vectors, F.col("vec_id") == 0),
                cosine.near_vectors(vectors)):
        assert out.count() == 0


def test_bpe_equals_the_reference_library_and_round_trips(spark, docs, texts):
    ranks = bpe.read_rank_file(spark, os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
               r"|\s+(?!\S)|\s+")
    library = tiktoken.Encoding("t", pat_str=pattern, mergeable_ranks=ranks,
                                special_tokens={})
    out = by_id(bpe.encode(docs, ranks).withColumn(
        "back", bpe.decode(F.col("ids"), ranks)))
    for i, text in texts.items():
        assert out[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(out[i]["back"]) == (text or "").encode()


def test_repeats_equal_a_count_of_all_windows(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for i, b in data.items():
        for s in range(len(b) - 399):
            seen.setdefault(b[s:s + 400], []).append((i, s))
    gone = {i: np.zeros(len(b), bool) for i, b in data.items()}
    for places in seen.values():
        for i, s in places if len(places) > 1 else ():
            gone[i][s:s + 400] = True
    for i, r in by_id(repeats.without_repeats(docs)).items():
        kept = np.frombuffer(data[i], np.uint8)[~gone[i]].tobytes()
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert (r["n_bytes"], r["n_removed"]) == (len(data[i]), gone[i].sum())


def test_hot_anchors_give_the_same_spans(docs):
    once = docs.where("length(text) > 0").dropDuplicates(["text"])

    def covered(most):
        return {i: repeats.merged([tuple(s) for s in r["spans"]])
                for i, r in by_id(repeats.repeated_spans(once, most=most)).items()}

    assert covered(0) == covered(100_000) != {}


def test_an_anchor_that_stands_twice_in_a_text_repeats_nothing_else(spark):
    text = " ".join(f"{i}x{i * i}" for i in range(300)).encode()
    place = repeats.anchors(np.frombuffer(text, np.uint8),
                            np.array([0, len(text)]), 400)[0]
    at = int(place[place > 600][0])
    twice = text[:at + 100] + text[at:at + repeats.GRAM] + text[at + 100:]
    once = spark.createDataFrame([(1, twice.decode())], "doc_id long, text string")
    for most in (0, 100_000):
        assert repeats.repeated_spans(once, most=most).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: minhash.exact_shingles(t or "", 2) for i, t in texts.items()}
    out = by_id(minhash.near_duplicates(docs, 2))
    for i, own in sets.items():
        near = [j for j, s in sets.items() if own and s and
                100 * len(own & s) >= 80 * len(own | s)]
        assert out[i]["component_id"] == min(near, default=i)
        assert out[i]["n_shingles"] == len(own)


def test_repeated_lines_go_from_the_later_document(docs, texts):
    out = by_id(lines.without_repeated_lines(docs, removed="gone"))
    assert out[0]["text"] == texts[0] and out[1]["text"] == ""
    assert out[8]["text"] == texts[8] and out[3]["text"] is None
    first, _, last = texts[9].split("\n")
    assert out[9]["text"] == f"{first}\n{last}" and out[9]["gone"] == 1
    assert out[7]["text"] == "ONE" and out[7]["n_removed"] == -1


def test_repeated_lines_equal_a_comparison_with_all_earlier_documents(spark):
    draw = random.Random(3)
    common = ["one two three four five six", "a b", "c d", "e f g", "", "h"]
    texts = [[draw.choice(common) if draw.random() < 0.6 else f"own {i} {j} x y z"
              for j in range(draw.randint(1, 7))] for i in range(120)]
    texts[0] = [common[0], "own", common[0]]
    want = {}
    for i, own in enumerate(texts):
        size = [len(x.split()) for x in own]
        gone = {x for other in texts[:i]
                for x in lines.common_lines(own, other, size, lines.BLOCK_WORDS)}
        if gone:
            want[i] = sorted(gone)
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)],
                                 "doc_id long, text string")
    out = by_id(lines.repeated_lines(docs))
    assert {i: sorted(r["lines"]) for i, r in out.items()} == want


def test_patience_alignment_keeps_order():
    assert lines.aligned([1, 2, 3, 9, 4], [1, 3, 2, 9, 4]) in (
        [(0, 0), (1, 2), (3, 3), (4, 4)], [(0, 0), (2, 1), (3, 3), (4, 4)])
    assert lines.common_lines([7, 1, 2], [1, 2, 8], [9, 2, 2], 5) == []
    assert lines.common_lines([7, 1, 2], [1, 2, 8], [9, 3, 2], 5) == [1, 2]


def test_mix_meets_targets_and_limits(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["w"] * draw.randint(1, 60)), source)
            for i, source in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 40)]
    out = mixing.mix_sources(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s)
            for s in ("a", "b", None)}
    total = sum(size.values())
    full = 3 * size[None]  # the least source gives all it may
    share = {"a": (total - full) / 3, "b": (total - full) * 2 / 3, None: full}
    assert share["b"] <= 3 * size["b"]
    for s, target in share.items():
        own = [r for r in out if source[r["doc_id"]] == s]
        assert own[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in own) == pytest.approx(target, rel=0.01)
    assert all(r["taken"] <= 3 * r["size"] for r in out)


def test_shards_move_only_into_the_new_one(spark, docs):
    out = sharding.assign_shards(spark.range(3000).selectExpr(
        "id doc_id", "cast(id as string) text"), 7).collect()
    assert {r["grown_shard"] for r in out if r["grown_shard"] != r["shard"]} == {7}
    for shard in range(7):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 300
    assert by_id(sharding.assign_shards(docs, 7))[3]["size"] == 8


def test_patterns_equal_plain_regular_expressions():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices("a1.@+2- (5", k=draw.randint(1, 24)))
        plain = [(m.start(), 0, m.end()) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [(m.start(), 1, m.end()) for m in re.finditer(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if max(map(int, m.group().split("."))) <= 255]
        assert [s for s in personal.pattern_spans(text) if s[1] < 2] == sorted(plain)


def test_field_finds_other_spellings(spark):
    # Numbers made up for the test.
    rows = [(i, f"call +1 ({200 + i}) 555-01{i:02d} or write a{i}@b.example now")
            for i in range(90)] + [(90, None), (91, "seen 2019-10-20 at 12:30")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = personal.train_field(docs)
    _, spans = personal.all_spans("ring (212) 555-0147 soon", weights)
    assert spans == [(5, 3, 19)]
    out = by_id(personal.personal_data(docs, weights))
    assert out[90]["spans"] == out[91]["spans"] == ""
    assert out[0]["n_phone"] == out[0]["n_email"] == 1


def test_quality_is_learnt_from_unseen_labels(spark):
    rows = [(i, words(i, 60) if i % 3 else words(i, 60).upper().replace(" ", "!! "))
            for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)],
                                   "doc_id long, quality int")
    out = by_id(quality.score_quality(docs, quality.train_quality(docs, labels)))
    right = [(out[i]["score"] >= 0.7) == (i % 3 > 0) for i in range(400, 600)]
    assert np.mean(right) > 0.97 and 0 <= out[600]["score"] <= 1


def test_good_documents_without_an_id_stay(spark):
    rows = [(None if i < 3 else i, words(i, 60), "a") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    machine = quality.fit_machine([])  # scores every text one half
    assert quality.keep_good(docs, machine, 0.6).count() == 0
    for kept in (quality.keep_good(docs, machine, 0.4),
                 corpus_pipeline.drop_near_duplicates(spark, docs, ""),
                 corpus_pipeline.mix_to_weights(spark, docs, "")):
        assert {tuple(r) for r in kept.collect()} == set(rows)


def test_pairwise_factors_equal_the_double_sum():
    draw = np.random.default_rng(1)
    v, x = draw.normal(size=(6, 3)), draw.normal(size=6)
    score = quality._forward(np.zeros(6), v, 0.0, np.zeros(6, int), np.arange(6), x)
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert score[0][0] == pytest.approx(pairs)


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + draw.normal(0, .12, 8)).tolist()) for i in range(400)]
    rows += [(400, rows[7][1]), (401, None), (402, [0.0] * 8), (403, [float("nan")] * 8),
             (404, [None] * 8), (405, [])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_top_products_equal_a_full_scan(vectors, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 60)  # several shards and waves
    rows, table = vectors
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows
             if i < 401 or i == 402}
    out = topk.top_products(table, F.col("vec_id") % 50 == 0).collect()
    for q in range(0, 401, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        got = sorted((r["rank"], -r["score"], r["vec_id"]) for r in out
                     if r["query_id"] == q)
        assert [x[1:] for x in got] == best


def test_near_vectors_equal_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(cosine, "BLOCK_ROWS", 60)  # several cells and blocks
    monkeypatch.setattr(cosine, "LEAF", 8)
    rows, table = vectors
    unit = cosine.unit(np.array([v for _, v in rows[:401]]))
    near = unit @ unit.T >= 0.95
    label = np.arange(401)
    for _ in range(50):
        label = np.where(near, label, 999).min(1)
    out = by_id(cosine.near_vectors(table), "vec_id")
    assert len(out) == 406 and near.sum() > 2000
    for i in range(401):
        assert (out[i]["n_links"], out[i]["component_id"]) == (near[i].sum() - 1,
                                                               label[i])
    assert all(out[i]["kept"] and not out[i]["n_links"] for i in range(401, 406))


def test_parities_never_show_more_differences_than_the_sets_have():
    rng = np.random.default_rng(5)
    for size, changed in ((0, 3), (40, 0), (150, 33), (5000, 900)):
        both, left, right = (rng.integers(0, 1 << 63, n, dtype=np.uint64)
                             for n in (size, changed, changed // 2))
        a, b = (minhash.parities(np.concatenate((both, own)),
                                 minhash.PARITY_BITS) for own in (left, right))
        bits = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert bits <= len(left) + len(right)
        assert bits or not changed

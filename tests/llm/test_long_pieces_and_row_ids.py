"""Very long words, digests, and rows that cannot be told apart by their id."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from mercatus.llm import bpe, lines, quality


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_rank_file(spark, os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    """The library on one piece: its pattern takes a text as a whole."""
    return tiktoken.Encoding("t", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                             special_tokens={})


def test_digests_of_a_word_of_100000_letters(spark, ranks, library):
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)),
             "-" * 3_000, "ß日本" * 500, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = {r.doc_id: r for r in bpe.digests(docs, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text) if text else []
        assert out[i].n_tokens == len(ids)
        assert out[i].ids_sha256 == hashlib.sha256(
            np.array(ids, "<u4").tobytes()).hexdigest()
        assert out[i].decoded_sha256 == hashlib.sha256(
            (text or "").encode()).hexdigest()


def test_stretches_of_periodic_text_fit_together(ranks, library):
    draw = random.Random(6)
    for _ in range(200):
        unit = "".join(draw.choices("abetoni-=_ß", k=draw.randint(1, 9)))
        piece = (unit * 900)[:draw.randint(bpe.STRETCH + 1, 900)]
        table = bpe.PieceIds({
            x: np.array(library.encode_ordinary(x), "<i4").tobytes()
            for x in bpe.stretches(piece)}, ranks)
        assert np.frombuffer(table[piece], "<i4").tolist() == (
            library.encode_ordinary(piece))


def test_texts_are_encoded_without_moving_them(spark, monkeypatch):
    """Also when a task forgets pieces and hands on a part of a batch."""
    monkeypatch.setattr(bpe, "PIECES_HELD", 3)
    monkeypatch.setattr(bpe, "TEXT_HELD", 20)
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"abc": 257}
    texts = ["abc ab", None, "ab cab abcab", "", "b a c abab"] * 5
    out = bpe.encode(spark.createDataFrame(
        list(enumerate(texts)), "doc_id int, text string").coalesce(1), ranks)
    assert "Exchange" not in out._jdf.queryExecution().toString()
    found = {r.doc_id: r.ids for r in out.collect()}
    assert found == {i: {
        "abc ab": [257, 32, 256], "ab cab abcab": [256, 32, 99, 256, 32, 257, 256],
        "b a c abab": [98, 32, 97, 32, 99, 32, 256, 256]}.get(t, [])
        for i, t in enumerate(texts)}


PASSAGE = "a passage of six plain words"


@pytest.fixture(scope="module")
def clashing(spark):
    """Ids that are missing or stand on several texts; texts are made up."""
    return spark.createDataFrame([
        (1, PASSAGE + "\nfirst"), (2, "only here, and worth keeping\nsecond"),
        (2, PASSAGE + "\nthird"), (2, PASSAGE + "\nthird"),
        (None, PASSAGE + "\nfourth"), (None, "nothing shared in this one"),
        (None, None), (3, None)], "doc_id long, text string")


def test_passages_go_from_the_right_row_of_an_id(clashing):
    out = lines.without_repeated_lines(clashing)
    assert sorted(out.select("doc_id", "text").collect(), key=repr) == sorted([
        (1, PASSAGE + "\nfirst"), (2, "only here, and worth keeping\nsecond"),
        (2, "third"), (2, "third"), (None, "fourth"),
        (None, "nothing shared in this one"), (None, None), (3, None)], key=repr)


def test_near_duplicate_stage_keeps_every_text_of_an_id(spark, clashing):
    out = corpus_pipeline.drop_near_duplicates(spark, clashing, "")
    texts = [r.text for r in out.collect() if r.text]
    assert sorted(texts) == sorted({r.text for r in clashing.collect() if r.text})


def test_quality_machine_is_fitted_alike_on_any_order_of_rows(spark):
    rows = [(i, ("plain words in a good text " if i % 2 else "$$ 77 !! ") * 9)
            for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows],
                                   "doc_id int, quality int")
    one, two = (quality.train_quality(spark.createDataFrame(
        x, "doc_id int, text string").repartition(n), labels)
        for x, n in ((rows, 1), (rows[::-1], 5)))
    assert np.array_equal(one.weights, two.weights) and one.bias == two.bias
    assert one.weights.any()
    assert not quality.train_quality(spark.createDataFrame(
        rows, "doc_id int, text string"), labels.limit(0)).weights.any()

"""Corpus jobs: each takes ``(spark, tables_dir)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm import (bpe, cosine, exact, lines, minhash, mixing, personal,
                          phrases, quality, ranked, repeats, sharding, topk)
from mercatus.llm.tables import read

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 24
#: Every so many ids, a vector is also a query.
QUERY_STEP = 50


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated passages deleted: ``doc_id``, ``text``
    and ``n_removed`` lines."""
    return lines.without_repeated_lines(
        read(spark, tables_dir, "documents").select("doc_id", "text"))


def token_ranks(spark: SparkSession) -> dict[bytes, int]:
    """The ranks in the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_rank_file(
        spark, f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{RANK_FILE}")


def byte_level_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes."""
    return bpe.digests(read(spark, tables_dir, "documents"), token_ranks(spark))


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of length 400 that
    occur elsewhere."""
    return repeats.without_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk.top_products(read(spark, tables_dir, "embeddings"),
                             F.col("vec_id") % QUERY_STEP == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95."""
    return cosine.near_vectors(read(spark, tables_dir, "embeddings"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, tables_dir, "documents")
    return personal.personal_data(docs, personal.train_field(docs))


def held_out() -> Column:
    """Whether the labels of a document are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def trained_quality(spark: SparkSession,
                    tables_dir: str) -> quality.FactorisationMachine:
    """The quality machine, fitted on labels that are not held out."""
    return quality.train_quality(
        read(spark, tables_dir, "documents"),
        read(spark, tables_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and decision for every document."""
    scored = quality.score_quality(read(spark, tables_dir, "documents"),
                                   trained_quality(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (
        F.col("score") >= quality.GOOD_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, by its key."""
    return sharding.assign_shards(
        read(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose pairs of neighbouring words agree to 80%."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"), words=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in the case of A to Z at most."""
    return exact.equal_texts(read(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in each language."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked.search(read(spark, tables_dir, "documents"),
                         read(spark, tables_dir, "benchmark"))

"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept, and returns a table that is written before the next stage
reads it. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm import bpe, jobs, lines, minhash, mixing, quality
from mercatus.llm.tables import read, saved, unused_name, with_ids


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, jobs.trained_quality(spark, tables_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame,
                        tables_dir: str) -> DataFrame:
    """Delete passages that an earlier document has. A document left without
    text was a copy as a whole, and goes."""
    removed = unused_name(docs, "removed")
    edited = lines.without_repeated_lines(docs, removed=removed).where(
        (F.col(removed) == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.when(
            F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
            .cast(docs.schema["n_chars"].dataType))
    return edited.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame,
                         tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return with_ids(docs, minhash.one_of_each_group)


def mix_to_weights(spark: SparkSession, docs: DataFrame,
                   tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    def mixed(docs: DataFrame) -> DataFrame:
        copies, key = unused_name(docs, "copies"), unused_name(docs, "mixed_id")
        taken = mixing.mix_sources(docs).where("copies > 0").select(
            F.col("doc_id").alias(key), F.col("copies").alias(copies))
        return (docs.join(taken, F.col("doc_id") == F.col(key))
                .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
                .drop(copies, key))

    return with_ids(docs, mixed)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = jobs.token_ranks(spark)
    return bpe.encode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.decode(bpe.decode(F.col("ids"), ranks), "UTF-8").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs

"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercatus.llm.tables import running_totals, saved


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    A key jumps ahead through the shard numbers by steps drawn from its own
    random sequence and stays at the last one below ``shards``. With one more
    shard its path is the same but for a possible jump into the new shard, so
    appending a shard moves only the rows that it receives. No ring or table
    of shards is kept.
    """
    state = keys.astype(np.uint64).copy()
    at = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        at[moving] = ahead[moving]
        state[moving] = (state[moving] * np.uint64(2862933555777941757)
                         + np.uint64(1))
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((at[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """Shard number from 0 of a key column of any type (a null is one key)."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents into ``shards`` shards by ``doc_id``.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 8 for the id), ``text_crc32``, ``shard``, ``slot`` (position in
    the shard, from 0 without gaps) and ``grown_shard`` (the shard when one
    more is appended). A null or empty text has size 8. Rows that repeat a
    ``doc_id`` go to the same shard, each with a slot of its own. Other columns
    are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = saved(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")), "shards")
    return running_totals(slim, "shard", "doc_id", F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", "shard",
        F.col("slot").cast("long").alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the documents as one folder ``shard=N`` per shard.

    Each shard is written by several tasks, so its size never meets in one.
    """
    placed = docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
    (placed.repartition("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(16)))
     .write.partitionBy("shard").parquet(path))

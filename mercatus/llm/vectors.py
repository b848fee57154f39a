"""Embedding vectors as NumPy arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that one task compares at a time.
BLOCK_ROWS = 8192


def finite_vectors(table: DataFrame) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector is neither null
    nor empty and holds only finite numbers."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                       & finite).select(F.col("vec_id").alias("id"),
                                        vector.alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as one array with a row per vector, cut or padded with
    zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    if len(column) and (np.diff(ends) == width).all():
        return values[ends[0]:ends[-1]].reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        out[i, :min(width, b - a)] = values[a:b][:width]
    return out


def block(key: Column, blocks: int | Column) -> Column:
    """A block number for a row, even over keys that follow a pattern."""
    if isinstance(blocks, int):
        blocks = F.lit(blocks)
    return F.pmod(F.xxhash64(key, F.lit("block")), blocks).cast("int")

"""Bitmaps that tell tasks which values cannot be in a large set.

A bitmap has one bit for each place that a value can fall on. A value whose bit
is not set is not in the set; one whose bit is set may be, and an exact step has
to decide. Its size is bounded, so every task can hold it, however large the set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each value, and the bounds of a bitmap's size (16 MB at most).
BITS_EACH = 16
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 27
_SEGMENT = 1 << 20


def bitmap(values: DataFrame) -> np.ndarray:
    """The bitmap of a table with one column of longs, spread evenly by their low
    bits. Segments of it are put together in tasks; only bits reach the driver."""
    name = values.columns[0]
    count = values.count()
    bits = FEWEST_BITS
    while bits < min(BITS_EACH * count, MOST_BITS):
        bits *= 2
    place = F.col(name).bitwiseAND(F.lit(bits - 1))
    places = values.select(
        F.shiftright(place, 20).cast("int").alias("segment"),
        place.bitwiseAND(F.lit(_SEGMENT - 1)).cast("int").alias("bit")).distinct()

    def pack(own: pa.Table) -> pa.Table:
        held = np.zeros(_SEGMENT, bool)
        held[own["bit"].to_numpy()] = True
        return pa.table({"segment": own["segment"].slice(0, 1),
                         "bits": pa.array([np.packbits(held).tobytes()])})

    out = np.zeros((bits // _SEGMENT, _SEGMENT // 8), np.uint8)
    for row in places.groupBy("segment").applyInArrow(
            pack, "segment int, bits binary").collect():
        out[row.segment] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the set behind a bitmap can hold each of the values."""
    place = values.view(np.int64) & (len(bits) * 8 - 1)
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1

"""A bit filter of numbers, small enough for every worker, that spares others the shuffle before a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter (128 MB).
FILTER_BITS = 1 << 30
_BITMAP = 32_768  # bits in a row of Spark's bitmap functions
_SPREAD = 0x1E3779B97F4A7C15
_SHIFT = 33


def _place(numbers: np.ndarray, bits: int) -> np.ndarray:
    n = numbers.astype(np.uint64)
    return (((n ^ (n >> np.uint64(_SHIFT))) * np.uint64(_SPREAD)) >> np.uint64(_SHIFT)).astype(np.int64) & (bits - 1)


def number_filter(df: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A function for tasks that tells which numbers (0 or more) may be in ``column``; it never misses one that is."""
    spark = df.sparkSession
    bits = min(FILTER_BITS, 1 << max(15, (16 * df.count()).bit_length()))

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(_place(numbers.to_numpy(), bits) + 1)

    rows = df.where(F.col(column).isNotNull()).select(place(column).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    found = np.zeros(bits // 8, np.uint8)
    for r in rows.toLocalIterator():
        start = (r.bucket - 1) * _BITMAP // 8
        found[start : start + _BITMAP // 8] = np.frombuffer(r.bits, np.uint8)
    shared = spark.sparkContext.broadcast(found)

    def may_hold(numbers: np.ndarray) -> np.ndarray:
        at = _place(numbers, bits)
        return (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    return may_hold

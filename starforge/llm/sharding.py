"""Assigning documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with
no table of shards to keep. When a shard is appended, about one document in
n + 1 moves, and only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.numbering import number_within


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to `shards` - 1, of each 64-bit key (Lamping and Veach, 2014)."""
    state = keys.astype(np.int64).view(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    jump = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a bigint column. A null key belongs to shard 0."""

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return F.when(key.isNull(), F.lit(0)).otherwise(assign(F.coalesce(key.cast("bigint"), F.lit(0))))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the row's place in its shard, numbered from 0 without a gap.

    All rows and columns are kept. Rows that repeat a key share a shard.
    """
    placed = docs.withColumn("shard", shard_of(F.col(key), shards))
    return number_within(placed, "shard", key, [key], "slot")


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write `docs` as Parquet, one folder for each shard."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)

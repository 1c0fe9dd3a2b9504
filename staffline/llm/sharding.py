"""Shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: there is no
ring or table to keep. With one more shard, a row either stays or moves into
the new shard, and only one row in ``shards + 1`` moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.numbering import numbered

SHARDS = 40
ROW_BYTES = 16  # what a stored row takes beside its text


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key. The key seeds a generator whose jumps give the
    shard counts at which the row would move; the last one below ``shards``
    is its shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    after = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = after[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        drawn = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        after[moving] = np.floor((shard[moving] + 1) * (2.0 ** 31 / drawn)).astype(np.int64)
        moving = moving[after[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key of any type. Null keys share one shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards)).astype("int32")

    return jump(F.xxhash64(key))


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place of every document: its shard, its slot there and its shard after
    growth by one.

    Returns doc_id, size (UTF-8 bytes of the text, 0 for null, plus 16),
    text_crc32, law, shard, slot (0, 1, ... without gaps in each shard) and
    grown_shard. Rows with equal doc_id share a shard; each has its own slot.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return numbered(placed, "shard", "slot", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole documents into one folder per shard under ``path``."""
    (docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
     .write.partitionBy("shard").mode("errorifexists").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot and size of every document."""
    return sharded(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with no
table of ranges: the key seeds a sequence of jumps, and the last jump below the
number of shards is the shard.  Adding a shard moves only the documents that
land in the new one.

Null keys share one shard, as do repeated rows.  Slots number the rows of each
shard without gaps, in an order of no meaning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maitred.session import materialize

SHARDS = 40
ROW_BYTES = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, below ``shards``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    live, jump = np.arange(len(state)), np.zeros(len(state), np.int64)
    while len(live):
        shard[live] = jump
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        jump = ((jump + 1) * (2.0 ** 31 / ((state[live] >> np.uint64(33)) + 1.0))).astype(np.int64)
        live, jump = live[jump < shards], jump[jump < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard that a key belongs to among ``shards``."""

    @F.pandas_udf("int")
    def jumped(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jumped(F.xxhash64(key))


def add_shard(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id",
              column: str = "shard") -> DataFrame:
    """The documents with their shard in ``column``, which is replaced if it exists."""
    return docs.withColumn(column, shard_of(F.col(key), shards))


def shard_layout(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot within the
    shard, and grown_shard, its shard if there were one more."""
    text = F.col("text").cast("binary")
    placed = materialize(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.spark_partition_id().alias("part"))
        .withColumn("shard", shard_of(F.col("doc_id"), shards))
        .withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1)))
    # The rows that one task read of one shard are numbered together, then moved
    # behind those of earlier tasks; only the counts of such groups meet.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first") + F.col("place")).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The layout of all documents over SHARDS shards."""
    return shard_layout(spark.read.parquet(f"{root}/documents.parquet"))

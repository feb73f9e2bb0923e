"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone (Lamping and
Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm").  There is no ring
table to keep, and when a shard is appended, only the rows that move into it
change their place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.ranks import running_total
from chargestream.sources import read_table


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each unsigned 64-bit key."""
    key = keys.astype(np.uint64)
    shard = np.zeros(len(key), np.int64)
    ahead = np.zeros(len(key), np.int64)
    live = np.arange(len(key))
    while len(live):
        shard[live] = ahead[live]
        key[live] = key[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (key[live] >> np.uint64(33)).astype(np.float64) + 1
        ahead[live] = ((shard[live] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; rows with a NULL key share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy().view(np.uint64), shards), dtype="int32")

    return of(F.xxhash64(key))


def assign_shards(docs: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    ``slot`` counts a shard's rows from 0 without gaps, in a random but
    repeatable order.  Columns of ``docs`` with these names are replaced.
    Rows with equal keys, repeated rows included, share a shard and take
    different slots.
    """
    docs = docs.drop("shard", "grown_shard", "slot").withColumns(
        {"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)}
    )
    return running_total(docs, "shard", F.col(key), F.lit(1), "slot")


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 16) -> None:
    """Write one folder per shard; each shard is spread over several tasks and files."""
    spread = F.pmod(F.col("slot"), F.lit(files_per_shard))
    sharded.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt over 24 shards, with size and checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )

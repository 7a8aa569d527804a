"""Sharding by jump consistent hashing: a stable key and the number of shards decide the shard.

No ring or table is kept. Appending a shard moves only the rows that the new shard takes, about one
in ``shards + 1``; every other row stays where it was."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.texts import documents
from stratum.session import checkpoint_root


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        reach = float(1 << 31) / ((state[live] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead = ((shard[live] + 1) * reach).astype(np.int64)
        live, ahead = live[ahead < shards], ahead[ahead < shards]
        shard[live] = ahead
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of each row by its key, of any type. Rows without a key share one shard."""

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` plus each row's place in its shard, gapless from 0, instead of a column of that name.

    The rows are saved once with their partition and position. Places are counted within each shard
    of each partition and shifted by the counts of the partitions before, so no task sees a whole shard."""
    checkpoint_root(rows.sparkSession)
    saved = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    saved = saved.withColumn("_part", F.shiftrightunsigned("_row", 33))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_row")) - 1
    return (saved.withColumn("_place", place).join(offsets, [shard, "_part"])
            .withColumn(slot, F.col("_before") + F.col("_place"))
            .select(*[c for c in rows.columns if c != slot], slot))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards by ``doc_id``, with the shard each would have among 41.

    A null text counts as empty; repeated rows share a shard and have slots of their own."""
    text = F.coalesce("text", F.lit(""))
    placed = documents(spark, sf_dir, "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), 40).alias("shard"),
        shard_of(F.col("doc_id"), 41).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

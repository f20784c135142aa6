"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Adding
a shard moves an equal fraction of each existing shard's rows to it; no other rows move.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trialhouse.sources.scratch import materialize

# The multiplier of the algorithm's linear congruential generator.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key, matching other jump consistent hash implementations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _JUMP_HASH_MULTIPLIER + 1
        next_shard = (
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add each row's zero-based shard id as column ``name``, without a shuffle.

    Integer keys are used directly, with null treated as 0; keys of other types are hashed first.
    Rows with equal keys share a shard, regardless of their other columns.
    """
    return df.withColumn(name, _shard_expr(df, key, num_shards))


def find_rows_to_move(
    df: DataFrame, old_num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``old_shard`` to ``shard`` when the shard count changes."""
    sharded_df = df.withColumns(
        {
            "old_shard": _shard_expr(df, key, old_num_shards),
            "shard": _shard_expr(df, key, new_num_shards),
        }
    )
    return sharded_df.filter(F.col("old_shard") != F.col("shard"))


def assign_slots(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, the zero-based row number within each ``shard``, ordered by key.

    Null keys sort first, and rows with equal keys get consecutive slots. Each shard is numbered in
    parallel: every task numbers its own range partition, offset by the row counts of the preceding
    ranges. Range partitioning scans the input an extra time, so materialize it first if it is
    expensive to compute.
    """
    partitioned_df = materialize(
        df.select(
            "shard",
            F.col(key).alias("key"),
            F.struct(df.drop("slot")["*"]).alias("row"),
        )
        .repartitionByRange("shard", "key")
        .sortWithinPartitions("shard", "key")
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    preceding_row_count = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("rows")
    offsets_df = (
        partitioned_df.groupBy("shard", "range")
        .agg(F.count("*").alias("rows"), F.min("serial").alias("first"))
        .select("shard", "range", (preceding_row_count - F.col("first")).alias("shift"))
    )
    # Safe to broadcast: ranges are contiguous, so there are fewer offsets than shards + partitions.
    joined_df = partitioned_df.join(F.broadcast(offsets_df), ["shard", "range"])
    return joined_df.select("row.*", (F.col("serial") + F.col("shift")).alias("slot"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned into ``shard=N`` folders, with files in key order."""
    sharded_df = assign_shards(df, num_shards, key).repartitionByRange("shard", key)
    sharded_df.sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(
        path
    )


def _shard_expr(df: DataFrame, key: str, num_shards: int) -> Column:
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), num_shards))

    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return jump_hash_udf(F.col(key).cast("long") if is_integer else F.xxhash64(key))

"""Joins that preserve parallelism when join keys are heavily skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.sources.scratch import materialize

# Approximate number of rows sampled per salt bucket when detecting hot keys.
_SAMPLED_ROWS_PER_SALT = 100
# A salt bucket is split further if its join output would exceed this multiple of its target size.
_PAIRS_PER_ROW = 20


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just deduplicated or aggregated
    on the key is not reshuffled, which silently disables skew handling. Adding the key's hash to
    the join keys gives the join its own partitioning, and lets the sort compare integers rather
    than long common prefixes.

    An inner join can be split on either side; left, semi and anti joins only on the left. Spark
    measures skew in compressed bytes, so it misses skew caused by exact duplicates: deduplicate
    first, or use ``salted_join``.
    """
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    rows_per_slice: int = 100_000,
) -> DataFrame:
    """Join on a string column, salting hot keys on either side and preserving duplicate rows.

    A hot key's rows, including exact duplicates, are distributed round-robin into salt buckets on
    each side, and each pair of left and right buckets is joined separately. All other keys use a
    single bucket. Both sides are sampled eagerly to detect hot keys; the sample affects the join's
    performance but never its result.
    """
    hot_keys = _find_hot_keys(left, right, key, rows_per_slice)
    if hot_keys.isEmpty():
        return adaptive_skew_join(left, right, [key], how)
    # Materialize the hot keys so that Spark knows whether they are small enough to broadcast.
    salt_counts = materialize(hot_keys)
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    join_keys = [key, "_left", "_right"]
    # An explicit count stops AQE from coalescing small partitions that produce large join outputs.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Sort so that a retried task assigns the same rows to the same salt buckets.
        hot_rows = (
            df.join(salt_counts, is_hot)
            .sortWithinPartitions(*df.columns)
            .withColumn(
                side, F.pmod(F.monotonically_increasing_id(), F.col(f"{side}_slices"))
            )
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)),
            )
        )
        all_rows = hot_rows.unionByName(
            df.join(salt_counts, is_hot, "left_anti"), allowMissingColumns=True
        )
        return all_rows.fillna(
            {side: 0, other_side: 0, "_right_slices": 1}
        ).repartition(num_partitions, *join_keys)

    salted_right = add_salt(right.withColumn("_met", F.lit(True)), "_right", "_left")
    salted_right = salted_right.drop(*salt_counts.columns).hint("merge")
    joined = add_salt(left, "_left", "_right").join(salted_right, join_keys, how)
    # A key that is hot on the right always has matches, so drop unmatched rows from empty buckets.
    joined = joined.filter(F.isnotnull("_met") | (F.col("_right_slices") == 1))
    return joined.select(key, *left.drop(key).columns, *right.drop(key).columns)


def _find_hot_keys(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int
) -> DataFrame:
    """Return keys whose input or output exceeds one salt bucket, with bucket counts per side."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_slice)
    is_left = F.col("is_left")
    left_count = F.col("on_left")
    right_count = F.col("on_right")
    cost = F.greatest(
        left_count, right_count, left_count * right_count / _PAIRS_PER_ROW
    )
    # Give the larger side more buckets, since the other side is replicated once per bucket.
    small_side_salts = F.greatest(
        F.lit(1), F.ceil(F.least(left_count, right_count) / rows_per_slice)
    )
    large_side_salts = F.ceil(
        F.greatest(left_count, right_count, cost / small_side_salts) / rows_per_slice
    )
    return (
        left.select(key, F.lit(True).alias("is_left"))
        .union(right.filter(F.isnotnull(key)).select(key, F.lit(False)))
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(F.count_if(is_left) / fraction, F.count_if(~is_left) / fraction)
        .toDF("_hot_key", "on_left", "on_right")
        .filter(cost > rows_per_slice)
        .select(
            "_hot_key",
            F.when(left_count >= right_count, large_side_salts)
            .otherwise(small_side_salts)
            .alias("_left_slices"),
            F.when(left_count >= right_count, small_side_salts)
            .otherwise(large_side_salts)
            .alias("_right_slices"),
        )
    )

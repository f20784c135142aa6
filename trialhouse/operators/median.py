"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are bucketed into blocks of 2**16 consecutive integers.
_BLOCK_BITS = 16


def integer_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a histogram of its integer values.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    instead uses a running total over blocks of consecutive values to find the one or two blocks
    containing the median ranks, then a second running total within those blocks only. For 32-bit
    values, neither window partition exceeds 65,536 rows.

    Args:
        histogram: One row per group and value. Null values are ignored, and groups with only null
            values are omitted. Null keys are grouped like any other key.
        keys: The grouping columns.
        value: The integer column.
        weight: The column holding the value's frequency within the group.
    """
    value_counts = histogram.filter(F.col(value).isNotNull()).select(
        F.struct(*keys).alias("group"),
        F.shiftright(value, _BLOCK_BITS).alias("block"),
        F.col(value).alias("value"),
        F.col(weight).alias("rows"),
    )
    group_window = Window.partitionBy("group")
    median_blocks = (
        value_counts.groupBy("group", "block")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("total", F.sum("rows").over(group_window))
        .withColumn("through", F.sum("rows").over(group_window.orderBy("block")))
        .filter(_contains_median_rank())
        .select(
            "group",
            "block",
            "total",
            (F.col("through") - F.col("rows")).alias("before"),
        )
    )
    block_window = Window.partitionBy("group", "block").orderBy("value")
    return (
        value_counts.join(median_blocks, ["group", "block"])
        .withColumn("through", F.col("before") + F.sum("rows").over(block_window))
        .filter(_contains_median_rank())
        .groupBy("group")
        .agg(F.avg("value").alias("median"))
        .select("group.*", "median")
    )


def _contains_median_rank() -> Column:
    """Check that at most half of the group precedes these rows and at most half follows them."""
    running_total = F.col("through")
    total = F.col("total")
    return (2 * (running_total - F.col("rows")) <= total) & (2 * running_total >= total)

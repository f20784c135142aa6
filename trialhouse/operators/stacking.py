"""Helpers for unioning several tables so they can share a single aggregation."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that holds each input's name."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a few dicts, avoiding the Python tasks ``createDataFrame`` launches."""
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def fill_missing_counts(counts_df: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Add a row of zeros for each table missing from the counts per ``table_name``."""
    table_rows = [{"table_name": table} for table in tables]
    expected_df = create_literal_df(
        counts_df.sparkSession, table_rows, "table_name: string"
    )
    return expected_df.join(counts_df, "table_name", "left").fillna(0)

"""Helpers for building small tables and for comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.awkward_registry import STORED_SCHEMAS
from trialhouse import StagingFrames
from trialhouse.schema import SERIAL_ID, STAGING_SCHEMAS, STUDIES

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def create_staging_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a staging DataFrame. Omitted columns are null; serial ID defaults to row number."""
    schema = STAGING_SCHEMAS[table]
    rows = [
        {SERIAL_ID: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]
    assert {name for row in rows for name in row} <= {*schema.names, SERIAL_ID}
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_registry(
    spark: SparkSession, studies: Iterable[Mapping] = (), **tables
) -> StagingFrames:
    """Build a source from the given staging rows, leaving all other tables empty."""
    dfs = {
        t: create_staging_df(spark, t, rows)
        for t, rows in {STUDIES: studies, **tables}.items()
    }
    return StagingFrames({**_empty_tables(spark), **dfs})


@cache
def _empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {table: create_staging_df(spark, table, []) for table in STAGING_SCHEMAS}


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the staging tables in a folder."""
    connection = duckdb.connect()
    for table in filter(sql.__contains__, STORED_SCHEMAS):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that the column names, types and rows match the SQL query's result."""
    expected = run_sql(folder, sql)
    expected_types = [_SPARK_TYPES.get(str(t), str(t).lower()) for t in expected.types]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_tuples(actual), expected.fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(map(_same_value, got, wanted)), (
            got,
            wanted,
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

"""Load CSV extracts into the staging layer."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.concurrency import run_concurrently
from trialhouse.operators.stacking import union_with_label
from trialhouse.schema import STAGING_SCHEMAS, header_aliases
from trialhouse.sources.extracts import (
    Paths,
    apply_schema,
    infer_schema,
    read_raw_extract,
)
from trialhouse.sources.warehouse import STAGING, Target, open_warehouse


def read_extract(
    spark: SparkSession,
    paths: Paths,
    table: str,
    timestamp_format: str | None = None,
    cleanup: ExitStack | None = None,
) -> DataFrame:
    """Read an extract using a staging table's declared schema, without writing the table.

    The result may depend on temporary files. If ``cleanup`` is given, they are kept until it closes.
    """
    raw_df = read_raw_extract(spark, paths, header_aliases(table), cleanup=cleanup)
    return apply_schema(raw_df, STAGING_SCHEMAS[table], timestamp_format)


def load_extract(
    spark: SparkSession,
    paths: Paths,
    table: str,
    target: Target = None,
    *,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Overwrite a staging table with an extract, enforcing the table's declared schema.

    Strings are loaded unchanged, except that empty cells become null. A missing column, malformed
    record or type mismatch fails the load and leaves the existing table unchanged.

    Args:
        spark: The Spark session.
        paths: The extract's files or folders.
        table: The staging table name.
        target: The target warehouse.
        timestamp_format: A Spark datetime pattern for non-ISO timestamps.

    Returns:
        The stored table.
    """
    with ExitStack() as cleanup:
        df = read_extract(spark, paths, table, timestamp_format, cleanup)
        return open_warehouse(spark, target).replace(
            STAGING, table, df, STAGING_SCHEMAS[table]
        )


def load_untyped_extracts(
    spark: SparkSession, extracts: Mapping[str, Paths], target: Target = None
) -> DataFrame:
    """Stage extracts that have no declared schema, inferring column types from the data.

    Args:
        spark: The Spark session.
        extracts: Each extract's files or folders, keyed by staging table name.
        target: The target warehouse.

    Returns:
        One row per stored ``table_name`` and ``column_name``, with its ``position``,
        ``detected_type`` and ``null_count``.
    """
    warehouse = open_warehouse(spark, target)

    def load_and_profile(table: str) -> DataFrame:
        with ExitStack() as cleanup:
            raw_df = read_raw_extract(spark, extracts[table], cleanup=cleanup)
            schema = infer_schema(raw_df)
            return _profile_columns(
                warehouse.replace(STAGING, table, apply_schema(raw_df, schema), schema)
            )

    profiles = run_concurrently(
        spark, [partial(load_and_profile, table) for table in extracts]
    )
    return union_with_label(dict(zip(extracts, profiles)))


def _profile_columns(df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("long").alias("position"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "detected_type"
            ),
            (F.count("*") - F.count(field.name)).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))

"""Table sources for reports.

A report requests a table at the layer it needs. A ``Warehouse`` reads it from storage. Sources
that hold only staging data derive the downstream layers on the fly, in the report's query plan.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialhouse.layers import to_curated, to_modeled
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.schema import (
    COUNTRIES,
    BOOLEAN,
    MODELS,
    REMOVED_COUNTRIES,
    STAGING_SCHEMAS,
    STUDY_KEY,
)
from trialhouse.sources import files

# Column names of previously opened Parquet tables, keyed by path and modification time.
_stored_columns_cache: dict[tuple[str, int | None], set[str]] = {}


class Tables(ABC):
    """Interface to a registry's tables in the staging, modeled and curated layers."""

    @abstractmethod
    def staging(self, table: str) -> DataFrame:
        """Return an extract as it was loaded."""

    @abstractmethod
    def is_staged(self, table: str) -> bool:
        """Return whether an extract has been loaded."""

    def modeled(self, table: str) -> DataFrame:
        """Return the analytic columns of every loaded row, including duplicates."""
        return to_modeled(self.staging(MODELS[table].extract), table)

    def curated(self, table: str, *columns: str) -> DataFrame:
        """Return one row per study, with its key and the given columns (all columns by default)."""
        return to_curated(
            self.modeled(table), table, (STUDY_KEY, *columns) if columns else ()
        )

    def curated_among(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return curated rows for the studies in ``keys_df``, filtering before deduplication."""
        return to_curated(
            adaptive_skew_join(self.modeled(table), keys_df, [STUDY_KEY], "left_semi"),
            table,
        )

    def keys(self, table: str) -> DataFrame:
        """Return the distinct study keys of a table."""
        return self.staging(MODELS[table].extract).select(STUDY_KEY).distinct()


class StagingFolder(Tables):
    """Staging tables stored as ``<folder>/<table>.parquet`` and read with their declared schemas.

    Files missing a declared column are rejected, since Spark would read it as null. The two
    country lists may also be stored as one ``country_lists`` table with a ``removed`` flag.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self._spark = spark
        self._folder = os.fspath(folder).rstrip("/")

    def staging(self, table: str) -> DataFrame:
        stored_name = self._stored_as(table)
        schema = STAGING_SCHEMAS[table]
        if stored_name == table:
            return self._read(stored_name, schema)
        countries_df = self._read(
            stored_name, StructType(list(schema)).add("removed", BOOLEAN)
        )
        is_removed = F.col("removed").eqNullSafe(True)
        return countries_df.filter(
            is_removed if table == REMOVED_COUNTRIES else ~is_removed
        ).drop("removed")

    def is_staged(self, table: str) -> bool:
        return files.exists(self._spark, self._path(self._stored_as(table)))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _stored_as(self, table: str) -> str:
        if table in (COUNTRIES, REMOVED_COUNTRIES):
            return (
                table
                if files.exists(self._spark, self._path(table))
                else "country_lists"
            )
        return table

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = self._path(name)
        cache_key = (path, files.modification_time(self._spark, path))
        if cache_key not in _stored_columns_cache:
            _stored_columns_cache[cache_key] = set(
                map(str.lower, self._spark.read.parquet(path).columns)
            )
        if missing_cols := [
            name
            for name in schema.names
            if name not in _stored_columns_cache[cache_key]
        ]:
            raise ValueError(f"{path} lacks the columns {missing_cols}")
        return self._spark.read.schema(schema).parquet(path)


class StagingFrames(Tables):
    """Staging tables backed by caller-provided DataFrames."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    def staging(self, table: str) -> DataFrame:
        return self._frames[table]

    def is_staged(self, table: str) -> bool:
        return table in self._frames


Source = Tables | str | os.PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a ``Tables`` instance unchanged, or open a path as a ``StagingFolder``."""
    return source if isinstance(source, Tables) else StagingFolder(spark, source)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a schema, raising ``ValueError`` on missing or extra columns.

    ``DataFrame.to`` alone would fill missing columns with nulls and drop extra ones, hiding typos.
    """
    missing_cols = sorted(set(schema.names) - set(df.columns))
    extra_cols = sorted(set(df.columns) - set(schema.names))
    if missing_cols or extra_cols:
        raise ValueError(
            f"rows do not fit the schema: missing {missing_cols}, surplus {extra_cols}"
        )
    return df.to(schema)

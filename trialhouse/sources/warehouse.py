"""Persistent warehouse with one catalog database per layer, backed by Parquet under one root.

Every table write goes to a new version directory, which becomes visible only once committed. A
failed write therefore leaves the previous version intact, and readers never lose files mid-query.
Because each layer and version stores another copy of the data, tables are compressed with Zstandard
unless the session configures another codec.
"""

import hashlib
import os
import re
import threading
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialhouse.layers import merge_into_curated, append_new_records
from trialhouse.schema import MODELS, STUDY_KEY
from trialhouse.sources import files
from trialhouse.sources.scratch import create_scratch_folder
from trialhouse.sources.tables import Tables, enforce_schema
from trialhouse.sources.versioned import AppendTable, UpsertTable

STAGING = "staging"
MODELED = "modeled"
CURATED = "curated"
REPORTING = "reporting"
AUDIT = "audit"
TRIAL = "trial"
LIVE = "live"
DUMPS = "dumps"

_OWNER_MARKER = "_trialhouse"
_VERSION_PATTERN = re.compile(r"version-(?P<number>\d+)(?:-buckets-(?P<buckets>\d+))?$")


class TableExistsError(RuntimeError):
    """Raised when a write-once table already exists."""


class TableMissingError(RuntimeError):
    """Raised when a table has no committed version."""


class Warehouse(Tables):
    """Tables stored at ``<root>/<layer>/<table>`` and registered as ``<name>_<layer>.<table>``.

    The files are the source of truth: a table missing from the session catalog is registered on
    first read, so no metastore is required. ``modeled`` and ``curated`` include rows written by
    streaming jobs; ``read`` and SQL return only batch-written data.

    Args:
        spark: The Spark session.
        root: The warehouse directory, on storage shared by all executors.
        name: The database name prefix. Derived from ``root`` by default.
        buckets: If set, curated tables are bucketed by study key so that they join without a
            shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike,
        *,
        name: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, os.fspath(root))
        self.name = _validate_identifier(name or f"trials_{_short_digest(self.root)}")
        self.buckets = buckets
        self._known_layers: set[str] = set()
        self._attached: dict[str, str] = {}
        self._lock = threading.Lock()

    def staging(self, table: str) -> DataFrame:
        return self.read(STAGING, table)

    def is_staged(self, table: str) -> bool:
        return self.exists(STAGING, table)

    def modeled(self, table: str) -> DataFrame:
        if (
            table not in MODELS
            or not (live_table := self.streamed_records(table)).next_step()
        ):
            return self.read(MODELED, table)
        if not self.exists(MODELED, table):
            return live_table.read()
        return append_new_records(self.read(MODELED, table), live_table.read())

    def curated(self, table: str, *columns: str) -> DataFrame:
        if (
            table not in MODELS
            or not (live_table := self.streamed_survivors(table)).next_step()
        ):
            df = self.read(CURATED, table)
        elif not self.exists(CURATED, table):
            df = live_table.read()
        else:
            df = merge_into_curated(self.read(CURATED, table), live_table.read(), table)
        return df.select(STUDY_KEY, *columns) if columns else df

    def curated_among(self, table: str, keys: DataFrame) -> DataFrame:
        return self.curated(table).join(keys, STUDY_KEY, "left_semi")

    def keys(self, table: str) -> DataFrame:
        return self.curated(table).select(STUDY_KEY)

    def streamed_records(self, table: str) -> AppendTable:
        """Return the append-only streaming sink for a modeled table."""
        return AppendTable(
            self.spark, self.path(LIVE, f"{MODELED}_{table}"), MODELS[table].schema
        )

    def streamed_survivors(self, table: str) -> UpsertTable:
        """Return a curated table's streaming sink, which holds each study's first-listed row."""
        path = self.path(LIVE, f"{CURATED}_{table}")
        return UpsertTable(self.spark, path, MODELS[table].schema, [STUDY_KEY])

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def create_layer(self, layer: str) -> str:
        """Create a layer's database if it does not exist, and return its name."""
        database = f"{self.name}_{_validate_identifier(layer)}"
        with self._lock:
            if layer not in self._known_layers:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{location}}",
                    location=self.path(layer),
                )
                location = unquote(self.spark.catalog.getDatabase(database).locationUri)
                if location != unquote(self.path(layer)):
                    raise ValueError(f"the database {database} belongs to {location}")
                self._known_layers.add(layer)
        return database

    def location(self, layer: str, table: str) -> str | None:
        """Return the path of a table's latest committed version, if any."""
        newest_first = reversed(self._versions(layer, table))
        return next(
            (path for path in newest_first if files.is_committed(self.spark, path)),
            None,
        )

    def superseded(self, layer: str, table: str) -> list[str]:
        """List the paths of older versions, which may be deleted once no query is reading them."""
        current_path = self.location(layer, table) or ""
        return [path for path in self._versions(layer, table) if path < current_path]

    def exists(self, layer: str, table: str) -> bool:
        """Return whether a table has a committed version."""
        return self.location(layer, table) is not None

    def attach(self, layer: str, table: str) -> str:
        """Register a table's latest version in the catalog and return its qualified name."""
        if not (path := self.location(layer, table)):
            raise TableMissingError(f"no finished table at {self.path(layer, table)}")
        name = self._sql_name(layer, table)
        # Recheck the location so that a concurrent commit is not reverted in the catalog.
        while self._attached.get(name) != path:
            self._point_catalog(name, path, self.spark.read.parquet(path).schema)
            path = self.location(layer, table)
        return name

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.attach(layer, table))

    def create(
        self, layer: str, table: str, df: DataFrame, schema: StructType
    ) -> DataFrame:
        """Create a table and return its stored rows. Raise if the table already exists."""
        self.require_absent(layer, table)
        return self._write(layer, table, enforce_schema(df, schema))

    def replace(
        self, layer: str, table: str, df: DataFrame, schema: StructType
    ) -> DataFrame:
        """Atomically create or replace a table and return its stored rows."""
        return self._write(layer, table, enforce_schema(df, schema))

    def require_absent(self, layer: str, table: str) -> None:
        if self.exists(layer, table):
            raise TableExistsError(f"{self.path(layer, table)} exists already")

    def dump(self, table: str, label: str, df: DataFrame) -> None:
        """Write rows to ``<root>/dumps/<table>/<label>`` as gzipped JSON Lines."""
        self._claim(DUMPS)
        path = self.path(
            DUMPS, _validate_identifier(table), _validate_identifier(label)
        )
        writer = df.write.options(**files.COMPRESSED_TEXT_OPTIONS)
        writer.json(path, mode="overwrite", ignoreNullFields=False)

    def _claim(self, directory: str) -> None:
        """Create or verify a directory's ownership marker to avoid overwriting unrelated files."""
        with self._lock:
            entries = files.list_names(self.spark, self.path(directory))
            if not entries:
                files.create_marker(self.spark, self.path(directory, _OWNER_MARKER))
            elif _OWNER_MARKER not in entries:
                raise FileExistsError(
                    f"{self.path(directory)} holds files of something else"
                )

    def _sql_name(self, layer: str, table: str) -> str:
        return f"{self.create_layer(layer)}.`{_validate_identifier(table)}`"

    def _versions(self, layer: str, table: str) -> list[str]:
        names = files.list_names(self.spark, self.path(layer, table))
        return [
            self.path(layer, table, name)
            for name in names
            if _VERSION_PATTERN.match(name)
        ]

    def _write(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        name = self._sql_name(layer, table)
        self._claim(layer)
        versions = (
            int(_VERSION_PATTERN.search(path)["number"])
            for path in self._versions(layer, table)
        )
        next_version = max(versions, default=0) + 1
        path = self.path(layer, table, f"version-{next_version:08d}")
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        options = {**files.COMMIT_MARKER_OPTIONS, "compression": codec}
        if self.buckets and layer == CURATED and table in MODELS:
            # Bucketing requires a catalog table. It is external, so dropping it keeps the files.
            path += f"-buckets-{self.buckets}"
            temp_table = self._sql_name(layer, f"{table}_draft_{next_version}")
            # Align partitions with buckets to get one file per bucket, not one per task and bucket.
            writer = df.repartition(self.buckets, STUDY_KEY).write
            writer = writer.bucketBy(self.buckets, STUDY_KEY).sortBy(STUDY_KEY)
            writer.saveAsTable(temp_table, "parquet", path=path, **options)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            df.write.options(**options).parquet(path)
        self._point_catalog(name, path, df.schema.toNullable())
        return self.spark.table(name)

    def _point_catalog(self, name: str, path: str, schema: StructType) -> None:
        """Set a catalog table's location, recreating it only if its schema or bucketing changed."""
        layout = f"({schema.toDDL()}) USING parquet"
        if buckets := _VERSION_PATTERN.search(path)["buckets"]:
            layout += f" CLUSTERED BY ({STUDY_KEY}) SORTED BY ({STUDY_KEY}) INTO {buckets} BUCKETS"
        comment = f"layout {_short_digest(layout)}"
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).description == comment:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{path}}", path=path)
                self._attached[name] = path
                return
            self.spark.sql(f"DROP TABLE {name}")
        ddl = f"CREATE TABLE IF NOT EXISTS {name} {layout} LOCATION {{path}} COMMENT '{comment}'"
        self.spark.sql(ddl, path=path)
        self._attached[name] = path


Target = Warehouse | str | os.PathLike | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Resolve a ``Warehouse`` or its path. If ``None``, create one scoped to this application."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(
        spark, create_scratch_folder(spark, "warehouse") if target is None else target
    )


def _short_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name

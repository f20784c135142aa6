"""Rebuild the warehouse from CSV extracts.

Each extract is an independent pipeline branch: it is staged, then modeled, then curated. Branches
run concurrently. A failed branch does not block the others, and its tables keep their existing rows.
"""

import logging
import os
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.concurrency import run_concurrently
from trialhouse.jobs import runs
from trialhouse.jobs.curate import curate_table
from trialhouse.jobs.load import load_extract
from trialhouse.jobs.model import model_table
from trialhouse.operators.stacking import (
    create_literal_df,
    union_with_label,
    union_all,
    fill_missing_counts,
)
from trialhouse.plans.audits import profile_keys, profile_foreign_keys
from trialhouse.schema import (
    CHILD_TABLES,
    CORE_TABLES,
    LIST_TABLES,
    PHARMA_TRIALS,
    STAGING_SCHEMAS,
    STUDIES,
    models_for_extract,
)
from trialhouse.sources import files
from trialhouse.sources.extracts import find_extract
from trialhouse.sources.warehouse import (
    CURATED,
    DUMPS,
    MODELED,
    STAGING,
    TableMissingError,
    Target,
    Warehouse,
    open_warehouse,
)

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when refresh branches fail. ``failures`` maps each failed extract to its error."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            f"could not refresh {', '.join(failures)}; all other tables are finished"
        )
        self.failures = failures


def refresh_warehouse(
    spark: SparkSession,
    extracts: str | os.PathLike,
    target: Target = None,
    tables: Sequence[str] = CORE_TABLES,
    *,
    resume: bool = False,
    dumps: bool = False,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Overwrite the staging, modeled and curated tables. The refresh is idempotent.

    Args:
        spark: The Spark session.
        extracts: The directory containing the CSV extracts.
        target: The warehouse to write to.
        tables: The extracts to refresh.
        resume: Resume the last refresh, skipping the tables it already finished.
        dumps: Also write each deduplication's input and output as JSON lines.
        timestamp_format: A Spark datetime pattern for non-ISO timestamps.

    Returns:
        One row per ``layer`` and ``table_name``, with the stored table's ``column_count``,
        ``row_count`` and ``key_count``.

    Raises:
        RefreshError: If any branch failed. Raised after all other branches have finished.
    """
    unknown_tables = [table for table in tables if table not in STAGING_SCHEMAS]
    if unknown_tables:
        raise ValueError(f"no such extracts: {unknown_tables}")
    tables = list(dict.fromkeys(tables))
    warehouse = open_warehouse(spark, target)
    _refresh(warehouse, os.fspath(extracts), tables, resume, dumps, timestamp_format)
    profile_df = _profile_tables(warehouse, _downstream_tables(tables))
    return profile_df.select(
        "layer", "table_name", "column_count", "row_count", "key_count"
    )


def ingest_pharma_trials(
    spark: SparkSession, extracts: str | os.PathLike, target: Target = None
) -> DataFrame:
    """Ingest only the pharma trials extract and profile its key in each layer.

    Returns:
        One row per ``layer``, with the stored table's ``column_names``, ``row_count``,
        ``key_count`` and ``repeated_keys``.
    """
    warehouse = open_warehouse(spark, target)
    _refresh(warehouse, os.fspath(extracts), [PHARMA_TRIALS])
    profile_df = _profile_tables(warehouse, _downstream_tables([PHARMA_TRIALS]))
    return profile_df.select(
        "layer", "column_names", "row_count", "key_count", "repeated_keys"
    )


def load_and_audit_registry(
    spark: SparkSession,
    extracts: str | os.PathLike,
    target: Target = None,
    *,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Stage all fifteen registry extracts and check the foreign key of the fourteen child tables.

    Returns:
        The ``profile_foreign_keys`` result for each stored child table. Orphan rows are kept and
        do not fail the job.

    Raises:
        RefreshError: If any extract failed to load. Raised after all others have been stored.
    """
    warehouse = open_warehouse(spark, target)
    child_tables = (*CHILD_TABLES, *LIST_TABLES)
    load = partial(_load, os.fspath(extracts), timestamp_format, target=warehouse)
    _run_branches(spark, load, (STUDIES, *child_tables))
    child_dfs = {table: warehouse.staging(table) for table in child_tables}
    return profile_foreign_keys(child_dfs, warehouse.staging(STUDIES))


def build_table_inventory(spark: SparkSession, target: Target) -> DataFrame:
    """Profile every stored table so that consumers can check data freshness.

    Returns:
        One row per ``layer`` and ``table_name``, with ``written_in_run`` (0 if another job wrote
        the table), ``row_count``, ``key_count`` and the ``dumped_rows`` of its last dump, if any.
    """
    warehouse = open_warehouse(spark, target)
    existing_tables = [
        pair for pair in _downstream_tables(STAGING_SCHEMAS) if warehouse.exists(*pair)
    ]
    if not existing_tables:
        raise TableMissingError(f"there is no finished table in {warehouse.root}")
    dump_labels = {MODELED: "input", CURATED: "output"}
    dump_dfs = {
        f"{layer}.{table}": warehouse.spark.read.text(path)
        for layer, table in existing_tables
        if layer in dump_labels
        if files.exists(spark, path := warehouse.path(DUMPS, table, dump_labels[layer]))
    }
    profile_df = _profile_tables(warehouse, existing_tables)
    if dump_dfs:
        dump_counts_df = (
            union_with_label(dump_dfs)
            .groupBy("table_name")
            .agg(F.count("*").alias("dumped_rows"))
        )
        dump_counts_df = fill_missing_counts(
            dump_counts_df, dump_dfs
        ).withColumnRenamed("table_name", "full_name")
        profile_df = profile_df.join(dump_counts_df, "full_name", "left")
    else:
        profile_df = profile_df.withColumn("dumped_rows", F.lit(None).cast("long"))
    output_columns = [
        "layer",
        "table_name",
        "written_in_run",
        "row_count",
        "key_count",
        "dumped_rows",
    ]
    return profile_df.select(output_columns)


def refresh_status(spark: SparkSession, target: Target) -> DataFrame:
    """Return ``finished_in_run`` and ``row_count`` per finished ``layer`` and ``table_name``."""
    warehouse = open_warehouse(spark, target)
    status_dfs = [
        warehouse.read(layer, table).agg(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.lit(run_number).cast("long").alias("finished_in_run"),
            F.count("*").alias("row_count"),
        )
        for layer, table in _downstream_tables(STAGING_SCHEMAS)
        if (run_number := runs.get_finished_run_number(warehouse, layer, table))
    ]
    if not status_dfs:
        raise TableMissingError(f"no refresh has finished a table in {warehouse.root}")
    return union_all(status_dfs)


def _refresh(
    warehouse: Warehouse,
    folder: str,
    extracts: Sequence[str],
    resume: bool = False,
    dumps: bool = False,
    timestamp_format: str | None = None,
) -> None:
    spark = warehouse.spark
    run = runs.start_run(warehouse, resume)

    def build_if_stale(layer: str, table: str, min_run: int, build: Callable) -> int:
        """Build a table unless it is at least as new as its input; return the run that built it."""
        finished_run = runs.get_finished_run_number(warehouse, layer, table)
        if finished_run >= min_run:
            return finished_run
        build(table, warehouse)
        runs.mark_finished(warehouse, layer, table, run)
        log.info("run %d finished %s.%s", run.number, layer, table)
        return run.number

    def refresh_branch(extract: str) -> None:
        load = partial(_load, folder, timestamp_format)
        staging_run = build_if_stale(STAGING, extract, run.refresh_start, load)
        for table in models_for_extract(extract):
            modeled_run = build_if_stale(
                MODELED, table, staging_run, partial(model_table, spark, warehouse)
            )
            build_if_stale(
                CURATED,
                table,
                modeled_run,
                partial(curate_table, spark, warehouse, dumps=dumps),
            )

    _run_branches(spark, refresh_branch, extracts)


def _load(
    folder: str, timestamp_format: str | None, table: str, target: Warehouse
) -> None:
    paths = find_extract(target.spark, folder, table)
    load_extract(target.spark, paths, table, target, timestamp_format=timestamp_format)


def _run_branches(
    spark: SparkSession, work: Callable[[str], None], extracts: Sequence[str]
) -> None:
    def try_run_branch(extract: str) -> Exception | None:
        try:
            work(extract)
        except Exception as error:
            log.error("could not refresh %s: %s", extract, error)
            return error
        return None

    errors = run_concurrently(
        spark, [partial(try_run_branch, extract) for extract in extracts]
    )
    failures = {extract: error for extract, error in zip(extracts, errors) if error}
    if failures:
        raise RefreshError(failures) from next(iter(failures.values()))


def _downstream_tables(extracts: Iterable[str]) -> list[tuple[str, str]]:
    modeled_tables = [
        table for extract in extracts for table in models_for_extract(extract)
    ]
    tables_by_layer = {
        STAGING: extracts,
        MODELED: modeled_tables,
        CURATED: modeled_tables,
    }
    return [
        (layer, table) for layer, tables in tables_by_layer.items() for table in tables
    ]


def _profile_tables(
    warehouse: Warehouse, tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the columns, run number and key profile of each stored ``(layer, table)``."""
    table_dfs, metadata_rows = {}, []
    for layer, table in tables:
        df = table_dfs[f"{layer}.{table}"] = warehouse.read(layer, table)
        metadata_rows.append(
            {
                "full_name": f"{layer}.{table}",
                "layer": layer,
                "table_name": table,
                "column_count": len(df.columns),
                "column_names": ",".join(df.columns),
                "written_in_run": runs.get_finished_run_number(warehouse, layer, table),
            }
        )
    key_profile_df = profile_keys(table_dfs).withColumnRenamed(
        "table_name", "full_name"
    )
    schema = (
        "full_name string, layer string, table_name string, column_count long, "
        "column_names string, written_in_run long"
    )
    metadata_df = create_literal_df(warehouse.spark, metadata_rows, schema)
    return metadata_df.join(key_profile_df, "full_name").orderBy(
        F.desc("layer"), "table_name"
    )

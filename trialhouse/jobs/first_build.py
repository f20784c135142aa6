"""Initial build of the registry's modeled and curated tables, with key validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.concurrency import run_concurrently
from trialhouse.jobs.curate import curate_table
from trialhouse.jobs.model import model_table
from trialhouse.plans.audits import profile_keys
from trialhouse.schema import MODELED_REGISTRY_TABLES, STUDIES
from trialhouse.sources.tables import Source
from trialhouse.sources.warehouse import AUDIT, MODELED, Target, open_warehouse


def model_and_verify_registry(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Create and curate the twelve modeled tables, profiling keys before and after deduplication.

    Nothing is written if any of the modeled tables already exists. The pre-deduplication profile
    is stored in the audit layer as ``modeled_keys``.

    Returns:
        One row of metrics per table, computed from the stored data. ``passed`` is true if every
        curated row has a unique key that references a known study. A failed check does not fail
        the job.
    """
    warehouse = open_warehouse(spark, target)
    for table in MODELED_REGISTRY_TABLES:
        warehouse.require_absent(MODELED, table)

    def build_tables(job, job_source: Source, **options) -> dict[str, DataFrame]:
        tasks = [
            partial(job, spark, job_source, table, warehouse, **options)
            for table in MODELED_REGISTRY_TABLES
        ]
        return dict(zip(MODELED_REGISTRY_TABLES, run_concurrently(spark, tasks)))

    modeled_tables = build_tables(model_table, source, replace=False)
    modeled_stats_df = profile_keys(modeled_tables).select(
        "table_name",
        F.col("row_count").alias("modeled_rows"),
        F.col("key_count").alias("modeled_keys"),
    )
    modeled_stats_df = warehouse.replace(
        AUDIT, "modeled_keys", modeled_stats_df, modeled_stats_df.schema
    )

    curated_tables = build_tables(curate_table, warehouse, dumps=False)
    curated_stats_df = profile_keys(
        curated_tables, studies=modeled_tables[STUDIES]
    ).select(
        "table_name",
        F.col("row_count").alias("curated_rows"),
        F.col("key_count").alias("curated_keys"),
        F.col("repeated_keys").alias("curated_repeated_keys"),
        F.col("orphan_rows").alias("curated_orphans"),
        (
            (F.col("row_count") == F.col("key_count")) & (F.col("orphan_rows") == 0)
        ).alias("passed"),
    )
    return modeled_stats_df.join(curated_stats_df, "table_name")

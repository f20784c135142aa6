"""Build curated tables by deduplicating modeled tables to one intact source row per study.

Each job reads from ``source``, writes to the warehouse ``target`` and returns the stored rows.
Without a target, the table is temporary and scoped to the application. Keys are matched exactly,
null keys form a single group, and orphan rows that reference unknown studies are retained.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialhouse.concurrency import run_concurrently
from trialhouse.layers import to_curated
from trialhouse.schema import MODELS, PHARMA_TRIALS, STUDIES, STUDY_KEY
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, open_tables
from trialhouse.sources.warehouse import CURATED, TRIAL, Target, open_warehouse


def curate_table(
    spark: SparkSession,
    source: Source,
    table: str,
    target: Target = None,
    *,
    dumps: bool = True,
) -> DataFrame:
    """Create or replace one curated table.

    If ``dumps`` is true, the input and output rows are also written as JSON Lines for inspection.
    """
    modeled_df = open_tables(spark, source).modeled(table)
    warehouse = open_warehouse(spark, target)

    def write_curated() -> DataFrame:
        return warehouse.replace(
            CURATED, table, to_curated(modeled_df, table), MODELS[table].schema
        )

    if not dumps:
        return write_curated()
    curated_df, _ = run_concurrently(
        spark, [write_curated, lambda: warehouse.dump(table, "input", modeled_df)]
    )
    warehouse.dump(table, "output", curated_df)
    return curated_df


def curate_records(
    spark: SparkSession, source: Source, table: str, target: Target = None
) -> DataFrame:
    """Deduplicate a table at record grain, keeping all distinct records for each study.

    The result is written to the curated table ``<table>_by_record``, because reports expect
    ``<table>`` to have one row per study.
    """
    deduped_df = to_curated(
        open_tables(spark, source).modeled(table), table, grain="record"
    )
    warehouse = open_warehouse(spark, target)
    return warehouse.replace(
        CURATED, f"{table}_by_record", deduped_df, MODELS[table].schema
    )


def dedup_sample(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    table: str = "locations",
    rows: int = 50,
) -> DataFrame:
    """Deduplicate a small, arbitrary sample of a table as a cheap check before a full run.

    The result is written to the trial layer with ``source_rows``, the sampled row count per key.
    """
    warehouse = open_warehouse(spark, target)
    # limit() is nondeterministic, so materialize the sample before using it.
    sample_df = materialize(open_tables(spark, source).modeled(table).limit(rows))
    counted_df = sample_df.withColumn(
        "source_rows", F.count("*").over(Window.partitionBy(STUDY_KEY))
    )
    deduped_df = to_curated(counted_df, table, counted_df.columns)
    stored_df = warehouse.replace(
        TRIAL, table, deduped_df, counted_df.schema.toNullable()
    )
    warehouse.dump(table, "trial_input", sample_df)
    warehouse.dump(table, "trial_output", stored_df)
    return stored_df


def dedup_locations_by_record(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep the first occurrence of each distinct site per study."""
    return curate_records(spark, source, "locations", target)


def dedup_studies(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed record, even if another version is newer."""
    return curate_table(spark, source, STUDIES, target)


def dedup_eligibility(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep the first eligibility row per study, ordered by all columns ascending, nulls last."""
    return curate_table(spark, source, "eligibility", target)


def dedup_arm_groups(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed arm group."""
    return curate_table(spark, source, "arm_groups", target)


def dedup_clinical_results(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed result."""
    return curate_table(spark, source, "clinical_results", target)


def dedup_collaborators(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed collaborator."""
    return curate_table(spark, source, "collaborators", target)


def dedup_contacts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed contact."""
    return curate_table(spark, source, "contacts", target)


def dedup_interventions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed intervention."""
    return curate_table(spark, source, "interventions", target)


def dedup_locations(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed site."""
    return curate_table(spark, source, "locations", target)


def dedup_primary_outcomes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed primary outcome."""
    return curate_table(spark, source, "primary_outcomes", target)


def dedup_secondary_outcomes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed secondary outcome."""
    return curate_table(spark, source, "secondary_outcomes", target)


def dedup_other_outcomes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed row in ``other_outcomes``."""
    return curate_table(spark, source, "other_outcomes", target)


def dedup_responsible_parties(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep each study's first-listed responsible party."""
    return curate_table(spark, source, "responsible_parties", target)


def dedup_birds_eye(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Keep the first row per pharma trial, ordered by all columns ascending, nulls last."""
    return curate_table(spark, source, PHARMA_TRIALS, target)

"""Build modeled tables by projecting the analytic columns of staging tables, keeping every row.

Each job reads staging tables from ``source``, writes to the warehouse ``target`` and returns the
stored rows. Without a target, the table is temporary and scoped to the application.
"""

from pyspark.sql import DataFrame, SparkSession

from trialhouse.layers import to_modeled
from trialhouse.schema import MODELS, PHARMA_TRIALS, STAGING_SCHEMAS, STUDIES
from trialhouse.sources.tables import Source, open_tables
from trialhouse.sources.warehouse import MODELED, Target, open_warehouse


def model_table(
    spark: SparkSession,
    source: Source,
    table: str,
    target: Target = None,
    *,
    replace: bool = True
) -> DataFrame:
    """Create or replace one modeled table. With ``replace=False``, fail if it already exists."""
    model = MODELS[table]
    modeled_df = to_modeled(open_tables(spark, source).staging(model.extract), table)
    warehouse = open_warehouse(spark, target)
    write_table = warehouse.replace if replace else warehouse.create
    return write_table(MODELED, table, modeled_df, model.schema)


def model_contact_full(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Create the contacts table that retains name parts and degrees. Fails if it exists."""
    contacts_df = open_tables(spark, source).staging("contacts")
    warehouse = open_warehouse(spark, target)
    return warehouse.create(
        MODELED, "contact_full", contacts_df, STAGING_SCHEMAS["contacts"]
    )


def model_studies(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model studies: select analytic columns, cast timestamps to dates, rename the lead official."""
    return model_table(spark, source, STUDIES, target)


def model_eligibility(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model eligibility by selecting its columns from the wide studies table."""
    return model_table(spark, source, "eligibility", target)


def model_arm_groups(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model arm groups, keeping all columns."""
    return model_table(spark, source, "arm_groups", target)


def model_clinical_results(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model clinical results, dropping the description and posting date."""
    return model_table(spark, source, "clinical_results", target)


def model_collaborators(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model collaborators, keeping all columns."""
    return model_table(spark, source, "collaborators", target)


def model_contacts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model contacts, dropping the sparsely populated name parts and degrees."""
    return model_table(spark, source, "contacts", target)


def model_interventions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model interventions, dropping the description and other names."""
    return model_table(spark, source, "interventions", target)


def model_locations(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model locations, keeping all columns."""
    return model_table(spark, source, "locations", target)


def model_primary_outcomes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model primary outcomes, keeping all columns."""
    return model_table(spark, source, "primary_outcomes", target)


def model_secondary_outcomes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model secondary outcomes, keeping all columns."""
    return model_table(spark, source, "secondary_outcomes", target)


def model_other_outcomes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model other outcomes, renaming columns to match the primary and secondary outcome tables."""
    return model_table(spark, source, "other_outcomes", target)


def model_responsible_parties(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model responsible parties, keeping all columns."""
    return model_table(spark, source, "responsible_parties", target)


def model_birds_eye(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Model pharma trials, dropping the summary, enrollment and status already in the registry."""
    return model_table(spark, source, PHARMA_TRIALS, target)

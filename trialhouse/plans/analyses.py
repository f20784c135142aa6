"""Analyses of the curated tables.

The curated layer keeps only the first-listed intervention, result and outcomes per study, so these
analyses cover only those records. ``trialhouse.plans.success`` counts all records instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.schema import MODELS, STUDIES, STUDY_KEY
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, open_tables


def large_trial_interventions(
    spark: SparkSession, source: Source, *, above: int = 1000
) -> DataFrame:
    """Count intervention types in studies with enrollment over ``above``, highest count first.

    A type is included only if more than one of those studies assigns it to an arm.
    """
    tables = open_tables(spark, source)
    large_studies_df = tables.curated(STUDIES, "enrollment").filter(
        F.col("enrollment") > above
    )
    return (
        _filter_by_studies(
            tables.curated("interventions", "intervention_type", "arm_group_label"),
            large_studies_df,
        )
        .groupBy("intervention_type")
        .agg(
            F.count("intervention_type").alias("intervention_count"),
            F.count("arm_group_label").alias("assigned"),
        )
        .filter(F.col("assigned") > 1)
        .drop("assigned")
        .orderBy(F.desc("intervention_count"), "intervention_type")
    )


def safety_issues_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count studies per result type where ``safety_issue`` is true, highest count first."""
    return _count_results_by_type(spark, source, flag=True, count_as="safety_issue")


def non_safety_issues_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count studies per result type where ``safety_issue`` is explicitly false, highest count first."""
    return _count_results_by_type(
        spark, source, flag=False, count_as="non_safety_issue"
    )


def result_type_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each result type's ``share`` of all distinct results, not just the first per study."""
    results_df = open_tables(spark, source).modeled("clinical_results")
    counts_df = (
        results_df.select(*MODELS["clinical_results"].record_key)
        .distinct()
        .groupBy("type")
        .agg(
            F.count("*").alias("results"), F.count_distinct(STUDY_KEY).alias("studies")
        )
    )
    return counts_df.withColumn(
        "share", F.col("results") / counts_df.agg(F.sum("results")).scalar()
    )


def female_only_by_phase(spark: SparkSession, source: Source) -> DataFrame:
    """Count female-only studies per phase, highest count first, excluding those with no phase."""
    tables = open_tables(spark, source)
    eligibility_df = tables.curated("eligibility", "eligibility_gender")
    female_only_df = eligibility_df.filter(F.col("eligibility_gender") == "Female")
    return (
        _filter_by_studies(tables.curated(STUDIES, "phase"), female_only_df)
        .filter(F.col("phase") != "N/A")
        .groupBy("phase")
        .agg(F.count("*").alias("female_count"))
        .orderBy(F.desc("female_count"), "phase")
    )


def drug_studies(spark: SparkSession, source: Source) -> DataFrame:
    """Return studies whose intervention is a drug, sorted by sponsor class."""
    tables = open_tables(spark, source)
    interventions_df = tables.curated("interventions", "intervention_type")
    drugs_df = interventions_df.filter(F.col("intervention_type") == "Drug")
    return _sort_by_sponsor_class(_filter_by_studies(tables.curated(STUDIES), drugs_df))


def below_average_enrollment(spark: SparkSession, source: Source) -> DataFrame:
    """Return studies with an intervention and below-average enrollment, sorted by sponsor class.

    The average is computed over all studies.
    """
    tables = open_tables(spark, source)
    avg_enrollment = (
        tables.curated(STUDIES, "enrollment").agg(F.avg("enrollment")).scalar()
    )
    below_avg_df = tables.curated(STUDIES).filter(F.col("enrollment") < avg_enrollment)
    return _sort_by_sponsor_class(
        _filter_by_studies(below_avg_df, tables.keys("interventions"))
    )


def dual_safety_studies(spark: SparkSession, source: Source) -> DataFrame:
    """Return studies whose primary and secondary outcomes are both safety issues, sorted by key."""
    tables = open_tables(spark, source)
    primary_df = tables.curated("primary_outcomes", "safety_issue").filter(
        "safety_issue"
    )
    secondary_df = tables.curated("secondary_outcomes", "safety_issue").filter(
        "safety_issue"
    )
    # Few studies qualify. Materializing their keys lets Spark filter out the rest before any shuffle.
    study_keys_df = materialize(
        _filter_by_studies(primary_df, secondary_df).select(STUDY_KEY)
    )
    return tables.curated_among(STUDIES, study_keys_df).orderBy(STUDY_KEY)


def _filter_by_studies(df: DataFrame, studies_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the study keys in the curated ``studies_df``."""
    # Keys are unique, so an inner join is safe. Spark would push a semi join below the
    # deduplication, shuffling all raw rows for a hot study key to a single task.
    return df.join(studies_df.select(STUDY_KEY), STUDY_KEY)


def _count_results_by_type(
    spark: SparkSession, source: Source, flag: bool, count_as: str
) -> DataFrame:
    results_df = open_tables(spark, source).curated(
        "clinical_results", "type", "safety_issue"
    )
    return (
        results_df.filter(F.col("safety_issue") == flag)
        .groupBy("type")
        .agg(F.count("*").alias(count_as))
        .orderBy(F.desc(count_as), "type")
    )


def _sort_by_sponsor_class(studies_df: DataFrame) -> DataFrame:
    # Sponsor class has low cardinality. Without a second sort key, one task would sort a whole class.
    return studies_df.orderBy("lead_sponsor_agency_class", STUDY_KEY)

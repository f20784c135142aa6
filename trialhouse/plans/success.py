"""Study completion reports by collaborator, location and intervention.

These reports count every distinct record of a study, not just the one kept in the curated layer.
Child tables are aggregated to the report's grain before they are joined to the studies table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.measures import completion_rate, status_counts
from trialhouse.functions.text import normalize_name, has_text
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.operators.median import integer_median
from trialhouse.operators.ranking import top_n_per_group
from trialhouse.operators.stacking import union_with_label, union_all
from trialhouse.plans.cohorts import pharma_keys, studies_with_pharma_flag
from trialhouse.schema import (
    FACILITY_COLUMNS,
    OUTCOME_COLUMNS,
    OUTCOME_TABLES,
    STUDIES,
    STUDY_KEY,
)
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, Tables, open_tables


def study_collaborators(tables: Tables) -> DataFrame:
    """Return distinct pairs of study and collaborating ``agency``, with names case-folded."""
    return (
        tables.modeled("collaborators")
        .filter(has_text("collaborator_agency"))
        .select(STUDY_KEY, normalize_name("collaborator_agency").alias("agency"))
        .distinct()
    )


def study_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count the arms, interventions, sites, collaborators and measures of each study."""
    tables = open_tables(spark, source)

    def build_distinct_indicators(table: str, column: str, count_col: str) -> DataFrame:
        distinct_df = (
            tables.modeled(table).select(STUDY_KEY, column).dropna().distinct()
        )
        return distinct_df.select(STUDY_KEY, F.lit(1).alias(count_col))

    location_counts_df = _count_sites_per_country(tables).select(
        STUDY_KEY,
        F.col("sites").alias("site_count"),
        F.isnotnull("facility_country").cast("int").alias("country_count"),
    )
    measure_counts_df = (
        _union_outcomes(tables)
        .filter(F.isnotnull("measure"))
        .groupBy(STUDY_KEY, "measure")
        .agg(F.max(F.col("safety_issue").cast("int")).alias("safety_measure_count"))
        .select(STUDY_KEY, F.lit(1).alias("measure_count"), "safety_measure_count")
    )
    # Union the counts and aggregate them together, so studies are joined once, not once per table.
    counts_df = union_all(
        [
            build_distinct_indicators("arm_groups", "arm_group_label", "arm_count"),
            build_distinct_indicators(
                "interventions", "intervention_name", "intervention_count"
            ),
            location_counts_df,
            build_distinct_indicators(
                "collaborators", "collaborator_agency", "collaborator_count"
            ),
            measure_counts_df,
            tables.modeled("clinical_results").select(
                STUDY_KEY, F.lit(1).alias("results")
            ),
        ]
    )
    count_cols = [name for name in counts_df.columns if name.endswith("_count")]
    totals_df = counts_df.groupBy(STUDY_KEY).agg(
        *[F.sum(c).alias(c) for c in [*count_cols, "results"]]
    )
    study_cols = ["overall_status", "phase", "lead_sponsor_agency_class"]
    return (
        studies_with_pharma_flag(tables, *study_cols)
        .join(totals_df, STUDY_KEY, "left")
        .select(
            STUDY_KEY,
            *study_cols,
            *[F.zeroifnull(name).alias(name) for name in count_cols],
            F.isnotnull("results").alias("has_results"),
            "is_pharma",
        )
    )


def collaborator_success_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute study status counts and completion rate per collaborator (case-insensitive)."""
    tables = open_tables(spark, source)
    studies_df = tables.curated(STUDIES, "overall_status")
    return (
        adaptive_skew_join(study_collaborators(tables), studies_df, [STUDY_KEY])
        .groupBy("agency")
        .agg(*status_counts())
        .select("*", completion_rate())
    )


def country_success_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute site count, study status counts and completion rate per country."""
    tables = open_tables(spark, source)
    return (
        _count_sites_per_country(tables)
        .join(tables.curated(STUDIES, "overall_status"), STUDY_KEY)
        .groupBy("facility_country")
        .agg(F.sum("sites").alias("study_sites"), *status_counts())
        .select("*", completion_rate())
    )


def busiest_cities_by_country(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return each country's ``top`` cities by study count, with their pharma study counts."""
    tables = open_tables(spark, source)
    study_cities_df = (
        tables.modeled("locations")
        .filter(
            F.isnotnull(STUDY_KEY)
            & F.isnotnull("facility_country")
            & has_text("facility_city")
        )
        .select(
            STUDY_KEY, "facility_country", normalize_name("facility_city").alias("city")
        )
        .distinct()
    )
    city_counts_df = (
        adaptive_skew_join(study_cities_df, pharma_keys(tables), [STUDY_KEY], "left")
        .groupBy("facility_country", "city")
        .agg(
            F.count("*").alias("studies"), F.count("is_pharma").alias("pharma_studies")
        )
    )
    ranked_df = top_n_per_group(
        city_counts_df, ["facility_country"], [F.desc("studies"), F.asc("city")], top
    )
    return ranked_df.select(
        "facility_country",
        "city",
        F.col("position").cast("long"),
        "studies",
        "pharma_studies",
    )


def intervention_success_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute completion metrics and exact median enrollment per intervention type and phase."""
    tables = open_tables(spark, source)
    group_cols = ["intervention_type", "phase"]
    histogram_df = (
        tables.modeled("interventions")
        .select(STUDY_KEY, "intervention_type")
        .distinct()
        .join(
            tables.curated(STUDIES, "phase", "overall_status", "enrollment"), STUDY_KEY
        )
        .groupBy(*group_cols, "enrollment")
        .agg(*status_counts())
    )
    histogram_df = materialize(histogram_df)
    medians_df = integer_median(
        histogram_df, group_cols, value="enrollment", weight="studies"
    )
    count_cols = ["studies", "completed", "terminated"]
    return (
        union_all([histogram_df, medians_df])
        .groupBy(*group_cols)
        .agg(
            *[F.sum(c).alias(c) for c in count_cols],
            F.max("median").alias("median_enrollment"),
        )
        .select(*group_cols, *count_cols, completion_rate(), "median_enrollment")
    )


def safety_share_by_sponsor_class(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the safety-flagged share of distinct outcomes per outcome kind and sponsor class."""
    tables = open_tables(spark, source)
    safety_flag = F.col("safety_issue")
    per_study_df = (
        _union_outcomes(tables)
        .distinct()
        .groupBy("outcome_kind", STUDY_KEY)
        .agg(
            F.count_if(safety_flag).alias("flagged"),
            F.count_if(~safety_flag).alias("unflagged"),
            F.count_if(safety_flag.isNull()).alias("unstated"),
        )
    )
    return (
        per_study_df.join(
            tables.curated(STUDIES, "lead_sponsor_agency_class"), STUDY_KEY
        )
        .groupBy("outcome_kind", "lead_sponsor_agency_class")
        .agg(
            F.count("*").alias("studies"),
            *[F.sum(name).alias(name) for name in ["flagged", "unflagged", "unstated"]],
        )
        .withColumn(
            "safety_share",
            F.try_divide("flagged", F.col("flagged") + F.col("unflagged")),
        )
    )


def _count_sites_per_country(tables: Tables) -> DataFrame:
    sites_df = (
        tables.modeled("locations").select(STUDY_KEY, *FACILITY_COLUMNS).distinct()
    )
    return sites_df.groupBy(STUDY_KEY, "facility_country").agg(
        F.count("*").alias("sites")
    )


def _union_outcomes(tables: Tables) -> DataFrame:
    outcomes_by_kind = {
        kind: tables.modeled(table).select(STUDY_KEY, *OUTCOME_COLUMNS)
        for kind, table in OUTCOME_TABLES.items()
    }
    return union_with_label(outcomes_by_kind, label="outcome_kind")

"""Exploratory lookups that return the first matching rows from the staging tables.

Filters match the full column value exactly, and duplicate rows count toward the limit. Predicates
are pushed down to the Parquet scan, and no lookup shuffles its table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.place_names import split_countries
from trialhouse.operators.ranking import top_n_rows
from trialhouse.operators.stacking import union_with_label
from trialhouse.schema import OUTCOME_TABLES, PHARMA_TRIALS, STUDIES, STUDY_KEY
from trialhouse.sources.tables import Source, open_tables

# Placeholder citation that the registry uses for studies with no publications.
UNPUBLISHED_MESSAGE = "This study has not been published in the scientific literature."


def lookup_rows(
    df: DataFrame,
    filters: Mapping[str, object],
    rows: int,
    columns: Sequence[str] = (),
    by: str = STUDY_KEY,
) -> DataFrame:
    """Return the first ``rows`` rows that match all equality ``filters``, ordered by ``by``."""
    for column, value in filters.items():
        df = df.filter(df[column] == value)
    return top_n_rows(df, by, rows, columns)


def lookup_clinical_studies_main(
    spark: SparkSession,
    source: Source,
    *,
    status: str = "Terminated",
    condition: str = "HIV Infections",
    rows: int = 10,
) -> DataFrame:
    """Look up study versions with the given status whose only condition is ``condition``."""
    columns = [
        "official_title",
        "overall_status",
        "enrollment",
        "enrollment_type",
        "eligibility_gender",
        "eligibility_minimum_age",
        "condition",
        "phase",
    ]
    studies = open_tables(spark, source).staging(STUDIES)
    return lookup_rows(
        studies, {"overall_status": status, "condition": condition}, rows, columns
    )


def lookup_arm_groups(
    spark: SparkSession,
    source: Source,
    *,
    arm_type: str = "Experimental",
    rows: int = 10,
) -> DataFrame:
    """Look up arm groups by type."""
    arms = open_tables(spark, source).staging("arm_groups")
    return lookup_rows(arms, {"arm_group_type": arm_type}, rows)


def lookup_clinical_results(
    spark: SparkSession,
    source: Source,
    *,
    result_type: str = "Secondary",
    safety_issue: bool = True,
    rows: int = 10,
) -> DataFrame:
    """Look up reported results by type and safety flag."""
    results = open_tables(spark, source).staging("clinical_results")
    filters = {"type": result_type, "safety_issue": safety_issue}
    return lookup_rows(results, filters, rows, ["type", "title", "time_frame"])


def lookup_collaborators(
    spark: SparkSession,
    source: Source,
    *,
    agency_class: str = "U.S. Fed",
    rows: int = 10,
) -> DataFrame:
    """Look up collaborators by agency class."""
    collaborators = open_tables(spark, source).staging("collaborators")
    return lookup_rows(collaborators, {"collaborator_agency_class": agency_class}, rows)


def lookup_contacts(
    spark: SparkSession,
    source: Source,
    *,
    name: str = "Pellisk and Company",
    rows: int = 10,
) -> DataFrame:
    """Look up contacts by ``last_name``, which often holds a company name."""
    return lookup_rows(
        open_tables(spark, source).staging("contacts"), {"last_name": name}, rows
    )


def lookup_interventions(
    spark: SparkSession,
    source: Source,
    *,
    intervention_type: str = "Drug",
    name: str = "Placebo",
    rows: int = 10,
) -> DataFrame:
    """Look up interventions by type and name."""
    interventions = open_tables(spark, source).staging("interventions")
    filters = {"intervention_type": intervention_type, "intervention_name": name}
    return lookup_rows(interventions, filters, rows)


def lookup_locations(
    spark: SparkSession, source: Source, *, city: str = "Houston", rows: int = 10
) -> DataFrame:
    """Look up trial sites by city."""
    sites = open_tables(spark, source).staging("locations")
    return lookup_rows(
        sites, {"facility_city": city}, rows, ["facility_name", "facility_city"]
    )


def lookup_responsible_parties(
    spark: SparkSession,
    source: Source,
    *,
    party_type: str = "Principal Investigator",
    affiliation: str = "University of Marrowick",
    rows: int = 10,
) -> DataFrame:
    """Look up responsible parties by type and investigator affiliation."""
    parties = open_tables(spark, source).staging("responsible_parties")
    return lookup_rows(
        parties, {"type": party_type, "investigator_affiliation": affiliation}, rows
    )


def lookup_safety_outcomes(
    spark: SparkSession,
    source: Source,
    *,
    primary: str = "Safety",
    secondary: str = "Adverse events",
    other: str = "Adverse events",
    safety_issue: bool = True,
    rows: int = 10,
) -> DataFrame:
    """Look up outcomes by measure and safety flag, returning up to ``rows`` per outcome table."""
    tables = open_tables(spark, source)
    measure_by_table = dict(zip(OUTCOME_TABLES.values(), [primary, secondary, other]))
    matches = {}
    for table, measure in measure_by_table.items():
        outcomes = tables.staging(table).withColumnRenamed(
            "outcome_description", "description"
        )
        matches[table] = lookup_rows(
            outcomes, {"measure": measure, "safety_issue": safety_issue}, rows
        )
    return union_with_label(matches)


def lookup_birds_eye_by_sponsor(
    spark: SparkSession, source: Source, *, sponsor: str = "QDV", rows: int = 5
) -> DataFrame:
    """Look up pharma trials by the sponsor's short label."""
    return lookup_rows(
        open_tables(spark, source).staging(PHARMA_TRIALS), {"sponsor": sponsor}, rows
    )


def lookup_birds_eye_by_status(
    spark: SparkSession, source: Source, *, status: str = "Completed", rows: int = 5
) -> DataFrame:
    """Look up pharma trials by status, earliest start year first."""
    trials = open_tables(spark, source).staging(PHARMA_TRIALS)
    return lookup_rows(trials, {"status": status}, rows, by="start_year")


def lookup_location_countries(
    spark: SparkSession, source: Source, *, country: str = "China", rows: int = 10
) -> DataFrame:
    """Look up studies that run only in ``country``; multi-country values do not match."""
    countries = open_tables(spark, source).staging("location_countries")
    return lookup_rows(countries, {"country": country}, rows)


def lookup_removed_countries(
    spark: SparkSession,
    source: Source,
    *,
    country: str = "United Kingdom",
    alone: bool = False,
    rows: int = 10,
) -> DataFrame:
    """Look up studies that withdrew from ``country``; ``alone`` excludes multi-country values."""
    removed_countries = open_tables(spark, source).staging(
        "removed_trial_location_countries"
    )
    if alone:
        return lookup_rows(removed_countries, {"country": country}, rows)
    # The substring filter is pushed down to the scan, so only a few country lists need splitting.
    country_col = F.col("country")
    has_country = country_col.contains(country) & F.array_contains(
        split_countries(country_col), country
    )
    return lookup_rows(removed_countries.filter(has_country), {}, rows)


def lookup_citations(
    spark: SparkSession,
    source: Source,
    *,
    citation: str = UNPUBLISHED_MESSAGE,
    pmid: int = 21518985,
    rows: int = 10,
) -> DataFrame:
    """Look up background references by citation text and result publications by PubMed ID."""
    tables = open_tables(spark, source)
    filters_by_table = {
        "study_references": {"citation": citation},
        "results_reference": {"pmid": pmid},
    }
    return union_with_label(
        {
            table: lookup_rows(tables.staging(table), filters, rows)
            for table, filters in filters_by_table.items()
        }
    )

"""Listings that join arms, drugs, outcomes or responsible parties to their study details.

Listings join the modeled tables before deduplication, so all loaded rows are used and duplicates
fan out. Output size scales with the input tables; each run logs the first rows as a preview.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.concurrency import run_concurrently
from trialhouse.operators.joins import salted_join
from trialhouse.operators.ranking import top_n_rows
from trialhouse.operators.stacking import union_with_label, union_all
from trialhouse.schema import ELIGIBILITY_COLUMNS, SERIAL_ID, STUDIES, STUDY_KEY
from trialhouse.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

PREVIEW_ROWS = 12


@dataclass(frozen=True)
class Listing:
    """A join of child table ``records`` to another table's ``details`` on the study key."""

    records: DataFrame
    details: DataFrame
    columns: tuple[str, ...]
    keep_unmatched: bool = False

    def rows(self) -> DataFrame:
        """Return the full listing."""
        how = "left" if self.keep_unmatched else "inner"
        projected = self.records.select(
            [c for c in self.records.columns if c in self.columns]
        )
        return salted_join(projected, self.details, STUDY_KEY, how).select(
            *self.columns
        )

    def preview(self, count: int) -> DataFrame:
        """Return the first ``count`` rows by ``serialid``, each serialized as a JSON ``record``."""
        # Every record that passes the filter yields at least one row, so limit before the join.
        study_filter = self._among_first_studies(count)
        first_records = (
            self.records.filter(study_filter).orderBy(SERIAL_ID).limit(count)
        )
        joined = F.broadcast(first_records).join(
            self.details.filter(study_filter), STUDY_KEY
        )
        if self.keep_unmatched:
            unmatched = first_records.join(
                joined.select(STUDY_KEY).distinct(), STUDY_KEY, "left_anti"
            )
            joined = union_all([joined, unmatched])
        record_json = F.to_json(F.struct(*self.columns), {"ignoreNullFields": "false"})
        preview_rows = top_n_rows(joined, SERIAL_ID, count, [SERIAL_ID, *self.columns])
        return preview_rows.select(SERIAL_ID, record_json.alias("record"))

    def _among_first_studies(self, count: int) -> Column:
        """Build a pushdown predicate for the listing's first ``count`` studies by ``serialid``."""
        studies = self.records.groupBy(STUDY_KEY).agg(F.min(SERIAL_ID).alias(SERIAL_ID))
        if not self.keep_unmatched:
            studies = studies.join(self.details.select(STUDY_KEY).distinct(), STUDY_KEY)
        keys = [study[STUDY_KEY] for study in studies.orderBy(SERIAL_ID).take(count)]
        matches_null_key = F.isnull(STUDY_KEY) & F.lit(None in keys)
        return (
            F.col(STUDY_KEY).isin([key for key in keys if key is not None])
            | matches_null_key
        )


def _build_sponsor_listing(
    tables: Tables, records: DataFrame, *columns: str
) -> Listing:
    sponsor_columns = (
        "lead_sponsor_agency",
        "lead_sponsor_agency_class",
        "official_full_name",
        "overall_official_affiliation",
    )
    sponsors = tables.modeled(STUDIES).select(STUDY_KEY, *sponsor_columns)
    return Listing(records, sponsors, (STUDY_KEY, *columns, *sponsor_columns))


def _get_drug_interventions(tables: Tables) -> DataFrame:
    return tables.modeled("interventions").filter(F.col("intervention_type") == "Drug")


def _experimental_arm_sponsors(tables: Tables) -> Listing:
    arms = tables.modeled("arm_groups").filter(
        F.col("arm_group_type") == "Experimental"
    )
    return _build_sponsor_listing(
        tables, arms, "arm_group_label", "arm_group_type", "description"
    )


def _drug_sponsors(tables: Tables) -> Listing:
    return _build_sponsor_listing(
        tables,
        _get_drug_interventions(tables),
        "intervention_type",
        "intervention_name",
    )


def _primary_safety_sponsors(tables: Tables) -> Listing:
    outcomes = tables.modeled("primary_outcomes").filter("safety_issue")
    return _build_sponsor_listing(tables, outcomes, "measure", "safety_issue")


def _secondary_safety_sponsors(tables: Tables) -> Listing:
    outcomes = tables.modeled("secondary_outcomes").filter("safety_issue")
    return _build_sponsor_listing(tables, outcomes, "measure", "safety_issue")


def _drug_collaborators(tables: Tables) -> Listing:
    columns = (
        STUDY_KEY,
        "intervention_type",
        "intervention_name",
        "collaborator_agency",
        "collaborator_agency_class",
    )
    collaborators = tables.modeled("collaborators").drop(SERIAL_ID)
    return Listing(
        _get_drug_interventions(tables), collaborators, columns, keep_unmatched=True
    )


def _sponsor_eligibility(tables: Tables) -> Listing:
    columns = (
        STUDY_KEY,
        *ELIGIBILITY_COLUMNS,
        "name_title",
        "organization",
        "investigator_affiliation",
        "investigator_full_name",
    )
    parties = tables.modeled("responsible_parties").filter(F.col("type") == "Sponsor")
    return Listing(parties, tables.modeled("eligibility"), columns)


LISTINGS: dict[str, Callable[[Tables], Listing]] = {
    "experimental_arm_sponsors": _experimental_arm_sponsors,
    "drug_sponsors": _drug_sponsors,
    "primary_safety_sponsors": _primary_safety_sponsors,
    "secondary_safety_sponsors": _secondary_safety_sponsors,
    "drug_collaborators": _drug_collaborators,
    "sponsor_eligibility": _sponsor_eligibility,
}


def run_listing(
    spark: SparkSession, source: Source, name: str, preview: int
) -> DataFrame:
    """Return the full listing and log its first ``preview`` rows (0 disables the preview)."""
    listing = LISTINGS[name](open_tables(spark, source))
    if not preview:
        return listing.rows()
    df, preview_rows = run_concurrently(
        spark, [listing.rows, lambda: listing.preview(preview).collect()]
    )
    log.info("preview of %s:\n%s", name, "\n".join(row.record for row in preview_rows))
    return df


def experimental_arm_sponsors(
    spark: SparkSession, source: Source, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """List experimental arms with their study's sponsor and lead official."""
    return run_listing(spark, source, "experimental_arm_sponsors", preview)


def drug_sponsors(
    spark: SparkSession, source: Source, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """List drug interventions with their study's sponsor and lead official."""
    return run_listing(spark, source, "drug_sponsors", preview)


def primary_safety_sponsors(
    spark: SparkSession, source: Source, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """List primary safety outcomes with their study's sponsor and lead official."""
    return run_listing(spark, source, "primary_safety_sponsors", preview)


def secondary_safety_sponsors(
    spark: SparkSession, source: Source, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """List secondary safety outcomes with their study's sponsor and lead official."""
    return run_listing(spark, source, "secondary_safety_sponsors", preview)


def drug_collaborators(
    spark: SparkSession, source: Source, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """List drug interventions with their study's collaborators; unmatched drugs appear once."""
    return run_listing(spark, source, "drug_collaborators", preview)


def sponsor_eligibility(
    spark: SparkSession, source: Source, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """List eligibility criteria for studies whose responsible party is the sponsor."""
    return run_listing(spark, source, "sponsor_eligibility", preview)


def listing_previews(
    spark: SparkSession, source: Source, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return previews of all six listings as ``listing``, ``serialid`` and a JSON ``record``."""
    tables = open_tables(spark, source)
    tasks = [
        partial(build_listing(tables).preview, rows)
        for build_listing in LISTINGS.values()
    ]
    return union_with_label(
        dict(zip(LISTINGS, run_concurrently(spark, tasks))), label="listing"
    )

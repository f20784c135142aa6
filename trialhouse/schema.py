"""Staging schemas and table models for the warehouse.

Eleven registry extracts and one list of large pharma companies' trials (``birds_eye``) are modeled
into thirteen tables. Five more registry extracts can be staged and queried, but are never modeled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Study identifier and the join key for all tables. Unique only in curated tables.
STUDY_KEY = "nct_number"
# A record's position in its extract. Rows in a table with the same serial ID are duplicates.
SERIAL_ID = "serialid"

STUDIES = "clinical_studies_main"
PHARMA_TRIALS = "birds_eye"

CHILD_TABLES = (
    "arm_groups",
    "clinical_results",
    "collaborators",
    "contacts",
    "interventions",
    "locations",
    "primary_outcomes",
    "secondary_outcomes",
    "other_outcomes",
    "responsible_parties",
)
# Child tables that are staged but never modeled.
COUNTRIES = "location_countries"
REMOVED_COUNTRIES = "removed_trial_location_countries"
LIST_TABLES = (COUNTRIES, REMOVED_COUNTRIES, "study_references", "results_reference")
SUBMITTED_SITES = "submitted_locations"

REGISTRY_TABLES = (STUDIES, *CHILD_TABLES)
CORE_TABLES = (*REGISTRY_TABLES, PHARMA_TRIALS)
MODELED_REGISTRY_TABLES = (STUDIES, "eligibility", *CHILD_TABLES)

OUTCOME_TABLES = {
    "primary": "primary_outcomes",
    "secondary": "secondary_outcomes",
    "other": "other_outcomes",
}

ELIGIBILITY_COLUMNS = (
    "eligibility_study_pop",
    "eligibility_sampling_method",
    "eligibility_criteria",
    "eligibility_gender",
    "eligibility_minimum_age",
    "eligibility_maximum_age",
    "eligibility_healthy_volunteers",
)
FACILITY_COLUMNS = (
    "facility_name",
    "facility_city",
    "facility_state",
    "facility_zip",
    "facility_country",
)
OUTCOME_COLUMNS = ("measure", "time_frame", "safety_issue", "description")
PARTY_COLUMNS = (
    "name_title",
    "organization",
    "type",
    "investigator_affiliation",
    "investigator_full_name",
    "investigator_title",
)

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _build_registry_schema(**types: DataType) -> StructType:
    return _build_schema(nct_number=TEXT, **types, serialid=INTEGER)


STAGING_SCHEMAS: Mapping[str, StructType] = {
    STUDIES: _build_registry_schema(
        rank=INTEGER,
        org_study_id=TEXT,
        secondary_id=TEXT,
        nct_alias=TEXT,
        official_title=TEXT,
        brief_summary=TEXT,
        overall_status=TEXT,
        enrollment=INTEGER,
        enrollment_type=TEXT,
        start_date=TIMESTAMP,
        completion_date=TIMESTAMP,
        completion_date_type=TEXT,
        target_duration=TEXT,
        **dict.fromkeys(ELIGIBILITY_COLUMNS, TEXT),
        condition=TEXT,
        number_of_arms=INTEGER,
        number_of_groups=INTEGER,
        phase=TEXT,
        study_type=TEXT,
        study_design=TEXT,
        first_received_date=TIMESTAMP,
        first_received_results_date=TIMESTAMP,
        last_changed_date=TIMESTAMP,
        verification_date=TIMESTAMP,
        primary_completion_date=TIMESTAMP,
        url=TEXT,
        acronym=TEXT,
        lead_sponsor_agency=TEXT,
        lead_sponsor_agency_class=TEXT,
        overall_official_first_name=TEXT,
        overall_official_middle_name=TEXT,
        overall_official_last_name=TEXT,
        overall_official_degrees=TEXT,
        overall_official_role=TEXT,
        overall_official_affiliation=TEXT,
    ),
    "arm_groups": _build_registry_schema(
        arm_group_label=TEXT, arm_group_type=TEXT, description=TEXT
    ),
    "clinical_results": _build_registry_schema(
        type=TEXT,
        title=TEXT,
        description=TEXT,
        time_frame=TEXT,
        safety_issue=BOOLEAN,
        posting_date=TIMESTAMP,
        results_population=TEXT,
    ),
    "collaborators": _build_registry_schema(
        collaborator_agency=TEXT, collaborator_agency_class=TEXT
    ),
    "contacts": _build_registry_schema(
        first_name=TEXT,
        middle_name=TEXT,
        last_name=TEXT,
        degrees=TEXT,
        phone=TEXT,
        phone_ext=TEXT,
        email=TEXT,
    ),
    "interventions": _build_registry_schema(
        intervention_type=TEXT,
        intervention_name=TEXT,
        arm_group_label=TEXT,
        description=TEXT,
        other_name=TEXT,
    ),
    "locations": _build_registry_schema(**dict.fromkeys(FACILITY_COLUMNS, TEXT)),
    "primary_outcomes": _build_registry_schema(
        measure=TEXT, time_frame=TEXT, safety_issue=BOOLEAN, description=TEXT
    ),
    "secondary_outcomes": _build_registry_schema(
        measure=TEXT, time_frame=TEXT, safety_issue=BOOLEAN, description=TEXT
    ),
    "other_outcomes": _build_registry_schema(
        measure=TEXT, time_frame=TEXT, safety_issue=BOOLEAN, outcome_description=TEXT
    ),
    "responsible_parties": _build_registry_schema(**dict.fromkeys(PARTY_COLUMNS, TEXT)),
    PHARMA_TRIALS: _build_schema(
        nct_number=TEXT,
        sponsor=TEXT,
        title=TEXT,
        summary=TEXT,
        start_year=INTEGER,
        start_month=INTEGER,
        phase=TEXT,
        enrollment=INTEGER,
        status=TEXT,
        condition=TEXT,
    ),
    COUNTRIES: _build_registry_schema(country=TEXT),
    REMOVED_COUNTRIES: _build_registry_schema(country=TEXT),
    "study_references": _build_registry_schema(citation=TEXT, pmid=INTEGER),
    "results_reference": _build_registry_schema(citation=TEXT, pmid=INTEGER),
    SUBMITTED_SITES: _build_registry_schema(**dict.fromkeys(FACILITY_COLUMNS, TEXT)),
}

# Source headers that differ from the staging column names, by table.
_OUTCOME_HEADERS = {
    "outcome_measure": "measure",
    "outcome_time_frame": "time_frame",
    "outcome_safety_issue": "safety_issue",
}
_HEADER_ALIASES: Mapping[str, Mapping[str, str]] = {
    STUDIES: {
        "eligibility_study_population": "eligibility_study_pop",
        "overall_official_name": "overall_official_last_name",
    },
    "contacts": {"phone_extension": "phone_ext"},
    "primary_outcomes": {**_OUTCOME_HEADERS, "outcome_description": "description"},
    "other_outcomes": _OUTCOME_HEADERS,
    PHARMA_TRIALS: {"nct": STUDY_KEY},
}


def header_aliases(table: str) -> dict[str, str]:
    """Map an extract's header aliases to its staging column names."""
    return {"serial_id": SERIAL_ID, **_HEADER_ALIASES.get(table, {})}


@dataclass(frozen=True)
class TableModel:
    """Mapping from a staging table to a modeled table and its curated counterpart (same schema).

    Attributes:
        extract: The source staging table.
        attributes: The columns between the study key and the serial ID.
        identified_by: The attributes that identify a record within a study; all of them if empty.
        renamed: Maps each renamed attribute to its staging column name.
        has_serial: Whether the table includes the serial ID.
        describes_study: Whether each study has one canonical record, with other rows as versions.
        long_texts: The text attributes whose values may be many kilobytes long.
    """

    extract: str
    attributes: tuple[str, ...]
    identified_by: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)
    has_serial: bool = True
    describes_study: bool = False
    long_texts: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (STUDY_KEY, *self.attributes, *([SERIAL_ID] if self.has_serial else []))

    @property
    def record_key(self) -> tuple[str, ...]:
        """The natural key columns, used to identify duplicate records."""
        return (STUDY_KEY, *(self.identified_by or self.attributes))

    @property
    def schema(self) -> StructType:
        """The declared schema: the staging types, with timestamps converted to dates."""
        staging_schema = STAGING_SCHEMAS[self.extract]
        types = {
            name: staging_schema[self.staging_name(name)].dataType
            for name in self.columns
        }
        return _build_schema(
            **{name: DateType() if t == TIMESTAMP else t for name, t in types.items()}
        )

    def staging_name(self, column: str) -> str:
        return self.renamed.get(column, column)


MODELS: Mapping[str, TableModel] = {
    STUDIES: TableModel(
        STUDIES,
        (
            "org_study_id",
            "secondary_id",
            "official_title",
            "brief_summary",
            "overall_status",
            "enrollment",
            "enrollment_type",
            "start_date",
            "completion_date",
            "condition",
            "number_of_arms",
            "number_of_groups",
            "phase",
            "study_type",
            "study_design",
            "first_received_date",
            "verification_date",
            "lead_sponsor_agency",
            "lead_sponsor_agency_class",
            "official_full_name",
            "overall_official_affiliation",
        ),
        identified_by=(
            "org_study_id",
            "secondary_id",
            "official_title",
            "overall_status",
            "enrollment",
            "enrollment_type",
        ),
        renamed={"official_full_name": "overall_official_last_name"},
        describes_study=True,
    ),
    "eligibility": TableModel(
        STUDIES,
        ELIGIBILITY_COLUMNS,
        identified_by=(
            "eligibility_study_pop",
            "eligibility_sampling_method",
            "eligibility_criteria",
            "eligibility_gender",
        ),
        has_serial=False,
        describes_study=True,
        long_texts=("eligibility_study_pop", "eligibility_criteria"),
    ),
    "arm_groups": TableModel(
        "arm_groups",
        ("arm_group_label", "arm_group_type", "description"),
        identified_by=("arm_group_label", "arm_group_type"),
    ),
    "clinical_results": TableModel(
        "clinical_results",
        ("type", "title", "time_frame", "safety_issue", "results_population"),
        identified_by=("type", "title", "time_frame"),
    ),
    "collaborators": TableModel(
        "collaborators", ("collaborator_agency", "collaborator_agency_class")
    ),
    "contacts": TableModel("contacts", ("last_name", "phone", "phone_ext", "email")),
    "interventions": TableModel(
        "interventions", ("intervention_type", "intervention_name", "arm_group_label")
    ),
    "locations": TableModel("locations", FACILITY_COLUMNS),
    "primary_outcomes": TableModel("primary_outcomes", OUTCOME_COLUMNS),
    "secondary_outcomes": TableModel("secondary_outcomes", OUTCOME_COLUMNS),
    "other_outcomes": TableModel(
        "other_outcomes",
        OUTCOME_COLUMNS,
        renamed={"description": "outcome_description"},
    ),
    "responsible_parties": TableModel("responsible_parties", PARTY_COLUMNS),
    PHARMA_TRIALS: TableModel(
        PHARMA_TRIALS,
        ("sponsor", "title", "start_year", "start_month", "phase", "condition"),
        has_serial=False,
        describes_study=True,
    ),
}


def models_for_extract(extract: str) -> list[str]:
    """Return the names of the modeled tables derived from a staging table."""
    return [table for table, model in MODELS.items() if model.extract == extract]

"""Generate a small synthetic registry with random data as dirty as the schemas allow.

Low-cardinality columns produce many ties. Child tables are skewed, with a third of their rows
belonging to one study, and every nullable column contains nulls.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialhouse.schema import (
    COUNTRIES,
    BOOLEAN,
    INTEGER,
    PHARMA_TRIALS,
    REMOVED_COUNTRIES,
    SERIAL_ID,
    STAGING_SCHEMAS,
    STUDIES,
    STUDY_KEY,
    TEXT,
    TIMESTAMP,
)

# Schemas of the files in a staging folder, where both country lists share one file.
STORED_SCHEMAS = {
    **{
        t: s
        for t, s in STAGING_SCHEMAS.items()
        if t not in (COUNTRIES, REMOVED_COUNTRIES)
    },
    "country_lists": StructType(list(STAGING_SCHEMAS[COUNTRIES])).add(
        "removed", BOOLEAN
    ),
}

_ORGANISATIONS = [
    *[
        "QDV",
        "Acme",
        " acme",
        "ACME ",
        "Hôpital Nord",
        "HÔPITAL NORD",
        "",
        "  ",
        "\tAcme",
    ],
    *[f"Lab {number}" for number in range(25)],
]
_PROTOCOLS = ["", "007", "7", "P-1", "P-2"]
_COMPOUNDS = [f"X-{number}" for number in range(9)]
_CLASSES = ["Industry", "Industry", "NIH", "U.S. Fed", "Other", "Network"]
_STATUSES = [
    *["Completed"] * 30,
    *["Terminated"] * 10,
    *["Recruiting"] * 3,
    "completed",
]

_VALUES_BY_COLUMN = {
    "overall_status": _STATUSES,
    "status": _STATUSES,
    "phase": ["N/A", "Phase 1", "Phase 2/Phase 3", "Phase 3", "Phase 4"],
    "condition": [
        "HIV Infections",
        " hiv infections",
        "",
        *[f"Fever {n}" for n in range(9)],
    ],
    "eligibility_gender": ["All", "Female", "Male", "Both"],
    "enrollment": [0, 1, 7, 50, 50, 1000, 1001, 1001, 75_000, 75_001, 199_999],
    "org_study_id": _PROTOCOLS,
    "secondary_id": _PROTOCOLS,
    "lead_sponsor_agency": _ORGANISATIONS[:20],
    "lead_sponsor_agency_class": _CLASSES,
    "collaborator_agency": _ORGANISATIONS,
    "collaborator_agency_class": _CLASSES,
    "sponsor": _ORGANISATIONS[:5],
    "start_year": [2009, 2013, 2018],
    "start_month": [1, 3, 12],
    "arm_group_type": ["Experimental", "experimental", "Placebo Comparator"],
    "type": [
        "Primary",
        "Secondary",
        "Sponsor",
        "Sponsor-Investigator",
        "Principal Investigator",
    ],
    "investigator_affiliation": ["University of Marrowick", "Elsewhere"],
    "last_name": ["Pellisk and Company", "Study Desk"],
    "phone_ext": ["12", "-3", "0", ""],
    "degrees": ["yes", "NO", "True"],
    "intervention_type": ["Drug", "Drug", "Device", "drug"],
    "intervention_name": ["Placebo", " PLACEBO", "", "Élan", "élan ", *_COMPOUNDS],
    "measure": ["Safety", " SAFETY", "Adverse events", "Survival", ""],
    "facility_name": [
        "North Med. Ctr.",
        "NORTH MEDICAL CENTRE",
        "Study Site",
        "医院",
        "",
        "...",
    ],
    "facility_city": ["Houston", " HOUSTON", "", *[f"São Town {n}" for n in range(14)]],
    "facility_zip": ["02115", "77030"],
    "facility_country": ["China", "China", "United Kingdom", "Korea, Republic of", ""],
    "country": [
        *[
            "China",
            "china",
            "",
            " , ",
            "Congo",
            "Congo, The Democratic Republic of the",
        ],
        *[
            "Isle of, Bay of,Peru",
            "Korea,, Republic of , China, China",
            "\tPeru, United Kingdom",
        ],
    ],
}
_VALUES_BY_TYPE = {
    TEXT: [
        "",
        " ",
        "a",
        "B",
        "N/A",
        'say "no", twice',
        "two\nlines\r\n",
        "back\\",
        "\uff5e",
        "😀",
    ],
    INTEGER: [0, -1, 2, 2**40],
    BOOLEAN: [True, False],
    TIMESTAMP: [
        datetime(2009, 3, 8, 2, 30),
        datetime(2009, 3, 8, 23, 59, 59),
        datetime(2009, 3, 9),
        datetime(2013, 12, 31, 23, 59, 59),
        datetime(2014, 1, 1),
        datetime(2018, 1, 1),
        datetime(2099, 12, 1),
    ],
}


def write_edge_case_registry(
    output_dir: Path, records: int, seed: int, null_rate: float = 0.08
) -> str:
    """Write all staging tables with about ``records`` rows each and return the output directory."""
    rng = random.Random(seed)
    study_keys = [f"NCT{number:08d}" for number in range(records // 2 + 1)]
    for table, schema in STORED_SCHEMAS.items():
        rows = []
        for serial_id in rng.sample(range(2**62), records):
            row = {
                field.name: rng.choice(
                    _VALUES_BY_COLUMN.get(field.name, _VALUES_BY_TYPE[field.dataType])
                )
                for field in schema
                if rng.random() > null_rate
            }
            row[STUDY_KEY], row[SERIAL_ID] = (
                _random_study_key(rng, table, study_keys),
                serial_id,
            )
            rows += [row] * rng.choice([1, 1, 1, 2, 3])
        rng.shuffle(rows)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def _random_study_key(
    rng: random.Random, table: str, study_keys: list[str]
) -> str | None:
    if table == STUDIES:
        return rng.choice(study_keys)
    if table == PHARMA_TRIALS:
        return rng.choice(study_keys[::3])
    key = rng.choice(study_keys)
    choices = [key, study_keys[0], None, key.lower(), f" {key}", ""]
    return rng.choices(choices, weights=[60, 33, 3, 2, 1, 1])[0]

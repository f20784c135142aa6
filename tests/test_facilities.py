"""Tests for facility entity resolution. All names and typos are synthetic."""

import random
from collections import defaultdict

from tests.support import (
    assert_same_rows,
    make_registry,
    run_sql,
    create_staging_df,
    collect_tuples,
)
from trialhouse import StagingFolder, StagingFrames
from trialhouse.plans.facilities import (
    facility_success_rates,
    match_submitted_sites,
    resolve_facilities,
)
from trialhouse.schema import FACILITY_COLUMNS

SPELLINGS_SQL = f"""
    SELECT {", ".join(FACILITY_COLUMNS)}, count(DISTINCT nct_number) FROM locations GROUP BY ALL
"""


def sites(
    name, city="Saint Malo", zip_code="35400", country="France", studies=1, state=None
):
    location = dict(zip(FACILITY_COLUMNS, [name, city, state, zip_code, country]))
    return [{"nct_number": f"S{i}", **location} for i in range(studies)]


def resolve_spellings(spark, *spellings):
    """Return the resolved facility row for each spelling, in input order."""
    source = make_registry(
        spark, locations=[site for spelling in spellings for site in spelling]
    )
    resolved = {
        tuple(row[:5]): row for row in resolve_facilities(spark, source).collect()
    }
    assert len(resolved) == len(spellings)
    return [
        resolved[tuple(spelling[0][c] for c in FACILITY_COLUMNS)]
        for spelling in spellings
    ]


def match(spark, registered, submitted):
    """Map each submitted facility name to its (resolved_name, is_new) pair."""
    tables = {
        table: create_staging_df(
            spark, "locations", [site for rows in spellings for site in rows]
        )
        for table, spellings in {
            "locations": registered,
            "submitted_locations": submitted,
        }.items()
    }
    matches = match_submitted_sites(spark, StagingFrames(tables)).collect()
    return {row.facility_name: (row.resolved_name, row.is_new) for row in matches}


def test_variants_resolve_to_one_facility_with_most_frequent_name(spark):
    rows = resolve_spellings(
        spark,
        sites(" ELAN CHILDRENS MED. CTR.", city="St. Malo"),
        sites("Élan Children's Medical Center ", studies=3),
        sites(
            "The Elan Children’s Medical Centre, Inc.", city="saint-malo", zip_code=None
        ),
    )
    assert {
        (r.facility_id, r.resolved_name, r.resolved_city, r.matched_by) for r in rows
    } == {(1, "Élan Children's Medical Center", "Saint Malo", "name")}


def test_matching_is_case_insensitive_for_unicode_names(spark):
    names = ["Klinik Großhadern", "Γενικός Σταθμος"]
    rows = resolve_spellings(
        spark, *[sites(spelling) for name in names for spelling in (name, name.upper())]
    )
    assert [row.facility_id for row in rows] == [1, 1, 3, 3]


def test_same_name_in_different_locations_is_not_merged(spark):
    rows = resolve_spellings(
        spark,
        sites("North Clinic"),
        sites("North Clinic", city="Brest"),
        sites("North Clinic", country="Canada"),
        sites("北 医院"),
        sites("南 医院"),
    )
    assert [row.facility_id for row in rows] == [1, 2, 3, 4, 5]


def test_placeholder_names_get_null_facility_id(spark):
    names = [
        None,
        " ",
        "---",
        "Study Site",
        "Investigational Site Number 0042",
        "research site",
    ]
    rows = resolve_spellings(
        spark, *map(sites, [*names, "Acme Pharma GmbH Investigational Site"])
    )
    assert {(row.facility_id, row.matched_by) for row in rows} == {(None, "unnamed")}


def test_infers_missing_location_only_when_unambiguous(spark):
    rows = resolve_spellings(
        spark,
        sites("North Clinic"),
        sites("North Clinic", city="Brest", zip_code="29200"),
        sites("North Clinic", country=None),
        sites("North Clinic", city=None, zip_code="29200"),
        sites("North Clinic", city=None, zip_code=None),
        sites("South Clinic", zip_code=None),
        sites("South Clinic", city=None, zip_code=None, country=None),
    )
    assert [row.facility_id for row in rows] == [1, 2, 1, 2, 5, 6, 7]
    assert (rows[3].resolved_city, rows[3].matched_by) == ("Brest", "inferred_place")


def test_same_city_name_in_different_states_is_not_merged(spark):
    def make_sites(state, zip_code, name="Mercy Hospital", studies=1):
        return sites(name, "Springfield", zip_code, "United States", studies, state)

    rows = resolve_spellings(
        spark,
        make_sites("Missouri", "65804", studies=30),
        make_sites("Massachusetts", "01104", studies=20),
        make_sites(None, "01104"),
        make_sites(None, None),
        make_sites("Massachusetts", None, "Mrecy Hospital"),
        make_sites("Ohio", "45501", "Lone Clinic"),
        make_sites(None, None, "Lone Clinic"),
    )
    assert [row.facility_id for row in rows] == [1, 31, 31, 52, 31, 54, 54]


def test_typos_resolve_transitively_to_canonical_name(spark):
    study_counts = {"Harbour Clinic": 100, "Harbor Clinic": 10, "Harbr Clinic": 1}
    rows = resolve_spellings(
        spark, *[sites(name, studies=count) for name, count in study_counts.items()]
    )
    assert {(row.facility_id, row.resolved_name) for row in rows} == {
        (1, "Harbour Clinic")
    }


def test_matching_prefers_same_postal_code_over_more_frequent_name(spark):
    registered = [
        sites("Harbour Clinic", studies=100),
        sites("Barbour Clinic", zip_code="35401", studies=20),
    ]
    matches = match(spark, registered, [sites("Varbour Clinic", zip_code="35401")])
    assert matches == {"Varbour Clinic": ("Barbour Clinic", False)}


def test_matching_prefers_registered_name_over_more_frequent_typo(spark):
    submitted = [sites("Harbaur Clinic", studies=3), sites("Harbeur Clinic")]
    matches = match(spark, [sites("Harbour Clinic")], submitted)
    assert matches == dict.fromkeys(
        ["Harbaur Clinic", "Harbeur Clinic"], ("Harbour Clinic", False)
    )


def test_all_typos_in_large_bucket_match_registered_name(spark):
    names = [f"Harb{chr(0x4E00 + offset)}ur Clinic" for offset in range(400)]
    submitted = [sites(name, studies=2) for name in names]
    matches = match(spark, [sites("Harbour Clinic")], submitted)
    assert matches == dict.fromkeys(names, ("Harbour Clinic", False))


def test_matching_precision_and_recall_on_injected_typos(spark, medium):
    rng = random.Random(3)
    resolved_df = resolve_facilities(spark, medium).dropna(
        subset=["facility_id", "facility_city"]
    )
    originals = rng.sample(sorted(resolved_df.collect(), key=repr), 300)

    def inject_typo(name: str) -> str:
        pos = rng.choice(
            [i for i in range(1, len(name) - 3) if name[i - 1 : i + 4].isalpha()]
        )
        typo = rng.choice(
            [name[pos + 1], "q" + name[pos + 1], name[pos] + name[pos : pos + 2]]
        )
        return name[:pos] + typo + name[pos + 2 :]

    submitted = [
        {
            "nct_number": "A",
            **dict(zip(FACILITY_COLUMNS, [inject_typo(row[0]), *row[1:]])),
        }
        for row in originals
    ]
    tables = {
        "locations": StagingFolder(spark, medium).staging("locations"),
        "submitted_locations": create_staging_df(
            spark, "locations", [*submitted, *sites("New Clinic")]
        ),
    }
    *matches, new_site = (
        match_submitted_sites(spark, StagingFrames(tables)).sort("serialid").collect()
    )
    id_pairs = [
        (matched.facility_id, row.facility_id)
        for matched, row in zip(matches, originals)
    ]
    num_correct = sum(actual == expected for actual, expected in id_pairs)
    assert num_correct >= 0.99 * sum(actual is not None for actual, _ in id_pairs)
    assert num_correct >= 0.9 * len(id_pairs)
    assert (new_site.facility_id, new_site.is_new, new_site.resolved_name) == (
        None,
        True,
        "New Clinic",
    )


def test_success_rates_are_consistent_with_resolved_facilities(spark, medium):
    facility_ids = {
        row[:5]: row.facility_id for row in resolve_facilities(spark, medium).collect()
    }
    source = StagingFolder(spark, medium)
    statuses_by_facility = defaultdict(dict)
    status_by_study = dict(
        collect_tuples(source.curated("clinical_studies_main", "overall_status"))
    )
    for study, *spelling in collect_tuples(
        source.staging("locations"), "nct_number", *FACILITY_COLUMNS
    ):
        if (
            study in status_by_study
            and (facility := facility_ids[tuple(spelling)]) is not None
        ):
            statuses_by_facility[facility][study] = status_by_study[study]
    expected = [
        (
            facility,
            len(statuses),
            *map(list(statuses.values()).count, ["Completed", "Terminated"]),
        )
        for facility, statuses in statuses_by_facility.items()
    ]
    rates_df = facility_success_rates(spark, medium)
    assert_same_rows(
        collect_tuples(rates_df, "facility_id", "studies", "completed", "terminated"),
        expected,
    )


def test_rare_typos_resolve_to_frequent_name(spark):
    typos = ["Harbur Clinic", "Harboour Clinic", "Harbaur Clinic", "Harbour Cilnic"]
    rows = resolve_spellings(
        spark, sites("Harbour Clinic", studies=10), *map(sites, typos)
    )
    assert {row.facility_id for row in rows} == {1}
    assert {(row.resolved_name, row.matched_by) for row in rows[1:]} == {
        ("Harbour Clinic", "misspelling")
    }


def test_name_similarity_alone_does_not_merge_facilities(spark):
    rows = resolve_spellings(
        spark,
        sites("Harbour Clinic 1", studies=15),
        sites("Harbour Clinic 2"),
        sites("Barbour Clinic 1", studies=2),
        sites("Harbur Clinic 1", zip_code="35401"),
        sites("Arbours Clinic 1"),
    )
    assert len({row.facility_id for row in rows}) == 5


def test_every_spelling_is_resolved_once(spark, folder):
    resolved = resolve_facilities(spark, folder).collect()
    spellings = run_sql(folder, SPELLINGS_SQL).fetchall()
    assert_same_rows([tuple(row[:6]) for row in resolved], spellings)
    assert all(
        (row.facility_id is None) == (row.matched_by == "unnamed") for row in resolved
    )


def test_facility_ids_map_one_to_one_to_normalized_sample_keys(spark, large):
    ids_by_key = defaultdict(set)
    keys_by_id = defaultdict(set)
    for row in resolve_facilities(spark, large).collect():
        if row.facility_id is not None and row.facility_city and row.facility_country:
            name = (
                row.facility_name.strip().lower().replace("med. ctr.", "medical center")
            )
            name = name.replace("centre", "center").replace("univ ", "university ")
            natural_key = (
                name,
                row.facility_city.strip().lower(),
                row.facility_country,
            )
            ids_by_key[natural_key].add(row.facility_id)
            keys_by_id[row.facility_id].add(natural_key)
    assert len(ids_by_key) > 1000
    assert all(
        len(matches) == 1 for matches in [*ids_by_key.values(), *keys_by_id.values()]
    )


def test_counts_study_once_per_facility_across_spellings(spark):
    statuses = ["Completed", "Terminated", "Recruiting"]
    studies = [
        {"nct_number": f"S{n}", "overall_status": s} for n, s in enumerate(statuses)
    ]
    locations = [
        *sites("North Hospital", studies=4),
        *sites("north hosp.", studies=2),
        *sites(None),
    ]
    assert collect_tuples(
        facility_success_rates(
            spark, make_registry(spark, studies, locations=locations)
        )
    ) == [(1, "North Hospital", "Saint Malo", "France", 3, 1, 1, 0.5)]

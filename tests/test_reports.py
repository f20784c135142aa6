"""Tests for report boundaries, null handling, ordering and parameters on hand-checked data."""

import logging
import re
from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_registry, collect_tuples
from trialhouse.plans import (
    analyses,
    audits,
    dashboard,
    innovation,
    listings,
    lookups,
    networks,
)
from trialhouse.reports import REPORTS

REGISTRY = "clinical studies main"
PHARMA = "aero bird's eye"
NULL_METRICS = (None, None, None)


def with_study_ids(*rows):
    return [{"nct_number": f"S{index:03d}", **row} for index, row in enumerate(rows)]


def run_enrollment_comparison(spark, studies, pharma_sponsors):
    source = make_registry(
        spark,
        with_study_ids(
            *[
                {"lead_sponsor_agency": name, "enrollment": size}
                for name, size in studies
            ]
        ),
        birds_eye=with_study_ids(*[{"sponsor": name} for name in pharma_sponsors]),
    )
    return {
        row[0]: row[1:]
        for row in collect_tuples(dashboard.enrollment_comparison(spark, source))
    }


def test_enrollment_cap_applies_per_study_for_pharma_and_per_sponsor_otherwise(spark):
    studies = [
        (name, size) for name in ("Firm", "Large") for size in (10, 75_000, 75_001)
    ]
    assert run_enrollment_comparison(
        spark, [*studies, ("Small", 3), ("Small", None), (None, 9)], ["Firm"]
    ) == {
        PHARMA: (10, 75_000, 37_505.0),
        REGISTRY: (3, 3, 3.0),
    }


@pytest.mark.parametrize(
    "studies, firms, others",
    [
        ([("Small", 3)], [None], NULL_METRICS),
        ([("Small", 3), (None, 75_001)], [], NULL_METRICS),
        ([("Small", 3), (None, 9)], [], (3, 9, 6.0)),
    ],
)
def test_null_sponsors_follow_sql_null_semantics(spark, studies, firms, others):
    assert run_enrollment_comparison(spark, studies, firms) == {
        PHARMA: NULL_METRICS,
        REGISTRY: others,
    }


def test_status_comparison_requires_share_strictly_above_two_percent(spark):
    statuses = ["Rare"] * 2 + [None] * 3 + ["Usual"] * 95
    pharma_trials = [
        {"nct_number": key} for key in ("S000", "S002", "S005", "S006", "unregistered")
    ]
    source = make_registry(
        spark,
        with_study_ids(*[{"overall_status": s} for s in statuses]),
        birds_eye=pharma_trials,
    )
    assert_same_rows(
        collect_tuples(dashboard.status_comparison(spark, source)),
        [
            (REGISTRY, None, 3, 3.0),
            (REGISTRY, "Usual", 95, 95.0),
            (PHARMA, "Usual", 2, 50.0),
        ],
    )
    assert_same_rows(
        collect_tuples(dashboard.status_comparison(spark, source, totals=(1000, 10))),
        [(REGISTRY, "Usual", 95, 9.5), (PHARMA, "Usual", 2, 20.0)],
    )


def test_condition_ties_break_by_name_ascending_nulls_first(spark):
    rows = with_study_ids(*[{"condition": name} for name in ("b", "a", None, "c")])
    source = make_registry(spark, rows, birds_eye=rows)
    assert_same_rows(
        collect_tuples(
            dashboard.condition_comparison(spark, source, top=2, totals=(10, 5))
        ),
        [(PHARMA, None, 1, 20.0), (PHARMA, "a", 1, 20.0), (REGISTRY, "a", 1, 10.0)],
    )


def test_average_enrollment_includes_studies_without_interventions(spark):
    studies = with_study_ids(*[{"enrollment": size} for size in (10, 20, 40, 90, None)])
    interventions = [
        {"nct_number": key} for key in ("S000", "S000", "S001", "S002", "S004")
    ]
    result_df = analyses.below_average_enrollment(
        spark, make_registry(spark, studies, interventions=interventions)
    )
    assert collect_tuples(result_df, "enrollment") == [(10,), (20,)]


def test_precedents_count_only_other_studies_completed_before_start_date(spark):
    def make_study(start, end=None):
        dates = {
            "start_date": datetime(*start),
            "completion_date": end and datetime(*end),
        }
        return {
            "condition": "Flu",
            "phase": "Phase 3",
            "overall_status": "Completed",
            **dates,
        }

    studies = with_study_ids(
        make_study((2001, 5, 5), end=(2000, 1, 1)),
        make_study((2002, 1, 1), end=(2003, 6, 1, 1)),
        make_study((2003, 6, 1, 23)),
        make_study((2004, 1, 1)),
    )
    drugs = with_study_ids(*[{"intervention_type": "Drug"}] * 4)
    source = make_registry(spark, studies, interventions=drugs)
    entries_df = innovation.entry_into_treated_conditions(spark, source)
    precedents_by_year = dict(
        collect_tuples(entries_df, "start_year", "avg_precedents")
    )
    assert precedents_by_year == {2001: 0.0, 2002: 1.0, 2003: 1.0, 2004: 2.0}


def test_study_families_link_only_through_referenced_protocol_ids(spark):
    id_rows = [
        ("X", "shared", None),
        ("X", "shared", None),
        ("X", "a", "grant"),
        ("X", "b", "grant"),
        ("X", "c", "b"),
        ("Y", "d", "b"),
        ("X", "own", "own"),
        ("X", "own", None),
    ]
    columns = ["lead_sponsor_agency", "org_study_id", "secondary_id"]
    source = make_registry(
        spark, with_study_ids(*[dict(zip(columns, row)) for row in id_rows])
    )
    family_rows = sorted(collect_tuples(networks.study_families(spark, source)))
    family_ids = [int(family[1:]) for _, family, _ in family_rows]
    assert family_ids == [0, 1, 2, 3, 3, 5, 6, 6]


@pytest.mark.parametrize(
    "name",
    [
        "completed_by_collaborator_class",
        "terminated_by_collaborator_class",
        "large_trial_interventions",
        "safety_issues_by_type",
        "non_safety_issues_by_type",
        "female_only_by_phase",
    ],
)
def test_counts_are_sorted_descending(spark, medium, name):
    counts = [count for _, count in collect_tuples(REPORTS[name](spark, medium))]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    "name, column",
    [
        ("drug_studies", "lead_sponsor_agency_class"),
        ("below_average_enrollment", "lead_sponsor_agency_class"),
        ("dual_safety_studies", "nct_number"),
    ],
)
def test_study_lists_are_sorted_ascending_nulls_first(spark, medium, name, column):
    values = [row[column] or "" for row in REPORTS[name](spark, medium).collect()]
    assert len(set(values)) > 1 and values == sorted(values)


def test_preview_skips_orphan_records(spark, caplog):
    orphans = [{"nct_number": "unknown", "intervention_type": "Drug"}] * 5000
    drug = {"nct_number": "S000", "intervention_type": "Drug"}
    drugs = [{**drug, "intervention_name": name} for name in "ba"]
    source = make_registry(spark, with_study_ids({}), interventions=[*orphans, *drugs])
    with caplog.at_level(logging.INFO, logger="trialhouse"):
        assert listings.drug_sponsors(spark, source, preview=1).count() == 2
    assert (
        '"intervention_name":"b"' in caplog.text
        and '"intervention_name":"a"' not in caplog.text
    )


def test_preview_is_exact_when_duplicates_follow_many_orphans(spark, caplog):
    orphans = [{"nct_number": "unknown", "intervention_type": "Drug"}] * 119
    duplicates = [{"nct_number": "A", "intervention_type": "Drug", "serialid": 500}] * 2
    studies = [{"nct_number": "A", "lead_sponsor_agency": name} for name in "abcd" * 3]
    with caplog.at_level(logging.INFO, logger="trialhouse"):
        listings.drug_sponsors(
            spark, make_registry(spark, studies, interventions=orphans + duplicates)
        )
    assert (
        "".join(re.findall('"lead_sponsor_agency":"(.)"', caplog.text))
        == "aaaaaabbbbbb"
    )


def test_dedup_breaks_ties_on_unselected_long_text_column(spark):
    versions = [
        ("A", "z", "All"),
        ("A", "b", "Male"),
        ("B", "z", None),
        ("B", None, "Female"),
    ]
    columns = ("nct_number", "eligibility_criteria", "eligibility_gender")
    source = make_registry(spark, [dict(zip(columns, version)) for version in versions])
    genders_df = source.curated("eligibility", "eligibility_gender")
    assert sorted(collect_tuples(genders_df)) == [("A", "Male"), ("B", None)]


def test_lookup_applies_filter_and_row_limit_parameters(spark):
    locations = [
        {"nct_number": key, "facility_name": name, "facility_city": city}
        for key, name, city in zip(
            ["B", None, "A", "C"], "bzac", ["Oslo", "Oslo", "oslo", "Oslo"]
        )
    ]
    result_df = lookups.lookup_locations(
        spark, make_registry(spark, locations=locations), city="Oslo", rows=2
    )
    assert collect_tuples(result_df) == [("z", "Oslo"), ("b", "Oslo")]


def test_removed_country_lookup_matches_within_comma_separated_list(spark):
    country_values = [
        "Guinea",
        "France, Guinea",
        "Papua New Guinea",
        "Guinea-Bissau, Peru",
        None,
    ]
    country_values.append("Guinea, People's Republic of")
    removed_countries = with_study_ids(
        *[{"country": value} for value in country_values]
    )
    source = make_registry(spark, removed_trial_location_countries=removed_countries)
    for exact_match, expected in [
        (False, country_values[:2]),
        (True, country_values[:1]),
    ]:
        result_df = lookups.lookup_removed_countries(
            spark, source, country="Guinea", alone=exact_match
        )
        assert [value for (value,) in collect_tuples(result_df, "country")] == expected


def test_citation_lookup_searches_both_reference_tables(spark):
    citations = with_study_ids(
        {"citation": lookups.UNPUBLISHED_MESSAGE},
        {"citation": "A made-up paper", "pmid": 7},
    )
    source = make_registry(
        spark, study_references=citations, results_reference=citations
    )
    matches = collect_tuples(
        lookups.lookup_citations(spark, source, pmid=7), "table_name", "nct_number"
    )
    assert matches == [("study_references", "S000"), ("results_reference", "S001")]


@pytest.mark.parametrize("layer, rows, orphans", [("modeled", 5, 3), ("curated", 3, 2)])
def test_audits_support_modeled_and_curated_layers(spark, layer, rows, orphans):
    contacts = [{"nct_number": key} for key in ("S000", "S000", "s000", None, None)]
    source = make_registry(spark, with_study_ids({}), contacts=contacts)
    audit_kwargs = {"tables": ["contacts"], "layer": layer}
    uniqueness_df = audits.audit_key_uniqueness(spark, source, **audit_kwargs)
    assert collect_tuples(uniqueness_df) == [("contacts", rows, 2, False)]
    assert collect_tuples(audits.audit_foreign_keys(spark, source, **audit_kwargs)) == [
        ("contacts", orphans)
    ]
    assert audits.audit_duplicate_keys(spark, source, **audit_kwargs).isEmpty() == (
        layer == "curated"
    )


def test_key_repair_is_suggested_only_for_unambiguous_match(spark):
    studies = [{"nct_number": key} for key in ("A1", "A1", "B1", "b1")]
    contacts = [{"nct_number": key} for key in ("A1", " a1", " a1", "B1 ", "C1", None)]
    repairs_df = audits.suggest_key_repairs(
        spark, make_registry(spark, studies, contacts=contacts)
    )
    assert collect_tuples(repairs_df) == [("contacts", " a1", "A1", 2)]

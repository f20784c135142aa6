"""Tests for criteria, progress, disclosure and withdrawals against hand-computed results."""

from datetime import datetime

from tests.support import assert_same_rows, make_registry, collect_tuples
from trialhouse.jobs.criteria import parse_eligibility_criteria
from trialhouse.plans import analyses, countries, innovation, progress


def rows(columns: str, *values: tuple) -> list[dict]:
    return [
        dict(zip(["nct_number", *columns.split()], row, strict=True)) for row in values
    ]


def test_splits_eligibility_criteria_on_bullets_blank_lines_and_headings(
    spark, warehouse
):
    text = (
        "adults\r\n only\n\tINCLUSION Criteria:\n-   consent\n  given\n- -5 kg\n\nno bullet\n"
        "exclusion criteria\nExclusion criteria::\n- consent given\n- consent given"
    )
    other_text = "Inclusion Criteria\n- consent given"
    studies = rows(
        "eligibility_criteria",
        ("A", text),
        ("A", "later"),
        ("B", other_text),
        ("C", " \n"),
    )
    for _ in range(2):
        criteria_df = parse_eligibility_criteria(
            spark, make_registry(spark, studies), warehouse
        )
    assert sorted(collect_tuples(criteria_df)) == [
        ("A", 1, None, "adults only", 1),
        ("A", 2, "inclusion", "consent given", 2),
        ("A", 3, "inclusion", "-5 kg", 1),
        ("A", 4, "inclusion", "no bullet", 1),
        ("A", 5, "exclusion", "Exclusion criteria::", 1),
        ("A", 6, "exclusion", "consent given", 1),
        ("A", 7, "exclusion", "consent given", 1),
        ("B", 1, "inclusion", "consent given", 2),
    ]


def test_condition_is_untreated_without_completed_late_phase_drug_study(spark):
    studies = rows(
        "condition phase overall_status",
        ("A", "Gout", "Phase 3", "Completed"),
        ("B", "Flu", "Phase 3", "Terminated"),
        ("C", " FLU", "Phase 4", "Completed"),
        ("D", "Pox", "Phase 2", "Completed"),
    )
    interventions = rows(
        "intervention_type", *zip("ABBCD", ["Drug", "Device", "Drug", "Device", "Drug"])
    )
    sponsors = rows("sponsor", ("B", "X"), ("B", "Y"), ("C", "Z"))
    source = make_registry(
        spark, studies, interventions=interventions, birds_eye=sponsors
    )
    assert sorted(collect_tuples(innovation.untreated_conditions(spark, source))) == [
        ("flu", 2, 1, 1, 2, True, 0.5),
        ("pox", 1, 1, 0, 0, False, 0.5),
    ]


def test_result_shares_count_each_distinct_result_once(spark):
    results = [("A", "Primary", "x"), ("A", "Primary", "y"), (None, "Primary", "x")]
    results.append(("A", None, "x"))
    source = make_registry(
        spark, clinical_results=rows("type title", *results, *results)
    )
    shares = collect_tuples(analyses.result_type_shares(spark, source))
    assert_same_rows(shares, [("Primary", 3, 1, 0.75), (None, 1, 1, 0.25)])


def test_drug_progression_uses_earliest_subsequent_study_in_next_phase(spark):
    trials = [
        ("x", 1, 5),
        ("x", 2, 5),
        ("x", 2, 9),
        ("y", 1, 1),
        ("y", 1, 2),
        (" Y", 2, 2),
    ]
    trials += [("z", 1, 1), ("z", 3, 9), ("Placebo", 1, 1)]
    studies, drugs = [], []
    for key, (drug, phase, day) in zip("ABCDEFGHI", trials):
        studies += rows(
            "phase start_date", (key, f"Phase {phase}", datetime(2010, 1, day, phase))
        )
        drugs += rows("intervention_type intervention_name", (key, "Drug", drug))
    source = make_registry(
        spark, studies, interventions=drugs, birds_eye=rows("", "B", "E")
    )
    assert sorted(collect_tuples(progress.drug_phase_progression(spark, source))) == [
        ("Phase 1", "other", 3, 2, 2 / 3, 2.5),
        ("Phase 2", "other", 1, 0, 0.0, None),
        ("Phase 2", "pharma", 1, 0, 0.0, None),
        ("Phase 3", "other", 1, 0, 0.0, None),
    ]


def test_ongoing_studies_are_censored_at_last_update(spark):
    outcomes = [
        ("Completed", 2),
        (None, 2),
        ("Terminated", 4),
        ("Recruiting", 6),
        ("Withdrawn", 2),
    ]
    studies = rows(
        "overall_status start_date completion_date last_changed_date",
        *[
            (key, status, datetime(2010, 1, 31), *[datetime(2010, month, 1)] * 2)
            for key, (status, month) in zip("ABCDE", outcomes)
        ],
    )
    assert_same_rows(
        collect_tuples(
            progress.time_to_trial_end(spark, make_registry(spark, studies))
        ),
        [
            ("other", 1, 4, 1, 0, 1, 0.75, 0.25, 0.0),
            ("other", 3, 2, 0, 1, 0, 0.375, 0.25, 0.375),
            ("other", 5, 1, 0, 0, 1, 0.375, 0.25, 0.375),
        ],
    )


def test_posted_results_or_publications_count_as_disclosure(spark):
    studies = rows(
        "lead_sponsor_agency overall_status enrollment",
        *[
            (key, name, "Completed", 10)
            for key, name in zip("ABC", ["Acme", " ACME", "acme"])
        ],
        ("D", "Acme", "Terminated", None),
        ("E", "Acme", "Recruiting", 10),
    )
    papers = rows("pmid", ("A", 7), ("B", 7), ("B", None))
    source = make_registry(
        spark, studies, clinical_results=rows("", "A"), results_reference=papers
    )
    assert sorted(
        collect_tuples(progress.results_disclosure_by_sponsor(spark, source))
    ) == [
        ("acme", "Completed", 3, 1, 2, 1, 1 / 3, 10, 1),
        ("acme", "Terminated", 1, 0, 0, 1, 1.0, 0, 0),
    ]


def test_country_still_listed_by_study_is_not_counted_as_withdrawal(spark):
    source = make_registry(
        spark,
        location_countries=rows(
            "country", ("A", "Congo, Korea, Republic of,, Congo"), (None, "Peru")
        ),
        removed_trial_location_countries=rows(
            "country",
            ("A", "Congo"),
            ("B", "Congo, Congo, The Democratic Republic of the"),
        ),
    )
    assert sorted(collect_tuples(countries.country_withdrawals(spark, source))) == [
        ("Congo", 1, 2, 1, 0.5),
        ("Congo, The Democratic Republic of the", 0, 1, 1, 1.0),
        ("Korea, Republic of", 1, 0, 0, 0.0),
    ]

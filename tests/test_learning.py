"""Tests for the ML models: holdout performance, data leakage and degenerate inputs."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_registry, run_sql, collect_tuples
from trialhouse import StagingFolder, StagingFrames
from trialhouse.learning.classifier import get_evaluation_metrics
from trialhouse.learning.portfolios import cluster_sponsor_portfolios
from trialhouse.learning.safety_flags import infer_safety_flags
from trialhouse.learning.termination import predict_termination
from trialhouse.schema import CORE_TABLES, STUDIES

STUDIES_SQL = """(
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)"""
NEWER_LABELS_SQL = f"""
    SELECT nct_number, CASE overall_status WHEN 'Terminated' THEN 1 WHEN 'Completed' THEN 0 END
    FROM {STUDIES_SQL}
    WHERE first_received_date >= '2014-01-01'
"""
PHASE_COUNTS_SQL = f"""
    SELECT lead_sponsor_agency AS sponsor, phase, count(*) AS studies
    FROM {STUDIES_SQL}
    WHERE sponsor IS NOT NULL AND phase IS NOT NULL
    GROUP BY ALL
"""


def area_under_roc(labels_and_scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly."""
    positive = np.array([score for label, score in labels_and_scores if label == 1])
    negative = np.sort([score for label, score in labels_and_scores if label == 0])
    ranks = negative.searchsorted(positive, "left") + negative.searchsorted(
        positive, "right"
    )
    return ranks.mean() / 2 / len(negative)


def staging_with_overrides(spark, folder, table, overrides) -> StagingFrames:
    staging_dfs = {
        name: StagingFolder(spark, folder).staging(name) for name in CORE_TABLES
    }
    return StagingFrames(
        {**staging_dfs, table: staging_dfs[table].withColumns(overrides)}
    )


def test_every_study_since_cutoff_gets_risk_score(spark, folder):
    predictions = collect_tuples(predict_termination(spark, folder))
    assert_same_rows(
        [row[:2] for row in predictions], run_sql(folder, NEWER_LABELS_SQL).fetchall()
    )
    assert all(0 <= risk <= 1 for _, _, risk in predictions)


@pytest.mark.parametrize("size, least", [("medium", 0.58), ("large", 0.65)])
def test_termination_model_meets_minimum_holdout_auc(spark, request, size, least):
    predictions_df = predict_termination(spark, request.getfixturevalue(size))
    auc = area_under_roc(collect_tuples(predictions_df, "label", "risk"))
    assert auc >= least
    assert get_evaluation_metrics(predictions_df).area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_termination_model_has_no_target_leakage(spark, medium):
    is_holdout = F.col("first_received_date") >= "2014-01-01"
    overrides = {
        "overall_status": F.when(is_holdout, "Terminated").otherwise(
            F.col("overall_status")
        ),
        "enrollment": F.col("serialid"),
        "enrollment_type": F.lit("Actual"),
        "completion_date": F.col("start_date"),
    }
    actual_df = predict_termination(
        spark, staging_with_overrides(spark, medium, STUDIES, overrides)
    )
    expected = dict(
        collect_tuples(predict_termination(spark, medium), "nct_number", "risk")
    )
    assert dict(collect_tuples(actual_df, "nct_number", "risk")) == pytest.approx(
        expected, abs=1e-9
    )


def test_single_class_training_predicts_smoothed_base_rate(spark):
    studies = [
        {
            "nct_number": key,
            "overall_status": "Completed",
            "first_received_date": received,
        }
        for key, received in zip(
            "ABC", [datetime(year, 1, 1) for year in (2010, 2011, 2014)]
        )
    ]
    assert collect_tuples(
        predict_termination(spark, make_registry(spark, studies))
    ) == [("C", 0, 0.25)]


def test_every_primary_outcome_gets_one_flag(spark, folder):
    flags = collect_tuples(infer_safety_flags(spark, folder))
    outcomes_sql = (
        "SELECT DISTINCT serialid, nct_number, safety_issue FROM primary_outcomes"
    )
    assert_same_rows(
        [row[:3] for row in flags], run_sql(folder, outcomes_sql).fetchall()
    )
    measures_sql = "SELECT serialid, lower(trim(measure)) FROM primary_outcomes"
    measures = dict(run_sql(folder, measures_sql).fetchall())
    probability_by_measure = {}
    for serial_id, _, reported_flag, probability, imputed_flag in flags:
        assert 0 <= probability <= 1
        assert imputed_flag == (
            probability >= 0.5 if reported_flag is None else reported_flag
        )
        assert (
            probability_by_measure.setdefault(measures[serial_id], probability)
            == probability
        )


def test_safety_model_predicts_holdout_flags_without_label_leakage(spark, medium):
    flags_df = infer_safety_flags(spark, medium)
    assert (
        area_under_roc(collect_tuples(flags_df, "safety_issue", "probability")) >= 0.82
    )
    assert get_evaluation_metrics(flags_df).area_under_roc >= 0.82
    flipped = staging_with_overrides(
        spark, medium, "primary_outcomes", {"safety_issue": ~F.col("safety_issue")}
    )
    probabilities = dict(
        collect_tuples(infer_safety_flags(spark, flipped), "serialid", "probability")
    )
    assert probabilities == pytest.approx(
        dict(collect_tuples(flags_df, "serialid", "probability")), abs=1e-9
    )


def test_sponsors_are_assigned_to_nearest_centroid(spark, folder):
    counts = run_sql(folder, PHASE_COUNTS_SQL).df()
    counts = counts.pivot(index="sponsor", columns="phase", values="studies").fillna(0)
    counts = counts[counts.sum(axis=1) >= 5]
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(cluster_sponsor_portfolios(spark, folder))
    }
    assert set(actual) == set(counts.index)
    if not actual:
        return

    totals, labels, distances = map(
        np.array, zip(*[actual[sponsor] for sponsor in counts.index])
    )
    profiles = counts.to_numpy() / totals[:, None]
    assert totals.tolist() == counts.sum(axis=1).tolist()
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assigned_centroids = np.array([centroids[label] for label in labels])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - assigned_centroids, axis=1), abs=1e-6
    )
    min_distances = np.min(
        [np.linalg.norm(profiles - c, axis=1) for c in centroids.values()], axis=0
    )
    assert np.mean(distances <= min_distances + 1e-6) >= 0.95
    if len(actual) >= 50:
        assert set(labels) == set(range(5))
        assert np.sum(distances**2) <= 0.6 * np.sum(
            (profiles - profiles.mean(axis=0)) ** 2
        )


@pytest.mark.parametrize("phases", [1, 100])
def test_identical_profiles_share_cluster_regardless_of_phase_cardinality(
    spark, phases
):
    studies = [
        {
            "nct_number": f"{sponsor}{n}",
            "lead_sponsor_agency": sponsor,
            "phase": f"P{n % phases}",
        }
        for sponsor in "AB"
        for n in range(100)
    ]
    clustered_df = cluster_sponsor_portfolios(spark, make_registry(spark, studies))
    assignments = collect_tuples(clustered_df, "cluster", "distance")
    assert assignments[0][0] == assignments[1][0]
    assert [distance for _, distance in assignments] == pytest.approx([0, 0], abs=1e-6)


def test_rare_phases_separate_sponsors_at_high_cardinality(spark):
    portfolios = [[f"common {n}" for n in range(64)]] * 40
    portfolios += [[f"rare {group}"] * 5 for group in range(4)] * 3
    studies = [
        {
            "nct_number": f"{sponsor}/{n}",
            "lead_sponsor_agency": str(sponsor),
            "phase": phase,
        }
        for sponsor, phases in enumerate(portfolios)
        for n, phase in enumerate(phases)
    ]
    assignments = cluster_sponsor_portfolios(
        spark, make_registry(spark, studies)
    ).collect()
    assert len({row.cluster for row in assignments}) == 5
    assert max(row.distance for row in assignments) < 1e-6

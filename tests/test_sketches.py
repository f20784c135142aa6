"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, collect_tuples
from trialhouse import StagingFrames
from trialhouse.plans import sketches
from trialhouse.schema import CORE_TABLES

ENROLLMENTS_SQL = """
    SELECT if(nct_number IN (SELECT nct_number FROM birds_eye), 'pharma', 'other') AS cohort, phase,
           list(enrollment ORDER BY enrollment)
    FROM (
        SELECT * FROM clinical_studies_main
        QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
    )
    WHERE enrollment IS NOT NULL
    GROUP BY cohort, phase
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_key_counts_are_within_five_percent(spark, folder):
    key_queries = {table: f"SELECT nct_number FROM {table}" for table in CORE_TABLES}
    key_queries["all"] = " UNION ALL ".join(key_queries.values())
    estimates = collect_tuples(sketches.approx_key_counts(spark, folder))
    assert sorted(name for name, _, _ in estimates) == sorted(key_queries)
    for name, row_count, approx_key_count in estimates:
        exact_sql = (
            f"SELECT count(*), count(DISTINCT nct_number) FROM ({key_queries[name]})"
        )
        [(exact_row_count, exact_key_count)] = run_sql(folder, exact_sql).fetchall()
        assert row_count == exact_row_count
        assert abs(approx_key_count - exact_key_count) <= max(2, 0.05 * exact_key_count)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    enrollments_by_group = {
        row[:2]: row[2] for row in run_sql(folder, ENROLLMENTS_SQL).fetchall()
    }
    estimates = collect_tuples(sketches.approx_enrollment_quantiles(spark, folder))
    assert len(estimates) == len(enrollments_by_group)
    for cohort, phase, study_count, *quantiles in estimates:
        enrollments = enrollments_by_group[cohort, phase]
        assert study_count == len(enrollments) and quantiles == sorted(quantiles)
        for probability, value in zip([0.25, 0.5, 0.75, 0.95], quantiles):
            min_rank = bisect_left(enrollments, value) + 1
            max_rank = bisect_right(enrollments, value)
            tolerance = 0.01 * study_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * study_count
                <= max_rank + tolerance
            )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, folder
):
    result_rows = collect_tuples(sketches.approx_frequent_values(spark, folder))
    for table, columns in sketches.SKEW_PRONE_COLUMNS.items():
        for column in columns:
            counts_sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
            exact_counts = dict(run_sql(folder, counts_sql).fetchall())
            total = sum(exact_counts.values())
            estimates = {
                row[2]: row[3:] for row in result_rows if row[:2] == (table, column)
            }
            assert {
                value for value, count in exact_counts.items() if count > 0.01 * total
            } <= set(estimates)
            for value, (non_null_count, estimate) in estimates.items():
                assert non_null_count == total and exact_counts[value] >= 0.005 * total
                assert abs(estimate - exact_counts[value]) <= 0.005 * total


def test_detects_value_just_above_threshold_among_nulls_and_rare_values(spark):
    row_id = F.col("id")
    value_col = F.when(row_id < 2_020, "common").when(
        row_id < 200_000, row_id.cast("string")
    )
    source = StagingFrames(
        {"t": spark.range(3_000_000).repartition(16).select(value_col.alias("c"))}
    )
    result_df = sketches.approx_frequent_values(spark, source, columns={"t": ["c"]})
    [(value, non_null_count, estimate)] = collect_tuples(
        result_df, "value", "filled_rows", "approx_rows"
    )
    assert (value, non_null_count) == ("common", 200_000) and abs(
        estimate - 2_020
    ) <= 1_000

"""Tests that query plans scale to large and skewed data."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import settings
from trialhouse import StagingFolder, Warehouse
from trialhouse.jobs import curate
from trialhouse.operators.joins import salted_join, adaptive_skew_join
from trialhouse.operators.ranking import keep_first_per_key
from trialhouse.plans import listings
from trialhouse.reports import REPORTS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    return spark.range(90_000, numPartitions=8).select(key.alias("key"), "id")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_unbounded_broadcasts_and_python_udfs(
    spark, small, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(REPORTS[name](spark, small))
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|ExistingRDD|collect_list", plan
    )
    broadcast_subplans = [
        branch.split("FileScan")[0] for branch in plan.split("BroadcastExchange")[1:]
    ]
    assert all(
        "TakeOrderedAndProject(limit=" in subplan for subplan in broadcast_subplans
    )


@pytest.mark.parametrize(
    "name",
    [
        "completed_by_collaborator_class",
        "large_trial_interventions",
        "female_only_by_phase",
        "drug_studies",
        "dual_safety_studies",
        "reconcile_datasets",
    ],
)
def test_rows_are_deduplicated_before_shuffle_on_study_key(spark, small, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan_nodes = get_physical_plan(REPORTS[name](spark, small)).splitlines()
    shuffle_inputs = [
        child
        for node, child in pairwise(plan_nodes)
        if "hashpartitioning(nct_number" in node
    ]
    assert shuffle_inputs and all("WindowGroupLimit" in node for node in shuffle_inputs)


def test_adaptive_skew_join_splits_hot_key_between_dedup_and_aggregation(spark, skewed):
    lookup_df = keep_first_per_key(skewed, ["key"], [F.asc("id")]).toDF("key", "first")
    totals_df = (
        adaptive_skew_join(skewed, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("first"))
    )
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(totals_df)


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_exact_duplicates_across_partitions(
    spark, skewed, hot_side, how
):
    join_inputs = [skewed.select("key").coalesce(1), skewed.select("key").distinct()]
    left_df, right_df = join_inputs if hot_side == "left" else reversed(join_inputs)
    with settings(spark, {**SKEW_JOIN_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(left_df, right_df, "key", how, rows_per_slice=2000)
        counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000
    plan_nodes = get_physical_plan(joined_df).splitlines()
    salt_inputs = [
        child for node, child in pairwise(plan_nodes) if "monotonically" in node
    ]
    assert len(salt_inputs) == 2 and all("Sort" in node for node in salt_inputs)


def test_salted_join_spreads_high_fanout_key_across_partitions(spark):
    df = spark.createDataFrame([("hot",)] * 900, "key string").coalesce(1)
    joined_df = salted_join(
        df, df.withColumn("other", F.lit(1)), "key", rows_per_slice=1000
    )
    counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 900 * 900 and max(partition_sizes) < 900 * 300


def test_semi_join_filters_studies_before_dedup(spark, small):
    plan = get_physical_plan(REPORTS["dual_safety_studies"](spark, small))
    assert re.search(
        r"hashpartitioning\(nct_number.*\n.*WindowGroupLimit(?s:.*)LeftSemi", plan
    )


@pytest.mark.parametrize("name", ["gender_by_sponsor_class", "female_only_by_phase"])
def test_gender_reports_null_out_criteria_before_shuffle(spark, small, name):
    plan = get_physical_plan(REPORTS[name](spark, small))
    nulled_criteria_pattern = (
        r"Sort .*\n.*THEN eligibility_criteria#\d+ END AS .*\n.*BroadcastHashJoin"
    )
    assert re.search(nulled_criteria_pattern, plan)


def test_duplicate_audit_counts_all_tables_by_hash_in_one_shuffle(spark, small):
    plan = get_physical_plan(REPORTS["audit_duplicate_records"](spark, small))
    assert plan.count("Exchange") == 2 and re.search(
        r"sha2\(.*eligibility_criteria", plan
    )


def test_preview_filters_inputs_to_previewed_studies(spark, small):
    plan = get_physical_plan(
        listings.LISTINGS["drug_sponsors"](StagingFolder(spark, small)).preview(12)
    )
    assert "hashpartitioning" not in plan and plan.count("INSET") >= 2


def test_salted_join_handles_many_hot_keys(spark):
    left_df = spark.range(36_000, numPartitions=1).selectExpr(
        "string(id % 12000) AS key", "id"
    )
    joined_df = salted_join(
        left_df, left_df.select("key").distinct(), "key", rows_per_slice=1
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).collect()
    assert len(key_partitions) == 36_000 and len(set(key_partitions)) > 12_000 * 2.55


def test_lookup_uses_predicate_pushdown_without_shuffle(spark, small):
    plan = get_physical_plan(REPORTS["lookup_locations"](spark, small))
    assert "EqualTo(facility_city,Houston)" in plan and "Exchange" not in plan
    assert "struct<nct_number:string,facility_name:string,facility_city:string>" in plan


def test_report_prunes_unused_columns(spark, small):
    plan = get_physical_plan(REPORTS["completed_by_collaborator_class"](spark, small))
    assert (
        "ReadSchema: struct<nct_number:string,overall_status:string,serialid:bigint>"
        in plan
    )


def test_bucketed_tables_join_without_a_shuffle(spark, small, tmp_path):
    warehouse = Warehouse(spark, tmp_path, buckets=4)
    assert len(curate.dedup_studies(spark, small, warehouse).inputFiles()) == 4
    curate.dedup_collaborators(spark, small, warehouse)
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            REPORTS["completed_by_collaborator_class"](spark, warehouse)
        )
    assert "Join" in plan and "hashpartitioning(nct_number" not in plan

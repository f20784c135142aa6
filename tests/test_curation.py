"""Tests for modeling and deduplication."""

import gzip
import json
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, make_registry, settings, collect_tuples
from trialhouse import StagingFolder
from trialhouse.jobs import curate, first_build, model
from trialhouse.layers import to_curated
from trialhouse.schema import MODELS, STUDIES
from trialhouse.sources.warehouse import TableExistsError


def read_dump(spark, warehouse, table, label):
    lines = spark.read.text(warehouse.path("dumps", table, label)).collect()
    return [json.loads(line.value) for line in lines]


def test_dedup_keeps_one_row_without_merging_columns(spark):
    source = make_registry(
        spark,
        locations=[
            {
                "nct_number": "A",
                "serialid": 2**40,
                "facility_city": "Later",
                "facility_zip": "1",
            },
            {"nct_number": "A", "serialid": 7, "facility_zip": "02115"},
        ],
    )
    curated_df = source.curated(
        "locations", "facility_city", "facility_zip", "serialid"
    )
    assert collect_tuples(curated_df) == [("A", None, "02115", 7)]


def test_dedup_matches_keys_exactly_and_treats_nulls_as_equal(spark):
    keys = ["A", "A", "a", " A", None, None]
    source = make_registry(spark, contacts=[{"nct_number": key} for key in keys])
    actual = collect_tuples(source.curated("contacts"), "nct_number", "serialid")
    assert_same_rows(actual, [("A", 1), ("a", 3), (" A", 4), (None, 5)])


@pytest.mark.parametrize("table", MODELS)
def test_curation_is_invariant_to_row_order_and_duplicates(spark, awkward, table):
    modeled_df = StagingFolder(spark, awkward).modeled(table)
    curated_df = to_curated(modeled_df, table)
    recurated_df = to_curated(curated_df.union(modeled_df).repartition(5), table)
    assert_same_rows(collect_tuples(recurated_df), collect_tuples(curated_df))


@pytest.mark.parametrize("table", ["eligibility", "birds_eye", "collaborators"])
def test_column_pruning_does_not_change_curated_rows(spark, awkward, table):
    source = StagingFolder(spark, awkward)
    for column in MODELS[table].columns[1:]:
        expected = collect_tuples(source.curated(table), "nct_number", column)
        assert_same_rows(collect_tuples(source.curated(table, column)), expected)


def test_record_grain_keeps_first_occurrence_of_each_record(spark):
    arms = [
        {"nct_number": "A", "arm_group_label": label, "description": description}
        for label, description in [("x", "first"), ("y", "second"), ("x", "third")]
    ]
    curated_df = curate.curate_records(
        spark, make_registry(spark, arm_groups=arms), "arm_groups"
    )
    assert sorted(collect_tuples(curated_df, "description")) == [
        ("first",),
        ("second",),
    ]


def test_record_grain_keeps_one_version_per_study(spark):
    versions = [
        {"nct_number": "A", "overall_status": s} for s in ["Recruiting", "Completed"]
    ]
    curated_df = curate.curate_records(spark, make_registry(spark, versions), STUDIES)
    assert collect_tuples(curated_df, "overall_status") == [("Recruiting",)]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_dates_do_not_depend_on_session_time_zone(spark, zone):
    source = make_registry(
        spark, [{"nct_number": "A", "start_date": datetime(2010, 1, 2, 23, 30)}]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert collect_tuples(model.model_studies(spark, source), "start_date") == [
            (date(2010, 1, 2),)
        ]


def test_dumps_contain_one_json_record_per_line(spark, warehouse):
    outcomes = [{"nct_number": "A", "description": "two\nlines"}, {"nct_number": "A"}]
    for _ in range(2):
        curate.dedup_primary_outcomes(
            spark, make_registry(spark, primary_outcomes=outcomes), warehouse
        )
    assert len(read_dump(spark, warehouse, "primary_outcomes", "input")) == 2
    null_row = dict.fromkeys(MODELS["primary_outcomes"].columns)
    expected_row = {**null_row, **outcomes[0], "serialid": 1}
    assert read_dump(spark, warehouse, "primary_outcomes", "output") == [expected_row]
    assert warehouse.curated("primary_outcomes").count() == 1


def test_large_dump_is_split_into_gzip_files_without_data_loss(
    spark, warehouse, tmp_path
):
    df = spark.range(150_000, numPartitions=1).selectExpr(
        "id", "'Completed' AS overall_status"
    )
    warehouse.dump(STUDIES, "input", df)
    parts = [path.read_bytes() for path in sorted(tmp_path.rglob("part-*"))]
    decompressed = b"".join(map(gzip.decompress, parts))
    expected = [
        {"id": row_id, "overall_status": "Completed"} for row_id in range(150_000)
    ]
    assert list(map(json.loads, decompressed.splitlines())) == expected
    assert len(parts) == 2 and sum(map(len, parts)) < len(decompressed) / 5


def test_dedup_sample_uses_same_rows_for_result_and_dumps(spark, folder, warehouse):
    result_df = curate.dedup_sample(spark, folder, warehouse)
    sampled_rows = read_dump(spark, warehouse, "locations", "trial_input")
    staging_rows = collect_tuples(StagingFolder(spark, folder).staging("locations"))
    assert len(sampled_rows) == min(50, len(staging_rows))
    assert {tuple(row.values()) for row in sampled_rows} <= set(staging_rows)

    expected = []
    for key in {row["nct_number"] for row in sampled_rows}:
        group = [row for row in sampled_rows if row["nct_number"] == key]
        expected.append(
            (*min(group, key=lambda row: row["serialid"]).values(), len(group))
        )
    assert_same_rows(collect_tuples(result_df), expected)
    output_rows = read_dump(spark, warehouse, "locations", "trial_output")
    assert_same_rows([tuple(row.values()) for row in output_rows], expected)
    assert not warehouse.exists("curated", "locations")


@pytest.mark.parametrize("table", [STUDIES, "eligibility", "birds_eye"])
def test_dedup_sample_supports_any_table(spark, small, table):
    result_df = curate.dedup_sample(spark, small, table=table, rows=10)
    assert result_df.columns == [*MODELS[table].columns, "source_rows"]
    assert sum(count for (count,) in collect_tuples(result_df, "source_rows")) == 10


def test_contact_full_table_is_never_overwritten(spark, warehouse):
    model.model_contact_full(
        spark, make_registry(spark, contacts=[{"phone_ext": "007"}]), warehouse
    )
    with pytest.raises(TableExistsError):
        model.model_contact_full(
            spark, make_registry(spark, contacts=[{"phone_ext": "1"}]), warehouse
        )
    assert collect_tuples(warehouse.modeled("contact_full"), "phone_ext") == [("007",)]


def test_first_build_writes_nothing_if_any_table_exists(spark, small, warehouse):
    model.model_locations(spark, small, warehouse)
    with pytest.raises(TableExistsError):
        first_build.model_and_verify_registry(spark, small, warehouse)
    assert not warehouse.exists("modeled", STUDIES)

"""Tests for versioned tables and merging study updates."""

import random
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_staging_df, collect_tuples
from trialhouse.jobs.merge import open_current_studies, load_base, merge_updates
from trialhouse.schema import STUDIES
from trialhouse.sources.versioned import AppendTable, SnapshotTable, UpsertTable
from trialhouse.sources.warehouse import TableExistsError

KEY_VALUE_SCHEMA = StructType().add("key", "string").add("value", "long")
RESULT_COLUMNS = ["nct_number", "overall_status", "action", "previous_status"]


def make_study_versions(spark, *rows):
    records = [
        {
            "nct_number": nct_number,
            "overall_status": status,
            "last_changed_date": year and datetime(year, 1, 1),
            "serialid": serial_id,
        }
        for nct_number, status, year, serial_id in rows
    ]
    return create_staging_df(spark, STUDIES, records)


@pytest.fixture
def table(spark, warehouse):
    table = open_current_studies(spark, warehouse)
    base_rows = [
        ("A", "Undated", None, 9),
        ("A", "Recruiting", 2010, 1),
        ("B", "Completed", None, 2),
    ]
    load_base(table, make_study_versions(spark, *base_rows))
    return table


def test_merge_replaces_whole_rows_and_is_idempotent(spark, table):
    updates_df = make_study_versions(
        spark, ("A", "Tied", 2019, 3), ("A", None, 2019, 4), ("C", "New", 2019, 5)
    )
    expected = [
        ("A", None, "updated", "Recruiting"),
        ("B", "Completed", "kept", None),
        ("C", "New", "inserted", None),
    ]
    assert merge_updates(table, updates_df).count() == 2
    assert_same_rows(collect_tuples(table.read(), *RESULT_COLUMNS), expected)
    assert merge_updates(table, updates_df).count() == 0
    assert_same_rows(collect_tuples(table.read(), *RESULT_COLUMNS), expected)


def test_merge_applies_only_newer_versions(spark, table):
    late_rows = [
        ("A", "Older", 2009, 50),
        ("A", "Undated", None, 51),
        ("B", "Later listed", None, 52),
    ]
    changes_df = merge_updates(table, make_study_versions(spark, *late_rows))
    assert collect_tuples(changes_df, *RESULT_COLUMNS) == [
        ("B", "Later listed", "updated", "Completed")
    ]


def test_failed_merge_leaves_table_unchanged(spark, table):
    rows_before = collect_tuples(table.read())
    updates_df = make_study_versions(
        spark, ("A", "Completed", 2019, 3), ("C", "New", 2019, 4)
    )
    failing_expr = F.when(
        F.col("nct_number") == "C", F.raise_error("stopped")
    ).otherwise("Completed")
    with pytest.raises(Exception, match="stopped"):
        merge_updates(
            table, updates_df.repartition(2).withColumn("overall_status", failing_expr)
        )
    assert_same_rows(collect_tuples(table.read()), rows_before)
    merge_updates(table, updates_df)
    assert table.read().count() == 3


def test_load_base_fails_if_table_exists(spark, table):
    with pytest.raises(TableExistsError):
        load_base(table, make_study_versions(spark))


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    rng, expected = random.Random(3), {}
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3
    )
    assert collect_tuples(table.read()) == []
    for step in range(8):
        changes = {
            key: step for key in rng.sample([None, "", *"abcdef"], rng.randrange(5))
        }
        table.write(
            step, spark.createDataFrame(list(changes.items()), KEY_VALUE_SCHEMA)
        )
        expected.update(changes)
        assert_same_rows(collect_tuples(table.read()), list(expected.items()))
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {"compacted-0000000006", "step-0000000007"}

    # Directories older than the latest compaction are no longer needed to read the table.
    retained_dir = tmp_path / "after_expiry"
    for step_dir in tmp_path.glob("*-000000000[67]"):
        shutil.copytree(step_dir, retained_dir / step_dir.name)
    reopened = UpsertTable(spark, str(retained_dir), KEY_VALUE_SCHEMA, ["key"])
    assert reopened.next_step() == 8
    assert_same_rows(collect_tuples(reopened.read()), list(expected.items()))


@pytest.mark.parametrize(
    "kind, expected", [(AppendTable, [0, 1]), (SnapshotTable, [1])]
)
def test_ignores_uncommitted_and_replayed_steps(spark, tmp_path, kind, expected):
    def make_df(value):
        return spark.createDataFrame([("k", value)], KEY_VALUE_SCHEMA)

    table = kind(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.write(0, make_df(0))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_df(99).write.options(**no_success_marker).parquet(
        str(tmp_path / "step-0000000001")
    )
    assert collect_tuples(table.read(), "value") == [(0,)]

    table.write(1, make_df(1))
    table.write(1, make_df(98))
    assert (
        sorted(value for (value,) in collect_tuples(table.read(), "value")) == expected
    )
    with pytest.raises(ValueError, match="lacks the steps"):
        table.write(5, make_df(5))


def test_append_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), spark.range(0).schema.toNullable(), compact_after=2
    )
    for step in range(5):
        table.write(step, spark.range(step, step + 1))
        assert sorted(collect_tuples(table.read())) == [(i,) for i in range(step + 1)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3

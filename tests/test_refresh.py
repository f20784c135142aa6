"""Tests for the warehouse refresh and for resuming a failed refresh."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_tuples
from trialhouse import StagingFolder
from trialhouse.jobs import refresh
from trialhouse.jobs.refresh import RefreshError, refresh_status, refresh_warehouse
from trialhouse.plans import audits, lookups
from trialhouse.schema import (
    CORE_TABLES,
    LIST_TABLES,
    MODELS,
    REGISTRY_TABLES,
    STAGING_SCHEMAS,
    STUDIES,
)
from trialhouse.sources.extracts import write_extract
from trialhouse.sources.warehouse import TableMissingError

TEST_TABLES = ["collaborators", "arm_groups"]
COLLABORATORS_CSV = (
    "nct_number,collaborator_agency,collaborator_agency_class,serialid\nA,{},NIH,1\n"
)
ARMS_CSV = "nct_number,arm_group_label,arm_group_type,description,serialid\nA,{},,,1\nA,z,,,2\n"
# Ends with a synthetic truncated record.
MALFORMED_ARMS_CSV = ARMS_CSV.format("broken") + "B,cut off\n"


@pytest.fixture
def extracts(tmp_path):
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    (extracts_dir / "collaborators.csv").write_text(COLLABORATORS_CSV.format("old"))
    (extracts_dir / "arm_groups.csv").write_text(ARMS_CSV.format("old"))
    return extracts_dir


def finished_runs(spark, warehouse) -> dict:
    status = collect_tuples(
        refresh_status(spark, warehouse), "table_name", "layer", "finished_in_run"
    )
    return {
        table: [run for name, _, run in status if name == table]
        for table, _, _ in status
    }


def get_file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_refresh_writes_all_layers_and_is_idempotent(spark, small, tmp_path, warehouse):
    source = StagingFolder(spark, small)
    for table in CORE_TABLES:
        write_extract(source.staging(table), str(tmp_path / "csv" / table))
    first_inventory = collect_tuples(
        refresh_warehouse(spark, tmp_path / "csv", warehouse)
    )
    assert len(first_inventory) == 38
    row_count = source.staging(STUDIES).count()
    key_count = source.keys(STUDIES).count()
    assert ("staging", STUDIES, 43, row_count, key_count) in first_inventory
    assert_same_rows(
        collect_tuples(refresh_warehouse(spark, tmp_path / "csv", warehouse)),
        first_inventory,
    )
    for table in MODELS:
        assert_same_rows(
            collect_tuples(warehouse.curated(table)),
            collect_tuples(source.curated(table)),
        )


def test_failed_table_does_not_block_others_and_can_be_resumed(
    spark, extracts, warehouse, tmp_path
):
    (extracts / "arm_groups.csv").write_text(MALFORMED_ARMS_CSV)
    with pytest.raises(RefreshError) as exc_info:
        refresh_warehouse(spark, extracts, warehouse, TEST_TABLES)
    assert list(exc_info.value.failures) == ["arm_groups"]
    assert finished_runs(spark, warehouse) == {"collaborators": [1, 1, 1]}
    assert not warehouse.exists("modeled", "arm_groups")
    mtimes_before = get_file_mtimes(
        tmp_path / "warehouse" / "curated" / "collaborators"
    )

    (extracts / "arm_groups.csv").write_text(ARMS_CSV.format("mended"))
    refresh_warehouse(spark, extracts, tmp_path / "warehouse", TEST_TABLES, resume=True)
    assert finished_runs(spark, warehouse) == {
        "collaborators": [1, 1, 1],
        "arm_groups": [2, 2, 2],
    }
    assert (
        get_file_mtimes(tmp_path / "warehouse" / "curated" / "collaborators")
        == mtimes_before
    )
    assert collect_tuples(warehouse.curated("arm_groups", "arm_group_label")) == [
        ("A", "mended")
    ]


def test_resume_rebuilds_stale_tables_from_previous_refresh(spark, extracts, warehouse):
    refresh_warehouse(spark, extracts, warehouse, TEST_TABLES)
    (extracts / "arm_groups.csv").write_text(MALFORMED_ARMS_CSV)
    with pytest.raises(RefreshError):
        refresh_warehouse(spark, extracts, warehouse, TEST_TABLES)
    assert sorted(
        collect_tuples(warehouse.staging("arm_groups"), "arm_group_label")
    ) == [("old",), ("z",)]
    assert collect_tuples(warehouse.curated("arm_groups", "arm_group_label")) == [
        ("A", "old")
    ]

    (extracts / "arm_groups.csv").write_text(ARMS_CSV.format("new"))
    refresh_warehouse(spark, extracts, warehouse, TEST_TABLES, resume=True)
    assert finished_runs(spark, warehouse) == {
        "collaborators": [2, 2, 2],
        "arm_groups": [3, 3, 3],
    }
    assert collect_tuples(warehouse.curated("arm_groups", "arm_group_label")) == [
        ("A", "new")
    ]


def test_resume_rewrites_partially_written_table(
    spark, extracts, warehouse, tmp_path, monkeypatch
):
    def fail_during_write(spark, source, table, target):
        failing_df = source.staging(table).filter(F.raise_error("stopped").isNull())
        with pytest.raises(Exception, match="stopped"):
            target.replace("modeled", table, failing_df, MODELS[table].schema)
        # Simulate a partial file left behind by the failed job.
        [uncommitted_dir] = (tmp_path / "warehouse" / "modeled" / table).glob(
            "version-*"
        )
        (uncommitted_dir / "part-00000.parquet").write_bytes(b"PAR1")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RefreshError):
        patch.setattr(refresh, "model_table", fail_during_write)
        refresh_warehouse(spark, extracts, warehouse, ["arm_groups"])
    assert list((tmp_path / "warehouse" / "modeled" / "arm_groups").glob("*/*.parquet"))
    with pytest.raises(TableMissingError):
        warehouse.modeled("arm_groups")

    refresh_warehouse(spark, extracts, warehouse, ["arm_groups"], resume=True)
    assert finished_runs(spark, warehouse) == {"arm_groups": [1, 2, 2]}
    assert warehouse.modeled("arm_groups").count() == 2


def test_refresh_writes_dedup_dumps_only_when_enabled(spark, extracts, warehouse):
    for run, (dumps, pre_dedup_count, post_dedup_count) in enumerate(
        [(False, None, None), (True, 2, 1)], start=1
    ):
        refresh_warehouse(spark, extracts, warehouse, ["arm_groups"], dumps=dumps)
        assert sorted(
            collect_tuples(refresh.build_table_inventory(spark, warehouse))
        ) == [
            ("curated", "arm_groups", run, 1, 1, post_dedup_count),
            ("modeled", "arm_groups", run, 2, 1, pre_dedup_count),
            ("staging", "arm_groups", run, 2, 1, None),
        ]


def test_loads_and_audits_all_fourteen_child_tables(spark, tmp_path, warehouse):
    for table in (*REGISTRY_TABLES, *LIST_TABLES):
        columns = STAGING_SCHEMAS[table].names
        keys = {STUDIES: "AAB", "results_reference": ["A", "A", "B", "a", ""]}.get(
            table, []
        )
        records = [f"{key}{',' * (len(columns) - 1)}1" for key in keys]
        (tmp_path / f"{table}.csv").write_text("\n".join([",".join(columns), *records]))
    audit_rows = collect_tuples(
        refresh.load_and_audit_registry(spark, tmp_path, warehouse)
    )
    assert len(audit_rows) == 14
    assert [row for row in audit_rows if any(row[1:])] == [
        ("results_reference", 5, 2, 2, 2)
    ]
    orphan_counts = collect_tuples(audits.audit_foreign_keys(spark, warehouse))
    assert_same_rows(orphan_counts, [(row[0], row[2]) for row in audit_rows])


def test_unmodeled_extracts_are_staged_for_lookups(spark, extracts, warehouse):
    (extracts / "Registry-LocationCountries.csv").write_text(
        'NCT Number,Country,Serial ID\nA,China,1\nB,"China, Japan",2\n'
    )
    inventory_df = refresh_warehouse(spark, extracts, warehouse, ["location_countries"])
    assert collect_tuples(inventory_df) == [("staging", "location_countries", 3, 2, 2)]
    assert collect_tuples(lookups.lookup_location_countries(spark, warehouse)) == [
        ("A", "China", 1)
    ]


def test_pharma_trials_ingestion_audits_keys_in_each_layer(spark, extracts):
    (extracts / "Firms-BirdsEye-Data.csv").write_text(
        "NCT,Sponsor,Title,Summary,Start_Year,Start_Month,Phase,Enrollment,Status,Condition\n"
        "A,X,t,s,2001,1,,5,,\nA,Y,t,s,2001,1,,5,,\nB,X,t,s,2002,2,,6,,\n"
    )
    audit_df = refresh.ingest_pharma_trials(spark, extracts)
    assert_same_rows(
        collect_tuples(audit_df, "layer", "row_count", "key_count", "repeated_keys"),
        [("staging", 3, 2, 1), ("modeled", 3, 2, 1), ("curated", 2, 2, 0)],
    )


def test_refresh_rejects_unknown_table(spark, extracts, warehouse):
    with pytest.raises(ValueError, match="no such extracts"):
        refresh_warehouse(spark, extracts, warehouse, ["arms"])

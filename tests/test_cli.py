"""Tests for the command-line interface."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from trialhouse import StagingFolder
from trialhouse.cli import main
from trialhouse.reports import REPORTS
from trialhouse.schema import STUDIES
from trialhouse.sources.extracts import write_extract
from trialhouse.streaming.counts import monthly_registrations, status_counts
from trialhouse.streaming.interventions import quarantined_interventions
from trialhouse.streaming.locations import curated_locations


def test_reports_lists_all_reports_with_descriptions(capsys):
    assert main(["reports"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(REPORTS)


def test_report_accepts_parameters_and_writes_output(spark, medium, tmp_path):
    output_path = str(tmp_path / "result")
    param_args = ["--set", "agency_class=NIH", "--set", "rows=3"]
    path_args = ["--staging", medium, "--output", output_path]
    assert main(["report", "lookup_collaborators", *path_args, *param_args]) == 0
    assert (
        collect_tuples(spark.read.parquet(output_path), "collaborator_agency_class")
        == [("NIH",)] * 3
    )


@pytest.mark.parametrize("assignment", ["town=Oslo", "rows=many"])
def test_report_logs_error_for_invalid_parameter(spark, small, caplog, assignment):
    assert (
        main(["report", "lookup_locations", "--staging", small, "--set", assignment])
        == 1
    )
    assert "rows" in caplog.text


def test_failed_refresh_can_be_resumed(spark, small, warehouse, tmp_path, capsys):
    source = StagingFolder(spark, small)
    extracts_dir = tmp_path / "extracts"
    path_args = ["--warehouse", warehouse.root]
    command = [
        "refresh",
        str(extracts_dir),
        *path_args,
        "--tables",
        STUDIES,
        "collaborators",
    ]
    write_extract(source.staging(STUDIES), str(extracts_dir / STUDIES))
    assert main(command) == 1
    write_extract(source.staging("collaborators"), str(extracts_dir / "collaborators"))
    assert main([*command, "--resume"]) == 0
    assert main(["status", *path_args]) == 0
    assert main(["report", "completed_by_collaborator_class", *path_args]) == 0
    assert "Industry" in capsys.readouterr().out


def test_tables_are_built_curated_and_published(spark, small, warehouse, capsys):
    path_args = ["--warehouse", warehouse.root, "--staging", small]
    assert main(["build", *path_args]) == 0
    assert main(["publish", *path_args]) == 1
    for options in ([], ["--trial", "5"], ["--by-record"]):
        assert main(["curate", "birds_eye", *path_args, *options]) == 0
    capsys.readouterr()
    assert main(["publish", *path_args]) == 0
    assert all(spark.table(view).count() for view in capsys.readouterr().out.split())


def test_merge_updates_rows_from_newer_extract(spark, small, warehouse, tmp_path):
    source = StagingFolder(spark, small)
    extract_path = str(tmp_path / "new")
    output_path = str(tmp_path / "out")
    write_extract(
        source.staging(STUDIES).withColumn("serialid", F.col("serialid") + 10**9),
        extract_path,
    )
    path_args = [
        "--warehouse",
        warehouse.root,
        "--staging",
        small,
        "--output",
        output_path,
    ]
    assert main(["merge", extract_path, *path_args]) == 0
    assert collect_tuples(spark.read.parquet(output_path)) == [
        ("updated", source.keys(STUDIES).count())
    ]


def test_detect_infers_schema_and_stages_extract(spark, warehouse, tmp_path):
    (tmp_path / "grants.csv").write_text("Grant,Amount\n007,12\n")
    path_args = ["--warehouse", warehouse.root]
    assert main(["detect", "grants", str(tmp_path / "grants.csv"), *path_args]) == 0
    assert collect_tuples(warehouse.staging("grants")) == [("007", 12)]


@pytest.mark.parametrize(
    "job, table, result",
    [
        ("locations", "locations", curated_locations),
        ("interventions", "interventions", quarantined_interventions),
        ("status-counts", STUDIES, status_counts),
        ("registrations", STUDIES, monthly_registrations),
    ],
)
def test_stream_terminates_when_caught_up(
    spark, medium, warehouse, tmp_path, job, table, result
):
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "out")
    input_dir.mkdir()
    shutil.copy(f"{medium}/{table}.parquet", input_dir)
    path_args = [
        "--warehouse",
        warehouse.root,
        "--staging",
        medium,
        "--output",
        output_path,
    ]
    assert main(["stream", job, str(input_dir), *path_args]) == 0
    assert (
        spark.read.parquet(output_path).count() == result(warehouse).read().count() > 0
    )
    if job == "locations":
        assert (
            result(warehouse).read().count()
            == StagingFolder(spark, medium).keys(table).count()
        )

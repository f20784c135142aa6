"""Tests for loading CSV extracts. All malformed records are synthetic."""

import csv
import gzip
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, settings, create_staging_df, collect_tuples
from trialhouse import StagingFolder
from trialhouse.jobs.load import load_extract, load_untyped_extracts, read_extract
from trialhouse.schema import STAGING_SCHEMAS, STUDIES
from trialhouse.sources import extracts, files, scratch, splitting
from trialhouse.sources.extracts import (
    ExtractError,
    find_extract,
    read_raw_extract,
    write_extract,
)
from trialhouse.sources.splitting import should_split

OUTCOME_HEADER = "nct_number,measure,time_frame,safety_issue,description,serialid\n"


def partition_size_conf(max_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def extract(tmp_path):
    def write_csv_files(*contents: str) -> str:
        extract_dir = tmp_path / "extract"
        extract_dir.mkdir()
        for i, content in enumerate(contents):
            (extract_dir / f"{i}.csv").write_bytes(content.encode())
        return str(extract_dir)

    return write_csv_files


@pytest.fixture(params=["whole", "split"])
def either_way(request, spark, monkeypatch):
    """Run the test once with whole-file parsing and once with files split into small blocks."""
    monkeypatch.setattr(
        extracts, "has_oversized_file", lambda *_: request.param == "split"
    )
    with settings(spark, partition_size_conf(30)):
        yield


@pytest.mark.parametrize("table", [STUDIES, "clinical_results"])
def test_export_round_trips_with_empty_strings_as_null(spark, folder, tmp_path, table):
    df = StagingFolder(spark, folder).staging(table)
    path = str(tmp_path / "export")
    write_extract(df.repartition(3), path)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        loaded_df = load_extract(spark, path, table)
    assert loaded_df.schema == df.schema
    expected = [
        tuple(None if value == "" else value for value in row)
        for row in collect_tuples(df)
    ]
    assert_same_rows(collect_tuples(loaded_df), expected)


@pytest.mark.parametrize("records, parts", [(0, 1), (100_001, 2)])
def test_compressed_export_limits_records_per_file_and_round_trips(
    spark, tmp_path, records, parts
):
    outcome = {
        "nct_number": "A",
        "safety_issue": True,
        "description": ' two\r\n"línes",\n\\ ',
    }
    df = create_staging_df(spark, "primary_outcomes", [outcome]).drop("serialid")
    df = (
        spark.range(records, numPartitions=1).toDF("serialid").crossJoin(df).coalesce(1)
    )
    write_extract(df, str(tmp_path / "export"), compress=True)
    assert len(list(tmp_path.glob("export/*.csv.gz"))) == parts
    loaded_df = load_extract(spark, str(tmp_path / "export"), "primary_outcomes")
    assert sorted(collect_tuples(loaded_df, *df.columns)) == sorted(collect_tuples(df))


@hypothesis_settings(max_examples=6, deadline=None, database=None)
@given(
    cells=st.lists(
        st.tuples(*[st.text('a ,"\\\n\r\t\0#é', max_size=6)] * 2), min_size=30
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_reads_arbitrary_text_from_python_csv_writer(
    spark, tmp_path_factory, cells, line_end
):
    path = tmp_path_factory.mktemp("foreign") / "cells.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows(
            [("a", "n", "b"), *[(a, n, b) for n, (a, b) in enumerate(cells)]]
        )
    expected = [(a or None, str(n), b or None) for n, (a, b) in enumerate(cells)]
    assert_same_rows(collect_tuples(read_raw_extract(spark, str(path))), expected)
    with settings(spark, partition_size_conf(23)):
        assert_same_rows(
            collect_tuples(read_raw_extract(spark, str(path), split=True)), expected
        )


@pytest.mark.parametrize("block_bytes", [1_000, 50_000])
def test_large_files_are_parsed_in_parallel(spark, small, tmp_path, block_bytes):
    path = str(tmp_path / "export")
    write_extract(StagingFolder(spark, small).staging(STUDIES).repartition(2), path)
    with settings(spark, partition_size_conf(block_bytes)):
        split_df = read_raw_extract(spark, path, split=True)
    assert len(split_df.inputFiles()) > 2
    assert_same_rows(
        collect_tuples(split_df), collect_tuples(read_raw_extract(spark, path))
    )


def test_splits_only_files_that_would_cause_stragglers():
    gigabyte = 2**30
    assert should_split(gigabyte, 3 * gigabyte, cores=100)
    assert not should_split(gigabyte, 1000 * gigabyte, cores=100)
    assert not should_split(gigabyte // 100, gigabyte // 100, cores=100)


@pytest.mark.parametrize("name, is_cut", [("big.csv", True), ("big.csv.gz", False)])
def test_auto_splits_oversized_file_unless_compressed(
    spark, tmp_path, monkeypatch, name, is_cut
):
    monkeypatch.setattr(splitting, "_SMALL_FILE_BYTES", 4)
    monkeypatch.setattr(splitting, "_COST_FACTOR", 0.5)
    content = b'a,b\n1,"x\ny"\n'
    (tmp_path / name).write_bytes(content if is_cut else gzip.compress(content))
    raw_df = read_raw_extract(spark, str(tmp_path / name))
    assert collect_tuples(raw_df) == [("1", "x\ny")]
    assert raw_df.inputFiles()[0].endswith(name) != is_cut


def test_quoted_field_can_span_multiple_blocks(spark, extract):
    field = "looks,like\n" * 30 + '""records""\n\n' * 10
    path = extract(f'a,b\n1,"{field}"\n2,"{field}"')
    with settings(spark, partition_size_conf(16)):
        raw_df = read_raw_extract(spark, path, split=True)
    assert sorted(collect_tuples(raw_df)) == [
        (row_id, field.replace('""', '"')) for row_id in "12"
    ]


def test_maps_published_headers_to_schema_columns(spark, extract):
    path = extract(
        "\ufeffSerial ID,Vendor Row,NCT Number,Outcome Measure,Outcome Time Frame,"
        "Outcome Safety Issue,Outcome Description\n"
        "1,0,A, N/A ,,Yes,x\n2,1,B,,,No,\n3,2,C,,,,\n"
    )
    assert collect_tuples(
        load_extract(spark, path, "primary_outcomes").orderBy("serialid")
    ) == [
        ("A", " N/A ", None, True, "x", 1),
        ("B", None, None, False, None, 2),
        ("C", None, None, None, None, 3),
    ]


def test_missing_column_fails_before_write(spark, extract, warehouse):
    path = extract("nct_number,country\nA,Peru\n")
    with pytest.raises(ExtractError, match="serialid"):
        load_extract(spark, path, "location_countries", warehouse)
    assert not warehouse.exists("staging", "location_countries")


BAD_RECORDS = [
    "A,m,t,Yes,d",
    "A,m,t,Yes,d,1,surplus",
    'A,"never closed,t,Yes,d,1',
    'A,"stray" quote,t,Yes,d,1',
    "A,m,t,Perhaps,d,1",
    "A,m,t,Yes,d,1.5",
    "A,m,t,Yes,d,9223372036854775808",
]


@pytest.mark.parametrize(
    "record",
    [
        *BAD_RECORDS,
        'A,a 5" disc,t,Yes,d,1',
        'A,a 5" by 3" card,t,Yes,d,1',
        'A,a 5" disc,t,Yes,d,1\nC,a 3" disc,t,Yes,d,3',
        'A,"two\nlines" and more,t,Yes,d,1',
        "A,m,t,1,d,1",
        "A,m,t,n,d,1",
    ],
)
def test_bad_record_fails_load(spark, extract, warehouse, either_way, record):
    path = extract(f'{OUTCOME_HEADER}B,"m\n""m""",t,No,d,2\n{record}\n')
    with pytest.raises(Exception, match="(?i)malformed|quote|expects"):
        load_extract(spark, path, "primary_outcomes", warehouse)
    assert not warehouse.exists("staging", "primary_outcomes")


@pytest.mark.parametrize("record", BAD_RECORDS)
def test_bad_record_fails_load_without_ansi_mode(spark, extract, warehouse, record):
    path = extract(f"{OUTCOME_HEADER}B,m,t,No,d,2\n{record}\n")
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match="(?i)malformed|quote|expects"):
            load_extract(spark, path, "primary_outcomes", warehouse)
    assert not warehouse.exists("staging", "primary_outcomes")


@pytest.mark.parametrize(
    "moment", ["1234", "2010-01", "2010-01-01T23:00:00-08:00", "2010-02-30"]
)
def test_rejects_partial_invalid_or_timezone_aware_timestamps(spark, extract, moment):
    header = ",".join(STAGING_SCHEMAS["clinical_results"].names)
    with pytest.raises(Exception, match="posting_date expects"):
        load_extract(
            spark, extract(f"{header}\nA,,,,,,{moment},,1\n"), "clinical_results"
        )


def test_load_cleans_up_scratch_files(spark, extract, warehouse, either_way):
    content = 'nct_number,country,serialid\r\nA,"Peru,\r\n""Fiji""",1\r\nB,Chad,2'
    files_before = files.list_names(spark, scratch.get_scratch_root(spark))
    loaded_df = load_extract(
        spark, extract(content, content), "location_countries", warehouse
    )
    assert_same_rows(
        collect_tuples(loaded_df), [("A", 'Peru,\r\n"Fiji"', 1), ("B", "Chad", 2)] * 2
    )
    assert files.list_names(spark, scratch.get_scratch_root(spark)) == files_before


def test_rejects_unclosed_quote_in_last_column(spark, extract):
    path = extract('serialid,nct_number,country\n1,A,"Peru\n2,B,Fiji\n')
    with pytest.raises(ExtractError, match="never closed"):
        load_extract(spark, path, "location_countries")
    with pytest.raises(ExtractError, match="never closed"):
        load_untyped_extracts(spark, {"countries": path})


def test_normalizes_headers_to_valid_column_names(spark, extract):
    raw_df = read_raw_extract(spark, extract(',"Dose (mg), daily",_ID\n1,2,3\n'))
    assert raw_df.columns == ["column_1", "dose_mg_daily", "_id"]


def test_short_record_fails_even_if_only_unused_fields_are_missing(spark, extract):
    path = extract("nct_number,country,serialid,unused\nA,Peru,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_extract(spark, path, "location_countries")


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize(
    "other", ["b,a\n3,4\n", "a,b\r\n3,4\r\n5,6\r\n7,8\r\n", "a,b\r\n3,4\r\n"]
)
def test_rejects_files_with_mismatched_header_lines(spark, extract, other, split):
    path = extract("a,b\n1000,2000\n", other)
    with pytest.raises(Exception, match="header"):
        read_raw_extract(spark, path, split=split).collect()


@pytest.mark.parametrize(
    "content, complaint", [("", "no header"), ("a,A\n1,2\n", "repeats")]
)
def test_rejects_missing_header_or_duplicate_columns(
    spark, extract, content, complaint
):
    with pytest.raises(ExtractError, match=complaint):
        read_raw_extract(spark, extract(content))


def test_nonstandard_timestamps_require_explicit_format(spark, extract):
    path = extract(
        "nct_number,type,title,description,time_frame,safety_issue,posting_date,"
        "results_population,serialid\nA,,,,,,January 2010,,1\nB,,,,,,2011-02-03,,2\n"
    )
    with pytest.raises(Exception, match="posting_date expects"):
        load_extract(spark, path, "clinical_results")
    loaded_df = read_extract(
        spark, path, "clinical_results", timestamp_format="MMMM yyyy"
    )
    dates = dict(collect_tuples(loaded_df, "nct_number", "posting_date"))
    assert dates == {"A": datetime(2010, 1, 1), "B": datetime(2011, 2, 3)}


def test_reads_compressed_extracts(spark, tmp_path):
    path = tmp_path / "references.csv.gz"
    path.write_bytes(
        gzip.compress(b'nct_number,citation,pmid,serialid\nA,"a,\nb",12,1\n')
    )
    assert collect_tuples(load_extract(spark, str(path), "study_references")) == [
        ("A", "a,\nb", 12, 1)
    ]


def test_infers_column_types_from_all_values(spark, extract, warehouse):
    columns = {
        "Flags": (["Yes", "FALSE", ""], "boolean"),
        "Initials": (["y", "n", "t"], "string"),
        "Whole Numbers": (
            ["0", "-9223372036854775808", "9223372036854775807"],
            "bigint",
        ),
        "Bits": (["0", "1", "1"], "bigint"),
        "Too_Large": (["1", "2", "9223372036854775808"], "string"),
        "ZIP": (["77030", "3002", "02115"], "string"),
        "Padded": (["1", " 2", "3"], "string"),
        "Signed": (["1", "+2", "3"], "string"),
        "Line_End": (["1", '"2\n"', "3"], "string"),
        "Other_Digits": (["1", "٢", "3"], "string"),
        "Moments": (["2009-03-08 02:30:00", "", "2020-02-29 23:59:59"], "timestamp"),
        "No_Such_Day": (["2021-02-29 00:00:00", "", ""], "string"),
        "Days": (["2020-01-01", "", ""], "string"),
        "Mixed": (["1", "yes", ""], "string"),
        "Blank": (["", '""', ""], "string"),
    }
    lines = [list(columns), *zip(*[values for values, _ in columns.values()])]
    path = extract("".join(",".join(line) + "\n" for line in lines))
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        profile_df = load_untyped_extracts(spark, {"sample": path}, warehouse)
    assert collect_tuples(profile_df) == [
        (
            "sample",
            name.lower().replace(" ", "_"),
            pos,
            dtype,
            values.count("") + values.count('""'),
        )
        for pos, (name, (values, dtype)) in enumerate(columns.items(), start=1)
    ]
    stored_rows = collect_tuples(warehouse.staging("sample"), "flags", "bits", "zip")
    assert_same_rows(
        stored_rows, [(True, 0, "77030"), (False, 1, "3002"), (None, 1, "02115")]
    )


def test_finds_extracts_by_table_name(spark, tmp_path):
    expected = {
        "locations": ["Registry-Locations-02.csv.gz", "locations.csv"],
        "arm_groups": [
            "ArmGroups4",
            "arm_groups.02.csv",
            "arm_groups.csv",
            "arm_groups_03.csv",
        ],
        "location_countries": ["location_countries.csv"],
        "removed_trial_location_countries": ["removed_trial_location_countries.csv"],
        "submitted_locations": ["submitted_locations part 1.csv"],
        "study_references": ["references.csv"],
    }
    for name in [
        *sum(expected.values(), []),
        "_locations.csv",
        ".locations.csv.crc",
        "notes.txt",
    ]:
        (tmp_path / name).touch()
    for table, names in expected.items():
        assert find_extract(spark, str(tmp_path), table) == [
            f"{tmp_path}/{n}" for n in names
        ]
    with pytest.raises(ExtractError, match="no extract of contacts"):
        find_extract(spark, str(tmp_path), "contacts")


@pytest.mark.parametrize(
    "name", ["locations-old.csv", "old-locations.csv", "locations.csv.part"]
)
def test_ambiguous_file_name_raises_error(spark, tmp_path, name):
    (tmp_path / "locations.csv").touch()
    (tmp_path / name).touch()
    with pytest.raises(ExtractError, match=name):
        find_extract(spark, str(tmp_path), "locations")

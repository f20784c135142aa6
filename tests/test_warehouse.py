"""Tests for warehouse tables, views and scratch directories."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_registry, settings, collect_tuples
from trialhouse import StagingFolder, Warehouse
from trialhouse.jobs import curate, views
from trialhouse.operators.components import connected_components
from trialhouse.operators.pagerank import pagerank
from trialhouse.schema import MODELS, STUDIES
from trialhouse.sources import files, scratch
from trialhouse.sources.warehouse import TableExistsError, TableMissingError

SCHEMA = MODELS["collaborators"].schema


def make_single_study_registry(spark, status):
    return make_registry(
        spark,
        [{"nct_number": "A", "overall_status": status}],
        collaborators=[{"nct_number": "A", "collaborator_agency_class": "NIH"}],
    )


def test_replace_rejects_column_name_mismatch(spark, warehouse):
    df = (
        make_single_study_registry(spark, None)
        .modeled("collaborators")
        .withColumnRenamed("serialid", "serial")
    )
    with pytest.raises(
        ValueError, match=r"missing \['serialid'\], surplus \['serial'\]"
    ):
        warehouse.replace("modeled", "collaborators", df, SCHEMA)


@pytest.mark.parametrize("buckets", [None, 2])
@pytest.mark.parametrize(
    "chosen, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_compression_defaults_to_zstd_unless_session_overrides(
    spark, tmp_path, buckets, chosen, codec
):
    df = make_single_study_registry(spark, None).modeled("collaborators")
    with settings(spark, chosen):
        warehouse = Warehouse(spark, tmp_path, buckets=buckets)
        assert collect_tuples(
            warehouse.replace("curated", "collaborators", df, SCHEMA)
        ) == collect_tuples(df)
    footers = map(pq.read_metadata, tmp_path.rglob("part-*"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}


def test_new_catalog_discovers_existing_table(spark, tmp_path):
    df = make_single_study_registry(spark, None).modeled("collaborators")
    root = tmp_path / "it's a folder"
    Warehouse(spark, root).create("modeled", "collaborators", df, SCHEMA)
    reopened = Warehouse(spark, root, name="reopened")
    with pytest.raises(TableExistsError):
        reopened.create("modeled", "collaborators", df, SCHEMA)
    assert collect_tuples(reopened.modeled("collaborators")) == collect_tuples(df)
    assert spark.table("reopened_modeled.collaborators").count() == 1


def test_reader_detects_table_replaced_through_another_catalog(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    reader = Warehouse(spark, tmp_path, name="long_lived")
    for status in ("Recruiting", "Completed"):
        curate.dedup_studies(spark, make_single_study_registry(spark, status), writer)
        assert collect_tuples(reader.curated(STUDIES, "overall_status")) == [
            ("A", status)
        ]


def test_previous_version_stays_readable_after_failed_and_successful_replace(
    spark, warehouse
):
    def replace_studies(df):
        return warehouse.replace("curated", STUDIES, df, MODELS[STUDIES].schema)

    old_df = replace_studies(
        make_single_study_registry(spark, "Recruiting").curated(STUDIES)
    )
    new_df = make_single_study_registry(spark, "Completed").curated(STUDIES)
    with pytest.raises(Exception, match="stopped"):
        replace_studies(new_df.filter(F.raise_error("stopped").isNull()))
    assert collect_tuples(
        Warehouse(spark, warehouse.root).curated(STUDIES)
    ) == collect_tuples(old_df)
    old_location = warehouse.location("curated", STUDIES)
    assert warehouse.superseded("curated", STUDIES) == []

    assert collect_tuples(replace_studies(new_df), "overall_status") == [("Completed",)]
    assert collect_tuples(old_df, "overall_status") == [("Recruiting",)]
    assert warehouse.superseded("curated", STUDIES)[0] == old_location


def test_replace_allows_schema_change(spark, warehouse):
    for df in (spark.range(2), spark.range(3).selectExpr("string(id) AS name")):
        stored_df = warehouse.replace("audit", "notes", df, df.schema)
        assert (stored_df.dtypes, sorted(collect_tuples(stored_df))) == (
            df.dtypes,
            collect_tuples(df),
        )


def test_second_session_reads_views_after_refresh(spark, warehouse):
    views.publish_reporting_views(
        spark, make_single_study_registry(spark, "Completed"), warehouse
    )
    reader = Warehouse(spark.newSession(), warehouse.root)
    assert collect_tuples(views.read_view(reader, "v_terminated_cases")) == []
    curate.dedup_studies(
        spark, make_single_study_registry(spark, "Terminated"), warehouse
    )
    assert reader.spark.table(f"{warehouse.name}_reporting.v_status").count() == 1
    assert collect_tuples(views.read_view(reader, "v_terminated_cases")) == [("NIH", 1)]


def test_staging_rejects_parquet_with_missing_column(spark, tmp_path):
    df = (
        make_single_study_registry(spark, None)
        .staging(STUDIES)
        .withColumnRenamed("overall_status", "status")
    )
    df.write.parquet(str(tmp_path / f"{STUDIES}.parquet"))
    with pytest.raises(ValueError, match="lacks the columns .'overall_status'"):
        StagingFolder(spark, tmp_path).staging(STUDIES)


def test_two_warehouses_cannot_share_a_name(spark, tmp_path):
    Warehouse(spark, tmp_path / "one", name="shared").create_layer("staging")
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, tmp_path / "two", name="shared").create_layer("staging")


def test_missing_table_error_includes_path(warehouse):
    with pytest.raises(TableMissingError, match="curated/locations"):
        warehouse.curated("locations")


def test_replace_rejects_path_traversal_in_table_name(spark, warehouse):
    df = make_single_study_registry(spark, None).modeled("collaborators")
    with pytest.raises(ValueError, match="is not a name"):
        warehouse.replace("staging", "../elsewhere", df, SCHEMA)


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path):
    unmanaged_file = tmp_path / "curated" / "collaborators" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError, match="something else"):
        curate.dedup_collaborators(
            spark, make_single_study_registry(spark, None), tmp_path
        )
    assert unmanaged_file.read_text() == "keep"


def test_views_reflect_table_updates_without_republishing(spark, warehouse):
    for _ in range(2):
        views.publish_reporting_views(
            spark, make_single_study_registry(spark, "Completed"), warehouse
        )
    database = f"{warehouse.name}_reporting"
    published_views = [
        t for t in spark.catalog.listTables(database) if not t.isTemporary
    ]
    assert [table.tableType for table in published_views] == ["VIEW"] * 6
    assert collect_tuples(spark.table(f"{database}.v_completed_cases")) == [("NIH", 1)]

    curate.dedup_studies(
        spark, make_single_study_registry(spark, "Terminated"), warehouse
    )
    assert collect_tuples(spark.table(f"{database}.v_completed_cases")) == []
    assert collect_tuples(spark.table(f"{database}.v_terminated_cases")) == [("NIH", 1)]


def test_scratch_files_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master, tables", [("local[2]", "file:/tables"), ("yarn", "hdfs:/tables")]
)
def test_scratch_root_defaults_to_sql_warehouse_dir(master, tables):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": tables}
    )
    assert scratch.get_scratch_root(session).startswith(f"{tables}/")


@pytest.mark.parametrize("algorithm", [connected_components, pagerank])
def test_iterative_algorithms_clean_up_intermediate_files(spark, algorithm):
    edges_df = spark.range(200).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    entries_before = files.list_names(spark, scratch.get_scratch_root(spark))
    assert algorithm(edges_df).count() == 201
    assert (
        len(files.list_names(spark, scratch.get_scratch_root(spark)))
        <= len(entries_before) + 2
    )


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))

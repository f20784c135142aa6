"""Tests that every report and job matches its SQL definition on clean, dirty and empty data."""

import pytest

from tests.support import assert_matches_sql, settings
from trialhouse import StagingFolder, Warehouse
from trialhouse.definitions import load_sql_definitions
from trialhouse.jobs import criteria, curate, first_build, model, views
from trialhouse.reports import REPORTS
from trialhouse.schema import MODELS, STAGING_SCHEMAS

REPORT_SQL = load_sql_definitions("trialhouse.plans")
JOB_SQL = load_sql_definitions("trialhouse.jobs")
JOBS = {
    **vars(criteria),
    **vars(curate),
    **vars(first_build),
    **vars(model),
    **vars(views),
}


@pytest.fixture(scope="module")
def stored(spark, awkward, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("stored"), buckets=3)
    for table in STAGING_SCHEMAS:
        staging_df = StagingFolder(spark, awkward).staging(table)
        warehouse.replace("staging", table, staging_df, STAGING_SCHEMAS[table])
    for table in MODELS:
        model.model_table(spark, warehouse, table, warehouse)
        curate.curate_table(spark, warehouse, table, warehouse, dumps=False)
    return warehouse


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_sql_definition(spark, folder, name):
    assert_matches_sql(REPORTS[name](spark, folder), folder, REPORT_SQL[name])


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_from_warehouse_matches_sql_definition(spark, stored, awkward, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(REPORTS[name](spark, stored), awkward, REPORT_SQL[name])


@pytest.mark.parametrize(
    "name", [name for name in REPORT_SQL if not name.startswith("lookup_")]
)
def test_report_handles_additional_nulls_and_duplicates(spark, odd, name):
    assert_matches_sql(REPORTS[name](spark, odd), odd, REPORT_SQL[name])


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_sql_definition(spark, folder, name):
    assert_matches_sql(JOBS[name](spark, folder), folder, JOB_SQL[name])

"""Publish the dashboard reports as catalog views over the curated tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.concurrency import run_concurrently
from trialhouse.jobs.curate import curate_table
from trialhouse.operators.stacking import union_with_label
from trialhouse.plans.dashboard import dashboard_statements
from trialhouse.sources.tables import Source
from trialhouse.sources.warehouse import (
    CURATED,
    REPORTING,
    Target,
    Warehouse,
    open_warehouse,
)


def create_views(warehouse: Warehouse) -> dict[str, str]:
    """Create or replace the views in the reporting layer and return their qualified names.

    Views are not materialized, so they reflect every refresh without being republished. However,
    Spark caches file listings: sessions other than the one that ran the refresh must use
    ``read_view``, or run ``REFRESH TABLE`` on the curated tables, to see the new rows.
    """
    database = warehouse.create_layer(REPORTING)
    qualified_names = {}
    for view_name, statement in dashboard_statements().items():
        qualified_names[view_name] = f"{database}.{view_name}"
        tables = {table: warehouse.attach(CURATED, table) for table in statement.reads}
        query = statement.text.format(**tables)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_names[view_name]} AS {query}"
        )
    return qualified_names


def read_view(warehouse: Warehouse, view_name: str) -> DataFrame:
    """Read a published view over the latest table data, regardless of which session wrote it."""
    for table in dashboard_statements()[view_name].reads:
        warehouse.attach(CURATED, table)
    return warehouse.spark.table(f"{warehouse.create_layer(REPORTING)}.{view_name}")


def publish_reporting_views(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Curate the four tables that the dashboard needs, publish its views and read them back.

    Returns:
        All dashboard metrics in long format: ``view_name``, ``dataset`` and ``category`` (if the
        view has them), ``metric`` and ``value``.
    """
    warehouse = open_warehouse(spark, target)
    required_tables = {
        table
        for statement in dashboard_statements().values()
        for table in statement.reads
    }
    run_concurrently(
        spark,
        [
            partial(curate_table, spark, source, t, warehouse, dumps=False)
            for t in required_tables
        ],
    )
    metric_dfs = {
        view: _unpivot_metrics(spark.table(name))
        for view, name in create_views(warehouse).items()
    }
    return union_with_label(metric_dfs, label="view_name")


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    null_string = F.lit(None).cast("string")
    metric_columns = [name for name, data_type in df.dtypes if data_type != "string"]
    category_columns = [
        name for name in df.columns if name not in [*metric_columns, "dataset"]
    ]
    return df.select(
        (df["dataset"] if "dataset" in df.columns else null_string).alias("dataset"),
        (df[category_columns[0]] if category_columns else null_string).alias(
            "category"
        ),
        *[df[name].cast("double") for name in metric_columns],
    ).unpivot(["dataset", "category"], metric_columns, "metric", "value")

"""Maintain a table of the latest version of each study using incremental upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialhouse.layers import get_latest_versions
from trialhouse.schema import SERIAL_ID, STAGING_SCHEMAS, STUDIES, STUDY_KEY, TEXT
from trialhouse.sources.versioned import UpsertTable
from trialhouse.sources.warehouse import LIVE, TableExistsError, Target, open_warehouse


def open_current_studies(
    spark: SparkSession,
    target: Target,
    name: str = "current_studies",
    columns: Sequence[str] = (),
) -> UpsertTable:
    """Open a current studies table in a warehouse's live layer.

    The table contains the given ``columns`` of the studies extract (all by default). ``action``
    records the change type: ``kept`` from the initial load, ``inserted`` or ``updated``. Updated
    rows also record the study's ``previous_status``.
    """
    staging_schema = STAGING_SCHEMAS[STUDIES]
    schema = StructType(
        [staging_schema[column] for column in columns or staging_schema.names]
    )
    schema = schema.add("action", TEXT).add("previous_status", TEXT)
    return UpsertTable(
        spark, open_warehouse(spark, target).path(LIVE, name), schema, [STUDY_KEY]
    )


def load_base(table: UpsertTable, versions_df: DataFrame) -> None:
    """Initialize an empty current studies table with the latest version of each study."""
    if table.next_step() > 0:
        raise TableExistsError(f"{table.path} has been loaded already")
    audit_columns = {"action": F.lit("kept"), "previous_status": F.lit(None).cast(TEXT)}
    table.write(
        0,
        get_latest_versions(versions_df)
        .withColumns(audit_columns)
        .select(table.schema.names),
    )


def merge_updates(
    table: UpsertTable, updates_df: DataFrame, step: int | None = None
) -> DataFrame:
    """Upsert studies, inserting new ones and updating those with a newer version in ``updates_df``.

    Only changed rows are written, in one atomic step. Versions that are not newer than the stored
    one are ignored, so the merge is idempotent and tolerates out-of-order updates.

    Args:
        table: The current studies table.
        updates_df: Incoming rows from the studies extract.
        step: An explicit step number, for callers that may retry a step. Defaults to the next one.

    Returns:
        The rows written by this step.
    """
    latest_df = get_latest_versions(updates_df)
    # Semi-join on the incoming keys to avoid shuffling the stored table when the key set is small.
    existing_df = (
        table.read()
        .select(STUDY_KEY, "overall_status", _version_sort_key().alias("stored"))
        .withColumnRenamed("overall_status", "previous_status")
        .join(updates_df.select(STUDY_KEY).distinct(), STUDY_KEY, "left_semi")
    )
    is_new = F.isnull("stored")
    changes_df = (
        latest_df.join(existing_df, STUDY_KEY, "left")
        .filter(is_new | (_version_sort_key() > F.col("stored")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
        .select(table.schema.names)
    )
    step = table.next_step() if step is None else step
    table.write(step, changes_df)
    return table.written_by(step)


def _version_sort_key() -> Column:
    """Return a struct that sorts study versions from oldest to newest. Null fields sort first."""
    return F.struct("last_changed_date", SERIAL_ID)

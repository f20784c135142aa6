"""Streaming dashboard counts that handle late and duplicate study records.

Counts are maintained incrementally: each micro-batch applies its deltas to the stored totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from trialhouse.plans.cohorts import cohort_label
from trialhouse.schema import INTEGER, SERIAL_ID, STUDY_KEY, TEXT
from trialhouse.sources.scratch import materialize
from trialhouse.sources.versioned import SnapshotTable
from trialhouse.sources.warehouse import LIVE, Warehouse
from trialhouse.streaming.runtime import deduplicate_stream, start_job, commit_batch

STATUS_COLUMNS = (STUDY_KEY, "overall_status", "last_changed_date", SERIAL_ID)


def status_counts(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of study counts by cohort and current status."""
    schema = (
        StructType()
        .add("cohort", TEXT)
        .add("overall_status", TEXT)
        .add("studies", INTEGER)
    )
    return SnapshotTable(warehouse.spark, warehouse.path(LIVE, "status_counts"), schema)


def monthly_registrations(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of study counts by registration month and sponsor class."""
    schema = (
        StructType()
        .add("month", DateType())
        .add("lead_sponsor_agency_class", TEXT)
        .add("studies", INTEGER)
    )
    return SnapshotTable(
        warehouse.spark, warehouse.path(LIVE, "monthly_registrations"), schema
    )


def start_status_counts(
    stream: DataFrame,
    pharma_trials: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Start a query that counts studies by the status of their latest version.

    An update decrements the old status and increments the new one; a late-arriving older version
    has no effect. Each study's few versions are kept in the state store with their batch
    timestamps, so a micro-batch updates only the studies it contains. Partial aggregation removes
    duplicates before the shuffle.
    """
    counts = status_counts(warehouse)
    pharma = materialize(
        pharma_trials.select(STUDY_KEY, F.lit(True).alias("is_pharma")).distinct()
    )
    # Nulls sort first in struct comparisons, so the maximum is the latest version.
    version = F.struct("last_changed_date", SERIAL_ID, "overall_status", "arrived")
    previous = F.filter("versions", lambda version: version["arrived"] < F.col("now"))
    updates = (
        stream.withColumn("arrived", F.current_timestamp())
        .groupBy(STUDY_KEY)
        .agg(F.collect_set(version).alias("versions"), F.max("arrived").alias("now"))
        .select(
            STUDY_KEY,
            F.array_max("versions").alias("new"),
            F.array_max(previous).alias("old"),
        )
    )
    was_counted = F.isnotnull("old").cast("int")
    delta_expr = F.stack(
        F.lit(2), "new.overall_status", F.lit(1), "old.overall_status", -was_counted
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        enriched = batch_df.join(pharma, STUDY_KEY, "left")
        deltas = enriched.select(
            cohort_label(), delta_expr.alias("overall_status", "studies")
        )
        commit_batch(counts, batch_id, _apply_count_deltas(counts.read(), deltas))

    return start_job(updates, update_counts, [counts], every)


def start_monthly_registrations(
    stream: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts distinct studies by month first received and sponsor class.

    A study whose versions differ in month or class is counted once in each group.
    """
    counts = monthly_registrations(warehouse)
    registrations = stream.filter(F.isnotnull("first_received_date")).select(
        F.trunc(F.col("first_received_date").cast("date"), "month").alias("month"),
        "lead_sponsor_agency_class",
        STUDY_KEY,
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.drop(STUDY_KEY).withColumn("studies", F.lit(1))
        commit_batch(counts, batch_id, _apply_count_deltas(counts.read(), deltas))

    return start_job(deduplicate_stream(registrations), update_counts, [counts], every)


def _apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    group_cols = [name for name in counts.columns if name != "studies"]
    totals = (
        counts.unionByName(deltas)
        .groupBy(group_cols)
        .agg(F.sum("studies").alias("studies"))
    )
    return totals.filter(F.col("studies") != 0)

"""Streaming referential integrity checks for interventions against known studies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trialhouse.layers import to_modeled
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.schema import MODELS, STUDY_KEY, TEXT
from trialhouse.sources.scratch import materialize, create_scratch_folder
from trialhouse.sources.versioned import AppendTable
from trialhouse.sources.warehouse import LIVE, Warehouse
from trialhouse.streaming.runtime import deduplicate_stream, start_job

ACCEPTED = "accepted"

_SCHEMA = MODELS["interventions"].schema


def accepted_interventions(warehouse: Warehouse) -> AppendTable:
    """Return the table of rows that match a known study. ``warehouse.modeled`` includes them."""
    return warehouse.streamed_records("interventions")


def quarantined_interventions(warehouse: Warehouse) -> AppendTable:
    """Return the table of rejected rows, whose ``verdict`` is ``null_key`` or ``unknown_study``."""
    path = warehouse.path(LIVE, "quarantined_interventions")
    return AppendTable(
        warehouse.spark, path, StructType(list(_SCHEMA)).add("verdict", TEXT)
    )


def checked_interventions(warehouse: Warehouse) -> DataFrame:
    """Return the union of accepted and quarantined rows, each with its ``verdict``."""
    accepted = (
        accepted_interventions(warehouse).read().withColumn("verdict", F.lit(ACCEPTED))
    )
    return accepted.unionByName(quarantined_interventions(warehouse).read())


def start_intervention_validation(
    stream: DataFrame,
    studies: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append new interventions to the modeled table, quarantining null or unknown study keys.

    Duplicate rows are dropped no matter how late they arrive.
    """
    spark = warehouse.spark
    accepted = accepted_interventions(warehouse)
    quarantine = quarantined_interventions(warehouse)
    study_keys = materialize(studies.select(STUDY_KEY).distinct()).withColumn(
        "known", F.lit(True)
    )
    rejection_reason = F.when(F.isnull(STUDY_KEY), "null_key").otherwise(
        "unknown_study"
    )
    scratch_path = f"{create_scratch_folder(spark, 'batch')}/rows"

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch once for both sinks. Reading it back also moves the join out of
        # the streaming query's session, where Spark disables AQE skew join handling.
        batch_df.write.parquet(scratch_path, mode="overwrite")
        new_rows = spark.read.schema(_SCHEMA).parquet(scratch_path)
        joined = adaptive_skew_join(new_rows, study_keys, [STUDY_KEY], "left")
        accepted.write(batch_id, joined.filter("known").drop("known"))
        rejected = joined.filter(F.isnull("known")).drop("known")
        quarantine.write(batch_id, rejected.withColumn("verdict", rejection_reason))

    deduplicated = deduplicate_stream(to_modeled(stream, "interventions"))
    return start_job(deduplicated, route_batch, [accepted, quarantine], every)

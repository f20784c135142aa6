"""Transformations between the staging, modeled and curated layers."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.operators.ranking import keep_first_per_key
from trialhouse.schema import MODELS, SERIAL_ID, STUDY_KEY, TableModel
from trialhouse.sources.scratch import materialize

Grain = Literal["study", "record"]


def to_modeled(staging_df: DataFrame, table: str) -> DataFrame:
    """Select, rename and cast a modeled table's columns. Every row is kept."""
    model = MODELS[table]
    column_types = {field.name: field.dataType.simpleString() for field in model.schema}
    return staging_df.selectExpr(
        [
            f"CAST({model.staging_name(name)} AS {column_types[name]}) AS {name}"
            for name in model.columns
        ]
    )


def to_curated(
    modeled_df: DataFrame,
    table: str,
    columns: Sequence[str] = (),
    *,
    grain: Grain = "study",
) -> DataFrame:
    """Deduplicate a modeled table, keeping the same whole rows regardless of input order.

    Args:
        modeled_df: The modeled table.
        table: The table name.
        columns: The columns to return; all by default. Only these are read and shuffled.
        grain: ``"study"`` keeps each study's first-listed row. ``"record"`` keeps the first
            occurrence of each distinct record, so a study retains all its sites, arms and outcomes.
            Tables that describe the study itself have one row per study at either grain.
    """
    model = MODELS[table]
    columns = list(columns or model.columns)
    is_record_grain = grain == "record" and not model.describes_study
    keys = model.record_key if is_record_grain else (STUDY_KEY,)

    # If no other columns are needed from the retained row, hash aggregation avoids two sorts.
    if set(columns) <= set(keys):
        return modeled_df.select(*keys).distinct().select(columns)
    if set(columns) <= {*keys, SERIAL_ID}:
        return (
            modeled_df.groupBy(*keys)
            .agg(F.min(SERIAL_ID).alias(SERIAL_ID))
            .select(columns)
        )
    order_columns = _dedup_order_columns(model, columns)
    if tie_breakers := [
        name
        for name in model.long_texts
        if name in order_columns and name not in columns
    ]:
        modeled_df = _prune_tie_breakers(modeled_df, tie_breakers, columns)
    return keep_first_per_key(
        modeled_df, keys, [F.asc_nulls_last(name) for name in order_columns]
    ).select(columns)


def append_new_records(modeled_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Append the incoming records whose serial ids are not yet in the modeled table."""
    # Join against only the incoming ids, so the table is not shuffled as long as the batch is small.
    existing_ids_df = (
        modeled_df.join(incoming_df.select(SERIAL_ID), SERIAL_ID, "left_semi")
        .select(SERIAL_ID)
        .distinct()
    )
    return modeled_df.unionByName(
        incoming_df.join(existing_ids_df, SERIAL_ID, "left_anti")
    )


def merge_into_curated(
    curated_df: DataFrame, incoming_df: DataFrame, table: str
) -> DataFrame:
    """Merge incoming rows into a curated table, deduplicating to one row per study."""
    changed_keys_df = incoming_df.select(F.col(STUDY_KEY).alias("changed"))
    is_changed = F.col(STUDY_KEY).eqNullSafe(F.col("changed"))
    candidates_df = curated_df.join(
        changed_keys_df, is_changed, "left_semi"
    ).unionByName(incoming_df)
    return curated_df.join(changed_keys_df, is_changed, "left_anti").unionByName(
        to_curated(candidates_df, table)
    )


def get_latest_versions(studies_df: DataFrame) -> DataFrame:
    """Return each study's most recently changed row, treating null dates as oldest."""
    return keep_first_per_key(
        studies_df, [STUDY_KEY], [F.desc("last_changed_date"), F.desc(SERIAL_ID)]
    )


def _dedup_order_columns(model: TableModel, columns: Sequence[str]) -> Sequence[str]:
    if model.has_serial:
        return [SERIAL_ID]
    # The first sorted row is kept. Columns after the last selected one cannot affect the output.
    last_selected_index = max(
        model.attributes.index(name) for name in columns if name in model.attributes
    )
    return model.attributes[: last_selected_index + 1]


def _prune_tie_breakers(
    modeled_df: DataFrame, tie_breakers: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Null out long text columns before the shuffle, except where they are needed to break ties."""
    distinct_df = modeled_df.select(*dict.fromkeys([STUDY_KEY, *columns])).distinct()
    conflicting_keys_df = materialize(
        distinct_df.groupBy(STUDY_KEY).count().filter("count > 1")
    )
    needs_tie_break = F.isnotnull("count") | F.isnull(STUDY_KEY)
    joined_df = adaptive_skew_join(modeled_df, conflicting_keys_df, [STUDY_KEY], "left")
    return joined_df.withColumns(
        {name: F.when(needs_tie_break, F.col(name)) for name in tie_breakers}
    )

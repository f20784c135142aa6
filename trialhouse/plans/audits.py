"""Data quality audits for keys and duplicates.

Each audit first aggregates its tables to one count per key, using partial aggregation before the
shuffle. Even a hot key with a third of all rows therefore reaches downstream joins as a single row.
Keys are compared by exact match.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.text import normalize_name
from trialhouse.layers import get_latest_versions
from trialhouse.operators.stacking import union_with_label, fill_missing_counts
from trialhouse.schema import (
    CHILD_TABLES,
    CORE_TABLES,
    LIST_TABLES,
    MODELED_REGISTRY_TABLES,
    MODELS,
    REGISTRY_TABLES,
    SERIAL_ID,
    STUDIES,
    STUDY_KEY,
)
from trialhouse.sources.tables import Source, Tables, open_tables

# A SHA-256 digest truncated to 128 bits makes collisions within a study negligible.
_DIGEST_BYTES = 16


def count_rows_per_key(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` per ``table_name`` and study key. Null keys form one group per table."""
    keys_df = union_with_label({name: df.select(STUDY_KEY) for name, df in dfs.items()})
    return keys_df.groupBy("table_name", STUDY_KEY).agg(F.count("*").alias("row_count"))


def profile_keys(
    dfs: Mapping[str, DataFrame], studies: DataFrame | None = None
) -> DataFrame:
    """Profile the study key, returning one row per table, including empty tables.

    Returns:
        ``table_name``, ``row_count``, ``keyed_rows`` (rows with a non-null key), ``key_count``
        (distinct keys), ``repeated_keys`` (keys with multiple rows) and ``single_keys`` (keys with
        one row). If ``studies`` is given, also ``orphan_rows`` (rows whose key is null or not in
        ``studies``).
    """
    has_key = F.col(STUDY_KEY).isNotNull()
    row_count = F.col("row_count")
    counts_df = count_rows_per_key(dfs)
    agg_exprs = [
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(has_key, row_count)).alias("keyed_rows"),
        F.count_if(has_key).alias("key_count"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.count_if(has_key & (row_count == 1)).alias("single_keys"),
    ]
    if studies is not None:
        counts_df = _flag_known_studies(counts_df, studies)
        agg_exprs.append(
            F.sum(F.when(F.col("known").isNull(), row_count)).alias("orphan_rows")
        )
    return fill_missing_counts(counts_df.groupBy("table_name").agg(*agg_exprs), dfs)


def profile_foreign_keys(
    child_dfs: Mapping[str, DataFrame], studies: DataFrame
) -> DataFrame:
    """Profile the foreign key to ``studies``, returning one row per child table, even if empty.

    Returns:
        ``table_name``, ``row_count``, ``orphan_rows`` (rows with a null or unmatched key),
        ``linked_studies`` (distinct matched keys) and ``max_rows_per_study`` (over matched keys).
    """
    is_known = F.isnotnull("known")
    row_count = F.col("row_count")
    profile_df = (
        _flag_known_studies(count_rows_per_key(child_dfs), studies)
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(~is_known, row_count)).alias("orphan_rows"),
            F.count_if(is_known).alias("linked_studies"),
            F.max(F.when(is_known, row_count)).alias("max_rows_per_study"),
        )
    )
    return fill_missing_counts(profile_df, child_dfs)


def profile_staging_layer(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = REGISTRY_TABLES
) -> DataFrame:
    """Count rows, keys and foreign key violations per staging table to show how the tables relate."""
    registry = open_tables(spark, source)
    return profile_keys(_read(registry, tables), registry.staging(STUDIES))


def audit_key_uniqueness(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = CORE_TABLES,
    layer: str = "staging",
) -> DataFrame:
    """Check whether the row count equals the distinct study key count for each table in a layer."""
    profile_df = profile_keys(_read(open_tables(spark, source), tables, layer))
    is_key = F.col("row_count") == F.col("key_count")
    return profile_df.select(
        "table_name", "row_count", "key_count", is_key.alias("is_key")
    )


def audit_foreign_keys(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = (),
    layer: str = "staging",
) -> DataFrame:
    """Count the orphan rows (no matching study) in each child table of a layer.

    If ``tables`` is omitted, a staging audit also covers any staged country and citation lists.
    """
    registry = open_tables(spark, source)
    if not tables:
        list_tables = (
            filter(registry.is_staged, LIST_TABLES) if layer == "staging" else ()
        )
        tables = [*CHILD_TABLES, *list_tables]
    profile_df = profile_keys(_read(registry, tables, layer), registry.staging(STUDIES))
    return profile_df.select("table_name", "orphan_rows")


def audit_candidate_keys(
    spark: SparkSession,
    source: Source,
    *,
    table: str = STUDIES,
    columns: Sequence[str] = (STUDY_KEY, "rank"),
) -> DataFrame:
    """Check whether each of ``columns`` is a single-column candidate key of a staging table."""
    staging_df = open_tables(spark, source).staging(table)

    def profile_column(column: str) -> DataFrame:
        return (
            staging_df.groupBy(F.col(column).alias("value"))
            .count()
            .agg(
                F.zeroifnull(F.sum("count")).alias("row_count"),
                F.count("value").alias("distinct_values"),
                F.count_if(F.col("count") > 1).alias("repeated_values"),
            )
        )

    profile_df = union_with_label(
        {column: profile_column(column) for column in columns}, label="column_name"
    )
    return profile_df.withColumn(
        "is_key", F.col("distinct_values") == F.col("row_count")
    )


def audit_duplicate_keys(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = CORE_TABLES,
    layer: str = "staging",
) -> DataFrame:
    """Return the duplicate study keys in each table of a layer."""
    counts_df = count_rows_per_key(_read(open_tables(spark, source), tables, layer))
    return counts_df.filter(F.col("row_count") > 1)


def audit_singleton_keys(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = (
        "clinical_results",
        "collaborators",
        "contacts",
        "interventions",
    ),
) -> DataFrame:
    """Return study keys with exactly one row, to distinguish one-to-one from one-to-many tables."""
    return count_rows_per_key(_read(open_tables(spark, source), tables)).filter(
        F.col("row_count") == 1
    )


def audit_orphans(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = CHILD_TABLES
) -> DataFrame:
    """Return orphan keys in child tables, with their row count and the ``serialid`` curation keeps."""
    registry = open_tables(spark, source)
    child_df = union_with_label(
        {
            table: registry.staging(table).select(STUDY_KEY, SERIAL_ID)
            for table in tables
        }
    )
    return (
        child_df.groupBy("table_name", STUDY_KEY)
        .agg(F.min(SERIAL_ID).alias(SERIAL_ID), F.count("*").alias("staging_rows"))
        .join(
            registry.staging(STUDIES).select(STUDY_KEY).distinct(),
            STUDY_KEY,
            "left_anti",
        )
        .select("table_name", STUDY_KEY, SERIAL_ID, "staging_rows")
    )


def suggest_key_repairs(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = CHILD_TABLES
) -> DataFrame:
    """Return orphan keys that match exactly one study key, ignoring case and surrounding spaces.

    The matching key is returned as ``suggested_key``. No data is modified.
    """
    registry = open_tables(spark, source)
    normalized_key = normalize_name(STUDY_KEY).alias("spelling")
    lookup_df = (
        registry.staging(STUDIES)
        .groupBy(normalized_key)
        .agg(
            F.min(STUDY_KEY).alias("suggested_key"), F.max(STUDY_KEY).alias("last_key")
        )
        .filter(F.col("suggested_key") == F.col("last_key"))
    )
    return (
        audit_orphans(spark, registry, tables=tables)
        .select("*", normalized_key)
        .join(lookup_df, "spelling")
        .select("table_name", STUDY_KEY, "suggested_key", "staging_rows")
    )


def audit_stale_studies(spark: SparkSession, source: Source) -> DataFrame:
    """Return studies whose curated status or enrollment differs from their latest version.

    Curation keeps a study's first-listed version, which is not necessarily the latest.
    """
    registry = open_tables(spark, source)
    columns = ["overall_status", "enrollment"]
    latest_df = get_latest_versions(registry.staging(STUDIES)).select(
        STUDY_KEY,
        *[F.col(column).alias(f"newest_{column}") for column in columns],
        "last_changed_date",
    )
    same_status, same_enrollment = [
        F.equal_null(column, f"newest_{column}") for column in columns
    ]
    joined_df = registry.curated(STUDIES, *columns).join(latest_df, STUDY_KEY)
    return joined_df.filter(~(same_status & same_enrollment))


def audit_duplicate_records(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = MODELED_REGISTRY_TABLES,
) -> DataFrame:
    """Count duplicate records per modeled table and study."""
    return (
        _count_records_by_digest(open_tables(spark, source), tables)
        .filter(_is_duplicate())
        .groupBy("table_name", STUDY_KEY)
        .agg(
            F.count("*").alias("repeated_records"),
            F.sum("copies").alias("repeated_rows"),
            F.max("copies").alias("max_copies"),
        )
    )


def list_duplicate_records(
    spark: SparkSession, source: Source, *, table: str = "locations"
) -> DataFrame:
    """Return the duplicate records of a modeled table, with their occurrence count in ``copies``."""
    return _count_record_occurrences(open_tables(spark, source), table).filter(
        _is_duplicate()
    )


def audit_dedup_loss(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = CHILD_TABLES
) -> DataFrame:
    """Count the ``duplicate_rows`` and distinct ``lost_records`` dropped by deduplicating per study."""
    row_count = F.col("rows")
    record_count = F.col("records")
    loss_df = (
        _count_records_by_digest(open_tables(spark, source), tables)
        .groupBy("table_name", STUDY_KEY)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("records"))
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(record_count).alias("record_count"),
            F.count("*").alias("kept_rows"),
            F.sum(row_count - record_count).alias("duplicate_rows"),
            F.sum(record_count - 1).alias("lost_records"),
            F.count_if(record_count > 1).alias("affected_keys"),
        )
    )
    return fill_missing_counts(loss_df, tables)


def _read(
    registry: Tables, tables: Iterable[str], layer: str = "staging"
) -> dict[str, DataFrame]:
    readers = {
        "staging": registry.staging,
        "modeled": registry.modeled,
        "curated": registry.curated,
    }
    return {table: readers[layer](table) for table in tables}


def _flag_known_studies(counts_df: DataFrame, studies: DataFrame) -> DataFrame:
    known_keys_df = (
        studies.select(STUDY_KEY).distinct().withColumn("known", F.lit(True))
    )
    return counts_df.join(known_keys_df, STUDY_KEY, "left")


def _count_record_occurrences(registry: Tables, table: str) -> DataFrame:
    grouped = registry.modeled(table).groupBy(*MODELS[table].record_key)
    return grouped.agg(F.count("*").alias("copies"))


def _count_records_by_digest(registry: Tables, tables: Iterable[str]) -> DataFrame:
    """Count record occurrences for all tables in one shuffle, grouping on a hash of the values."""

    def hash_records(table: str) -> DataFrame:
        values = (
            f"string({name})" for name in MODELS[table].record_key if name != STUDY_KEY
        )
        # Length-prefix each value so nulls and field boundaries stay unambiguous when concatenated.
        prefixed = ", ".join(
            f"coalesce(octet_length({v}) || ':' || {v}, '-')" for v in values
        )
        digest = f"substring(unhex(sha2(concat({prefixed}), 256)), 1, {_DIGEST_BYTES}) AS record"
        return registry.modeled(table).selectExpr(STUDY_KEY, digest)

    hashed_df = union_with_label({table: hash_records(table) for table in tables})
    return hashed_df.groupBy("table_name", STUDY_KEY, "record").agg(
        F.count("*").alias("copies")
    )


def _is_duplicate() -> Column:
    """Flag duplicate records, excluding null-key rows since they may belong to different studies."""
    return F.isnotnull(STUDY_KEY) & (F.col("copies") > 1)

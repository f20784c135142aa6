"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.sources.scratch import materialize

BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# An optional scheme and user, then a host name or a bracketed IPv6 address.
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    temp_col = f"result_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a large DataFrame with a smaller, materialized lookup table.

    If the table's estimated size is at most ``BROADCAST_BYTES``, it is broadcast to avoid shuffling
    ``rows``. Otherwise both sides are shuffled, with skewed keys split.
    """
    size_bytes = (
        lookup_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    return adaptive_skew_join(rows, lookup_df, join_keys, how)


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files without waiting for GC."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def filter_shared_keys(postings: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` is shared by multiple items, and add the key's ``hub``.

    Each row represents ``holders`` items. The hub is the minimum ``rank`` for the key. Similar
    items share many keys but few hubs, so partitioning by hub shuffles each item only a few times.
    """
    hubs = (
        postings.groupBy("key")
        .agg(F.min("rank").alias("hub"), F.sum("holders").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return adaptive_skew_join(
        postings.drop("rank", "holders"), hubs.drop("holders"), ["key"]
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without port or trailing dot, or an empty string if absent."""
    host = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _HOST_PATTERN, 1)
    return F.rtrim(host, F.lit("."))

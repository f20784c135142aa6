"""Shared streaming utilities: file source, deduplication and query startup.

Every job writes micro-batch ``n`` as step ``n`` of a versioned table. On restart, Spark replays the
unfinished batch with the same rows. Committed steps are skipped, so writes are idempotent.
"""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialhouse.schema import STAGING_SCHEMAS
from trialhouse.sources import files
from trialhouse.sources.versioned import VersionedTable

# Rows may arrive arbitrarily late, so state never expires and cannot be limited to executor memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox_stream(
    spark: SparkSession,
    inbox: str | os.PathLike,
    table: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using a staging table's schema."""
    reader = spark.readStream.schema(STAGING_SCHEMAS[table])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(os.fspath(inbox))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. In a streaming query, ``current_timestamp`` returns the batch
    timestamp, which stays the same on replay.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def commit_batch(table: VersionedTable, batch_id: int, df: DataFrame) -> None:
    """Commit a micro-batch from a stateful stream, unless it is already committed."""
    if batch_id < table.next_step():
        # Spark commits a batch's state only if the batch is fully evaluated.
        df.write.format("noop").mode("overwrite").save()
    table.write(batch_id, df)


def start_job(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    tables: Sequence[VersionedTable],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed inside the directory of its first output table.

    Args:
        stream: The streaming DataFrame to process.
        on_batch: The ``foreachBatch`` callback.
        tables: The output tables, whose step numbers match the batch IDs.
        every: The trigger interval, such as ``"5 minutes"``. If ``None``, the query processes all
            data available at startup and then stops.
    """
    checkpoint = f"{tables[0].path}/_progress"
    if not files.exists(stream.sparkSession, checkpoint) and any(
        t.next_step() for t in tables
    ):
        # Batch IDs would restart at 0, so new batches would be skipped as already committed.
        raise RuntimeError(
            f"this job's tables hold rows, but its progress is gone from {checkpoint}"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _temporary_defaults(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset keys. A query copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

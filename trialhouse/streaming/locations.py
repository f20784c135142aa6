"""Streaming upserts to the curated locations table as extract files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialhouse.layers import to_modeled
from trialhouse.schema import MODELS, SERIAL_ID, STUDY_KEY
from trialhouse.sources.versioned import UpsertTable
from trialhouse.sources.warehouse import Warehouse
from trialhouse.streaming.runtime import start_job, commit_batch


def curated_locations(warehouse: Warehouse) -> UpsertTable:
    """Return the table of each study's first-listed site among those ingested so far."""
    return warehouse.streamed_survivors("locations")


def start_location_curation(
    stream: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the first-listed site of each study in a micro-batch.

    A late-arriving site with a lower serial ID replaces the stored one, so
    ``warehouse.curated("locations")`` always matches a full recomputation from the last refresh
    and the files ingested so far.
    """
    sites = to_modeled(stream, "locations")
    site_struct = F.struct(*MODELS["locations"].attributes, SERIAL_ID)
    first_sites = sites.groupBy(STUDY_KEY).agg(
        F.min_by(site_struct, SERIAL_ID).alias("site")
    )
    table = curated_locations(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(table, batch_id, batch_df.select(STUDY_KEY, "site.*"))

    return start_job(first_sites, upsert_batch, [table], every)

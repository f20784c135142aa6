"""Tests that streaming output matches a batch computation after new files, restarts and crashes."""

import random
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    make_registry,
    settings,
    create_staging_df,
    collect_tuples,
)
from trialhouse import StagingFolder
from trialhouse.jobs import curate, model
from trialhouse.plans.listings import drug_sponsors
from trialhouse.schema import MODELS, PHARMA_TRIALS, STUDIES
from trialhouse.sources.versioned import VersionedTable
from trialhouse.streaming import counts, interventions, locations
from trialhouse.streaming.runtime import read_inbox_stream


@dataclass
class Job:
    table: str
    start: Callable
    stored: Callable
    expected: Callable


def first_listed_sites(rows):
    sorted_rows = sorted(rows, key=lambda row: -row["serialid"])
    return list(
        {row["nct_number"]: tuple(row.values()) for row in sorted_rows}.values()
    )


def expected_verdicts(rows, study_keys):
    def classify_key(key):
        return (
            "null_key"
            if key is None
            else "accepted" if key in study_keys else "unknown_study"
        )

    columns = MODELS["interventions"].columns
    return list(
        {(*[row[c] for c in columns], classify_key(row["nct_number"])) for row in rows}
    )


def expected_status_counts(rows, pharma_keys):
    sorted_rows = sorted(
        rows, key=lambda r: (r["last_changed_date"] or datetime.min, r["serialid"])
    )
    latest_statuses = {row["nct_number"]: row["overall_status"] for row in sorted_rows}
    group_counts = Counter(
        ("pharma" if k in pharma_keys else "other", s)
        for k, s in latest_statuses.items()
    )
    return [(*group, count) for group, count in group_counts.items()]


def registrations(rows):
    distinct_rows = {
        (
            received_at.date().replace(day=1),
            row["lead_sponsor_agency_class"],
            row["nct_number"],
        )
        for row in rows
        if (received_at := row["first_received_date"])
    }
    return [
        (*group, count)
        for group, count in Counter(r[:2] for r in distinct_rows).items()
    ]


@pytest.fixture(params=["locations", "interventions", "statuses", "registrations"])
def job(request, spark, awkward, warehouse) -> Job:
    source = StagingFolder(spark, awkward)
    studies_df = source.staging(STUDIES)
    pharma_df = source.staging(PHARMA_TRIALS)
    study_keys, pharma_keys = (
        {key for (key,) in collect_tuples(df, "nct_number")}
        for df in (studies_df, pharma_df)
    )
    return {
        "locations": Job(
            "locations",
            lambda rows, **kwargs: locations.start_location_curation(
                rows, warehouse, **kwargs
            ),
            locations.curated_locations(warehouse).read,
            first_listed_sites,
        ),
        "interventions": Job(
            "interventions",
            lambda rows, **kwargs: interventions.start_intervention_validation(
                rows, studies_df, warehouse, **kwargs
            ),
            lambda: interventions.checked_interventions(warehouse),
            lambda rows: expected_verdicts(rows, study_keys),
        ),
        "statuses": Job(
            STUDIES,
            lambda rows, **kwargs: counts.start_status_counts(
                rows, pharma_df, warehouse, **kwargs
            ),
            counts.status_counts(warehouse).read,
            lambda rows: expected_status_counts(rows, pharma_keys),
        ),
        "registrations": Job(
            STUDIES,
            lambda rows, **kwargs: counts.start_monthly_registrations(
                rows, warehouse, **kwargs
            ),
            counts.monthly_registrations(warehouse).read,
            registrations,
        ),
    }[request.param]


class FileStreamFeeder:
    """Feed a file stream source with a table's rows, randomly split into five Parquet files."""

    def __init__(self, spark, source_dir, table, inbox_dir):
        self.spark = spark
        self.table = table
        self.folder = inbox_dir
        arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        self.pending = [
            arrow_table.take(shuffled_indices[start::5]) for start in range(5)
        ]
        self.delivered = []
        inbox_dir.mkdir()

    def deliver(self, num_files):
        for _ in range(num_files):
            batch = self.pending.pop()
            pq.write_table(batch, self.folder / "_arriving")
            (self.folder / "_arriving").rename(
                self.folder / f"{len(self.pending)}.parquet"
            )
            self.delivered += batch.to_pylist()

    def stream(self):
        return read_inbox_stream(self.spark, self.folder, self.table, files_per_batch=1)


@pytest.fixture
def inbox(spark, awkward, job, tmp_path):
    non_default_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, non_default_conf):
        yield FileStreamFeeder(spark, awkward, job.table, tmp_path / "inbox")


def test_output_matches_batch_result_after_each_restart(job, inbox):
    for num_files in (0, 2, 0, 3):
        inbox.deliver(num_files)
        job.start(inbox.stream()).awaitTermination()
        assert_same_rows(collect_tuples(job.stored()), job.expected(inbox.delivered))


@pytest.mark.parametrize("writes_before_crash", [0, 1, 2])
def test_crash_recovery_preserves_exactly_once_output(
    job, inbox, monkeypatch, writes_before_crash
):
    inbox.deliver(1)
    job.start(inbox.stream()).awaitTermination()
    original_write = VersionedTable.write
    completed_writes = []

    def write_then_crash(table, step, rows):
        if len(completed_writes) < writes_before_crash:
            completed_writes.append(original_write(table, step, rows))
        if len(completed_writes) == writes_before_crash:
            raise OSError("crash")

    inbox.deliver(3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(VersionedTable, "write", write_then_crash)
        job.start(inbox.stream()).awaitTermination()
    inbox.deliver(1)
    job.start(inbox.stream()).awaitTermination()
    assert_same_rows(collect_tuples(job.stored()), job.expected(inbox.delivered))


def test_running_query_processes_new_files_and_preserves_session_conf(
    spark, job, inbox
):
    original_conf = spark.conf.getAll
    query = job.start(inbox.stream(), every="100 milliseconds")
    try:
        for _ in range(2):
            inbox.deliver(1)
            query.processAllAvailable()
            assert_same_rows(
                collect_tuples(job.stored()), job.expected(inbox.delivered)
            )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_job_rejects_existing_table_without_checkpoint(
    spark, small, warehouse, tmp_path
):
    locations_df = StagingFolder(spark, small).curated("locations")
    locations.curated_locations(warehouse).write(0, locations_df)
    with pytest.raises(RuntimeError, match="progress is gone"):
        locations.start_location_curation(
            read_inbox_stream(spark, tmp_path, "locations"), warehouse
        )


def test_streamed_locations_are_upserted_into_curated_table(spark, warehouse, tmp_path):
    def make_locations(*key_serial_pairs):
        return [
            {"nct_number": key, "serialid": serial_id}
            for key, serial_id in key_serial_pairs
        ]

    existing_rows = make_locations(
        ("kept", 1), ("replaced", 9), ("untouched", 2), (None, 8)
    )
    curate.dedup_locations(
        spark, make_registry(spark, locations=existing_rows), warehouse
    )
    incoming_rows = make_locations(("kept", 7), ("replaced", 3), ("new", 4), (None, 5))
    create_staging_df(spark, "locations", incoming_rows).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = read_inbox_stream(spark, tmp_path / "inbox", "locations")
    locations.start_location_curation(stream_df, warehouse).awaitTermination()
    assert_same_rows(
        collect_tuples(warehouse.curated("locations", "serialid")),
        [("kept", 1), ("replaced", 3), ("untouched", 2), ("new", 4), (None, 5)],
    )


def test_accepted_interventions_appear_in_reports_without_duplicates(
    spark, warehouse, tmp_path
):
    drugs = [
        {"nct_number": key, "intervention_type": "Drug", "intervention_name": name}
        for key, name in [("A", "stored"), ("A", "new"), ("unknown", "quarantined")]
    ]
    source = make_registry(spark, [{"nct_number": "A"}], interventions=drugs[:1])
    for table in (STUDIES, "interventions"):
        model.model_table(spark, source, table, warehouse)
    create_staging_df(spark, "interventions", drugs).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = read_inbox_stream(spark, tmp_path / "inbox", "interventions")
    studies_df = source.staging(STUDIES)
    interventions.start_intervention_validation(
        stream_df, studies_df, warehouse
    ).awaitTermination()
    report_rows = collect_tuples(drug_sponsors(spark, warehouse), "intervention_name")
    assert sorted(report_rows) == [("new",), ("stored",)]

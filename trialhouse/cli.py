"""Build a clinical-trials warehouse, keep it current and report on it."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from trialhouse.jobs import criteria, curate, first_build, load, merge, refresh, views
from trialhouse.reports import REPORTS
from trialhouse.schema import (
    CORE_TABLES,
    MODELS,
    PHARMA_TRIALS,
    STAGING_SCHEMAS,
    STUDIES,
)
from trialhouse.session import build_session
from trialhouse.sources.extracts import ExtractError
from trialhouse.sources.tables import StagingFolder, Tables
from trialhouse.sources.warehouse import TableExistsError, TableMissingError, Warehouse
from trialhouse.streaming import counts, interventions, locations
from trialhouse.streaming.runtime import read_inbox_stream

log = logging.getLogger(__name__)

# Maps each streaming job to its input staging table and the function that opens its output table.
_STREAMS = {
    "locations": ("locations", locations.curated_locations),
    "interventions": ("interventions", interventions.quarantined_interventions),
    "status-counts": (STUDIES, counts.status_counts),
    "registrations": (STUDIES, counts.monthly_registrations),
}


class UsageError(ValueError):
    """Raised when a command-line argument is missing or invalid."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trialhouse").setLevel(logging.INFO)
    try:
        result = args.run(args)
    except (
        UsageError,
        ExtractError,
        FileExistsError,
        TableExistsError,
        TableMissingError,
        refresh.RefreshError,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)
    return 0


def _refresh(args) -> DataFrame:
    """Rebuild the staging, modeled and curated tables from CSV extracts."""
    warehouse = _open_warehouse(args)
    options = {
        name: getattr(args, name) for name in ("resume", "dumps", "timestamp_format")
    }
    return refresh.refresh_warehouse(
        warehouse.spark, args.extracts, warehouse, args.tables, **options
    )


def _load(args) -> DataFrame:
    """Stage all fifteen registry extracts and check their foreign keys."""
    return refresh.load_and_audit_registry(
        build_session(),
        args.extracts,
        _open_warehouse(args),
        timestamp_format=args.timestamp_format,
    )


def _inventory(args) -> DataFrame:
    """Show statistics for every stored table and its latest dump."""
    return refresh.build_table_inventory(build_session(), _open_warehouse(args))


def _status(args) -> DataFrame:
    """Show which refresh run finished each table."""
    return refresh.refresh_status(build_session(), _open_warehouse(args))


def _detect(args) -> DataFrame:
    """Stage a CSV extract that has no declared schema, inferring its column types."""
    return load.load_untyped_extracts(
        build_session(), {args.table: args.paths}, _open_warehouse(args)
    )


def _build(args) -> DataFrame:
    """Run the initial build of the modeled and curated tables and validate their keys."""
    return first_build.model_and_verify_registry(
        build_session(), _open_source(args), _open_warehouse(args)
    )


def _curate(args) -> DataFrame:
    """Deduplicate one table."""
    spark = build_session()
    source = _open_source(args)
    warehouse = _open_warehouse(args)
    if args.trial:
        return curate.dedup_sample(
            spark, source, warehouse, table=args.table, rows=args.trial
        )
    job = curate.curate_records if args.by_record else curate.curate_table
    return job(spark, source, args.table, warehouse)


def _criteria(args) -> DataFrame:
    """Parse eligibility text into a table of individual inclusion and exclusion criteria."""
    return criteria.parse_eligibility_criteria(
        build_session(), _open_source(args), _open_warehouse(args)
    )


def _publish(args) -> None:
    """Create the dashboard's views in the session's catalog."""
    for name in views.create_views(_open_warehouse(args)).values():
        print(name)


def _merge(args) -> DataFrame:
    """Upsert a newer studies CSV extract into the current studies table."""
    warehouse = _open_warehouse(args)
    table = merge.open_current_studies(warehouse.spark, warehouse)
    if table.next_step() == 0:
        merge.load_base(table, _open_source(args).staging(STUDIES))
    updates_df = load.read_extract(
        warehouse.spark, args.paths, STUDIES, args.timestamp_format
    )
    return merge.merge_updates(table, updates_df).groupBy("action").count()


def _stream(args) -> DataFrame:
    """Stream Parquet files from an input folder into a live table."""
    warehouse = _open_warehouse(args)
    source = _open_source(args)
    interval = args.every
    table, open_output_table = _STREAMS[args.job]
    stream_df = read_inbox_stream(
        warehouse.spark, args.inbox, table, args.files_per_batch
    )
    if args.job == "locations":
        query = locations.start_location_curation(stream_df, warehouse, every=interval)
    elif args.job == "interventions":
        studies_df = source.staging(STUDIES)
        query = interventions.start_intervention_validation(
            stream_df, studies_df, warehouse, every=interval
        )
    elif args.job == "status-counts":
        pharma_trials_df = source.staging(PHARMA_TRIALS)
        query = counts.start_status_counts(
            stream_df, pharma_trials_df, warehouse, every=interval
        )
    else:
        query = counts.start_monthly_registrations(stream_df, warehouse, every=interval)
    query.awaitTermination()
    return open_output_table(warehouse).read()


def _reports(args) -> None:
    """List the reports."""
    for name, report in REPORTS.items():
        print(f"{name:34}{inspect.getdoc(report).splitlines()[0]}")


def _report(args) -> DataFrame:
    """Run one report."""
    report = REPORTS[args.report]
    return report(
        build_session(), _open_source(args), **_parse_report_options(report, args.set)
    )


def _parse_report_options(report: Callable, assignments: Sequence[str]) -> dict:
    """Parse each ``name=value`` as a string or date if its default has that type, else as JSON."""
    defaults = report.__kwdefaults__ or {}
    options = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in defaults:
            raise UsageError(
                f"{report.__name__} has the parameters {list(defaults)}, not {name!r}"
            )
        parse = {str: str, date: date.fromisoformat}.get(
            type(defaults[name]), json.loads
        )
        try:
            options[name] = parse(value)
        except ValueError as error:
            raise UsageError(f"cannot read {value!r} as a value of {name}") from error
    return options


def _open_warehouse(args) -> Warehouse:
    if not args.warehouse:
        raise UsageError("this command needs --warehouse")
    return Warehouse(
        build_session(), args.warehouse, name=args.name, buckets=args.buckets
    )


def _open_source(args) -> Tables:
    return (
        StagingFolder(build_session(), args.staging)
        if args.staging
        else _open_warehouse(args)
    )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--warehouse", help="the warehouse's folder")
    shared.add_argument("--name", help="the prefix of its databases in the catalog")
    shared.add_argument(
        "--buckets", type=int, help="bucket the curated tables by study"
    )
    shared.add_argument(
        "--staging", help="read <table>.parquet here, instead of the warehouse"
    )
    shared.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shared.add_argument(
        "--show", type=int, default=50, help="otherwise, print this many rows"
    )

    parser = argparse.ArgumentParser(prog="trialhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(name, parents=[shared], help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    timestamp_help = "a Spark datetime pattern for timestamps that are not in ISO form"

    add_argument = add_command("refresh", _refresh)
    add_argument("extracts", help="the folder with the CSV extracts")
    add_argument(
        "--tables",
        nargs="+",
        default=CORE_TABLES,
        choices=STAGING_SCHEMAS,
        metavar="TABLE",
    )
    add_argument(
        "--resume",
        action="store_true",
        help="do only what the last refresh left unfinished",
    )
    add_argument(
        "--dumps",
        action="store_true",
        help="dump each deduplication's input and output",
    )
    add_argument("--timestamp-format", help=timestamp_help)

    add_argument = add_command("load", _load)
    add_argument("extracts", help="the folder with the CSV extracts")
    add_argument("--timestamp-format", help=timestamp_help)

    add_command("status", _status)
    add_command("inventory", _inventory)

    add_argument = add_command("detect", _detect)
    add_argument("table", help="the name of the new staging table")
    add_argument("paths", nargs="+", help="the extract's files or folders")

    add_command("build", _build)

    add_argument = add_command("curate", _curate)
    add_argument("table", choices=MODELS, metavar="table")
    add_argument(
        "--by-record",
        action="store_true",
        help="keep all of a study's distinct records",
    )
    add_argument(
        "--trial", type=int, metavar="ROWS", help="try it on this many rows first"
    )

    add_command("criteria", _criteria)
    add_command("publish", _publish)

    add_argument = add_command("merge", _merge)
    add_argument("paths", nargs="+", help="the extract's files or folders")
    add_argument("--timestamp-format", help=timestamp_help)

    add_argument = add_command("stream", _stream)
    add_argument("job", choices=_STREAMS)
    add_argument("inbox", help="the folder in which files arrive")
    add_argument(
        "--every",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    add_argument("--files-per-batch", type=int, default=1000)

    add_command("reports", _reports)

    add_argument = add_command("report", _report)
    add_argument("report", choices=REPORTS, metavar="report")
    add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a parameter",
    )
    return parser

"""Track which refresh run finished each table, in state that persists across processes.

Runs and finished tables are recorded as empty marker files. A table's marker is created next to its
current data files after they are committed, so it does not apply to the next write.
"""

from dataclasses import dataclass

from trialhouse.sources import files
from trialhouse.sources.warehouse import Warehouse

_RUNS_DIR = "runs"
_FINISHED_MARKER_PREFIX = "_finished_in_run_"


@dataclass(frozen=True)
class Run:
    """A single refresh attempt.

    Attributes:
        number: The 1-based sequence number among all runs on the warehouse.
        refresh_start: The run that started this refresh. Tables finished before it are stale.
    """

    number: int
    refresh_start: int


def start_run(warehouse: Warehouse, resume: bool) -> Run:
    """Record a run that starts a new refresh or, with ``resume``, continues the last one."""
    previous_runs = [
        name.split("-")
        for name in files.list_names(warehouse.spark, warehouse.path(_RUNS_DIR))
    ]
    run_number = 1 + max((int(n) for n, _ in previous_runs), default=0)
    refresh_starts = [int(n) for n, run_type in previous_runs if run_type == "start"]
    run = Run(
        run_number, max(refresh_starts) if resume and refresh_starts else run_number
    )
    run_type = "start" if run.refresh_start == run_number else "resume"
    files.create_marker(
        warehouse.spark, warehouse.path(_RUNS_DIR, f"{run_number:06d}-{run_type}")
    )
    return run


def mark_finished(warehouse: Warehouse, layer: str, table: str, run: Run) -> None:
    table_dir = warehouse.location(layer, table)
    files.create_marker(
        warehouse.spark, f"{table_dir}/{_FINISHED_MARKER_PREFIX}{run.number}"
    )


def get_finished_run_number(warehouse: Warehouse, layer: str, table: str) -> int:
    """Return the number of the run that finished a table, or 0 if none did."""
    if not (table_dir := warehouse.location(layer, table)):
        return 0
    markers = files.list_names(
        warehouse.spark, table_dir, f"{_FINISHED_MARKER_PREFIX}*"
    )
    return max(
        (int(name.removeprefix(_FINISHED_MARKER_PREFIX)) for name in markers), default=0
    )

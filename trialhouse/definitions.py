"""Reference SQL definitions of the reports and jobs.

Each package's ``sql`` folder contains minimal DuckDB queries over the staging tables that define
its expected results. The tests compare the Spark output against these queries.
"""

from importlib import resources


def load_sql_definitions(package: str) -> dict[str, str]:
    """Load a package's reference queries, keyed by the name of the corresponding function."""
    sql_dir = resources.files(package) / "sql"
    filenames = sorted(
        entry.name for entry in sql_dir.iterdir() if entry.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): (sql_dir / name).read_text("utf-8")
        for name in filenames
    }

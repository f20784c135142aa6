"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    # Reports rely on adaptive query execution to size partitions and handle skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("trialhouse")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()

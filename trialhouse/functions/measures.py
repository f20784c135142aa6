"""Metrics shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "Completed"
TERMINATED = "Terminated"


def status_counts() -> list[Column]:
    """Return ``studies``, ``completed`` and ``terminated`` counts. Assumes one row per study."""
    status = F.col("overall_status")
    return [
        F.count("*").alias("studies"),
        F.count_if(status == COMPLETED).alias("completed"),
        F.count_if(status == TERMINATED).alias("terminated"),
    ]


def completion_rate() -> Column:
    """Return ``completed / (completed + terminated)``, or null if both counts are zero."""
    ended_count = F.col("completed") + F.col("terminated")
    return F.try_divide("completed", ended_count).alias("completion_rate")

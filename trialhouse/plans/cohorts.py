"""Cohort assignment: studies by large pharma companies versus all other studies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.schema import PHARMA_TRIALS, STUDIES, STUDY_KEY
from trialhouse.sources.tables import Tables


def pharma_keys(tables: Tables) -> DataFrame:
    """Return the study keys in the pharma trials table, with ``is_pharma`` set to true."""
    return tables.keys(PHARMA_TRIALS).withColumn("is_pharma", F.lit(True))


def studies_with_pharma_flag(tables: Tables, *columns: str) -> DataFrame:
    """Select ``columns`` from the curated studies and flag pharma trials with ``is_pharma``."""
    studies_df = tables.curated(STUDIES, *columns)
    return studies_df.join(pharma_keys(tables), STUDY_KEY, "left").fillna(
        {"is_pharma": False}
    )


def cohort_label() -> Column:
    """Map ``is_pharma`` to a cohort label: ``pharma`` or ``other``."""
    return F.when(F.col("is_pharma"), "pharma").otherwise("other").alias("cohort")

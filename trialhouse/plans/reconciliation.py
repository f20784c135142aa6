"""Reconcile the pharma trial list with the registry before running comparative analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.schema import PHARMA_TRIALS, STUDIES, STUDY_KEY
from trialhouse.sources.tables import Source, open_tables


def reconcile_datasets(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each pharma trial exists in the registry and whether its main fields match.

    A comparison is null if any of its values is null on either side.
    """
    tables = open_tables(spark, source)
    trials = tables.curated(PHARMA_TRIALS).alias("trial")
    studies = tables.curated(
        STUDIES, "lead_sponsor_agency", "phase", "condition", "start_date"
    )
    same_year = F.col("start_year") == F.year("start_date")
    same_month = F.col("start_month") == F.month("start_date")
    same_start = F.when(
        same_year.isNotNull() & same_month.isNotNull(), same_year & same_month
    )
    registry_studies = studies.withColumn("registered", F.lit(True)).alias("study")
    return trials.join(registry_studies, STUDY_KEY, "left").select(
        STUDY_KEY,
        "sponsor",
        F.isnotnull("registered").alias("in_registry"),
        (F.col("sponsor") == F.col("lead_sponsor_agency")).alias("same_sponsor"),
        (F.col("trial.phase") == F.col("study.phase")).alias("same_phase"),
        (F.col("trial.condition") == F.col("study.condition")).alias("same_condition"),
        same_start.alias("same_start"),
    )


def sponsor_name_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each pharma sponsor's short label to its registry names, weighted by shared trials.

    ``is_main`` flags the single name per label with the most shared trials.
    """
    tables = open_tables(spark, source)
    pharma_sponsors = tables.modeled(PHARMA_TRIALS).select(STUDY_KEY, "sponsor")
    registry_sponsors = tables.curated(STUDIES, "lead_sponsor_agency")
    pair_counts = (
        pharma_sponsors.filter(F.isnotnull("sponsor"))
        .distinct()
        .join(registry_sponsors.filter(F.isnotnull("lead_sponsor_agency")), STUDY_KEY)
        .groupBy("sponsor", "lead_sponsor_agency")
        .agg(F.count("*").alias("shared_trials"))
    )
    best_match = F.min(F.struct(-F.col("shared_trials"), "lead_sponsor_agency"))
    sponsor_stats = pair_counts.groupBy("sponsor").agg(
        F.sum("shared_trials").alias("trials"),
        best_match["lead_sponsor_agency"].alias("main_name"),
    )
    return adaptive_skew_join(pair_counts, sponsor_stats, ["sponsor"]).select(
        *pair_counts.columns,
        (F.col("shared_trials") / F.col("trials")).alias("share"),
        (F.col("lead_sponsor_agency") == F.col("main_name")).alias("is_main"),
    )

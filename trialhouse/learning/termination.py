"""Predict a study's termination risk from the features available at registration."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.measures import COMPLETED, TERMINATED
from trialhouse.functions.text import normalize_name
from trialhouse.learning.classifier import (
    TokenClassifier,
    get_evaluation_metrics,
    with_evaluation_metrics,
)
from trialhouse.operators.ranking import keep_first_per_key
from trialhouse.schema import SERIAL_ID, STUDIES, STUDY_KEY
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

# Enrollment and later dates are excluded to avoid target leakage: a termination changes them.
_SCALAR_FEATURE_COLUMNS = (
    "phase",
    "study_type",
    "number_of_arms",
    "lead_sponsor_agency",
    "lead_sponsor_agency_class",
    "eligibility_gender",
    "eligibility_healthy_volunteers",
)
_LIST_FEATURE_COLUMNS = ("condition", "study_design")
_INTERVENTION_TYPES = (
    "Behavioral",
    "Biological",
    "Device",
    "Dietary Supplement",
    "Drug",
    "Genetic",
    "Other",
    "Procedure",
    "Radiation",
)
_PRIOR_STRENGTH = 8.0


def predict_termination(
    spark: SparkSession, source: Source, *, cutoff: date = date(2014, 1, 1)
) -> DataFrame:
    """Train on the studies received before ``cutoff`` and score those received on or after it.

    Call ``get_evaluation_metrics`` on the result for metrics on the scored studies that have ended.

    Returns:
        One row per scored study: its ``label`` (1 if terminated, 0 if completed, otherwise null)
        and its termination ``risk``.
    """
    features_df = materialize(_build_study_features(open_tables(spark, source)))
    is_before_cutoff = F.col("received") < cutoff
    train_df = features_df.filter(is_before_cutoff & F.isnotnull("label")).withColumn(
        "weight", F.lit(1)
    )
    classifier = TokenClassifier.fit(train_df, _PRIOR_STRENGTH)
    holdout_df = features_df.filter(~is_before_cutoff).select(
        STUDY_KEY, "label", "tokens"
    )
    scored_df = with_evaluation_metrics(
        materialize(classifier.score(holdout_df, "risk")), "label", "risk"
    )
    log.info(
        "termination risk on held-out studies: %s", get_evaluation_metrics(scored_df)
    )
    return scored_df


def _build_study_features(tables: Tables) -> DataFrame:
    """Return one row per study with its ``received`` date, ``label`` and feature ``tokens``."""
    intervention_flags = {
        f"uses {intervention_type}": F.bool_or(
            F.col("intervention_type") == intervention_type
        )
        for intervention_type in _INTERVENTION_TYPES
    }
    interventions_df = (
        tables.staging("interventions")
        .groupBy(STUDY_KEY)
        .agg(*[flag.alias(name) for name, flag in intervention_flags.items()])
    )
    features = [
        *[
            F.concat(F.lit(f"{name}="), normalize_name(F.col(name).cast("string")))
            for name in _SCALAR_FEATURE_COLUMNS
        ],
        *[_encode_list_feature(name) for name in _LIST_FEATURE_COLUMNS],
        *[F.when(F.col(name), name) for name in intervention_flags],
    ]
    status = F.col("overall_status")
    label = F.when(status == TERMINATED, 1).when(status == COMPLETED, 0)
    return (
        keep_first_per_key(tables.staging(STUDIES), [STUDY_KEY], [F.asc(SERIAL_ID)])
        .join(interventions_df, STUDY_KEY, "left")
        .select(
            STUDY_KEY,
            F.col("first_received_date").cast("date").alias("received"),
            label.cast("long").alias("label"),
            F.split(F.concat_ws("\t", *features), "\t").alias("tokens"),
        )
    )


def _encode_list_feature(name: str) -> Column:
    """Encode a comma-separated column as tab-separated ``name=item`` tokens."""
    items = F.replace(normalize_name(name), F.lit(", "), F.lit(f"\t{name}="))
    return F.concat(F.lit(f"{name}="), items)

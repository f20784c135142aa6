"""Impute the safety flags missing from older studies, using the text of their outcome measures."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.text import casefold, split_words
from trialhouse.learning.classifier import (
    TokenClassifier,
    get_evaluation_metrics,
    with_evaluation_metrics,
)
from trialhouse.schema import SERIAL_ID, STUDY_KEY
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

_PRIOR_STRENGTH = 2.0


def infer_safety_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Train a safety classifier on the secondary outcomes' text and score the primary outcomes.

    Primary outcome flags are held out of training and used to evaluate the model. Call
    ``get_evaluation_metrics`` on the result to read the metrics.

    Returns:
        One row per primary outcome, with the ``probability`` that it concerns safety and its
        ``filled_flag``: the original flag if present, otherwise the predicted value.
    """
    tables = open_tables(spark, source)
    tokens = F.coalesce(split_words(casefold("measure")), F.array()).alias("tokens")
    # Measure texts are heavily duplicated, so train on each once, weighted by its outcome count.
    train_df = materialize(
        tables.modeled("secondary_outcomes")
        .filter(F.isnotnull("safety_issue"))
        .groupBy("measure", F.col("safety_issue").cast("int").alias("label"))
        .agg(F.count_distinct(SERIAL_ID).alias("weight"))
        .select(tokens, "label", "weight")
    )
    classifier = TokenClassifier.fit(train_df, _PRIOR_STRENGTH)

    passthrough_columns = [SERIAL_ID, STUDY_KEY, "safety_issue"]
    outcomes_df = (
        tables.modeled("primary_outcomes")
        .select(*passthrough_columns, "measure")
        .distinct()
    )
    scored_df = materialize(
        classifier.score(
            outcomes_df.select(*passthrough_columns, tokens), "probability"
        )
    )
    scored_df = with_evaluation_metrics(scored_df, "safety_issue", "probability")
    log.info(
        "safety flags on held-out primary outcomes: %s",
        get_evaluation_metrics(scored_df),
    )
    return scored_df.withColumn(
        "filled_flag", F.coalesce("safety_issue", F.col("probability") >= 0.5)
    )

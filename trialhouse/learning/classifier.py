"""A binary classifier that uses text tokens as features."""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature hashing fixes the number of model weights regardless of vocabulary size.
_NUM_FEATURES = 2**16
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class EvaluationMetrics:
    """Ranking metrics on held-out rows. ``area_under_roc`` is None unless both classes occur."""

    labelled_rows: int
    positive_rows: int
    area_under_roc: float | None = None


@dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression on hashed tokens.

    If the training data does not contain both classes, ``model`` is None and every row is scored
    with the smoothed ``base_rate``.
    """

    model: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(cls, train_df: DataFrame, prior_strength: float) -> "TokenClassifier":
        """Fit on a materialized DataFrame with ``tokens``, a ``label`` of 0 or 1 and a ``weight``.

        ``prior_strength`` sets the L2 regularization. It does not scale with the data, so the
        coefficients of rare tokens shrink towards zero while frequent tokens are barely affected.
        """
        total_weight, positive_weight = train_df.agg(
            F.zeroifnull(F.sum("weight")),
            F.zeroifnull(F.sum(F.col("weight") * F.col("label"))),
        ).first()
        base_rate = (positive_weight + 1) / (total_weight + 2)
        if positive_weight in (0, total_weight):
            return cls(None, base_rate)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=prior_strength / total_weight,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        return cls(estimator.fit(_hash_features(train_df)), base_rate)

    def score(self, df: DataFrame, score_column: str) -> DataFrame:
        """Replace the ``tokens`` column with the predicted probability of the positive class."""
        passthrough_columns = [name for name in df.columns if name != "tokens"]
        if self.model is None:
            return df.select(
                *passthrough_columns, F.lit(self.base_rate).alias(score_column)
            )
        scored_df = self.model.transform(_hash_features(df))
        return scored_df.select(
            *passthrough_columns, vector_to_array("probability")[1].alias(score_column)
        )


def evaluate_scores(
    scored_df: DataFrame, label_column: str, score_column: str
) -> EvaluationMetrics:
    """Compute evaluation metrics on the labelled rows."""
    labelled_df = scored_df.select(
        F.col(label_column).cast("double").alias("label"), score_column
    ).dropna()
    row_count, positive_count = labelled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return EvaluationMetrics(row_count, positive_count, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_column)
    return EvaluationMetrics(row_count, positive_count, evaluator.evaluate(labelled_df))


def with_evaluation_metrics(
    scored_df: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Attach evaluation metrics to the score column's metadata, which Parquet preserves."""
    metrics = asdict(evaluate_scores(scored_df, label_column, score_column))
    non_null_metrics = {
        name: value for name, value in metrics.items() if value is not None
    }
    return scored_df.withMetadata(score_column, {"quality": non_null_metrics})


def get_evaluation_metrics(scored_df: DataFrame) -> EvaluationMetrics:
    """Read the model's held-out evaluation metrics from the score column's metadata."""
    [metrics] = [
        f.metadata["quality"] for f in scored_df.schema if "quality" in f.metadata
    ]
    return EvaluationMetrics(**metrics)


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)

"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Texts are represented as TF-IDF vectors over the marker terms, with document frequencies from the
whole corpus. A block-max index finds each text's nearest examples by exact cosine similarity. Their
distance-weighted vote is calibrated on leave-one-out predictions for the examples, and the
neighbours are returned as evidence. Texts are processed in their input partitions, never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trialhouse.llm.arrays import counts_to_offsets, parent_indices, combine_chunks
from trialhouse.llm.block_max import BlockMaxIndex
from trialhouse.llm.frames import get_shuffle_partitions, with_struct_fields
from trialhouse.llm.markers import count_markers, select_markers, deduplicate_examples
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.sources.scratch import materialize, release

# Prior used to smooth toxic rates, weighted as one example.
_PRIOR_TOXIC_RATE = 0.1
# Added to each neighbour's cosine distance so that an exact match does not get all the weight.
_MIN_DISTANCE = 0.1
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic_share": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "markers": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


class _NeighbourIndex:
    """k-NN index of labelled examples. Those with equal term counts pool their labels in one entry."""

    def __init__(
        self, examples: pa.Table, markers: list[str], idf: np.ndarray, neighbours: int
    ):
        self._markers = markers
        self._idf = idf
        self._neighbours = neighbours
        self._ids, self._toxic, self._total = (
            examples[name].to_numpy() for name in ("doc_id", "toxic", "total")
        )
        vectors = self._unit_vectors(
            combine_chunks(examples["terms"]), combine_chunks(examples["counts"])
        )
        self._index = BlockMaxIndex(*vectors)
        self._base_rate = _smoothed_toxic_rate(self._toxic, self._total)
        no_markers = vectors[2] == 0
        self._unmarked_score = _smoothed_toxic_rate(
            self._toxic[no_markers], self._total[no_markers]
        )
        calibration_data = np.array(list(self._leave_one_out(vectors))).reshape(-1, 3)
        self._slope, self._intercept = _fit_calibration(*calibration_data.T)

    def judge(self, terms: pa.Array, counts: pa.Array) -> Iterator[tuple]:
        """Yield a prediction for each text.

        Predictions are cached by vector, since most texts have the same few markers or none.
        """
        predictions: dict[bytes, tuple] = {b"": (self._unmarked_score, [], [])}
        for doc_terms, weights in _iter_sparse_vectors(
            *self._unit_vectors(terms, counts)
        ):
            cache_key = doc_terms.tobytes() + weights.tobytes()
            if cache_key not in predictions:
                predictions[cache_key] = self._verdict(doc_terms, weights)
            yield predictions[cache_key]

    def _verdict(self, terms: np.ndarray, weights: np.ndarray) -> tuple:
        indices, cosines = self._index.nearest(terms, weights, self._neighbours)
        toxic = self._toxic[indices]
        total = self._total[indices]
        score = _sigmoid(
            self._slope * self._vote(cosines, toxic, total) + self._intercept
        )
        evidence = zip(
            self._ids[indices].tolist(), cosines.tolist(), (toxic / total).tolist()
        )
        return score, [self._markers[term] for term in terms], list(evidence)

    def _unit_vectors(
        self, terms: pa.Array, counts: pa.Array
    ) -> tuple[np.ndarray, ...]:
        sizes = np.diff(terms.offsets)
        terms = terms.flatten().to_numpy()
        weights = (1 + np.log(counts.flatten().to_numpy())) * self._idf[terms]
        row_indices = parent_indices(sizes)
        return (
            terms,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
            sizes,
        )

    def _vote(self, cosines: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> float:
        """Return the log odds of the weighted vote, smoothed by one pseudo-count at the base rate."""
        weights = cosines / (1 - cosines + _MIN_DISTANCE)
        non_toxic_weight = weights @ (total - toxic) + 1 - self._base_rate
        return math.log((weights @ toxic + self._base_rate) / non_toxic_weight)

    def _leave_one_out(
        self, vectors: tuple[np.ndarray, ...]
    ) -> Iterator[tuple[float, int, int]]:
        """Yield the leave-one-out log odds, label and example count for each entry and label."""
        for i, (terms, weights) in enumerate(_iter_sparse_vectors(*vectors)):
            indices, cosines = self._index.nearest(terms, weights, self._neighbours)
            is_self, toxic = indices == i, self._toxic[i]
            for label, label_count in ((1, toxic), (0, self._total[i] - toxic)):
                if label_count and len(terms):
                    counts = (
                        self._toxic[indices] - is_self * label,
                        self._total[indices] - is_self,
                    )
                    yield self._vote(cosines, *counts), label, label_count


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    false_discovery_rate: float = 0.05,
    max_postings: int = 4_000_000,
) -> DataFrame:
    """Score each ``text`` for toxicity using a labelled subset. Text is the only feature used.

    A text without markers, including a null or empty one, gets the toxic rate of the examples
    without markers, or 0.1 if there are no labels. Null labels and labels for unknown documents are
    ignored, and a document with conflicting labels counts as toxic. Ties between neighbours are
    broken by term order. Duplicate rows are all scored, but used only once for training.
    Near-duplicates are also removed from training: among examples with the same label that are
    linked, directly or transitively, by an exact Jaccard similarity of at least 0.75, only the one
    with the smallest id is kept.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. No other column is read.
        labels: Labels with ``doc_id`` and ``toxic`` (0 or 1) columns.
        neighbours: Number of distinct nearest neighbours used for each prediction.
        max_examples: Maximum number of labelled documents to train on, sampled by hash.
        false_discovery_rate: Acceptable expected fraction of markers selected by chance.
            Every term that passes this test is a marker.
        max_postings: Maximum number of weights in the index, which bounds the data sent to each
            task. Examples are indexed in hash order until the limit is reached.

    Returns:
        One row per input row: ``doc_id``; ``score``, a probability; the ``markers`` in the text;
        and ``neighbours``, each with an example's ``doc_id``, ``cosine`` and ``toxic_share``.
    """
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = materialize(_sample_labelled_docs(docs, labels, max_examples))
    examples = deduplicate_examples(sample)
    markers = select_markers(examples, false_discovery_rate)

    def with_marker_counts(df: DataFrame) -> DataFrame:
        return with_struct_fields(df, count_markers(F.col("text"), markers)).drop(
            "text"
        )

    features = materialize(with_marker_counts(docs))
    unique_examples = _deduplicate_examples(with_marker_counts(examples), max_postings)
    release(sample)
    index = _NeighbourIndex(
        unique_examples, markers, _compute_idf(features, len(markers)), neighbours
    )

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(terms: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(index.judge(terms, counts), _PREDICTION_TYPE)

    # The counts are small but expensive to score; without a repartition Spark uses too few tasks.
    repartitioned = features.repartition(get_shuffle_partitions(features))
    return with_struct_fields(repartitioned, predict("terms", "counts")).drop(
        "terms", "counts"
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``doc_id``, ``text`` and ``toxic``."""
    toxic = F.max((F.col("toxic").cast("int") > 0).cast("long"))
    valid_labels = (
        labels.where(F.isnotnull("toxic")).groupBy("doc_id").agg(toxic.alias("toxic"))
    )
    valid_labels = adaptive_skew_join(
        valid_labels, docs.select("doc_id").distinct(), ["doc_id"]
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.join(F.broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _deduplicate_examples(examples: DataFrame, max_postings: int) -> pa.Table:
    examples = materialize(examples)
    # The unpartitioned window and the broadcast hold one small row per example in a bounded sample.
    postings = F.sum(F.size("terms")).over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    within_limit = examples.select(
        "doc_id", (postings <= max_postings).alias("fits")
    ).where("fits")
    table = (
        examples.join(F.broadcast(within_limit), "doc_id", "left_semi")
        .groupBy("terms", "counts")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("toxic").alias("toxic"),
            F.count("*").alias("total"),
        )
        .orderBy("terms", "counts")
        .toArrow()
    )
    release(examples)
    return table


def _compute_idf(features: DataFrame, num_terms: int) -> np.ndarray:
    doc_freq = np.zeros(num_terms)
    for term, count in (
        features.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_freq[term] = count
    return np.log((1 + features.count()) / (1 + doc_freq)) + 1


def _iter_sparse_vectors(
    terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple]:
    offsets = counts_to_offsets(sizes).tolist()
    return (
        (terms[start:stop], weights[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )


def _smoothed_toxic_rate(toxic: np.ndarray, total: np.ndarray) -> float:
    return float((toxic.sum() + _PRIOR_TOXIC_RATE) / (total.sum() + 1))


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_calibration(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, regularised towards the identity mapping.

    Each step uses an upper bound on the Hessian of the loss, so it cannot overshoot.
    """
    identity_params = np.array([1.0, 0.0])
    inputs = np.column_stack([log_odds, np.ones(len(log_odds))])
    inv_hessian_bound = np.linalg.inv(
        inputs.T @ (inputs * weights[:, None]) / 4 + np.eye(2)
    )
    params = identity_params
    for _ in range(500):
        errors = weights * (_sigmoid(inputs @ params) - labels)
        params = params - inv_hessian_bound @ (
            inputs.T @ errors + params - identity_params
        )
    return params

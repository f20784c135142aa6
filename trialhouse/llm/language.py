"""Bayesian language identification that combines a text with its source metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte trigrams. The other two factors, the reliability of each
declared language and each host's language distribution, are estimated by summing text likelihoods
over the corpus. Priors are smoothed hierarchically: host towards domain, domain towards top-level
domain (TLD), and TLD towards corpus. A row's own text is excluded from its priors (leave-one-out)
to avoid double counting. The text likelihood therefore dominates for long texts, while short or
ambiguous texts depend more on their metadata.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.arrays import from_binary, counts_to_offsets, to_list_array
from trialhouse.llm.frames import extract_host, lookup_join
from trialhouse.llm.words import iter_chunk_slices, normalize_ascii
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.sources.scratch import materialize

# Language code for a text that has no letters or matches none of the model's languages.
UNDETERMINED = "und"

_NUM_BUCKETS = 1 << 16
# Keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
# Minimum probability mass reserved for a language's unseen trigrams.
_NOVELTY = 0.02
# Prior assumptions, updated by corpus evidence: the probability that a declared language is
# correct, and the odds multiplier for a language under the TLD of a country that speaks it.
_DECLARED_RIGHTLY, _SUFFIX_ODDS = 0.9, 8.0
# Country-code TLDs by primary language, where the TLD differs from the language code.
_TLDS_BY_LANGUAGE = {
    "cs": ["cz"],
    "da": ["dk"],
    "de": ["at", "ch"],
    "el": ["gr"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "mx", "pe"],
    "ja": ["jp"],
    "ko": ["kr"],
    "pt": ["br"],
    "sv": ["se"],
    "uk": ["ua"],
    "zh": ["cn", "tw"],
}
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)
_HOST_LEVELS = ("suffix", "domain", "host")


class LanguageModel(NamedTuple):
    """Per-language log odds of each trigram bucket, relative to random bytes."""

    languages: list[str]
    log_odds: np.ndarray


def train_language_model(
    examples: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a trigram model on every ``text`` that has a ``lang`` label.

    The model takes 256 KB per language, regardless of corpus size. Raises ``ValueError`` if the
    examples contain more than ``max_languages`` languages.
    """
    examples = examples.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    examples = examples.dropna().filter(~F.col("lang").isin("", UNDETERMINED))
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")
    counts = (
        examples.mapInArrow(_count_trigrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    count_matrix = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    language_ids = pc.index_in(counts["lang"], languages).to_numpy()
    count_matrix[language_ids, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    num_seen = (count_matrix > 0).sum(axis=1, keepdims=True)
    total = count_matrix.sum(axis=1, keepdims=True)
    unseen_mass = np.maximum(num_seen / (num_seen + total), _NOVELTY)
    log_odds = np.log(
        (1 - unseen_mass) * count_matrix / total * _NUM_BUCKETS + unseen_mass
    ).astype(np.float32)
    log_odds[:, 0] = 0
    return LanguageModel(languages.to_pylist(), log_odds)


def with_language_likelihoods(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``likelihoods`` of each ``text``: one per language, then one for undetermined.

    They are normalized to sum to 1, or are all 0 if the text is null or has no letters.
    """

    @F.arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            _compute_likelihoods(texts[chunk], model)
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        ]
        return to_list_array(
            np.concatenate(chunk_scores).ravel(),
            np.full(len(texts), chunk_scores[0].shape[1]),
        )

    # Prevent the optimizer from re-evaluating the UDF for each filter on its result.
    score_udf = score_texts.asNondeterministic()
    return rows.withColumn("likelihoods", score_udf(F.col("text").cast("string")))


def with_host_and_declared_language(pages: DataFrame) -> DataFrame:
    """Add the ``host`` of each ``url`` and the language ``declared`` in its ``html``, if any."""
    matches = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    declared = F.lower(F.coalesce(*matches))
    return pages.withColumns({"host": extract_host(F.col("url")), "declared": declared})


def predict_language(
    rows: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.6,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict each row's language from its ``likelihoods``, ``host`` and ``declared`` language.

    A null or empty host or declared language is ignored. A text without letters is undetermined
    with confidence 0, regardless of its metadata. If the model has no languages, all other texts
    are undetermined with confidence 1. Ties go to the alphabetically first language. Duplicate rows
    each contribute to the priors.

    Args:
        rows: Input rows. They are scanned twice, so materialize them first if the text is not needed.
        model: The model that produced the likelihoods.
        min_confidence: Minimum posterior probability for a prediction to be accepted.
        smoothing: Weight of the parent level in each prior, as a pseudo-count of rows.

    Returns:
        The rows with ``language``, ``confidence`` and ``accepted`` in place of the likelihoods.
    """
    labels = [*model.languages, UNDETERMINED]
    evidence = rows.drop("language", "confidence", "accepted").select(
        F.struct("*").dropFields("likelihoods").alias("row"),
        F.coalesce(F.lower("host"), F.lit("")).alias("host"),
        F.coalesce(F.lower("declared"), F.lit("")).alias("declared"),
        "likelihoods",
    )
    evidence = lookup_join(
        evidence,
        _aggregate_likelihoods(evidence, len(labels)),
        ["host", "declared"],
        "left",
    )

    evidence = evidence.withColumn(
        "prior", F.array_repeat(F.lit(1 / len(labels)), len(labels))
    )
    for level in ("corpus", *_HOST_LEVELS):
        leave_one_out_counts = F.coalesce(
            _others(level), F.array_repeat(F.lit(0.0), len(labels))
        )
        smoothed_counts = F.zip_with(
            leave_one_out_counts, "prior", lambda n, prior: n + smoothing * prior
        )
        if level == "corpus":
            smoothed_counts = _multiply_elementwise(
                smoothed_counts, _suffix_odds(labels)
            )
        evidence = _with_normalized_weights(evidence, "prior", smoothed_counts)
    joint = _multiply_elementwise(
        _multiply_elementwise(F.col("likelihoods"), F.col("prior")),
        _declared_odds(labels, smoothing),
    )
    evidence = _with_normalized_weights(evidence, "posterior", joint)

    confidence = F.coalesce(F.array_max("posterior"), F.lit(0.0))
    top_label = F.get(
        F.lit(labels), F.array_position("posterior", confidence).cast("int") - 1
    )
    language = F.coalesce(top_label, F.lit(UNDETERMINED))
    return evidence.select(
        "row.*",
        language.alias("language"),
        confidence.alias("confidence"),
        ((language != UNDETERMINED) & (confidence >= min_confidence)).alias("accepted"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's centered-trigram bucket (0 for non-letters) and each text's byte count."""
    normalized = pc.binary_join_element_wise(
        normalize_ascii(pc.utf8_lower(texts)), "", " "
    )
    data, lengths = from_binary(normalized, np.uint8)
    padded = np.pad(data, 1, constant_values=ord(" ")).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    return (trigrams * np.uint32(0x9E3779B1) >> 16) * (data >= ord("a")), lengths


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                buckets, _ = _hash_trigrams(texts[chunk])
                totals[language.as_py()] += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts[1:]) + 1
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "count": counts[buckets]}
        )


def _compute_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    buckets, lengths = _hash_trigrams(texts)
    buckets, starts = buckets.astype(np.intp), counts_to_offsets(lengths)[:-1]
    log_odds_sums = [
        np.add.reduceat(log_odds.take(buckets), starts, dtype=float)
        for log_odds in model.log_odds
    ]
    # Every byte appears in three trigrams, which would otherwise count as independent evidence.
    logits = np.column_stack([*log_odds_sums, np.zeros(len(texts))]) / 3
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    has_letters = np.maximum.reduceat(buckets, starts) > 0
    return weights / weights.sum(axis=1, keepdims=True) * has_letters[:, None]


def _aggregate_likelihoods(evidence: DataFrame, num_labels: int) -> DataFrame:
    """Materialize the likelihood sums at every grouping level for each (host, declared) pair."""

    def sum_elementwise(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[index]) for index in range(num_labels)))

    pair_totals = materialize(
        evidence.groupBy("host", "declared").agg(
            sum_elementwise("likelihoods").alias("n")
        )
    )
    pair_totals = pair_totals.withColumns(
        {"suffix": _host_suffix(1), "domain": _host_suffix(2)}
    )
    corpus_totals = [
        total or 0.0 for total in pair_totals.select(sum_elementwise("n")).first()[0]
    ]
    aggregates = pair_totals.withColumn("in_corpus", F.lit(corpus_totals))
    for group in (*_HOST_LEVELS, "declared"):
        non_empty = pair_totals.filter(F.col(group) != "")
        group_totals = non_empty.groupBy(group).agg(
            sum_elementwise("n").alias(f"in_{group}")
        )
        aggregates = adaptive_skew_join(aggregates, group_totals, [group], "left")
    return materialize(aggregates.drop("n", "domain"))


def _host_suffix(num_parts: int) -> Column:
    """Return the host's last ``num_parts`` DNS labels; empty for a dotless host or IP address."""
    is_domain_name = F.col("host").rlike(r"\.[^.\d][^.]*$")
    return F.when(is_domain_name, F.substring_index("host", ".", -num_parts)).otherwise(
        ""
    )


def _others(group: str) -> Column:
    """Return the group's leave-one-out likelihood sums, or null if the row has no such group."""
    return F.zip_with(
        f"in_{group}",
        "likelihoods",
        lambda total, likelihood: F.greatest(total - likelihood, F.lit(0.0)),
    )


def _suffix_odds(labels: Sequence[str]) -> Column:
    tld_language = F.col("suffix")
    for language, tlds in _TLDS_BY_LANGUAGE.items():
        tld_language = F.when(F.col("suffix").isin(tlds), language).otherwise(
            tld_language
        )
    return F.transform(
        F.lit(labels),
        lambda label: F.when(label == tld_language, _SUFFIX_ODDS).otherwise(1),
    )


def _declared_odds(labels: Sequence[str], smoothing: float) -> Column:
    """Estimate P(declared | language) for each language, using the row's declared language."""
    mismatch_prob = (1 - _DECLARED_RIGHTLY) / len(labels)

    def smooth_count(count: Column, label: Column) -> Column:
        prior = F.when(label == F.col("declared"), _DECLARED_RIGHTLY).otherwise(
            mismatch_prob
        )
        return count + smoothing * prior

    declared_counts = F.zip_with(_others("declared"), F.lit(labels), smooth_count)
    probs = F.zip_with(
        declared_counts, _others("corpus"), lambda n, total: n / (total + smoothing)
    )
    return F.coalesce(probs, F.array_repeat(F.lit(1.0), len(labels)))


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _with_normalized_weights(
    rows: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Add a column of weights normalized to sum to 1, or nulls if all weights are 0."""

    def normalize(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, value: acc + value,
            lambda total: F.transform(values, lambda value: F.try_divide(value, total)),
        )

    # Wrap the weights in a one-element array so they are evaluated once, not on every reference.
    return rows.withColumn(output_col, F.transform(F.array(weights), normalize)[0])

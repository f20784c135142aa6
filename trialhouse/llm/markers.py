"""Feature selection and term counting for toxicity markers.

With the full vocabulary, a text's nearest neighbours reflect its topic and language rather than its
few toxic terms. The vector space is therefore limited to terms that are significantly more common
in toxic examples. A term is a lowercased word or its prefix stem, which pools rare inflections.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.arrays import parent_indices, to_list_array, to_struct
from trialhouse.llm.jaccard import group_near_duplicates
from trialhouse.llm.words import iter_chunk_slices, normalize_ascii, split_words
from trialhouse.sources.scratch import materialize, release

_STEM_LENGTH = 5
# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›"
# Terms in fewer examples cannot be significant, so they are excluded from the number of tests.
_MIN_EXAMPLES = 3
# Minimum Jaccard similarity and shingle width for treating examples as near duplicates.
_COPY_SIMILARITY, _SHINGLE_WORDS = 0.75, 5


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the example with the minimum id in each cluster of near duplicates with the same label.

    Otherwise every word of a heavily duplicated toxic text would look like a toxicity marker. The
    input must be bounded in size, because the duplicate ids are broadcast.
    """
    # Append the label to every word so that texts with different labels share no shingles.
    tagged_text = F.regexp_replace(
        "text", r"\S+", F.concat(F.lit("$0:"), F.col("toxic").cast("string"))
    )
    texts = examples.select("doc_id", tagged_text.alias("text"))
    clusters = group_near_duplicates(texts, _COPY_SIMILARITY, _SHINGLE_WORDS)
    duplicate_ids = materialize(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    return examples.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


def select_markers(examples: DataFrame, max_fdr: float) -> list[str]:
    """Select the terms in ``text`` associated with ``toxic``, by a per-term likelihood-ratio test.

    The Benjamini-Hochberg procedure keeps the false discovery rate below ``max_fdr``.
    """
    counts = materialize(
        examples.select("text", "toxic")
        .mapInArrow(_count_document_frequencies, "term string, toxic long, total long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    toxic, total = F.col("toxic"), F.col("total")
    has_min_support = total >= _MIN_EXAMPLES
    # Long texts contain more terms, so compute the base rate over (text, term) pairs, not texts.
    base_rate, num_tests = counts.select(
        F.sum(toxic) / F.sum(total), F.count_if(has_min_support)
    ).first()

    def divergence(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (total * expected_rate))
        ).otherwise(0.0)

    markers = []
    if num_tests and 0 < base_rate < 1:
        log_likelihood_ratio = divergence(toxic, base_rate) + divergence(
            total - toxic, 1 - base_rate
        )
        candidates = counts.filter(has_min_support & (toxic > total * base_rate))
        candidates = candidates.select("term", log_likelihood_ratio.alias("surprise"))
        threshold = _significance_threshold(candidates, max_fdr / num_tests)
        markers = (
            candidates.filter(F.col("surprise") >= threshold).select("term").collect()
        )
    release(counts)
    return sorted(row.term for row in markers)


def count_markers(text: Column, markers: list[str]) -> Column:
    """Return a struct of a text's ``terms`` (ascending indices into ``markers``) and ``counts``."""

    def count_chunk(texts: pa.Array) -> pa.Array:
        text_indices, term_ids, counts, _ = _term_frequencies(
            texts, pa.array(markers, pa.string())
        )
        sizes = np.bincount(text_indices, minlength=len(texts))
        return to_struct(
            terms=to_list_array(term_ids, sizes), counts=to_list_array(counts, sizes)
        )

    @F.arrow_udf("terms array<long>, counts array<long>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [count_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return count(text)


def _significance_threshold(candidates: DataFrame, alpha_per_rank: float) -> float:
    """Return the lowest log-likelihood ratio (``surprise``) that passes Benjamini-Hochberg.

    Tied scores are collected to the driver as one row.
    """
    threshold, rank = math.inf, 0
    for score, num_terms in sorted(
        candidates.groupBy("surprise").count().collect(), reverse=True
    ):
        rank += num_terms
        if math.exp(-score) <= alpha_per_rank * rank:
            threshold = score
    return threshold


def _term_frequencies(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return sparse term frequencies as (text indices, term ids, counts, terms).

    Counts only ``terms`` if given, otherwise every term in the texts.
    """
    vocabulary, word_ids, word_counts = split_words(normalize_ascii(texts))
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), _UNICODE_PUNCTUATION)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "*", ""
    )
    stems = pc.if_else(
        pc.greater_equal(pc.utf8_length(words), _STEM_LENGTH), stems, None
    )
    if terms is None:
        terms = pc.unique(pa.concat_arrays([words, stems])).drop_null()
    text_indices = parent_indices(word_counts)
    pair_keys = []
    stride = max(len(terms), 1)
    for word_forms in (words, stems):
        term_ids = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()[word_ids]
        pair_keys.append(text_indices[term_ids >= 0] * stride + term_ids[term_ids >= 0])
    unique_keys, frequencies = np.unique(np.concatenate(pair_keys), return_counts=True)
    return *np.divmod(unique_keys, stride), frequencies, terms


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        text_indices, term_ids, _, terms = _term_frequencies(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy()[text_indices] == 1
        toxic, total = (
            np.bincount(ids, minlength=len(terms))
            for ids in (term_ids[is_toxic], term_ids)
        )
        yield pa.record_batch({"term": terms, "toxic": toxic, "total": total})

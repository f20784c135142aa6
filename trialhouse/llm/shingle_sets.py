"""Build the shingle sets of a corpus, each sorted by global frequency with the rarest first.

Distinct texts are hash-partitioned into blocks. Each block's shingle counts are keyed by four-byte
fingerprints and shuffled to buckets for aggregation; only totals above one are sent back. A shingle
that occurs in a third of all texts therefore costs just one entry per block. Fingerprint collisions
only inflate a shingle's frequency, equally for all blocks, so the order stays consistent.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.arrays import (
    from_binary,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    stable_argsort,
    segment_sums,
    to_binary,
    to_list_array,
)
from trialhouse.llm.frames import (
    materialize_with_shuffle_cleanup,
    get_shuffle_partitions,
)
from trialhouse.llm.words import CHUNK_BYTES, hash_shingles

_COUNTS_SCHEMA = "block int, bucket int, fingerprints binary, counts binary"
_SETS_SCHEMA = "digest binary, id long, size long, shingles binary, prefix array<long>, commonness double"


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap a set of each size needs to reach the similarity threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def build_ordered_shingle_sets(
    texts_df: DataFrame, total_bytes: int, shingle_width: int, threshold: Fraction
) -> DataFrame:
    """Materialize one ordered shingle set per distinct text, given ``id`` and ``text`` columns.

    Returns:
        The text's ``digest``, minimum ``id`` and set ``size``; the ``shingles`` that may occur in
        other texts, as ordered 64-bit hashes; the subset in its ``prefix``; and ``commonness``, the
        sum of the prefix's log2 frequencies. The last three are empty or zero if the text has too
        many unique shingles to be similar to any other.
    """
    num_partitions = get_shuffle_partitions(texts_df)
    num_blocks = num_partitions * max(
        1, math.ceil(total_bytes / CHUNK_BYTES / num_partitions)
    )
    texts_by_block = (
        texts_df.mapInArrow(_deduplicate_batches, "id long, text string")
        .withColumn("block", F.pmod(F.xxhash64("text"), F.lit(num_blocks)).cast("int"))
        .repartitionById(num_partitions, "block")
        .groupBy("block", "text")
        .agg(F.min("id").alias("id"))
        .groupBy("block")
    )
    repeated_counts_df = (
        texts_by_block.applyInArrow(
            lambda block: _count_block_shingles(block, shingle_width, num_blocks),
            _COUNTS_SCHEMA,
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _count_repeated_shingles(bucket), _COUNTS_SCHEMA)
        .repartitionById(num_partitions, "block")
    )
    shingle_sets_df = texts_by_block.cogroup(
        repeated_counts_df.groupBy("block")
    ).applyInArrow(
        lambda block, counts: _sort_block_shingles(
            block, counts, shingle_width, num_blocks, threshold
        ),
        _SETS_SCHEMA,
    )
    return materialize_with_shuffle_cleanup(shingle_sets_df)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch to reduce shuffle volume for heavily repeated texts."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch["id"]))
        _, first_indices = np.unique(
            batch["text"].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_indices)


def _compute_shingle_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return 64-bit keys with the bucket in the high 32 bits and the fingerprint in the low 32."""
    return (hashes >> 32) * np.uint64(num_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF


def _count_block_shingles(
    block: pa.Table, shingle_width: int, num_buckets: int
) -> pa.Table:
    hashes, _ = hash_shingles(block["text"], shingle_width)
    shingle_keys, counts = np.unique(
        _compute_shingle_keys(hashes, num_buckets), return_counts=True
    )
    bucket_ids, entry_counts = np.unique(
        (shingle_keys >> 32).astype(np.int32), return_counts=True
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            "fingerprints": to_binary(shingle_keys.astype(np.uint32), entry_counts),
            "counts": to_binary(counts.astype(np.float32), entry_counts),
        }
    )


def _count_repeated_shingles(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each block's shingles, keeping only counts above one."""
    fingerprints, entry_counts = from_binary(bucket["fingerprints"], np.uint32)
    counts, _ = from_binary(bucket["counts"], np.float32)
    order = stable_argsort(fingerprints)
    group_ids = np.cumsum(run_start_mask(fingerprints[order]))
    corpus_counts = np.empty_like(counts)
    corpus_counts[order] = np.bincount(group_ids, counts[order])[group_ids]
    is_repeated = corpus_counts > 1
    entry_counts = segment_sums(is_repeated, entry_counts)
    columns = {
        "block": bucket["block"],
        "bucket": bucket["bucket"],
        "fingerprints": to_binary(fingerprints[is_repeated], entry_counts),
        "counts": to_binary(corpus_counts[is_repeated], entry_counts),
    }
    return pa.table(columns).filter(entry_counts > 0)


def _sort_block_shingles(
    block: pa.Table,
    repeated_counts: pa.Table,
    shingle_width: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    hashes, sizes = _distinct_shingles(block["text"], shingle_width)
    corpus_counts = _lookup_corpus_counts(
        _compute_shingle_keys(hashes, num_buckets), repeated_counts
    )
    num_shared = segment_sums(corpus_counts > 1, sizes)
    required_overlap = min_overlap(sizes, threshold)
    is_candidate = (sizes > 0) & (num_shared >= required_overlap)
    keep_mask = (corpus_counts > 1) & np.repeat(is_candidate, sizes)
    hashes = hashes[keep_mask].view(np.int64)
    corpus_counts = corpus_counts[keep_mask]
    num_shared = num_shared * is_candidate
    order = np.lexsort((hashes, corpus_counts, parent_indices(num_shared)))
    # Unique shingles would sort first, so they account for the rest of the prefix.
    prefix_sizes = (num_shared - required_overlap + 1) * is_candidate
    prefix_indices = order[
        concat_ranges(counts_to_offsets(num_shared)[:-1], prefix_sizes)
    ]
    log_frequency_sums = np.bincount(
        parent_indices(prefix_sizes), np.log2(corpus_counts[prefix_indices]), len(sizes)
    )
    digests = [hashlib.sha256(text.as_buffer()).digest() for text in block["text"]]
    return pa.table(
        {
            "digest": pa.array(digests, pa.binary()),
            "id": block["id"],
            "size": sizes,
            "shingles": to_binary(hashes[order], num_shared),
            "prefix": to_list_array(hashes[prefix_indices], prefix_sizes),
            "commonness": log_frequency_sums.astype(np.float64),
        }
    )


def _distinct_shingles(
    texts: pa.ChunkedArray, shingle_width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hash_shingles(texts, shingle_width)
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    for text_hashes in np.split(hashes, starts):
        text_hashes.sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[starts] = True
    return hashes[is_first_occurrence], segment_sums(is_first_occurrence, counts)


def _lookup_corpus_counts(
    shingle_keys: np.ndarray, repeated_counts: pa.Table
) -> np.ndarray:
    fingerprints, entry_counts = from_binary(repeated_counts["fingerprints"], np.uint32)
    corpus_counts, _ = from_binary(repeated_counts["counts"], np.float32)
    repeated_keys = (
        np.repeat(repeated_counts["bucket"].to_numpy().astype(np.uint64), entry_counts)
        << 32
        | fingerprints
    )
    match_indices = pc.index_in(
        pa.array(shingle_keys), pa.array(repeated_keys)
    ).fill_null(len(repeated_keys))
    return np.append(corpus_counts, np.float32(1))[match_indices.to_numpy()]

"""Benchmark decontamination using one FM-index per corpus shard.

Each task indexes its documents a few megabytes at a time, runs a backward search for every
benchmark n-gram, locates the matches and merges them into spans. The corpus is never shuffled. The
benchmark is sent to executors in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
    to_struct,
    combine_chunks,
)
from trialhouse.llm.fm_index import BLANK, FmIndex
from trialhouse.llm.frames import with_struct_fields
from trialhouse.llm.words import (
    CHUNK_BYTES,
    iter_chunk_slices,
    normalize_ascii,
    split_words,
)
from trialhouse.sources.scratch import materialize, release

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)
# Symbols for the document separator and the first word in a shard's vocabulary.
_BOUNDARY, _FIRST_WORD = 1, 2


class _NgramIndex:
    """An inverted index from a benchmark block's distinct n-grams to the items containing them."""

    def __init__(self, items: pa.Table, width: int):
        self._vocabulary, word_ids, counts = split_words(
            normalize_ascii(combine_chunks(items["text"]))
        )
        ngram_counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        item_idx = parent_indices(ngram_counts)
        starts = concat_ranges(counts_to_offsets(counts)[:-1], ngram_counts)
        ngrams = np.full((len(starts), width), BLANK, np.int32)
        for offset in range(width):
            in_bounds = counts[item_idx] > offset
            ngrams[in_bounds, offset] = word_ids[starts[in_bounds] + offset]
        self._words, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
        self.lengths = (self._words != BLANK).sum(axis=1)
        item_ids = combine_chunks(items["item_id"]).take(
            item_idx[np.argsort(ngram_ids)]
        )
        self.item_ids = to_list_array(item_ids, np.bincount(ngram_ids))

    def patterns(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the n-grams with a shard's vocabulary. Unknown words map to an unused symbol."""
        word_ids = (
            pc.index_in(self._vocabulary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        return np.append(word_ids + _FIRST_WORD, np.int32(BLANK))[self._words]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark.

    Null or empty text has no words, and an empty benchmark matches nothing. Items that share an id
    are reported once; items with a null id still match but are not listed. Matches never cross
    document boundaries.

    Args:
        docs: The corpus, with a ``text`` column.
        benchmark: The items to search for, with ``item_id`` and ``text`` columns.
        width: Number of words per n-gram. A shorter item is matched as a whole.
        shard_bytes: Maximum bytes of text per index. A larger document gets its own index.
        block_bytes: Approximate bytes of benchmark data searched per pass.

    Returns:
        The input rows with ``n_words``; ``n_hit``, the number of words covered by any match; the
        merged ``spans``, as zero-based, end-exclusive word offsets; the matched ``item_ids``, as
        sorted strings; and a ``contaminated`` flag.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    empty_cols = {
        "spans": F.array().cast(_SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    result = checkpoint = docs.withColumns(empty_cols)
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            previous_checkpoint = checkpoint
            checkpoint = materialize(result)
            release(previous_checkpoint)
        result = with_struct_fields(
            checkpoint, _build_search_column(_NgramIndex(items, width), shard_bytes)
        )
    return result.withColumn("contaminated", F.col("n_hit") > 0)


def remove_spans(docs: DataFrame) -> DataFrame:
    """Remove the ``spans`` reported by ``find_contamination`` from each ``text``.

    Text outside the spans is unchanged, as are documents with no spans.
    """

    @F.arrow_udf("string")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_text_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    contaminated_text = F.when(F.size("spans") > 0, F.col("text"))
    return docs.withColumn(
        "text", F.coalesce(strip_spans(contaminated_text, "spans"), "text")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.filter(F.isnotnull("text")).distinct()
    n_bytes = (
        items.select(F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block
        ).toArrow()


def _build_search_column(ngrams: _NgramIndex, shard_bytes: int) -> Column:
    @F.arrow_udf(_FINDINGS_SCHEMA)
    def search(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        shards = iter_chunk_slices(texts, shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(ngrams, texts[rows], spans[rows], item_ids[rows])
                for rows in shards
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each downstream filter.
    return search.asNondeterministic()(
        F.col("text").cast("string"), "spans", "item_ids"
    )


def _search_shard(
    ngrams: _NgramIndex, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    """Merge one benchmark block's matches with the spans and item ids from earlier blocks."""
    vocabulary, word_ids, word_counts = split_words(normalize_ascii(texts))
    index = FmIndex(
        np.insert(word_ids + _FIRST_WORD, np.cumsum(word_counts), _BOUNDARY)
    )
    first_rows, match_counts = index.search(ngrams.patterns(vocabulary))
    starts = index.locate(concat_ranges(first_rows, match_counts))
    ngram_ids = parent_indices(match_counts)
    doc_starts = counts_to_offsets(word_counts + 1)

    def get_doc_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_starts, positions, "right") - 1

    items_by_doc = [set(previous_ids) for previous_ids in item_ids.to_pylist()]
    matched = np.flatnonzero(match_counts)
    items_by_ngram = dict(
        zip(matched.tolist(), ngrams.item_ids.take(matched).to_pylist())
    )
    for doc_idx, ngram_id in set(
        zip(get_doc_indices(starts).tolist(), ngram_ids.tolist())
    ):
        items_by_doc[doc_idx].update(items_by_ngram[ngram_id])

    offsets = np.repeat(doc_starts[:-1], np.diff(spans.offsets))
    old_starts, old_ends = (
        bound.to_numpy() + offsets for bound in spans.flatten().flatten()
    )
    starts, ends = _merge_intervals(
        np.append(starts, old_starts),
        np.append(starts + ngrams.lengths[ngram_ids], old_ends),
    )
    doc_idx = get_doc_indices(starts)
    merged_spans = to_struct(
        start=starts - doc_starts[doc_idx], end=ends - doc_starts[doc_idx]
    )
    return to_struct(
        n_words=word_counts,
        n_hit=np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64),
        spans=to_list_array(merged_spans, np.bincount(doc_idx, minlength=len(texts))),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in items_by_doc], pa.list_(pa.string())
        ),
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _remove_text_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    keep_starts = [0, *(word_offsets[span["end"] - 1][1] for span in spans)]
    keep_ends = [*(word_offsets[span["start"]][0] for span in spans), len(text)]
    return "".join(text[start:stop] for start, stop in zip(keep_starts, keep_ends))

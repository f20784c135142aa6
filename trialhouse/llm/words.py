"""Split batches of texts into words and shingles without creating a Python object for each."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trialhouse.llm.arrays import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    slices_by_weight,
    segment_sums,
    to_binary,
    combine_chunks,
)

# Bytes of text a task processes at a time. Peak memory can be up to twenty times this.
CHUNK_BYTES = 4 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# 2 ** 64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """A batch's words in order, as ``ids`` into a ``vocabulary``, with per-text word ``counts``."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def iter_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a text column at row boundaries into slices of about ``target_bytes``."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def normalize_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces."""
    data, lengths = from_binary(texts.fill_null(""), np.uint8)
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    return to_binary(normalized, lengths).view(pa.string())


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(combine_chunks(texts).fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = ids != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        encoded.dictionary,
        ids[is_word],
        segment_sums(is_word, np.diff(word_lists.offsets)),
    )


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles and the shingle count for each text.

    ASCII letters are lowercased first, and duplicate shingles are kept. A text with at least one
    word but fewer than ``width`` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    padded_lengths = np.maximum(words.counts, width)
    offsets = counts_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes[words.ids]
    hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    counts = np.where(words.counts > 0, padded_lengths - width + 1, 0)
    return hashes[concat_ranges(offsets[:-1], counts)], counts

"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

import os
import string
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trialhouse.llm.arrays import from_binary, segment_sums
from trialhouse.llm.words import iter_chunk_slices, split_words

# Binary columns store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Larger chunks have a higher share of duplicate words, which are only encoded once.
ENCODING_CHUNK_BYTES = 8 << 20

_REMEMBERED_WORDS = 500_000
# ASCII and Latin-1 letters, which are unchanged by Unicode composition.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def load_tokenizer(path: str | os.PathLike | None = None) -> str:
    """Read a tokenizer's JSON definition, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The definition is serialised with the tasks, so only the driver needs the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text("utf-8")


class Encoder:
    """Encodes texts as token ids, without special tokens, padding or truncation.

    A tokenizer that lowercases and drops whitespace encodes each word independently, so it is
    called once per distinct word, which is about ten times faster. A probe text detects such
    tokenizers; all others fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        char_map = {ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS}
        tokenize = tokenizer.model.tokenize
        self._stems = _WordCache(
            lambda stem: [token.id for token in tokenize(stem.translate(char_map))]
        )
        self._others = _WordCache(
            lambda word: tokenizer.encode(word, add_special_tokens=False).ids
        )
        self.by_word = self._encodes_words_alone()

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids and per-text counts for one or more texts, each ending in ``end_id``."""
        encode = self._encode_words if self.by_word else self._encode_whole
        parts = [
            encode(texts[chunk].fill_null(""))
            for chunk in iter_chunk_slices(texts, ENCODING_CHUNK_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(*parts))
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return from_binary(
            pa.array([_pack_ids(e.ids) for e in encodings], pa.binary()), TOKEN_ID_DTYPE
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, using the caches.

        Most words are an alphabetic stem plus optional trailing punctuation. Their stems are passed
        directly to the tokenizer's model.
        """
        # Arrow's pool retains freed memory, which NumPy and the tokenizer cannot reuse.
        pa.default_memory_pool().release_unused()
        vocabulary, word_ids, word_counts = split_words(texts)
        stems = pc.ascii_rtrim(vocabulary, string.punctuation)
        suffixes = pc.utf8_ltrim(vocabulary, _LETTERS)
        byte_len = pc.binary_length
        is_simple_word = pc.equal(
            pc.add(byte_len(stems), byte_len(suffixes)), byte_len(vocabulary)
        )
        encoded = pc.binary_join_element_wise(
            self._stems.encode(pc.utf8_lower(pc.if_else(is_simple_word, stems, ""))),
            self._others.encode(pc.if_else(is_simple_word, suffixes, vocabulary)),
            b"",
        )
        ids, counts = from_binary(encoded.take(word_ids), TOKEN_ID_DTYPE)
        return ids, segment_sums(counts, word_counts)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter

    def _encodes_words_alone(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuated = [
            f"Word{punct} camelCase{punct}.{punct}" for punct in string.punctuation
        ]
        words = [
            *added,
            *punctuated,
            *_LETTERS,
            _LETTERS,
            "it's",
            "2024",
            "a\tb\nc\vd\fe\r\n\nf  g ",
        ]
        probe = pa.array([" ".join(words)])
        return np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )


class _WordCache:
    """Caches recent words' packed ids in Arrow arrays, which are far smaller than Python objects."""

    def __init__(self, encode_word: Callable[[str], Sequence[int]]):
        self._ids_of = encode_word
        self._forget()

    def encode(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        dict_array = words.cast(pa.string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(dict_array.dictionary.take(misses))
        return self._ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _remember(self, words: pa.Array) -> None:
        ids = (
            _pack_ids(self._ids_of(word))
            for word in words.to_numpy(zero_copy_only=False)
        )
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.binary())])
        self._words = pa.concat_arrays([self._words, words])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([""]), pa.array([b""])


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

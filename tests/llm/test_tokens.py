"""Tests for encoding, token files and packing, using full-text tokenization as the reference."""

import math
import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, settings, collect_tuples
from trialhouse.llm.packing import assemble_sequences, pack_documents
from trialhouse.llm.token_files import write_token_files
from trialhouse.llm.tokens import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    Encoder,
    load_tokenizer,
)

WHITESPACE_PRESERVING_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [*"aZßÉÿ'.<|1 \n ̸́\x1cΣİ😀", "'s", "'LL", "<|endoftext|>", "Word"]
ANY_TEXT = st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@cache
def tools(name: str = DEFAULT_TOKENIZER) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = load_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(
    text: str | None, end_id: int, name: str = DEFAULT_TOKENIZER
) -> list[int]:
    return [*tools(name)[1].encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, TOKEN_ID_DTYPE).tolist()


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(2.5, 1)) for _ in range(600)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(prose(*pair)) for pair in enumerate([*lengths, 20_000])),
    ]
    return list(zip(rng.sample(range(-2_000, 2_000), len(texts)), texts))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, WHITESPACE_PRESERVING_TOKENIZER])
@hypothesis_settings(deadline=None, max_examples=200)
@given(st.lists(ANY_TEXT, min_size=1))
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, _ = tools(name)
    ids, counts = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    expected = [encode_text(text, 1, name) for text in texts]
    assert encoder.by_word == (name == DEFAULT_TOKENIZER)
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_token_files_round_trip_corpus_and_support_lookups(spark, tmp_path):
    rows = [
        (None, "no id"),
        *sorted(make_corpus()),
        (5_000, "a"),
        (5_000, "a"),
        (5_000, "b"),
    ]
    docs_df = documents(spark, rows[::-1], "part", "first", "start")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files = write_token_files(docs_df, tmp_path, end_id=1, shard_bytes=4_000)
    tokens, expected = [], []
    for doc_id, text in rows:
        ids, start = encode_text(text, 1), len(tokens)
        expected.append((doc_id, start, len(ids), ids))
        tokens += [
            (start + offset, token, doc_id, offset) for offset, token in enumerate(ids)
        ]

    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 16
    assert_same_rows(
        [
            (*row[:3], unpack_token_ids(row[3]))
            for row in collect_tuples(token_files.documents())
        ],
        expected,
    )
    positions = [-1, *range(0, len(tokens) + 500, 97)]
    assert_same_rows(collect_tuples(token_files.tokens_at(positions)), tokens[::97])
    query_ids = {1, tokens[0][1], tokens[500][1], 60_000}
    hits = [token for token in tokens if token[1] in query_ids]
    assert_same_rows(collect_tuples(token_files.find(list(query_ids))), hits)
    assert dict(collect_tuples(token_files.count(list(query_ids)))) == Counter(
        hit[1] for hit in hits
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, tmp_path, end_id=1)


def test_packing_includes_each_token_once_with_low_padding(spark):
    rows = [*make_corpus(), (None, "no id")]
    docs_df = documents(spark, rows, "start", "ids", "leftover")
    chunks_df = pack_documents(docs_df, end_id=2, capacity=256, open_windows=16)
    ids_by_doc = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    chunks = chunks_df.collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        ids_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(ids_by_sequence[chunk.sequence_id])
        assert chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        assert chunk.length == len(unpack_token_ids(chunk.ids)) > 0
        ids_by_sequence[chunk.sequence_id] += unpack_token_ids(chunk.ids)

    assert ids_by_doc == {doc_id: encode_text(text, 2) for doc_id, text in rows}
    lengths = list(map(len, ids_by_sequence.values()))
    assert max(lengths) == 256 and sum(lengths) > 0.99 * 256 * len(lengths)
    assert len(chunks) < 1.05 * sum(
        math.ceil(len(ids) / 256) for ids in ids_by_doc.values()
    )
    for sequence in assemble_sequences(chunks_df, pad_id=0, capacity=256).collect():
        ids = ids_by_sequence.pop(sequence.sequence_id)
        assert sequence.input_ids == ids + [0] * (256 - len(ids)) * (
            len(ids).bit_count() > 1
        )
    assert not ids_by_sequence


def test_packing_uses_best_fit_and_flushes_fullest_window(spark):
    rows = [
        (doc_id, "a " * (size - 1)) for doc_id, size in enumerate([6, 7, 2, 8, 4, 1])
    ]
    docs_df = documents(spark, [*rows, rows[-1]]).coalesce(1)
    sequences = defaultdict(list)
    for chunk in pack_documents(
        docs_df, end_id=2, capacity=10, open_windows=2
    ).collect():
        sequences[chunk.sequence_id].append(chunk.doc_id)
    assert sorted(map(sorted, sequences.values())) == [[0, 4], [1, 2], [3, 5, 5]]

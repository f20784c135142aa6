"""Tests that per-word encoding matches the tokenizer regardless of cache state between chunks."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, prose
from trialhouse.llm import tokens


@pytest.mark.parametrize("remembered", [0, 150, 10_000])
def test_encoding_matches_tokenizer_across_cache_hits_misses_and_evictions(
    monkeypatch, remembered
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", remembered)
    tokenizer_json = tokens.load_tokenizer()
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word
    texts = [", ".join(prose(seed // 2, 100, vocabulary=400)) for seed in range(12)]
    for text in [*texts, *EDGE_CASE_TEXTS, *texts]:
        ids, _ = encoder.encode(pa.array([text], pa.string()), end_id=2)
        assert ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]

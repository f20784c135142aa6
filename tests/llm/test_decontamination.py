"""Tests comparing benchmark contamination detection with a brute-force scan."""

import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, prose
from tests.support import assert_same_rows, collect_tuples
from trialhouse.llm.decontamination import find_contamination, remove_spans

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
        sorted(hit_positions),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 300}])
def test_hits_match_brute_force_for_any_shard_and_block_size(spark, sizes):
    words_a, words_b = prose(1, 30), prose(2, 15)
    items = [
        *[(2, " ".join(words_a))] * 2,
        (10, " ".join(words_a[15:] + words_b)),
        (10, "Short, item!"),
        (3, "la " * 12),
        (None, "nameless"),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(prose(size, 5) + words_a[5 : 5 + size] + prose(9, 3))
            for size in range(8, 26)
        ),
        " ".join(words_a[:5]),
        " ".join(words_a[5:10]),
        "_".join(words_b).upper() + " and a SHORT\nitem, nameless",
        "la " * 500,
        " ".join(prose(3, 30_000) + words_a),
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, texts[9])]
    docs = documents(spark, rows, "spans", "n_hit", "start")
    contamination_df = find_contamination(
        docs, create_df(spark, items, BENCHMARK_SCHEMA), **sizes
    )
    columns = (
        "doc_id",
        "start",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "spans",
    )
    actual = [
        (*row, [position for span in spans for position in range(*span)])
        for *row, spans in collect_tuples(contamination_df, *columns)
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, "extra", *brute_force_contamination(text, items))
            for doc_id, text in rows
        ],
    )


def test_merges_and_removes_overlapping_or_adjacent_spans(spark):
    benchmark = create_df(
        spark, [(1, "red green"), (2, "green blue"), (3, "pink")], BENCHMARK_SCHEMA
    )
    rows = [(1, "Ünï: Red, green; BLUE pink. Then pink!"), (2, "red blue"), (3, None)]
    cleaned_df = remove_spans(find_contamination(documents(spark, rows), benchmark))
    assert sorted(collect_tuples(cleaned_df, "doc_id", "text", "spans")) == [
        (1, "Ünï: . Then !", [(1, 5), (6, 7)]),
        (2, "red blue", []),
        (3, None, []),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    contamination_df = find_contamination(
        documents(spark, [(1, "two words")]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_tuples(
        contamination_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]

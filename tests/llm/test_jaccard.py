"""Tests comparing the grouped prefix-filter join with brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, reference_component_ids, prose
from tests.support import assert_same_rows, collect_tuples
from trialhouse.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    rows: list[tuple], threshold: Fraction, width: int = 5
) -> list[tuple]:
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in rows
        if (doc_shingles := shingles(text, width))
    ]
    pairs = (
        (a, b, Fraction(len(x & y), len(x) + len(y) - len(x & y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= threshold
    ]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], ["the"], [f"new{seed}"]])
    return " ".join(words)


def make_varied_corpus() -> list[tuple]:
    base = prose(1, 90)
    chain = prose(2, 400)
    footer = prose(3, 40)
    long_doc = prose(4, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base, seed % 6, seed) for seed in range(150)),
        *[" ".join(base)] * 60,
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(prose(100 + size, size) + footer) for size in range(30)),
        *(" ".join(prose(200 + seed, 12, vocabulary=2)) for seed in range(80)),
        " ".join(long_doc),
        apply_random_edits(long_doc, 500, 0),
        # The first pair has a Jaccard similarity of exactly 0.75; the second is just below it.
        *(" ".join(prose(5, size)) for size in (34, 44)),
        *(" ".join(prose(6, size)) for size in (34, 45)),
        "Short ONE",
        "short\tone ",
        "Écho",
        "écho",
    ]
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    return list(zip(doc_ids, texts))


@pytest.mark.parametrize("slice_load", [1_000_000, 12_000])
def test_components_match_brute_force_for_any_slice_load(spark, slice_load):
    rows = make_varied_corpus()
    component_ids = reference_component_ids(
        dict(rows),
        [pair[:2] for pair in brute_force_similar_pairs(rows, Fraction(3, 4))],
    )
    rows += [rows[20], (None, rows[20][1]), (None, "without an id")]
    docs = documents(spark, rows, "id", "digest", "size", "component_id")
    expected = [
        (doc_id, len(shingles(text)), component_ids.get(doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_tuples(group_near_duplicates(docs, slice_load=slice_load)), expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_varied_corpus()
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    distinct_rows = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    pairs_df = find_similar_pairs(
        documents(spark, rows), threshold=0.6, width=3, slice_load=40_000
    )
    assert_same_rows(
        collect_tuples(pairs_df),
        brute_force_similar_pairs(distinct_rows, Fraction(3, 5), width=3),
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    text = " ".join(prose(1, 80))
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} too"),
        (4, "one"),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs = documents(spark, rows, "row", "leads")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"), [rows[0], *rows[3:]]
    )


def test_rejects_invalid_threshold_and_width(spark):
    for invalid_kwargs in ({"threshold": 0}, {"width": 0}):
        with pytest.raises(ValueError):
            group_near_duplicates(documents(spark, []), **invalid_kwargs)

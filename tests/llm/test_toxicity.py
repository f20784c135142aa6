"""Tests for nearest-neighbour toxicity scoring against reference TF-IDF and held-out labels."""

import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_extra_columns,
)
from tests.support import collect_tuples
from trialhouse.llm.markers import deduplicate_examples
from trialhouse.llm.queries import document_toxicity, read_table
from trialhouse.llm.toxicity import score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults, too short to be stemmed.
INSULTS = ["blag", "grok", "mump", "zuff"]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(prose(seed, 40) + rng.choices(INSULTS, k=rng.randint(1, 6)))


def test_neighbours_match_exact_cosine_similarity_search(spark):
    texts = [
        make_toxic_text(n) if n % 4 == 0 else " ".join(prose(n, 40)) for n in range(400)
    ]
    # One toxic text has many near-duplicates; its non-toxic words must not become markers.
    texts += [f"{make_toxic_text(0)} {suffix}" for suffix in range(60)]
    labels = [(n, int(n % 4 == 0 or n >= 400)) for n in range(100, 460)]
    long_text = " ".join([*prose(1, 50_000), "«ZUFF»!"])
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, long_text]),
        (104, texts[104]),
        (None, "blag"),
    ]
    edge_case_labels = [labels[0], (104, 0), (1, None), (None, 1), (9_999, 1), (460, 0)]
    scored = score_toxicity(
        documents(spark, rows, "toxic", "terms", "score"),
        with_extra_columns(
            create_df(spark, labels + edge_case_labels, LABEL_SCHEMA), "text"
        ),
        neighbours=5,
    ).collect()

    def count_insults(text: str | None) -> Counter:
        words = (word.strip("«»!") for word in (text or "").lower().split())
        return Counter(word for word in words if word in INSULTS)

    doc_freq = Counter(word for _, text in rows for word in count_insults(text))

    def compute_tfidf(term_freq: dict) -> dict:
        idf = {
            word: math.log((1 + len(rows)) / (1 + doc_freq[word])) + 1
            for word in term_freq
        }
        weights = {
            word: (1 + math.log(term_freq[word])) * idf[word] for word in term_freq
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    examples = [
        compute_tfidf(dict(c))
        for c in {frozenset(count_insults(texts[n]).items()) for n, _ in labels}
    ]
    text_by_id = dict(rows)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        vector = compute_tfidf(count_insults(text_by_id[row.doc_id]))
        cosines = (
            sum(vector[word] * other.get(word, 0) for word in vector)
            for other in examples
        )
        top_cosines = sorted(filter(None, cosines), reverse=True)[:5]
        assert row.markers == sorted(vector)
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            top_cosines
        )
        assert 0.9 < row.score <= 1 if vector else 0 < row.score < 0.01


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.1), ([(1, 1)], 0.55), ([(1, 0)], 0.05)]
)
def test_score_falls_back_to_base_rate_without_markers(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_max_postings_caps_index_size_and_all_documents_are_scored(spark):
    texts = [
        make_toxic_text(n) if n % 4 == 0 else " ".join(prose(n, 40)) for n in range(400)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 4 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    scored = score_toxicity(
        documents(spark, enumerate(texts)), labels_df, max_postings=60
    ).collect()

    neighbour_ids = {neighbour.doc_id for row in scored for neighbour in row.neighbours}
    assert (
        0 < sum(len(set(texts[n].split()) & set(INSULTS)) for n in neighbour_ids) <= 60
    )
    assert {row.doc_id: row.score >= 0.5 for row in scored} == {
        n: n % 4 == 0 for n in range(400)
    }


def test_rare_marker_is_detected_among_many_frequent_markers(spark):
    # Synthetic insults: 2,500 that each occur in 20 toxic texts, and one that occurs in 8.
    common_insults = [f"{index:04}" for index in range(2_500)]
    toxic = [
        random.Random(n).sample(common_insults[n % 5 :: 5], 500) for n in range(100)
    ]
    toxic += [["zuff", f"x{n}"] for n in range(8)]
    texts = [
        " ".join(words) for words in [*toxic, *(prose(n, 500) for n in range(300))]
    ]
    labels_df = create_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABEL_SCHEMA
    )
    docs_df = documents(
        spark, [*enumerate(texts), (-1, "you zuff"), (-2, " ".join(common_insults))]
    )
    scored_by_id = {
        row.doc_id: row for row in score_toxicity(docs_df, labels_df).collect()
    }
    assert scored_by_id[-1].markers == ["zuff"] and scored_by_id[-1].score > 0.5
    assert scored_by_id[-2].markers == common_insults


def test_deduplication_drops_only_near_duplicates_with_same_label(spark):
    passage = prose(1_000, 60)
    words = prose(2_000, 44)
    rows = [(n, " ".join(passage + prose(n, 40)), 1) for n in range(30)]
    # The full text has 40 shingles: its first 34 words contain 30, and its last 33 contain 29.
    rows += [
        (30, " ".join(words), 1),
        (31, " ".join(words[-33:]), 1),
        (32, " ".join(words), 0),
    ]
    rows += [(33, None, 0), (34, "", 0), (35, "", 0)]
    duplicates = [(36, " ".join(words[:34]), 1), (37, "\n".join(words).upper(), 0)]
    deduped_df = deduplicate_examples(
        create_df(spark, rows + duplicates, "doc_id long, text string, toxic long")
    )
    assert sorted(collect_tuples(deduped_df, "doc_id", "text", "toxic")) == rows


def test_held_out_scores_are_accurate_and_calibrated(spark, large):
    scored_df = document_toxicity(spark, large).join(
        read_table(spark, large, "labels"), "doc_id"
    )
    rows = collect_tuples(scored_df.filter("held_out"), "toxic", "predicted", "score")
    actual_positives, predicted_positives, score_sum = map(sum, zip(*rows))
    true_positives = sum(label * prediction for label, prediction, _ in rows)
    assert (
        true_positives > 0.8 * actual_positives
        and true_positives > 0.9 * predicted_positives
    )
    assert score_sum == pytest.approx(actual_positives, rel=0.15)

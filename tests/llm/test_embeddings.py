"""Tests comparing locality-sensitive hashing (LSH) with brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import create_df, reference_component_ids, with_extra_columns
from tests.support import assert_same_rows, collect_tuples
from trialhouse.llm.embeddings import StableHashing, group_near_duplicate_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_pairs_with_cosine(
    cosine: float, count: int, dimensions: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of random unit vectors with exactly the given cosine similarity."""
    samples = np.random.default_rng(count).standard_normal((count, dimensions, 2))
    base, orthogonal = np.moveaxis(np.linalg.qr(samples).Q, 2, 0)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("corpus_size", [100, 1_000_000])
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(corpus_size):
    lsh = StableHashing.tuned(corpus_size, threshold=0.93, recall=0.995)

    def estimate_collision_rate(cosine: float) -> float:
        return (
            np.equal(*map(lsh.keys, make_pairs_with_cosine(cosine, 2_000)))
            .any(axis=1)
            .mean()
        )

    assert estimate_collision_rate(0.93) > 0.985 and estimate_collision_rate(0.0) < 0.06


@pytest.mark.parametrize("slice_rows", [1_024, 40])
def test_neighbour_counts_and_components_match_brute_force(spark, slice_rows):
    rng = np.random.default_rng(0)
    angles = np.arange(12) * 0.3
    matrix = np.concatenate(
        [
            1 + 0.25 * rng.standard_normal((120, 64)),
            np.ones((90, 64)),
            *make_pairs_with_cosine(0.9301, 30),
            *make_pairs_with_cosine(0.9299, 33),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 62)]
            ),
        ]
    )
    labels = np.where(np.arange(len(matrix)) < 210, np.arange(len(matrix)) % 3 // 2, 0)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    component_ids = reference_component_ids(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [
        *((vector, 0) for vector in invalid_vectors * 2),
        *[([1.0] * 64, None)] * 2,
        ([1.0] * 63, 0),
    ]
    rows += [
        (vec_id, *singleton) for vec_id, singleton in enumerate(singletons, start=1_000)
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(1_000, 1_000 + len(singletons))
    ]
    rows += [
        (-2, [1e300, 1e300], 0),
        *[(-1, [1e-300, 1e-300], 0)] * 2,
        (None, [1.0, 1.0], 0),
    ]
    expected += [(-2, 2, -2, True), *[(-1, 2, -2, False)] * 2, (None, 0, None, True)]

    vectors = with_extra_columns(
        create_df(spark, rows, VECTOR_SCHEMA), "node", "id", "kept", "usable"
    )
    groups_df = group_near_duplicate_vectors(
        vectors, recall=0.999_999, slice_rows=slice_rows
    )
    assert_same_rows(collect_tuples(groups_df), expected)

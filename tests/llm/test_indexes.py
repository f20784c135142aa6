"""Property-based tests comparing task-local data structures with naive reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_component_ids
from trialhouse.llm.arrays import label_components, stable_argsort
from trialhouse.llm.block_max import BlockMaxIndex
from trialhouse.llm.fm_index import BLANK, FmIndex, build_suffix_array
from trialhouse.llm.wavelet import WaveletMatrix

hypothesis_settings = settings(deadline=None, max_examples=60)
sparse_vectors = st.dictionaries(
    st.integers(0, 8), st.sampled_from([0.25, 0.5, 1.0]), max_size=5
)


def int64_array(values) -> np.ndarray:
    return np.array(list(values), np.int64)


@hypothesis_settings
@given(
    st.sampled_from([0, 1, 63, 64, 65, 128, 700]),
    st.sampled_from([1, 2, 5, 256, 70_000]),
)
def test_wavelet_queries_match_original_sequence(size, alphabet_size):
    symbols = np.random.default_rng(size).integers(alphabet_size, size=size)
    matrix = WaveletMatrix(WaveletMatrix.of(symbols).to_bytes(), size)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == symbols.tolist()
    )
    for symbol in [*symbols[:3].tolist(), 1 << 20]:
        positions = np.flatnonzero(symbols == symbol)
        ends = np.arange(size + 1)
        assert (
            matrix.rank(np.full(size + 1, symbol), ends) == positions.searchsorted(ends)
        ).all()
        assert (matrix.select(symbol, np.arange(len(positions))) == positions).all()


@hypothesis_settings
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, pattern):
    terminated = [*text, 0]
    assert build_suffix_array(int64_array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FmIndex(int64_array(text), sampling=5)
    [first], [count] = index.search(np.array([pattern + [BLANK] * (4 - len(pattern))]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@hypothesis_settings
@given(st.lists(sparse_vectors, max_size=60), sparse_vectors, st.integers(1, 6))
def test_block_max_index_returns_exact_top_k(vectors, query, k):
    terms = int64_array(term for vector in vectors for term in vector)
    weights = np.array([weight for vector in vectors for weight in vector.values()])
    index = BlockMaxIndex(terms, weights, int64_array(map(len, vectors)), block_size=4)
    dot_products = [
        sum(w * query.get(term, 0) for term, w in vector.items()) for vector in vectors
    ]
    expected = sorted(
        (-score, vec_id) for vec_id, score in enumerate(dot_products) if score
    )
    neighbour_ids, scores = index.nearest(
        int64_array(query), np.array(list(query.values())), k
    )
    assert list(zip(-scores, neighbour_ids)) == expected[:k]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_labels_connected_components_with_smallest_node(edges):
    left = int64_array(edge[0] for edge in edges)
    right = int64_array(edge[1] for edge in edges)
    assert dict(
        enumerate(label_components(30, left, right))
    ) == reference_component_ids(range(30), edges)


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
def test_small_and_large_keys_sort_stably(keys):
    assert stable_argsort(int64_array(keys)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )

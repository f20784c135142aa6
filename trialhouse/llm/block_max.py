"""Exact top-k dot product search using a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011).
Vectors get sequential ids and are split into blocks, and the index stores each term's maximum weight
per block. This gives an upper bound on each block's scores, so blocks are searched in descending
order of their bounds until no remaining block can affect the top k.
"""

from typing import NamedTuple

import numpy as np

from trialhouse.llm.arrays import parent_indices, run_start_mask


class _Postings(NamedTuple):
    vectors: np.ndarray
    weights: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray


class BlockMaxIndex:
    """An inverted index of sparse vectors with positive weights.

    Score bounds are tightest when similar vectors are adjacent.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
        block_size: int = 512,
    ):
        """Index flattened terms and weights. ``counts`` is the number of entries in each vector."""
        self._block_size = block_size
        self._block_count = -(-len(counts) // block_size)
        self._postings: dict[int, _Postings] = {}
        order = np.argsort(terms, kind="stable")
        entry_vector_ids = parent_indices(counts)
        for entries in np.split(order, np.flatnonzero(run_start_mask(terms[order])))[
            1:
        ]:
            vector_ids = entry_vector_ids[entries]
            term_weights = weights[entries]
            block_starts = np.flatnonzero(run_start_mask(vector_ids // block_size))
            blocks = vector_ids[block_starts] // block_size
            maxima = np.maximum.reduceat(term_weights, block_starts)
            self._postings[int(terms[entries[0]])] = _Postings(
                vector_ids, term_weights, blocks, maxima
            )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of the top ``k`` vectors that share a term with the query.

        Ties are broken by ascending vector id.
        """
        pairs = zip(map(self._postings.get, terms.tolist()), weights.tolist())
        query_postings = [(postings, weight) for postings, weight in pairs if postings]
        upper_bounds = np.zeros(self._block_count)
        for postings, weight in query_postings:
            upper_bounds[postings.blocks] += weight * postings.maxima

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        for block in np.argsort(-upper_bounds)[
            : np.count_nonzero(upper_bounds)
        ].tolist():
            threshold = top_scores[-1] if len(top_ids) == k else 0.0
            if upper_bounds[block] < threshold:
                break
            first_id = block * self._block_size
            scores = np.zeros(self._block_size)
            for postings, weight in query_postings:
                block_slice = slice(
                    *postings.vectors.searchsorted(
                        (first_id, first_id + self._block_size)
                    )
                )
                scores[postings.vectors[block_slice] - first_id] += (
                    weight * postings.weights[block_slice]
                )
            if len(candidates := np.flatnonzero((scores >= threshold) & (scores > 0))):
                top_ids = np.append(top_ids, first_id + candidates)
                top_scores = np.append(top_scores, scores[candidates])
                order = np.lexsort((top_ids, -top_scores))[:k]
                top_ids = top_ids[order]
                top_scores = top_scores[order]
        return top_ids, top_scores

"""A word-level FM-index for one shard (Ferragina and Manzini, 2000).

The index stores the Burrows-Wheeler transform in a wavelet matrix, along with a sampled suffix
array for locating matches.
"""

import numpy as np

from trialhouse.llm.arrays import counts_to_offsets, run_start_mask, stable_argsort
from trialhouse.llm.wavelet import WaveletMatrix

# Padding value for patterns that are shorter than the others in a batch.
BLANK = -1


class FmIndex:
    """An index for batched pattern search over a sequence of positive integers."""

    def __init__(self, symbols: np.ndarray, sampling: int = 16):
        text = np.append(symbols, 0)
        suffix_array = build_suffix_array(text)
        self._smaller = counts_to_offsets(np.bincount(text))
        self._transform = WaveletMatrix.of(text[suffix_array - 1])
        is_sampled = suffix_array % sampling == 0
        self._is_sampled = WaveletMatrix.of(is_sampled.view(np.uint8))
        self._samples = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search each pattern row; return its first suffix array index and match count."""
        bounds = np.repeat([[0], [self._transform.size]], len(patterns), axis=1)
        bounds[1, (patterns >= len(self._smaller)).any(axis=1)] = 0
        for symbols in patterns.T[::-1]:
            is_active = (bounds[0] < bounds[1]) & (symbols != BLANK)
            bounds[:, is_active] = self._prepend(
                symbols[is_active], bounds[:, is_active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping until each reaches a sample."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.access(rows) == 1
            sample_idx = self._is_sampled.rank(
                np.ones_like(rows[is_sampled]), rows[is_sampled]
            )
            positions[pending[is_sampled]] = self._samples[sample_idx] + steps
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            rows = self._prepend(self._transform.access(rows), rows)
        return positions

    def _prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._smaller[symbols] + self._transform.rank(symbols, rows)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied, a set that shrinks quickly for prose.
    """
    size = len(text)
    base = max(size, int(text.max()) + 1)
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = text.astype(np.int64)
    prefix_len = 1
    while len(tied):
        starts = suffixes[tied]
        keys = rank[starts] * base + rank.take(starts + prefix_len, mode="clip")
        order = stable_argsort(keys)
        suffixes[tied] = starts = starts[order]
        is_first = run_start_mask(keys[order])
        rank[starts] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.roll(is_first, -1))]
        prefix_len = prefix_len * 2
    return suffixes

"""Wavelet matrix: a pointerless, level-wise layout of a wavelet tree.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (Information Systems, 2015). Plane 0
holds the most significant bit of every symbol. Before each subsequent plane, the symbols are stably
partitioned by the current bit, zeros first. Bit counts (rank and select) then map a position
between planes in either direction.
"""

import numpy as np

_WORD_DTYPE = np.dtype("<u8")


class WaveletMatrix:
    """A sequence of small non-negative integers with vectorised access, rank and select queries."""

    def __init__(self, planes: bytes | memoryview, size: int):
        """Load the bit planes of ``size`` symbols, as serialised by ``to_bytes``."""
        self.size = size
        self._planes = np.frombuffer(planes, _WORD_DTYPE).reshape(-1, size // 64 + 1)
        popcounts = np.bitwise_count(self._planes)
        self._ones_before = np.cumsum(popcounts, axis=1, dtype=np.int64) - popcounts
        self._zeros = size - self._ones_before[:, -1] - popcounts[:, -1]
        self._levels = len(self._planes)

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletMatrix":
        max_symbol = int(symbols.max(initial=1))
        symbols = symbols.astype(np.min_scalar_type(max_symbol))
        planes = np.zeros(
            (max_symbol.bit_length(), (len(symbols) // 64 + 1) * 8), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = symbols & 1 << shift != 0
            packed = np.packbits(bits, bitorder="little")
            plane[: len(packed)] = packed
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(planes.data, len(symbols))

    def to_bytes(self) -> bytes:
        """Serialise the planes in order, each as ``size // 64 + 1`` little-endian words."""
        return self._planes.tobytes()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros_like(positions)
        for level, plane in enumerate(self._planes):
            bits = (
                plane[positions >> 6] >> (positions & 63).astype(_WORD_DTYPE) & 1 != 0
            )
            symbols = symbols << 1 | bits
            positions = self._descend(level, positions, bits)
        return symbols

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        bounds = np.stack([np.zeros_like(positions), positions])
        for level in range(self._levels):
            bounds = self._descend(
                level, bounds, symbols >> self._levels - 1 - level & 1
            )
        return np.where(symbols >> self._levels, 0, bounds[1] - bounds[0])

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the symbol's occurrences with the given zero-based ranks."""
        bits = [symbol >> shift & 1 for shift in reversed(range(self._levels))]
        start = np.zeros(1, np.int64)
        for level, bit in enumerate(bits):
            start = self._descend(level, start, bit)
        positions = start + ranks
        for level, bit in reversed(list(enumerate(bits))):
            positions = self._find_bits(
                level, bit, positions - bit * self._zeros[level]
            )
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence in one pass over each plane."""
        symbols = np.zeros(self.size, np.min_scalar_type((1 << self._levels) - 1))
        for shift, (plane, num_zeros) in enumerate(
            zip(self._planes[::-1], self._zeros[::-1])
        ):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            )
            partitioned = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(bits == 0)] = partitioned[:num_zeros]
            symbols[np.flatnonzero(bits.view(bool))] = (
                partitioned[num_zeros:] | 1 << shift
            )
        return symbols

    def _ones(self, level: int, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        mask = (1 << (positions & 63).astype(_WORD_DTYPE)) - 1
        ones_in_word = np.bitwise_count(self._planes[level][word_indices] & mask)
        return self._ones_before[level][word_indices] + ones_in_word

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        num_ones = self._ones(level, positions)
        return np.where(bits, self._zeros[level] + num_ones, positions - num_ones)

    def _find_bits(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Run select on one plane: find the word in the rank directory, then binary search it."""

        def bit_rank(positions: np.ndarray, num_ones: np.ndarray) -> np.ndarray:
            return num_ones if bit else positions - num_ones

        rank_directory = bit_rank(
            np.arange(0, self.size + 1, 64), self._ones_before[level]
        )
        positions = (np.searchsorted(rank_directory, ranks, "right") - 1) * 64
        for step in (32, 16, 8, 4, 2, 1):
            candidates = positions + step
            positions += step * (
                bit_rank(candidates, self._ones(level, candidates)) <= ranks
            )
        return positions

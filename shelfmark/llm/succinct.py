"""Bit vectors and wavelet trees with vectorized rank queries."""

from __future__ import annotations

import numpy as np

from shelfmark.llm.arrays import lengths_to_offsets

_LOWER_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Bits packed into 64-bit words, with a precomputed count of the set bits before each word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & _LOWER_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A symbol sequence stored as a wavelet matrix, with one bit vector per level (Claude and Navarro, SPIRE 2012).

    Levels start from the least significant bit, so the leaves are in sorted order. Tracing a position
    through all levels gives the number of smaller symbols plus its rank among equal symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(max(int(symbols.max()).bit_length(), 1)):
            bits = symbols & (1 << level) != 0
            zero_positions = np.flatnonzero(~bits)
            self._levels.append((BitVector.of(bits), len(zero_positions)))
            symbols = np.concatenate(
                [symbols.take(zero_positions), symbols.take(np.flatnonzero(bits))]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each (symbol, position), count all smaller symbols plus the equal symbols before that position."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, num_zeros + ones_before, positions - ones_before
            )
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol stored at each position."""
        for bits, num_zeros in self._levels:
            ones_before = bits.rank(positions)
            positions = np.where(
                bits[positions], num_zeros + ones_before, positions - ones_before
            )
        return positions

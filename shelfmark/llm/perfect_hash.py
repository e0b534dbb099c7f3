"""A minimal perfect hash function built from cascading bit arrays (BBHash; Limasset et al., SEA 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfmark.llm.arrays import lengths_to_offsets, distinct, mix
from shelfmark.llm.succinct import BitVector

# At two bits per remaining key, each level places 61% of its keys without collision, for 3.3 bits per key in total.
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 64-bit keys one-to-one onto slots 0 to n - 1 without storing the keys.

    Each key sets a bit in the first level where it has no collision. Its slot is the rank of that
    bit (the number of set bits before it). A lookup takes 1.6 probes on average.
    """

    level_sizes: np.ndarray
    bits: BitVector

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        keys, levels = distinct(keys), []
        while keys.size:
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = BitVector.of(np.concatenate([np.empty(0, bool), *levels]))
        return cls(np.array([len(level) for level in levels], np.int64), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to either -1 or the slot of a known key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            if not pending.size:
                break
            positions = offset + _hash_positions(keys[pending], level, size)
            is_set = self.bits[positions]
            slots[pending[is_set]] = self.bits.rank(positions[is_set])
            pending = pending[~is_set]
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit integers: level count, word count, level sizes, then bit vector words."""
        header = np.array(
            [len(self.level_sizes), len(self.bits.words), *self.level_sizes], "<i8"
        )
        return header.tobytes() + self.bits.words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, int]:
        """Deserialize the hash function at the start of ``data`` and return it with the number of bytes consumed."""
        num_levels, num_words = np.frombuffer(data, "<i8", 2).tolist()
        bits = BitVector(np.frombuffer(data, "<u8", num_words, 8 * (2 + num_levels)))
        return cls(np.frombuffer(data, "<i8", num_levels, 16), bits), 8 * (
            2 + num_levels + num_words
        )


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(mix(keys) + np.uint64(level)) % np.uint64(size)).view(np.int64)

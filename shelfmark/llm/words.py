"""Vectorized word tokenization and hashing of UTF-8 texts, without allocating a Python object per word.

Only ASCII letters are lowercased. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfmark.llm.arrays import (
    lengths_to_offsets,
    mix,
    lengths_to_row_indices,
    concat_ranges,
)

_SPACES = string.whitespace.encode()
_LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))

# Each table maps bytes to character classes. A word is a run of bytes of the same nonzero class.
SPLIT_ON_WHITESPACE = bytes(byte not in _SPACES for byte in range(256))
SPLIT_ON_PUNCTUATION = bytes(byte in _LETTERS for byte in range(256))
SPLIT_KEEP_PUNCTUATION = bytes(
    0 if byte in _SPACES else 1 if byte in _LETTERS else 2 for byte in range(256)
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` have indices in ``[bounds[i], bounds[i + 1])``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: list[bytes], class_table: bytes = SPLIT_ON_WHITESPACE
    ) -> Words:
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        data = b" ".join([b"", *texts, b" " * 8]).lower()
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        edges = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_idx = np.flatnonzero(byte_classes[edges] != 0)
        starts = edges[start_idx]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data,
            text_starts,
            starts,
            edges[start_idx + 1] - starts,
            np.searchsorted(starts, text_starts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = mix(self.first_bytes(8)) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        num_tail_blocks = (self.lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, num_tail_blocks)
        offset = concat_ranges(1, num_tail_blocks) << 3
        tail_blocks = self._read(
            self.starts[word_idx] + offset,
            np.minimum(self.lengths[word_idx] - offset, 8),
        )
        hashes[long_words] += np.add.reduceat(
            mix(tail_blocks ^ mix(offset)), lengths_to_offsets(num_tail_blocks)[:-1]
        )
        return hashes

    def first_bytes(self, num_bytes: int) -> np.ndarray:
        """Return up to ``num_bytes`` (at most 8) leading bytes of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, num_bytes))

    def ends_in_letter(self) -> np.ndarray:
        last_bytes = np.frombuffer(self.data, np.uint8)[self.starts + self.lengths - 1]
        return np.frombuffer(SPLIT_ON_PUNCTUATION, bool)[last_bytes]

    def spaced(self, values: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-word values with ``padding`` zeros after each text, and return them with the padded text bounds."""
        bounds = self.bounds + padding * np.arange(len(self.bounds))
        padded = np.zeros(bounds[-1], values.dtype)
        padded[
            np.arange(len(values)) + padding * lengths_to_row_indices(self.counts)
        ] = values
        return padded, bounds

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _PREFIX_BYTE_MASKS[lengths]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + num_ngrams]
    return mix(combined)

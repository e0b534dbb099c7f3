"""Shingle sets and their parity sketches.

A parity sketch hashes each shingle to a cell and XORs it into that cell. Shingles common to two sets
cancel out, so the number of cells in which their sketches differ is a lower bound on the size of their
symmetric difference. 64-bit cells serve as join keys; 1-bit cells are a cheap prefilter for candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from shelfmark.llm.arrays import distinct, mix
from shelfmark.llm.words import Words, ngram_hashes

# The low bits of a join key encode its size band.
BAND_MASK = 63

_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted shingle hashes. A text shorter than a shingle has one, or none if it has no words."""
        words = Words.split(texts)
        padded_hashes, offsets = words.spaced(words.hashes, self.shingle_words)
        shingles = ngram_hashes(padded_hashes, self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(offsets.tolist(), counts.tolist())
        ]

    def allowance(self, size: int, other_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def keys(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (band, slack, join keys) for each size band in which the set could match a non-identical set.

        Band ``b`` covers set sizes of bit length ``b``, and a pair is joined in the band of its larger
        set. The sketches of a matching pair differ in at most `allowance` cells. So if both sets list
        their cells in the same order and keep ``slack + 1`` cells beyond the allowance, they share more
        than ``slack`` keys by the pigeonhole principle. The fullest cells come first because they are the rarest.
        """
        size = len(shingles)
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        for band in range(size.bit_length(), max_match_size.bit_length() + 1):
            band_max_size = (1 << band) - 1
            if max_diff := self.allowance(size, min(max_match_size, band_max_size)):
                band_max_diff = self.allowance(band_max_size, band_max_size)
                num_cells = band_max_diff * 3 // 2 + 8
                slack = band_max_diff // 5 + 1
                cell_indices = ((shingles >> 32) * np.uint64(num_cells) >> 32).view(
                    np.int64
                )
                sketch = np.arange(num_cells, dtype=np.uint64) << BAND_MASK.bit_length()
                np.bitwise_xor.at(sketch, cell_indices, mix(shingles))
                negated_counts = -np.minimum(
                    np.bincount(cell_indices, minlength=num_cells), 127
                ).astype(np.int8)
                prefix_cells = np.argsort(negated_counts, kind="stable")[
                    : max_diff + slack + 1
                ]
                yield band, slack, sketch[prefix_cells].view(
                    np.int64
                ) & ~BAND_MASK | band

    def connect(self, sets: list[np.ndarray], probes: int) -> np.ndarray:
        """Label the sets by connected component, comparing each of the first ``probes`` sets with all later ones.

        Pairs are skipped if they are already in the same component or their bit sketches differ
        by more than the allowance. The remaining pairs are verified exactly.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = _build_bit_sketches(
            sets, words=int(sizes.mean()) * _BITS_PER_SHINGLE // 64 + 1
        )
        labels = np.arange(len(sets))
        for probe in range(probes):
            candidates = (
                probe + 1 + np.flatnonzero(labels[probe + 1 :] != labels[probe])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
                axis=1, dtype=np.int64
            )
            passes_filter = distances <= self.allowance(sizes[probe], sizes[candidates])
            for candidate in candidates[passes_filter][
                np.argsort(distances[passes_filter])
            ].tolist():
                if labels[candidate] != labels[probe] and self._link(
                    sets[probe], sets[candidate]
                ):
                    labels[labels == labels[candidate]] = labels[probe]
        return labels

    def _link(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]))
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap > 0 and len(merged) - 2 * overlap <= self.allowance(
            len(left), len(right)
        )


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a shingle set."""
    return shingles.sum().tobytes() + mix(shingles).sum().tobytes()


def _build_bit_sketches(sets: list[np.ndarray], words: int) -> np.ndarray:
    sketches = np.zeros((len(sets), words), np.uint64)
    for sketch, shingles in zip(sketches, sets, strict=True):
        np.bitwise_xor.at(
            sketch,
            (shingles >> 32).view(np.int64) * words >> 32,
            np.uint64(1) << (shingles & 63),
        )
    return sketches

"""Word-level FM-index over a batch of texts (Ferragina and Manzini, FOCS 2000)."""

import numpy as np
import pandas as pd

from shelfmark.llm.arrays import run_start_mask
from shelfmark.llm.succinct import BitVector, WaveletTree
from shelfmark.llm.words import Words


class FMIndex:
    """A Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every ``sample_every`` positions."""

    def __init__(self, words: Words, sample_every: int = 8):
        word_ids, vocabulary = pd.factorize(words.hashes)
        self._vocabulary = pd.Index(vocabulary)
        # End each text with a unique sentinel that sorts before all words, so matches cannot span texts.
        self._texts = len(words.counts)
        symbols, self._bounds = words.spaced(word_ids + self._texts, 1)
        symbols[self._bounds[1:] - 1] = np.arange(self._texts)[::-1]

        suffixes = suffix_array(symbols)
        self._transform = WaveletTree(symbols.astype(np.int32)[suffixes - 1])
        is_sampled = suffixes.astype(np.int32) % np.int32(sample_every) == 0
        self._is_sampled = BitVector.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each phrase in ``hashes``, returning its first suffix array row and match count."""
        word_ids = self._vocabulary.get_indexer(hashes)
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1] = self._bounds[-1]
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched) & (rows[1, active] > rows[0, active])
            ]
            if not active.size:
                break
            next_ids = word_ids[starts[active] + lengths[active] - 1 - num_matched]
            rows[:, active] = self._transform.sorted_rank(
                next_ids + self._texts, rows[:, active]
            ) * (next_ids >= 0)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while active.size:
            is_sampled = self._is_sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps = steps + 1
        text_idx = np.searchsorted(self._bounds, positions, side="right") - 1
        return text_idx, positions - self._bounds[text_idx]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence whose last symbol is unique and smallest.

    Uses prefix doubling: each iteration doubles the compared prefix length and re-sorts only tied suffixes.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    suffixes = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while tied.size:
        starts = suffixes[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_len, mode="clip")
        order = np.argsort(keys)
        starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = 2 * prefix_len
    return suffixes

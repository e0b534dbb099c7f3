"""Numerical core of a hashed maximum-entropy language model (Goodman, ICASSP 2001; Mikolov et al., ASRU 2011).

Tokens are predicted by a hierarchical softmax over a tree from `shelfmark.llm.word_trees`, with
``width`` outputs per node. At each node, every history feature is hashed to a row of ``width``
weights, so a token accesses only a few rows regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfmark.llm.arrays import mix
from shelfmark.llm.word_trees import PathDecisions, RangeTree, SlotTree

# A bigram, two skip bigrams and a trigram over whole tokens, plus the previous token's slot, which remains
# informative after an out-of-vocabulary token. Each feature is hashed into its own region of the weights.
FEATURES = 5

_BATCH_TOKENS = 2048
# Scoring does not update weights, so it can use larger batches.
_SCORING_BATCH_TOKENS = 16384
# Decisions per chunk, sized so that one feature's rows stay in the CPU cache during processing.
_PART_CHOICES = 2048
# Two cache lines, which CPUs fetch together.
_ALIGNMENT_BYTES = 128
_LEARNING_RATE = 1.0
# Initial update count for each row, which keeps the first steps small.
_PRIOR_UPDATES = 30
# Cap on the summed learning rates of all tokens in a batch that share a row.
_MAX_STEP_SIZE = 3.0


def build_histories(
    slots: np.ndarray, tokens: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return four rows: the three tokens preceding each index in its text (latest first) and the previous token's slot."""
    position = indices - offsets[np.searchsorted(offsets, indices, "right") - 1]

    def lag(values: np.ndarray, distance: int) -> np.ndarray:
        return np.where(
            position >= distance, values.take(indices - distance, mode="clip") + 1, 0
        )

    return np.stack([lag(tokens, 1), lag(tokens, 2), lag(tokens, 3), lag(slots, 1)])


@dataclass(frozen=True)
class Events:
    """Tokens to predict, each represented by its target leaf and hashed history features."""

    leaves: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> Events:
        """Build events that predict each token's slot from the preceding tokens in its text."""
        features = np.empty((FEATURES, len(tokens)), np.uint64)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        # Hash each token once, then shift the hash into the histories of the next three tokens.
        for feature, source in enumerate(
            [mix(tokens + 1), features[0], features[1], mix(slots + 1)]
        ):
            features[feature, 1:] = source[:-1]
            features[feature, text_starts] = 0
        features[-1] = _hash_trigrams(features)
        return cls(slots, features.view(np.int64))

    @classmethod
    def after(cls, histories: np.ndarray, leaves: np.ndarray) -> Events:
        hashes = mix(histories)
        return cls(leaves, np.vstack([hashes, _hash_trigrams(hashes)]).view(np.int64))


class MaxEnt:
    """A maximum-entropy model with hashed features and a hierarchical softmax.

    ``weights`` has shape (`FEATURES`, rows, width). With all-zero weights, a leaf's probability is
    proportional to its mass. The model operates on a float32 copy, exposed as its ``weights`` attribute.
    ``tree`` may also be an array holding the masses of ``width * width`` undivided slots.
    """

    def __init__(self, weights: np.ndarray, tree: SlotTree | RangeTree | np.ndarray):
        _, self._region, self._width = weights.shape
        # The last row is a dummy that belongs to no feature and absorbs writes that should be discarded.
        self._table = _allocate_aligned_rows(FEATURES * self._region + 1, self._width)
        self.weights = self._table[:-1].reshape(weights.shape)
        self.weights[:] = weights
        self._updates = np.full(len(self._table), _PRIOR_UPDATES, np.float32)
        self._tree = (
            SlotTree(self._width, tree) if isinstance(tree, np.ndarray) else tree
        )
        self._ones = np.ones(self._width, np.float32)
        # Viewing each pair of weights as one complex number halves the number of scatter-add targets.
        self._cells = self._table.view(np.float32 if self._width % 2 else np.complex64)
        self._columns = np.tile(np.arange(self._cells.shape[1]), _PART_CHOICES)
        # The two weights in the middle of a row span both of its cache lines.
        shifted = self._table.ravel()[self._width // 2 - 1 :]
        self._middles = np.frombuffer(shifted, np.complex64, len(shifted) // 2)
        self._copies = _allocate_aligned_rows(FEATURES * _PART_CHOICES, self._width)

    def log_probabilities(self, events: Events) -> np.ndarray:
        """Return the natural log probability of each token's leaf."""
        log_probs = np.zeros(len(events.leaves))
        for batch, rows, choices in self._choices(events, _SCORING_BATCH_TOKENS):
            probs = np.empty(len(choices.owners), np.float32)
            for chunk, target_indices in self._parts(choices):
                scores, normalizers = self._odds(
                    (self._read(feature_rows) for feature_rows in rows[:, chunk]),
                    choices,
                    chunk,
                )
                probs[chunk] = scores.take(target_indices) / normalizers
            log_probs[batch] = np.bincount(choices.owners, np.log(probs))
        return log_probs

    def learn(self, events: Events) -> None:
        """Run mini-batch gradient ascent on the log likelihood, decaying each row's learning rate by its update count.

        A row's first update in a batch is applied by writing back the whole row; further updates are
        deferred and scatter-added at the end. Chunks are processed in reverse order so that no row is
        read after it is written, and all gradients use the weights from the start of the batch.
        """
        row_dtype = np.dtype((np.void, self._table.strides[0]))
        table = self._table.view(row_dtype).ravel()
        for _, rows, choices in self._choices(events, _BATCH_TOKENS):
            update_stats = [self._count_updates(feature_rows) for feature_rows in rows]
            deferred_updates = []
            for chunk, target_indices in reversed(self._parts(choices)):
                weight_buffers = [
                    self._read(feature_rows, buffer_index)
                    for buffer_index, feature_rows in enumerate(rows[:, chunk])
                ]
                gradient, normalizers = self._odds(iter(weight_buffers), choices, chunk)
                gradient /= (-normalizers).repeat(self._width)
                gradient[target_indices] += 1
                for feature_rows, weights, (rates, is_duplicate) in zip(
                    rows[:, chunk], weight_buffers, update_stats, strict=True
                ):
                    steps = rates[chunk].repeat(self._width)
                    steps *= gradient
                    weights += steps
                    (duplicate_indices,) = is_duplicate[chunk].nonzero()
                    deferred_updates.append(
                        (
                            feature_rows.take(duplicate_indices),
                            steps.reshape(-1, self._width).take(
                                duplicate_indices, axis=0
                            ),
                        )
                    )
                    feature_rows[duplicate_indices] = len(table) - 1
                    table.put(feature_rows, weights.view(row_dtype), mode="clip")
            for feature_rows, steps in reversed(deferred_updates):
                self._add(feature_rows, steps)

    def _choices(
        self, events: Events, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray, PathDecisions]]:
        """Yield each batch's slice, its weight row indices, and the decisions on the paths to its leaves."""
        for start in range(0, len(events.leaves), batch_size):
            batch = slice(start, start + batch_size)
            choices = self._tree.choices(events.leaves[batch])
            # Each softmax has its own multiplier, so a hash collision in one does not carry over to the others.
            hashes = events.features[:, batch].view(np.uint64) | 1
            multipliers = mix(choices.softmax + 1) | 1
            all_rows = np.empty((FEATURES, len(multipliers)), np.uint64)
            for feature, rows in enumerate(all_rows):
                hashes[feature].take(choices.owners, out=rows, mode="clip")
                rows *= multipliers
                rows >>= 32
                rows *= self._region
                rows >>= 32
                rows += feature * self._region
            yield batch, all_rows.view(np.int64), choices

    def _parts(self, choices: PathDecisions) -> list[tuple[slice, np.ndarray]]:
        """Split the decisions into chunks, each paired with the target indices into its flattened scores."""
        count = len(choices.outcomes)
        row_offsets = np.arange(_PART_CHOICES) * self._width
        chunks = (
            slice(start, start + _PART_CHOICES)
            for start in range(0, count, _PART_CHOICES)
        )
        return [
            (chunk, row_offsets[: count - chunk.start] + choices.outcomes[chunk])
            for chunk in chunks
        ]

    def _read(self, rows: np.ndarray, buffer_index: int = 0) -> np.ndarray:
        """Gather the weights of ``rows`` into a flat buffer, valid until the next read with the same ``buffer_index``."""
        # Prefetch the rows into the cache. Short reads overlap their memory latency; whole-row reads would stall serially.
        self._middles.take(rows * (self._width // 2), mode="clip")
        buffer = self._copies[buffer_index * len(rows) : (buffer_index + 1) * len(rows)]
        # Indices are always in range. "clip" only avoids the bounds check and the extra copy it requires.
        return self._table.take(rows, axis=0, out=buffer, mode="clip").ravel()

    def _odds(
        self, weights: Iterator[np.ndarray], choices: PathDecisions, chunk: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = next(weights).copy()
        for feature_weights in weights:
            logits += feature_weights
        scores = np.exp(logits.clip(-30, 30, out=logits), out=logits)
        scores *= choices.priors.take(choices.prior_rows[chunk], axis=0).ravel()
        return scores, scores.reshape(-1, self._width) @ self._ones

    def _count_updates(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count one update per row occurrence. Return the learning rates and a mask of occurrences after the first."""
        old_counts = self._updates.take(rows, mode="clip")
        indices = np.arange(len(rows), dtype=np.int32)
        # Temporarily overwrite each count with the index of the row's first occurrence to avoid a sort.
        scratch = self._updates.view(np.int32)
        scratch[rows[::-1]] = indices[::-1]
        first_indices = scratch.take(rows, mode="clip")
        is_duplicate = first_indices != indices
        first_indices = first_indices.astype(np.int64)
        occurrences = (
            np.bincount(first_indices)
            .astype(np.float32)
            .take(first_indices, mode="clip")
        )
        self._updates[rows] = new_counts = old_counts + occurrences
        return (
            np.minimum(
                _LEARNING_RATE / np.sqrt(new_counts), _MAX_STEP_SIZE / occurrences
            ),
            is_duplicate,
        )

    def _add(self, rows: np.ndarray, steps: np.ndarray) -> None:
        cell_indices = (rows * self._cells.shape[1]).repeat(self._cells.shape[1])
        cell_indices += self._columns[: len(cell_indices)]
        np.add.at(
            self._cells.ravel(), cell_indices, steps.view(self._cells.dtype).ravel()
        )


def _hash_trigrams(hashes: np.ndarray) -> np.ndarray:
    return mix(mix(hashes[0]) + hashes[1])


def _allocate_aligned_rows(rows: int, width: int) -> np.ndarray:
    """Allocate a zeroed float32 matrix, aligned so that each row spans as few cache lines as possible."""
    buffer = np.zeros(4 * rows * width + _ALIGNMENT_BYTES, np.uint8)
    return np.ndarray(
        (rows, width), np.float32, buffer, -buffer.ctypes.data % _ALIGNMENT_BYTES
    )

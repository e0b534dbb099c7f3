"""A convolutional text classifier with max pooling (Kim, EMNLP 2014) over hashed word embeddings.

A word's vector is the sum of the embeddings of its hash and its prefix hashes, so unseen
inflections get vectors similar to those of forms seen in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from shelfmark.llm.arrays import lengths_to_offsets, distinct, mix
from shelfmark.llm.words import SPLIT_ON_PUNCTUATION, Words

_STEM_BYTES = (4, 6)
_BATCH_TEXTS = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.5
# Smoothing pseudo-count: a bucket's log odds are shrunk as if it also appeared in this many average texts.
_PRIOR_TEXTS = 10

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkShape:
    """Architecture settings. Of the ``2**bucket_bits`` buckets, only those in at least two training texts are stored."""

    bucket_bits: int = 28
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8


class TextCNN:
    """A binary classifier. Embedding row 0 stays zero; it represents unknown buckets and pads for the widest filter."""

    def __init__(self, shape: NetworkShape, parameters: Parameters):
        self.shape, self.parameters = shape, parameters
        self._stored = pd.Index(parameters["buckets"])
        self._gap = max(shape.widths)

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: np.ndarray,
        shape: NetworkShape,
        epochs: int,
        seed: int,
    ) -> TextCNN:
        """Minimize the logistic loss, using Adam for the dense parameters and plain SGD for the embeddings.

        Sampling is class-balanced, so the meaning of a score does not depend on how rare label 1 is.
        """
        rng = np.random.default_rng(seed)
        examples = [
            _hash_to_buckets(Words.split([text], SPLIT_ON_PUNCTUATION), shape)
            for text in texts
        ]
        model = cls(shape, _init_parameters(examples, labels, shape, rng))
        for i, buckets in enumerate(examples):
            examples[i] = np.pad(model._rows(buckets), ((0, 0), (0, model._gap)))

        moments: dict[str, tuple] = {}
        _, class_indices, class_counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        num_steps = (
            max(epochs * len(texts) // _BATCH_TEXTS, _MIN_STEPS) if len(texts) else 0
        )
        for step in range(1, num_steps + 1):
            batch = rng.choice(
                len(texts),
                _BATCH_TEXTS,
                p=1 / (len(class_counts) * class_counts[class_indices]),
            )
            rows = [examples[i] for i in batch]
            offsets = lengths_to_offsets([text_rows.shape[1] for text_rows in rows])
            dense_grads, embedding_rows, embedding_grads = model.gradients(
                np.hstack(rows), offsets, labels[batch]
            )
            np.subtract.at(
                model.parameters["embeddings"],
                embedding_rows,
                _EMBEDDING_RATE * embedding_grads,
            )
            model.parameters["embeddings"][0] = 0
            for name, grad in dense_grads.items():
                mean, mean_square = moments.get(name, (0, 0))
                moments[name] = mean, mean_square = (
                    0.9 * mean + 0.1 * grad,
                    0.999 * mean_square + 0.001 * grad**2,
                )
                direction = (
                    mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_square / (1 - 0.999**step)) + 1e-6)
                )
                model.parameters[name] -= (
                    _LEARNING_RATE * (1 - step / num_steps) * direction
                )
        return model

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.probabilities(*self.lay_out(texts))

    def lay_out(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word and stem embedding indices of the padded, concatenated texts, and the text offsets."""
        words = Words.split(texts, SPLIT_ON_PUNCTUATION)
        rows, offsets = zip(
            *(
                words.spaced(indices, self._gap)
                for indices in self._rows(_hash_to_buckets(words, self.shape))
            )
        )
        return np.stack(rows), offsets[0]

    def probabilities(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        vectors = self._vectors(rows)
        return self._output(
            [
                self._pool(self._convolve(vectors, width), offsets, width)
                for width in self.shape.widths
            ]
        )

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[Parameters, np.ndarray, np.ndarray]:
        """Backpropagate the mean loss and return (dense gradients, embedding row indices, gradients of those rows)."""
        vectors = self._vectors(rows)
        feature_maps = [self._convolve(vectors, width) for width in self.shape.widths]
        pooled = [
            self._pool(feature_map, offsets, width)
            for feature_map, width in zip(feature_maps, self.shape.widths, strict=True)
        ]
        logit_grads = ((self._output(pooled) - labels) / len(labels)).astype(
            vectors.dtype
        )
        dense_grads = {"bias": logit_grads.sum(keepdims=True)}
        embedding_rows = []
        embedding_grads = []
        for width, feature_map, features in zip(
            self.shape.widths, feature_maps, pooled, strict=True
        ):
            # Max pooling propagates the gradient only to each filter's argmax window in each text.
            argmax_starts = np.array(
                [
                    start + feature_map[:, start:end].argmax(axis=1)
                    for start, end in self._windows(offsets)
                ]
            )
            positions = argmax_starts[None] + np.arange(width)[:, None, None]
            conv_grads = (
                logit_grads[:, None]
                * self.parameters[f"output{width}"]
                * (features > 0)
            )
            dense_grads[f"output{width}"] = logit_grads @ features
            dense_grads[f"offsets{width}"] = conv_grads.sum(axis=0)
            dense_grads[f"filters{width}"] = np.einsum(
                "tf,ktfd->kfd", conv_grads, vectors[positions]
            )
            input_grads = np.einsum(
                "tf,kfd->ktfd", conv_grads, self.parameters[f"filters{width}"]
            )
            for indices in rows:
                embedding_rows.append(indices[positions].ravel())
                embedding_grads.append(input_grads.reshape(-1, self.shape.dimensions))
        return (
            dense_grads,
            np.concatenate(embedding_rows),
            np.concatenate(embedding_grads),
        )

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        return (
            (self._stored.get_indexer(buckets.ravel()) + 1)
            .astype(np.int32)
            .reshape(buckets.shape)
        )

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            self.parameters["embeddings"].take(indices, axis=0) for indices in rows
        )

    def _convolve(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Return each filter's response to the window starting at each position."""
        filters = self.parameters[f"filters{width}"]
        feature_map = filters[0] @ vectors.T
        for shift in range(1, width):
            feature_map[:, :-shift] += filters[shift] @ vectors[shift:].T
        return feature_map

    def _windows(self, offsets: np.ndarray) -> np.ndarray:
        """Return each text's half-open range of window starts: one per word, plus one in the padding."""
        return np.column_stack([offsets[:-1], offsets[1:] - self._gap + 1])

    def _pool(
        self, feature_map: np.ndarray, offsets: np.ndarray, width: int
    ) -> np.ndarray:
        boundaries = self._windows(offsets).ravel()
        maxima = np.maximum.reduceat(
            feature_map, boundaries[boundaries < offsets[-1]], axis=1
        )[:, ::2]
        return np.maximum(maxima.T + self.parameters[f"offsets{width}"], 0)

    def _output(self, pooled: list[np.ndarray]) -> np.ndarray:
        weights = np.concatenate(
            [self.parameters[f"output{width}"] for width in self.shape.widths]
        )
        logits = (
            np.hstack(pooled).astype(np.float64) @ weights + self.parameters["bias"]
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


def _hash_to_buckets(words: Words, shape: NetworkShape) -> np.ndarray:
    stems = (
        mix(
            words.first_bytes(size) << 8 | (words.lengths > size) | np.uint64(size << 1)
        )
        for size in _STEM_BYTES
    )
    return (np.stack([words.hashes, *stems]) >> (64 - shape.bucket_bits)).astype(
        np.uint32
    )


def _init_parameters(
    examples: list[np.ndarray],
    labels: np.ndarray,
    shape: NetworkShape,
    rng: np.random.Generator,
) -> Parameters:
    """Initialize weights randomly, but set embedding dimension 0 to each bucket's log odds for label 1.

    Max pooling passes gradients to only one window per filter, so purely random initialization would
    almost never learn a rare predictive word in a long text. Half the filters are therefore initialized
    to read the log odds. The other half are free to learn phrases.
    """
    doc_buckets = [distinct(buckets.ravel()) for buckets in examples]
    codes, buckets = pd.factorize(
        np.concatenate([np.empty(0, np.uint32), *doc_buckets])
    )
    doc_freq = np.bincount(codes, minlength=len(buckets))
    pos_freq = np.bincount(
        codes,
        np.repeat(labels, [len(bucket_set) for bucket_set in doc_buckets]),
        len(buckets),
    )
    pos_rate = (pos_freq.sum() + 1) / (doc_freq.sum() + 2)
    log_odds = np.log1p(pos_freq / (_PRIOR_TEXTS * pos_rate)) - np.log1p(
        (doc_freq - pos_freq) / (_PRIOR_TEXTS * (1 - pos_rate))
    )

    # Initialize rare buckets near zero so that filters cannot use them to memorize individual training texts.
    init_scale = np.append(0, (doc_freq / (doc_freq + _PRIOR_TEXTS**2))[doc_freq > 1])
    embeddings = (
        rng.normal(0, 0.3, (len(init_scale), shape.dimensions)) * init_scale[:, None]
    )
    embeddings[1:, 0] = log_odds[doc_freq > 1]
    uses_log_odds = np.arange(shape.filters) % 2
    parameters = {"embeddings": embeddings, "bias": np.full(1, -2.0)}
    for width in shape.widths:
        filters = rng.normal(0, 0.1, (width, shape.filters, shape.dimensions))
        filters[0, :, 0] = uses_log_odds / 2
        parameters[f"filters{width}"] = filters
        parameters[f"offsets{width}"] = (
            -np.linspace(0, 3, shape.filters) * uses_log_odds
        )
        parameters[f"output{width}"] = (
            2 * uses_log_odds / (shape.filters * len(shape.widths))
        )
    return {name: values.astype(np.float32) for name, values in parameters.items()} | {
        "buckets": buckets[doc_freq > 1]
    }

"""Per-task k-nearest-neighbor search between a block of questions and a block of index entries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.functions.vectors import (
    VECTORS_PER_BATCH,
    iter_vector_batches,
    squared_norms,
    to_matrix,
    normalize_rows,
)

# Parallel arrays: question indices, entry indices, rounded distances and exact distances.
_Matches = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class BlockMatcher:
    """Finds the ``k`` nearest entries for each question. See `VectorSearch` for the field definitions."""

    ids: tuple[str, ...]
    k: int
    cosine: bool
    filters: tuple[str, ...]

    def best(self, questions: pa.Table, entries: pa.Table) -> pa.Table:
        """Return the top ``k`` matches per question as ``question_id``, the entry's id columns and ``distance``."""
        for name in self.filters:
            questions = questions.filter(
                pc.or_(
                    questions[name].is_null(), pc.is_in(questions[name], entries[name])
                )
            )
        entries = entries.combine_chunks()
        sorted_indices = pc.sort_indices(
            entries, [(name, "ascending") for name in self.ids]
        ).cast(pa.int64())
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))
        for indices in (
            iter_vector_batches(sorted_indices) if questions.num_rows else ()
        ):
            top_k = self._nearest_of(
                [
                    top_k,
                    *self._matches(
                        questions, entries.take(indices), indices.to_numpy()
                    ),
                ]
            )
        question_idx, entry_idx, _, distances = top_k
        ids = {name: entries[name].take(entry_idx) for name in self.ids}
        return pa.table(
            {
                "question_id": questions["question_id"].take(question_idx),
                **ids,
                "distance": distances,
            }
        )

    def _nearest_of(self, matches: list[_Matches]) -> _Matches:
        """Merge partial results into the ``k`` nearest matches per question, breaking ties by input order."""
        question_idx, _, sort_keys, _ = columns = [
            np.concatenate(column) for column in zip(*matches, strict=True)
        ]
        order = np.lexsort((sort_keys, question_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            question_idx[order], question_idx[order]
        )
        return tuple(column[order[ranks < self.k]] for column in columns)

    def _matches(
        self, questions: pa.Table, entries: pa.Table, entry_idx: np.ndarray
    ) -> Iterator[_Matches]:
        """Yield each question's nearest entries in a batch. ``entry_idx`` maps batch rows to block rows."""
        entry_matrix = self._matrix(entries)
        entry_sq_norms = squared_norms(entry_matrix)
        filters = [
            _encode_filter_values(questions[name], entries[name])
            for name in self.filters
        ]
        for offset in range(0, questions.num_rows, VECTORS_PER_BATCH):
            question_matrix = self._matrix(questions.slice(offset, VECTORS_PER_BATCH))
            sort_keys = self._rounded_distances(
                question_matrix, entry_matrix, entry_sq_norms
            )
            for question_codes, entry_codes in filters:
                batch_codes = question_codes[offset : offset + VECTORS_PER_BATCH, None]
                sort_keys[(batch_codes >= 0) & (batch_codes != entry_codes)] = np.inf
            for rows, nearest_idx, rounded_dist in _iter_row_minima(sort_keys, self.k):
                left = question_matrix[rows]
                right = entry_matrix[nearest_idx]
                exact_dist = (
                    -np.einsum("ij,ij->i", left, right)
                    if self.cosine
                    else squared_norms(left - right)
                )
                yield offset + rows, entry_idx[nearest_idx], rounded_dist, exact_dist

    def _matrix(self, table: pa.Table) -> np.ndarray:
        matrix = to_matrix(table["embedding"])
        return normalize_rows(matrix) if self.cosine else matrix

    def _rounded_distances(
        self, questions: np.ndarray, entries: np.ndarray, entry_sq_norms: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise distances with one matrix product, then scale by 1e6 and round to whole numbers."""
        distances = (questions * (-1 if self.cosine else -2)) @ entries.T
        if not self.cosine:
            distances += entry_sq_norms
            distances += squared_norms(questions)[:, None]
        distances *= 1e6
        return np.rint(distances, out=distances)


def _iter_row_minima(sort_keys: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices, column indices and values of each row's ``k`` smallest finite keys.

    Ties go to the lowest column index. Yielded keys are overwritten in place with infinity.
    """
    for _ in range(min(k, sort_keys.shape[1])):
        columns = sort_keys.argmin(axis=1)
        minima = sort_keys[np.arange(len(sort_keys)), columns]
        rows = np.flatnonzero(minima < np.inf)
        sort_keys[rows, columns[rows]] = np.inf
        yield rows, columns[rows], minima[rows]


def _encode_filter_values(
    question_col: pa.ChunkedArray, entry_col: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode both filter columns, using -1 for nulls and values not in ``question_col``."""
    values = question_col.unique().drop_null()
    return tuple(
        pc.index_in(column, values).fill_null(-1).to_numpy()
        for column in (question_col, entry_col)
    )

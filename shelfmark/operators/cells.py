"""k-means over normalized embeddings, used to cluster a dataset into cells of similar entries.

Centroids are initialized from a bounded, hash-based sample. The same vectors therefore produce the
same cells regardless of row order or partitioning, and duplicates do not bias the initialization.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col, xxhash64
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from shelfmark.functions.vectors import (
    iter_vector_batches,
    squared_norms,
    to_matrix,
    normalize_rows,
)
from shelfmark.schemas import EMBEDDING_SIZE

_SAMPLE_PER_CELL = 256
# With many cells, fewer vectors are sampled per cell to keep the total near this size.
_MAX_SAMPLE_SIZE = 16_384
_MAX_SAMPLE_ITERATIONS = 25
_SAME_DIRECTION_TOLERANCE = 1e-12
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class Cells:
    """A fitted k-means model that assigns each normalized vector to the nearest row of ``anchors``.

    ``centres`` are the cell means. They differ from ``anchors`` only by the final,
    negligible centroid update.
    """

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, entries: DataFrame) -> DataFrame:
        """Add each entry's ``cell`` and the squared ``distance`` from its normalized embedding to the centroid."""
        broadcast_centroids = entries.sparkSession.sparkContext.broadcast(
            (self.anchors, self.centres)
        )

        @arrow_udf(
            StructType(
                [
                    StructField("cell", IntegerType()),
                    StructField("distance", DoubleType()),
                ]
            )
        )
        def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            anchors, centroids = broadcast_centroids.value
            for embeddings in (
                chunk for batch in batches for chunk in iter_vector_batches(batch)
            ):
                unit_vectors = normalize_rows(to_matrix(embeddings))
                labels = find_nearest_centroid(unit_vectors, anchors)
                distances = squared_norms(unit_vectors - centroids[labels])
                yield pa.StructArray.from_arrays(
                    [labels.astype(np.int32), distances], names=["cell", "distance"]
                )

        return entries.withColumn("_place", assign_cells("embedding")).select(
            *entries.columns, "_place.*"
        )


def count_distinct_vectors(entries: DataFrame) -> int:
    """Estimate the number of distinct embeddings. The result is independent of row order."""
    return entries.agg(approx_count_distinct(xxhash64("embedding"))).first()[0]


def sample_distinct_vectors(
    entries: DataFrame, num_distinct: int, sample_size: int
) -> DataFrame:
    """Sample one to two times ``sample_size`` distinct embeddings (all if fewer), with their hash as ``mark``."""
    hashed = entries.select(xxhash64("embedding").alias("mark"), "embedding")
    return hashed.filter(
        col("mark") % max(1, num_distinct // sample_size) == 0
    ).dropDuplicates(["mark"])


def fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit centroids with k-means++ and Lloyd's algorithm, returning at most one per distinct normalized vector."""
    unit_vectors = normalize_rows(sample)
    rng = np.random.default_rng(0)
    seeds = [unit_vectors[0]]
    min_distances = np.full(len(unit_vectors), np.inf)
    while len(seeds) < num_cells:
        min_distances = np.minimum(min_distances, 2 - 2 * (unit_vectors @ seeds[-1]))
        min_distances[min_distances < _SAME_DIRECTION_TOLERANCE] = 0
        if not min_distances.any():
            break
        seeds.append(
            unit_vectors[
                rng.choice(len(min_distances), p=min_distances / min_distances.sum())
            ]
        )

    centroids, labels = np.array(seeds), None
    for _ in range(_MAX_SAMPLE_ITERATIONS):
        prev_labels = labels
        labels = find_nearest_centroid(unit_vectors, centroids)
        if np.array_equal(prev_labels, labels):
            break
        centroids = _compute_centroids(
            *sums_by_cell(unit_vectors, labels, len(centroids)), unit_vectors
        )
    return centroids


def refine_cells(
    entries: DataFrame, num_cells: int, tolerance: float = 0.02, max_passes: int = 100
) -> Cells:
    """Run Lloyd's algorithm over all entries until the fraction reassigned is at most ``tolerance``.

    Each pass is a single scan whose tasks emit per-cell partial sums, so no vectors are shuffled.
    """
    if num_cells < 1:
        raise ValueError(f"At least one cell must be asked for, not {num_cells}.")
    sample_size = max(
        min(_SAMPLE_PER_CELL * num_cells, _MAX_SAMPLE_SIZE), 2 * num_cells
    )
    sample_table = sample_distinct_vectors(
        entries, count_distinct_vectors(entries), sample_size
    ).toArrow()
    if not sample_table.num_rows:
        empty = np.empty((0, EMBEDDING_SIZE))
        return Cells(empty, empty)
    sample = to_matrix(sample_table.sort_by("mark")["embedding"])
    prev_centroids = fit_centroids(sample, num_cells)
    reseed_vectors = normalize_rows(sample)
    sums, counts, _ = compute_cell_stats(entries, prev_centroids)
    for _ in range(max_passes):
        centroids = _compute_centroids(sums, counts, reseed_vectors)
        all_non_empty = counts.all()
        sums, counts, num_reassigned = compute_cell_stats(
            entries, centroids, prev_centroids
        )
        if all_non_empty and num_reassigned <= tolerance * counts.sum():
            return Cells(prev_centroids, centroids)
        prev_centroids = centroids
    raise RuntimeError(f"The cells did not settle within {max_passes} passes.")


def find_nearest_centroid(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of the nearest centroid for each row, computed in batches."""
    norms = squared_norms(centroids)
    batches = (
        unit_vectors[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(unit_vectors), _ROWS_PER_BATCH)
    )
    return np.concatenate(
        [(norms - 2 * (batch @ centroids.T)).argmin(axis=1) for batch in batches]
    )


def sums_by_cell(
    unit_vectors: np.ndarray, labels: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.stack(
        [
            np.bincount(labels, values, num_cells)
            for values in np.ascontiguousarray(unit_vectors.T)
        ],
        axis=1,
    )
    return sums, np.bincount(labels, minlength=num_cells)


def _compute_centroids(
    sums: np.ndarray, counts: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute each cell's mean, reseeding empty cells with the candidate farthest from its nearest centroid."""
    centroids = sums / np.maximum(counts, 1)[:, None]
    for cell in np.flatnonzero(counts == 0):
        centroids[cell] = candidates[
            squared_norms(
                candidates - centroids[find_nearest_centroid(candidates, centroids)]
            ).argmax()
        ]
    return centroids


def compute_cell_stats(
    entries: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-cell vector sums and counts, and the number of entries reassigned since ``prev_centroids``."""
    broadcast_centroids = entries.sparkSession.sparkContext.broadcast(
        [centroids] if prev_centroids is None else [centroids, prev_centroids]
    )
    shape = (len(centroids), centroids.shape[1] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for embeddings in (
            chunk
            for batch in batches
            for chunk in iter_vector_batches(batch["embedding"])
        ):
            unit_vectors = normalize_rows(to_matrix(embeddings))
            labels, *prev_labels = (
                find_nearest_centroid(unit_vectors, matrix)
                for matrix in broadcast_centroids.value
            )
            reassigned_counts = np.bincount(
                labels, labels != (prev_labels or [labels])[0], shape[0]
            )
            totals += np.column_stack(
                [*sums_by_cell(unit_vectors, labels, shape[0]), reassigned_counts]
            )
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = entries.select("embedding").mapInArrow(
        aggregate_partition, "slot bigint, total double"
    )
    merged_sums = (
        partial_sums.groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("slot")
    )
    broadcast_centroids.destroy()
    totals = merged_sums["total"].to_numpy().reshape(shape)
    return totals[:, :-2], totals[:, -2], totals[:, -1].sum()

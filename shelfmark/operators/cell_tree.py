"""Hierarchical k-means that clusters any number of embeddings into cells of bounded mean size.

A sample is used only to initialize the centroids; Lloyd's algorithm then refines them over all
vectors. The first level is broadcast and needs no shuffle. Deeper levels keep their centroids in a
DataFrame, so the centroid count can grow with the dataset, at the cost of one vector shuffle per level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode, xxhash64

from shelfmark.functions.vectors import (
    iter_vector_batches,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from shelfmark.operators.cells import (
    count_distinct_vectors,
    fit_centroids,
    find_nearest_centroid,
    sample_distinct_vectors,
    compute_cell_stats,
    sums_by_cell,
)
from shelfmark.operators.lookups import Lookup
from shelfmark.operators.nearest import VectorSearch
from shelfmark.operators.ordering import round_score, top_k
from shelfmark.schemas import EMBEDDING_SIZE
from shelfmark.scratch import materialize

_CENTROID_SCHEMA = "cell bigint, child bigint, embedding array<float>"
_ASSIGNMENT_SCHEMA = "passage_id bigint, embedding array<float>, cell bigint"
_BLOCK_VECTORS = 16_384


@dataclass(frozen=True)
class TreeShape:
    """Sizing and training parameters for the k-means tree."""

    # Leaf count as a multiple of sqrt(distinct embeddings). Small query batches benefit from small cells,
    # which allow more pruning. Linking all entries benefits from large ones, as each probe shuffles a vector.
    fineness: float = 1 / 2
    # Upper bound on the mean leaf size, regardless of fineness.
    largest_mean_cell: int = 8_192
    # Upper bound on the mean number of children per node. Determines the tree depth.
    fan_out: int = 256
    # Sample size per centroid for initialization, and the number of refinement passes over all vectors.
    seeds_per_centre: int = 32
    passes: int = 2

    @property
    def most_children(self) -> int:
        """Maximum number of children per node. A child's id is ``parent_id * most_children + child_index``."""
        return 4 * self.fan_out


@dataclass(frozen=True)
class CellTree:
    """A k-means tree. ``centres`` has one centroid per (``level``, ``cell``, ``child``); ``roots`` holds level 1."""

    roots: pa.Table
    centres: DataFrame
    depth: int

    @classmethod
    def grow(
        cls, entries: DataFrame, shape: TreeShape
    ) -> tuple[CellTree, DataFrame, pa.Table]:
        """Return the fitted tree, the entries with their leaf ``cell``, and the sample used to initialize level 1."""
        num_distinct = count_distinct_vectors(entries)
        num_leaves = max(
            1.0,
            shape.fineness * math.sqrt(num_distinct),
            num_distinct / shape.largest_mean_cell,
        )
        depth = max(1, math.ceil(math.log(num_leaves, shape.fan_out)))
        num_children = round(num_leaves ** (1 / depth))
        sample = (
            sample_distinct_vectors(
                entries, num_distinct, num_children * shape.seeds_per_centre
            )
            .toArrow()
            .sort_by("mark")
        )

        root_vectors = np.empty((0, EMBEDDING_SIZE))
        if sample.num_rows:
            # With unit-length centroids, a vector's nearest centroid does not depend on its magnitude.
            root_vectors = normalize_rows(
                fit_centroids(to_matrix(sample["embedding"]), num_children)
            )
            for _ in range(shape.passes):
                sums, counts, _ = compute_cell_stats(entries, root_vectors)
                root_vectors = normalize_rows(sums[counts > 0])
        roots = _build_centroid_table(0, np.arange(len(root_vectors)), root_vectors)
        centroids = entries.sparkSession.createDataFrame(
            roots, _CENTROID_SCHEMA
        ).withColumn("level", lit(1))
        assignments = entries.withColumn("cell", _nearest_roots(roots, 1)[0])
        for level in range(2, depth + 1):
            assignments, level_centroids = _split_cells(
                assignments, num_distinct / num_leaves ** (level / depth), shape
            )
            centroids = centroids.unionByName(
                level_centroids.withColumn("level", lit(level))
            )
        return cls(roots, centroids, depth), assignments, sample

    def descend(self, questions: DataFrame, num_probes: int) -> DataFrame:
        """Find the nearest leaves per question (``question_id``, ``embedding``), as ``cell`` and 1-based ``probe``."""
        questions = questions.select("question_id", "embedding")
        probes = questions.select(
            "*",
            posexplode(_nearest_roots(self.roots, num_probes)).alias("probe", "cell"),
        )
        probes = probes.withColumn("probe", col("probe") + 1)
        search = VectorSearch(("child",), num_probes, filters=("cell",))
        for level in range(2, self.depth + 1):
            centroids = self.centres.filter(col("level") == level)
            candidates = search.candidates_by_blocks(
                materialize(probes), centroids, within="cell"
            )
            nearest = top_k(
                candidates,
                ["question_id"],
                [round_score("distance"), "child"],
                num_probes,
            )
            probes = questions.join(
                nearest.selectExpr("question_id", "child AS cell", "rank AS probe"),
                "question_id",
            )
        return probes


def _build_centroid_table(
    cell_id: int, child_ids: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    embeddings = to_vectors(vectors.astype(np.float32))
    return pa.table(
        {
            "cell": np.full(len(child_ids), cell_id),
            "child": child_ids,
            "embedding": embeddings,
        }
    )


def _nearest_roots(roots: pa.Table, k: int) -> Column:
    child_ids = roots["child"].to_numpy()
    root_vectors = (
        to_matrix(roots["embedding"])
        if roots.num_rows
        else np.empty((0, EMBEDDING_SIZE))
    )

    @arrow_udf("array<bigint>")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in (
            chunk for batch in batches for chunk in iter_vector_batches(batch)
        ):
            yield to_vectors(
                child_ids[
                    np.argsort(to_matrix(embeddings) @ -root_vectors.T, kind="stable")[
                        :, :k
                    ]
                ]
            )

    return find_nearest("embedding")


def _split_cells(
    assignments: DataFrame, target_size: float, shape: TreeShape
) -> tuple[DataFrame, DataFrame]:
    """Split each cell into children of about ``target_size``, and return the new assignments and centroids."""
    assignments = materialize(assignments.withColumn("mark", xxhash64("embedding")))
    children_sql = f"least(greatest(bigint(round(approx_count_distinct(mark) / {target_size})), 1), {shape.most_children})"
    cell_stats = Lookup.store(
        assignments.groupBy("cell").agg(
            expr(f"{children_sql} AS children"),
            expr(
                f"greatest(approx_count_distinct(mark) div ({children_sql} * {shape.seeds_per_centre}), 1) AS one_in"
            ),
            expr("min(mark) AS first_mark"),
            expr(f"ceil(count(*) / {_BLOCK_VECTORS}) AS blocks"),
        )
    )
    enriched = cell_stats.join(assignments, ["cell"], spread_by=["passage_id"])

    def init_centroids(sample: pa.Table) -> pa.Table:
        cell_id = sample["cell"][0].as_py()
        vectors = fit_centroids(
            to_matrix(sample.sort_by("mark")["embedding"]),
            sample["children"][0].as_py(),
        )
        return _build_centroid_table(
            cell_id,
            cell_id * shape.most_children + np.arange(len(vectors)),
            normalize_rows(vectors),
        )

    samples = enriched.filter("mark % one_in = 0 OR mark = first_mark").dropDuplicates(
        ["cell", "mark"]
    )
    centroids = materialize(
        samples.groupBy("cell").applyInArrow(init_centroids, _CENTROID_SCHEMA)
    )

    # Partition and persist the vector blocks once, so that each pass shuffles only the centroids.
    blocks = enriched.selectExpr(
        "passage_id", "embedding", "cell", "pmod(xxhash64(passage_id), blocks) AS block"
    )
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks = blocks.repartition(num_partitions, "cell", "block").persist(
        StorageLevel.DISK_ONLY
    )

    def apply_to_blocks(
        func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        replicated = centroids.join(cell_stats.rows, "cell").withColumn(
            "block", expr("explode(sequence(0, blocks - 1))")
        )
        return (
            blocks.groupBy("cell", "block")
            .cogroup(replicated.groupBy("cell", "block"))
            .applyInArrow(func, schema)
        )

    try:
        for _ in range(shape.passes):
            centroids = materialize(
                apply_to_blocks(_sum_block_by_centroid, _CENTROID_SCHEMA)
                .groupBy("child")
                .applyInArrow(_merge_centroid_sums, _CENTROID_SCHEMA)
            )
        return (
            materialize(apply_to_blocks(_assign_block_cells, _ASSIGNMENT_SCHEMA)),
            centroids,
        )
    finally:
        blocks.unpersist()


def _assign_to_centroids(
    block: pa.Table, centres: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a block's normalized vectors with the index of each vector's nearest centroid."""
    centroid_matrix = to_matrix(centres["embedding"])
    for embeddings in iter_vector_batches(block["embedding"]):
        unit_vectors = normalize_rows(to_matrix(embeddings))
        yield unit_vectors, find_nearest_centroid(unit_vectors, centroid_matrix)


def _sum_block_by_centroid(block: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("child")
    sums = 0
    counts = 0
    for unit_vectors, labels in _assign_to_centroids(block, centres):
        batch_sums, batch_counts = sums_by_cell(unit_vectors, labels, centres.num_rows)
        sums = sums + batch_sums
        counts = counts + batch_counts
    return _build_centroid_table(
        block["cell"][0].as_py(),
        centres["child"].to_numpy()[counts > 0],
        sums[counts > 0],
    )


def _assign_block_cells(block: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("child")
    labels = np.concatenate(
        [batch_labels for _, batch_labels in _assign_to_centroids(block, centres)]
    )
    return block.select(["passage_id", "embedding"]).append_column(
        "cell", centres["child"].take(labels)
    )


def _merge_centroid_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += to_matrix(batch["embedding"]).sum(axis=0, keepdims=True)
    yield from _build_centroid_table(
        batch["cell"][0].as_py(), batch["child"].to_numpy()[:1], normalize_rows(total)
    ).to_batches()

"""Tests that per-task memory usage stays bounded as the number of input vectors grows."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from shelfmark.functions.block_matching import BlockMatcher
from shelfmark.functions.vectors import to_vectors
from shelfmark.operators import cell_tree
from shelfmark.operators.encoders import hashing_encoder
from shelfmark.operators.nearest import VectorSearch
from shelfmark.plans.retrieval import Retriever
from shelfmark.schemas import EMBEDDING_SIZE
from shelfmark.scratch import materialize
from tests.support import get_executed_plan, collect_sorted_rows

NUM_VECTORS = 16_384
BASIS_VECTORS = np.eye(EMBEDDING_SIZE, dtype=np.float32)
MATCHER = BlockMatcher(("passage_id",), 5, cosine=False, filters=())


def make_one_hot_embeddings(id_col: str, ids: np.ndarray) -> pa.Table:
    return pa.table(
        {id_col: ids, "embedding": to_vectors(BASIS_VECTORS[ids % EMBEDDING_SIZE])}
    )


def run_with_memory_check(func: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """Return `func(*tables)`, asserting that peak memory is under a third of a `NUM_VECTORS`-row float64 matrix."""
    func(*(table.slice(0, 1) for table in tables))
    tracemalloc.start()
    try:
        result = func(*tables)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < NUM_VECTORS * EMBEDDING_SIZE * 8 / 3
    return result


def test_matching_many_questions_uses_bounded_memory():
    inputs = make_one_hot_embeddings(
        "question_id", np.arange(NUM_VECTORS)
    ), make_one_hot_embeddings("passage_id", np.arange(EMBEDDING_SIZE))
    matches = run_with_memory_check(MATCHER.best, *inputs).sort_by(
        [("question_id", "ascending"), ("distance", "ascending")]
    )
    assert np.array_equal(
        matches["passage_id"].to_numpy()[::5], np.arange(NUM_VECTORS) % EMBEDDING_SIZE
    )


def test_embeddings_stay_aligned_with_texts_in_large_batch(spark):
    texts_df = spark.range(2_500, numPartitions=1).selectExpr(
        "concat('w', id % 7) AS text"
    )
    encoded_df = texts_df.withColumn("embedding", hashing_encoder(col("text")))
    assert encoded_df.distinct().count() == 7


def test_question_embeddings_are_materialized_before_search(spark, monkeypatch):
    texts_df = spark.range(3, numPartitions=1).selectExpr(
        "id", "concat('w', id) AS chunk_text"
    )
    collection_df = materialize(
        texts_df.withColumn("embedding", hashing_encoder(col("chunk_text")))
    )
    plans, original_search = [], VectorSearch.search

    def search_spy(self, questions, entries):
        plans.append(get_executed_plan(questions))
        return original_search(self, questions, entries)

    monkeypatch.setattr(VectorSearch, "search", search_spy)
    results_df = Retriever().retrieve(
        collection_df, ["id"], texts_df.toDF("question_id", "question"), keep=1
    )
    assert "Python" not in plans[0]
    assert collect_sorted_rows(results_df, "question_id", "id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_matching_many_entries_uses_bounded_memory_and_breaks_ties_by_lowest_id():
    entries = make_one_hot_embeddings(
        "passage_id", np.random.default_rng(0).permutation(NUM_VECTORS)
    )
    matches = run_with_memory_check(
        MATCHER.best, make_one_hot_embeddings("question_id", np.arange(3)), entries
    )
    expected = [
        (axis, axis + copy * EMBEDDING_SIZE, 0)
        for axis in range(3)
        for copy in range(5)
    ]
    assert sorted(zip(*matches.to_pydict().values())) == expected


def test_centroid_assignment_and_sums_use_bounded_memory_on_large_block():
    block = make_one_hot_embeddings("passage_id", np.arange(NUM_VECTORS)).append_column(
        "cell", [np.zeros(NUM_VECTORS, np.int64)]
    )
    centroids = make_one_hot_embeddings("child", np.flip(np.arange(EMBEDDING_SIZE)))
    axes = np.arange(NUM_VECTORS) % EMBEDDING_SIZE
    assert np.array_equal(
        run_with_memory_check(cell_tree._assign_block_cells, block, centroids)["cell"],
        axes,
    )
    sums = run_with_memory_check(
        cell_tree._sum_block_by_centroid, block, centroids
    ).sort_by("child")
    assert np.array_equal(sums["embedding"].to_pylist(), np.diag(np.bincount(axes)))

"""Tests for exact and approximate vector search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark.functions.vectors import is_valid_vector
from shelfmark.operators.cell_tree import CellTree, TreeShape
from shelfmark.operators.nearest import VectorSearch
from shelfmark.operators.relevance import measure_recall
from shelfmark.plans.vector_index import VectorIndex
from shelfmark.queries import indexing, search, search_sql
from shelfmark.schemas import EMBEDDING_SIZE, GOLD_GROUP_KEYS
from shelfmark.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def read_usable_embeddings(spark, data_dir: str, table: str):
    return read_input(spark, data_dir, table).filter(is_valid_vector(col("embedding")))


def load_vectors_by_id(spark, data_dir: str, table: str) -> dict[int, np.ndarray]:
    df = read_usable_embeddings(spark, data_dir, table)
    return {
        key: np.array(vector)
        for key, vector in collect_sorted_rows(df, df.columns[0], "embedding")
    }


def compute_recall(
    rows: list[tuple],
    query_vectors: dict,
    corpus_vectors: dict,
    k: int = 5,
    others_only: bool = False,
) -> float:
    """Validate ranks and distances, then return the fraction of results within the exact k-th nearest distance."""
    corpus_ids = np.array(list(corpus_vectors))
    matrix = np.array(list(corpus_vectors.values()))
    results_by_query = {query_id: [] for query_id in query_vectors}
    for query_id, rank, match_id, distance in rows:
        results_by_query[query_id].append((rank, distance, match_id))
    hits = 0
    for query_id, results in results_by_query.items():
        distances = ((matrix - query_vectors[query_id]) ** 2).sum(axis=1)
        exact_distances = {
            match_id: distance
            for match_id, distance in zip(corpus_ids, distances)
            if not others_only or match_id != query_id
        }
        ranks, reported_distances, match_ids = zip(*results)
        assert ranks == tuple(range(1, min(k, len(exact_distances)) + 1)) and len(
            set(match_ids)
        ) == len(match_ids)
        assert reported_distances == pytest.approx(
            [exact_distances[match_id] for match_id in match_ids]
        )
        assert sorted(zip(reported_distances, match_ids)) == list(
            zip(reported_distances, match_ids)
        )
        hits += sum(
            distance <= sorted(exact_distances.values())[len(ranks) - 1] + 1e-9
            for distance in reported_distances
        )
    return hits / len(rows)


@pytest.mark.parametrize("entry_block", [40, 1_000], ids=["grid", "entries broadcast"])
def test_blockwise_search_is_exact(spark, odd_dir, entry_block):
    inputs = read_usable_embeddings(
        spark, odd_dir, "test_questions"
    ), read_usable_embeddings(spark, odd_dir, "passages")
    block_sizes = {"question_block": 7, "entry_block": entry_block}
    l2_df = VectorSearch(("passage_id",), **block_sizes).search(*inputs)
    assert_same_rows(l2_df, run_sql(search_sql.DENSE_RESULTS, odd_dir))
    cosine_df = VectorSearch(
        ("passage_id",), cosine=True, filters=GOLD_GROUP_KEYS, **block_sizes
    ).search(*inputs)
    cosine_df = cosine_df.withColumn("similarity", -col("distance")).drop("distance")
    assert_same_rows(cosine_df, run_sql(search_sql.FILTERED_DENSE_RESULTS, odd_dir))


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_approximate_search_reaches_90_percent_recall_and_is_deterministic(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_sorted_rows(search.dense_search_approx(spark, data_dir))
    assert (
        compute_recall(
            rows,
            *(
                load_vectors_by_id(spark, data_dir, table)
                for table in ("test_questions", "passages")
            ),
        )
        >= 0.9
    )
    assert collect_sorted_rows(search.dense_search_approx(spark, data_dir)) == rows


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_neighbor_graph_reaches_80_percent_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    passages = load_vectors_by_id(spark, data_dir, "passages")
    assert (
        compute_recall(
            collect_sorted_rows(search.passage_neighbor_graph(spark, data_dir)),
            passages,
            passages,
            others_only=True,
        )
        >= 0.8
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_multilevel_index_preserves_all_entries_and_recall(
    spark, request, folder, tables
):
    data_dir = request.getfixturevalue(tables)
    questions, passages = (
        load_vectors_by_id(spark, data_dir, table)
        for table in ("test_questions", "passages")
    )
    VectorIndex.build(
        folder,
        read_usable_embeddings(spark, data_dir, "passages"),
        TreeShape(fineness=2, fan_out=4),
    )

    index = VectorIndex(folder)
    assert collect_sorted_rows(index.centres.select("level").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(index.entries, "passage_id") == [
        (key,) for key in passages
    ]
    results_df = index.search(read_usable_embeddings(spark, data_dir, "test_questions"))
    assert (
        compute_recall(
            collect_sorted_rows(
                results_df, "question_id", "rank", "passage_id", "distance"
            ),
            questions,
            passages,
        )
        >= 0.9
    )
    assert (
        compute_recall(
            collect_sorted_rows(index.neighbours()),
            passages,
            passages,
            others_only=True,
        )
        >= 0.8
    )


def test_probing_every_cell_is_exact_and_probing_one_is_not(spark, sample_dir, folder):
    vectors = [
        load_vectors_by_id(spark, sample_dir, table)
        for table in ("test_questions", "passages")
    ]
    results = (
        collect_sorted_rows(
            search.dense_search_approx(spark, sample_dir, folder.uri, probes=probes)
        )
        for probes in (1, 999)
    )
    single_probe_recall, exhaustive_recall = (
        compute_recall(rows, *vectors) for rows in results
    )
    assert single_probe_recall < exhaustive_recall == 1


def test_centroid_is_mean_direction_of_all_vectors_not_just_seeds(spark, sample_dir):
    tree, _, seeds = CellTree.grow(
        read_usable_embeddings(spark, sample_dir, "passages"),
        TreeShape(fineness=0, seeds_per_centre=8),
    )
    unit_vector_sum = sum(
        vector / np.linalg.norm(vector)
        for vector in load_vectors_by_id(spark, sample_dir, "passages").values()
    )
    assert seeds.num_rows < 30
    np.testing.assert_allclose(
        tree.roots["embedding"].to_pylist(),
        [unit_vector_sum / np.linalg.norm(unit_vector_sum)],
        atol=1e-6,
    )


def test_recall_report_matches_brute_force_calculation(spark, sample_dir):
    vectors = [
        load_vectors_by_id(spark, sample_dir, table)
        for table in ("test_questions", "passages")
    ]
    expected_recall = compute_recall(
        collect_sorted_rows(search.dense_search_approx(spark, sample_dir)), *vectors
    )
    recall_by_question = dict(
        collect_sorted_rows(
            search.vector_index_recall(spark, sample_dir), "question_id", "recall"
        )
    )
    assert recall_by_question.keys() == vectors[0].keys()
    assert np.mean(list(recall_by_question.values())) == pytest.approx(expected_recall)


def test_result_beyond_kth_exact_distance_lowers_recall(spark):
    def make_results_df(*distances: float):
        rows = ({"question_id": 1, "distance": distance} for distance in distances)
        return make_df(spark, rows, "question_id bigint, distance double")

    assert collect_sorted_rows(
        measure_recall(
            make_results_df(0.1, 0.3, 0.3, 0.5), make_results_df(0.1, 0.2, 0.3, 0.3)
        )
    ) == [(1, 0.3, 0.5, 0.75)]


def test_returns_all_passages_when_corpus_is_smaller_than_k(spark, tmp_path):
    basis_vectors = np.eye(EMBEDDING_SIZE)[:3]
    data_dir = write_tables(
        tmp_path,
        passages=[
            {"passage_id": n, "embedding": vector}
            for n, vector in enumerate(basis_vectors)
        ],
        test_questions=[{"question_id": 9, "embedding": basis_vectors[2]}],
    )
    assert collect_sorted_rows(search.dense_search_approx(spark, data_dir)) == [
        (9, 1, 2, 0),
        (9, 2, 0, 2),
        (9, 3, 1, 2),
    ]
    assert search.passage_neighbor_graph(spark, data_dir).count() == 6
    assert (
        len(
            set(
                collect_sorted_rows(
                    indexing.vector_index_cells(spark, data_dir), "cell"
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "job",
    [
        search.dense_search_approx,
        search.passage_neighbor_graph,
        indexing.vector_index_cells,
    ],
)
def test_result_is_empty_without_valid_passage_embeddings(spark, tmp_path, job):
    question = {"question_id": 1, "embedding": [1.0] * EMBEDDING_SIZE}
    assert job(
        spark,
        write_tables(tmp_path, passages=[{"passage_id": 1}], test_questions=[question]),
    ).isEmpty()


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_cell_assignments_converge_and_are_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    passages = load_vectors_by_id(spark, data_dir, "passages")
    assignments = collect_sorted_rows(indexing.vector_index_cells(spark, data_dir))
    passage_ids, cells, distances = map(np.array, zip(*assignments))
    assert list(passage_ids) == list(passages) and set(cells) == set(range(16))

    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in passages.values()]
    )
    centroids = np.array(
        [unit_vectors[cells == cell].mean(axis=0) for cell in range(16)]
    )
    centroid_distances = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(cells)), cells], atol=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert len({(tuple(row), cell) for row, cell in zip(unit_vectors, cells)}) == len(
        set(map(tuple, unit_vectors))
    )
    assert collect_sorted_rows(
        indexing.vector_index_cells(spark, data_dir), "passage_id", "cell"
    ) == [row[:2] for row in assignments]

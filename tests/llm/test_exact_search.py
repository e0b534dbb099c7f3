"""Test exact top-k search with pivot-based pruning against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark.llm import queries, queries_sql
from shelfmark.llm.exact_search import exact_top_k, quantize
from shelfmark.llm.pivot_table import PivotTable
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_vectors_df(spark, rows, id_column: str = "vec_id"):
    return make_df(
        spark,
        ({id_column: vec_id, "vector": vector} for vec_id, vector in rows),
        f"{id_column} bigint, vector array<bigint>",
    )


@pytest.mark.parametrize(
    "spread, noise",
    [(1_000, 30), (10**8, 3), (2, 1)],
    ids=["clusters", "huge values", "ties"],
)
def test_pivot_pruning_skips_most_dot_products_and_stays_exact(spread, noise):
    rng = np.random.default_rng(12)
    ids = np.arange(4_000)[::-1]
    vectors = rng.integers(-spread, spread, (40, 16))[ids % 40] + rng.integers(
        noise, size=(4_000, 16)
    )
    table = PivotTable(ids, vectors, pivots=48)
    for query_id, query in zip(ids[:50], vectors[:50]):
        expected = sorted(
            zip(-(vectors @ query)[ids != query_id], ids[ids != query_id])
        )[:10]
        neighbor_ids, scores = table.search(query, 10, query_id)
        assert list(zip(-scores, neighbor_ids)) == expected
    assert table.evaluated < 0.2 * 50 * 4_000


def test_blocked_top_k_matches_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark,
):
    rng = np.random.default_rng(13)
    vectors = dict(
        enumerate(
            [
                *rng.integers(-3, 4, (150, 4)).tolist(),
                *[[3, 3, 3, 3]] * 70,
                [],
                [9],
                [1] * 6,
            ],
            -20,
        )
    )
    rows = [*vectors.items(), (0, vectors[0]), (None, [9, 9]), (999, None)]
    query_rows = list(vectors.items())[::6]
    input_dfs = make_vectors_df(
        spark, [*query_rows, query_rows[0], (998, None)], "query_id"
    ), make_vectors_df(spark, rows)
    result_df = exact_top_k(
        *(with_conflicting_columns(df, "id", "score") for df in input_dfs),
        k=5,
        block_components=120,
    )

    def compute_expected_top_k(query_id: int, query: list[int]) -> list[tuple]:
        ranked = sorted(
            (-sum(map(int.__mul__, query, vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]

    assert collect_sorted_rows(result_df) == [
        row for query_row in query_rows for row in compute_expected_top_k(*query_row)
    ]


def test_top_k_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    query_df = make_vectors_df(spark, [(1, [2])], "query_id")
    assert collect_sorted_rows(
        exact_top_k(query_df, make_vectors_df(spark, [(1, [2]), (2, [-3])]), k=5)
    ) == [(1, 1, 2, -6)]
    assert collect_sorted_rows(
        exact_top_k(
            query_df, make_vectors_df(spark, [(1, [2])]), k=5, skip_own_id=False
        )
    ) == [(1, 1, 1, 4)]
    assert exact_top_k(query_df, make_vectors_df(spark, []), k=5).isEmpty()
    assert exact_top_k(
        make_vectors_df(spark, [], "query_id"), make_vectors_df(spark, [(1, [2])]), k=5
    ).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    cases = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    df = make_df(
        spark,
        ({"n": n, "x": vector} for n, vector in enumerate(cases)),
        "n int, x array<float>",
    )
    assert [
        quantized
        for _, quantized in collect_sorted_rows(
            df.select("n", quantize(col("x"), 1024))
        )
    ] == [[512, -1], [], *[None] * 5]


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_embeddings(spark, sample_dir),
        run_sql(queries_sql.NEAREST_EMBEDDINGS, sample_dir),
    )

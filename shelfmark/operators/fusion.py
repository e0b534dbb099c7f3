"""Hybrid search: reciprocal rank fusion of vector and keyword search results (Cormack et al., 2009)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, row_number

from shelfmark.operators.ordering import round_score

RANK_CONSTANT = 60


def union_ranked_lists(
    dense_hits: DataFrame, keyword_hits: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Union two ranked lists, keeping each row's rank as ``dense_rank`` or ``bm25_rank``."""
    return dense_hits.selectExpr(
        "question_id", *id_cols, "rank AS dense_rank"
    ).unionByName(
        keyword_hits.selectExpr("question_id", *id_cols, "rank AS bm25_rank"),
        allowMissingColumns=True,
    )


def reciprocal_rank_fusion(
    hits: DataFrame,
    key_cols: Sequence[str],
    rank_constant: int = RANK_CONSTANT,
    first_rank: int = 1,
) -> DataFrame:
    """Aggregate each question's unioned hits by ``key_cols``, and assign each result a ``fused_rank``.

    A hit scores ``1 / (rank_constant + rank)``, with ranks starting at ``first_rank``. Ties are
    broken by ``dense_rank`` (nulls last), then by ``bm25_rank``.
    """
    rrf_score = expr(
        f"1D / ({rank_constant + first_rank - 1} + coalesce(dense_rank, bm25_rank))"
    )
    order_by = [
        round_score("score", 12).desc(),
        asc_nulls_last("dense_rank"),
        "bm25_rank",
    ]
    # Rows per question are bounded by its two lists, and the aggregation and window share one shuffle.
    return (
        hits.repartition("question_id")
        .groupBy("question_id", *key_cols)
        .agg(
            F.min("dense_rank").alias("dense_rank"),
            F.min("bm25_rank").alias("bm25_rank"),
            expr("int(count(*)) AS entries"),
            F.sum(rrf_score).alias("score"),
        )
        .withColumn(
            "fused_rank",
            row_number().over(Window.partitionBy("question_id").orderBy(*order_by)),
        )
    )

"""Reranking of search candidates by scoring question-passage pairs.

A pair scorer takes rows with ``question_id``, ``question`` and ``passage``, and adds a ``score``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    log1p,
)
from pyspark.sql.types import DoubleType

from shelfmark.functions.text import tokenize_alphanumeric, tokens
from shelfmark.operators.keyword_index import Vocabulary
from shelfmark.operators.ordering import top_k

PairScorer = Callable[[DataFrame], DataFrame]


def rerank(
    candidates: DataFrame, text_col: str, scorer: PairScorer, k: int
) -> DataFrame:
    """Rescore the fused candidates and return the top ``k`` per question with their new ``score`` and ``rank``."""
    pairs = candidates.drop("score").withColumns(
        {
            "question": expr("coalesce(question, '')"),
            "passage": coalesce(text_col, lit("")),
        }
    )
    return top_k(
        scorer(pairs).drop("passage"), ["question_id"], [desc("score"), "fused_rank"], k
    )


def coverage_scorer(vocabulary: Vocabulary, questions: DataFrame) -> PairScorer:
    """Return a scorer for ``questions`` that computes the IDF-weighted fraction of question terms in a passage.

    Terms match with or without punctuation. This heuristic needs no model weights, and its
    ranking differs from that of a trained model.
    """

    def extract_terms(text_col: str) -> Column:
        return array_union(tokens(col(text_col)), tokenize_alphanumeric(col(text_col)))

    def score_pairs(pairs: DataFrame) -> DataFrame:
        terms = questions.select(
            "question_id", explode(extract_terms("question")).alias("term")
        )
        # Sort the terms so that identical texts are summed in the same order and tie exactly.
        weighted_terms = (
            vocabulary.describe(terms, ["question_id"])
            .withColumn("weight", log1p(vocabulary.corpus_size / col("df")))
            .groupBy("question_id")
            .agg(expr("sort_array(collect_list(struct(term, weight))) AS asked"))
        )
        matched_weight = "aggregate(asked, 0D, (total, a) -> total + IF(array_contains(held, a.term), a.weight, 0))"
        total_weight = "aggregate(asked, 0D, (total, a) -> total + a.weight)"
        return (
            pairs.withColumn("held", extract_terms("passage"))
            .join(weighted_terms, "question_id", "left")
            .selectExpr(
                *pairs.columns,
                f"coalesce({matched_weight} / {total_weight}, 0) AS score",
            )
        )

    return score_pairs


def model_scorer(
    load_model: Callable[[], Callable[[Sequence[tuple[str, str]]], np.ndarray]],
) -> PairScorer:
    """Wrap a model as a pair scorer. ``load_model`` runs once per task and returns a batch prediction function."""

    @arrow_udf(DoubleType())
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            yield pa.array(
                np.asarray(
                    model([tuple(pair) for pair in batch.to_pylist()]), np.float64
                )
            )

    return lambda pairs: pairs.withColumn(
        "score", predict(array("question", "passage"))
    )

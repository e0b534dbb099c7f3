"""Search evaluation against relevance judgments or exact results, and reranker training on the judgments."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from shelfmark.functions.text import tokenize_alphanumeric
from shelfmark.functions.vectors import dot, is_valid_vector
from shelfmark.operators.lookups import Lookup
from shelfmark.operators.ordering import round_score

_FEATURES = {
    "cosine": "coalesce(similarity, 0)",
    "has_vectors": "similarity IS NOT NULL",
    "shared_words": "log1p(shared)",
    "covered_share": "shared / greatest(size(asked.words), 1)",
    "same_category": "(asked.category = found.category) IS TRUE",
    "other_category": "(asked.category != found.category) IS TRUE",
    "same_language": "(asked.language = found.language) IS TRUE",
    "other_language": "(asked.language != found.language) IS TRUE",
}


def compute_majority_labels(judgments: DataFrame) -> DataFrame:
    """Compute each judged pair's ``label`` by majority vote. A tie counts as not relevant."""
    return (
        judgments.filter("relevant IS NOT NULL")
        .groupBy("question_id", "passage_id")
        .agg(expr("2 * count_if(relevant) > count(*) AS label"))
    )


def evaluate_search_methods(
    fused_results: DataFrame, relevant_pairs: DataFrame, k: int = 5
) -> DataFrame:
    """Compute precision, recall and reciprocal rank per question for vector, keyword and hybrid search.

    The fused results hold the ranks of all three methods, so one join with the relevant pairs is enough.
    """
    method_ranks = "stack(3, 'dense', dense_rank, 'bm25', bm25_rank, 'hybrid', fused_rank) AS (method, rank)"
    return (
        relevant_pairs.join(fused_results, ["question_id", "passage_id"], "left")
        .selectExpr("question_id", method_ranks)
        .groupBy("method", "question_id")
        .agg(
            count("*").alias("relevant_count"),
            expr(f"int(count_if(rank <= {k})) AS hits"),
            F.min("rank").alias("first_hit"),
        )
        .selectExpr(
            "method",
            "question_id",
            "relevant_count",
            "hits",
            f"hits / {k} AS precision_at_{k}",
            f"hits / relevant_count AS recall_at_{k}",
            f"IF(first_hit <= {k}, 1 / first_hit, 0) AS reciprocal_rank",
        )
    )


def measure_recall(approx_results: DataFrame, exact_results: DataFrame) -> DataFrame:
    """Compute recall per question: the fraction of approximate results within the maximum exact distance."""
    thresholds = exact_results.groupBy("question_id").agg(
        F.max("distance").alias("exact_distance")
    )
    return (
        approx_results.join(thresholds, "question_id")
        .groupBy("question_id", "exact_distance")
        .agg(
            F.max("distance").alias("found_distance"),
            avg(
                (round_score("distance") <= round_score("exact_distance")).cast("int")
            ).alias("recall"),
        )
    )


def add_pair_features(
    pairs: DataFrame, questions: DataFrame, passages: DataFrame
) -> DataFrame:
    """Add the model's features, dropping pairs whose question or passage is missing. Features are never null."""

    def prepare_inputs(df: DataFrame, key: str, text_col: str, alias: str) -> DataFrame:
        vector = col("embedding")
        norm = when(is_valid_vector(vector), sqrt(dot(vector, vector))).alias("norm")
        words = array_distinct(
            tokenize_alphanumeric(coalesce(text_col, lit("")))
        ).alias("words")
        return df.select(
            key, struct("embedding", norm, words, "category", "language").alias(alias)
        )

    # Join passages first, so that each passage embedding is shuffled once rather than once per pair.
    joined = pairs.join(
        prepare_inputs(passages, "passage_id", "passage_text", "found"), "passage_id"
    )
    question_lookup = Lookup.store(
        prepare_inputs(questions, "question_id", "question", "asked")
    )
    joined = question_lookup.join(joined, ["question_id"], spread_by=["passage_id"])
    cosine = dot(col("asked.embedding"), col("found.embedding")) / expr(
        "asked.norm * found.norm"
    )
    similarities = joined.select(
        "*",
        cosine.alias("similarity"),
        expr("size(array_intersect(asked.words, found.words)) AS shared"),
    )
    return similarities.selectExpr(
        *pairs.columns, *(f"double({sql}) AS {name}" for name, sql in _FEATURES.items())
    )


def train_relevance_model(labelled_pairs: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of `add_pair_features` with a boolean ``label``."""
    examples = labelled_pairs.selectExpr(*_FEATURES, "double(label) AS target")
    # One all-zero example per class acts as a prior, and keeps the fit well defined with few labels.
    prior = labelled_pairs.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in _FEATURES), "double(id) AS target"
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(labelCol="target", regParam=0.01, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(examples.unionByName(prior))


def predict_relevance(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each pair's probability of being relevant as ``score``.

    The score is rounded because task completion order during training affects the last digits.
    """
    score = F.round(vector_to_array(col("probability"))[1], 9)
    return model.transform(features).select(*features.columns, score.alias("score"))

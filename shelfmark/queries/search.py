"""Jobs that run passage and book search for the test questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.vectors import is_valid_vector
from shelfmark.locations import Location
from shelfmark.operators import relevance
from shelfmark.operators.cell_tree import TreeShape
from shelfmark.operators.fusion import RANK_CONSTANT
from shelfmark.operators.pretrained import cross_encoder_scorer
from shelfmark.operators.rerank import PairScorer
from shelfmark.plans.retrieval import PassageSearch, search_books
from shelfmark.plans.search_index import PassageIndex, refresh_weekly
from shelfmark.plans.training import LearnedReranker
from shelfmark.plans.vector_index import COARSE_CELLS, FINE_CELLS, VectorIndex
from shelfmark.schemas import GOLD_GROUP_KEYS
from shelfmark.scratch import output_folder
from shelfmark.sources.folders import VersionedFolder
from shelfmark.sources.inputs import read_input


def bm25_search(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Return the top-k passages for each question by Okapi BM25 score."""
    return (
        _search(spark, data_dir, top_k)
        .by_keyword()
        .select("question_id", "rank", "passage_id", "score")
    )


def dense_search(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Return the exact k nearest passages for each question by squared Euclidean distance."""
    return (
        _search(spark, data_dir, top_k)
        .by_vector()
        .select("question_id", "rank", "passage_id", "distance")
    )


def dense_search_filtered(
    spark: SparkSession, data_dir: str, top_k: int = 5
) -> DataFrame:
    """Return the top-k passages by cosine similarity that match each question's category and language filters."""
    results = _search(spark, data_dir, top_k).by_vector(
        cosine=True, filters=GOLD_GROUP_KEYS
    )
    return results.selectExpr(
        "question_id", "rank", "passage_id", "0 - distance AS similarity"
    )


def dense_search_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 5,
    probes: int = 0,
    rebuild: bool = False,
) -> DataFrame:
    """Run approximate nearest neighbor search by probing the index cells closest to each question.

    The index is built if missing. If ``probes`` is 0, the probe count calibrated at build time is used.
    """
    questions = read_input(spark, data_dir, "test_questions").filter(
        is_valid_vector(col("embedding"))
    )
    index = _get_or_build_vector_index(
        data_dir,
        output_folder(spark, output_dir) / "question_index",
        FINE_CELLS,
        rebuild,
    )
    return index.search(questions, top_k, probes).select(
        "question_id", "rank", "passage_id", "distance"
    )


def vector_index_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_k: int = 5
) -> DataFrame:
    """Measure the approximate index's recall against exact search for each question."""
    approx_results = dense_search_approx(spark, data_dir, output_dir, top_k)
    return relevance.measure_recall(
        approx_results, dense_search(spark, data_dir, top_k)
    )


def passage_neighbor_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 5,
    probes: int = 0,
    rebuild: bool = False,
) -> DataFrame:
    """Build an approximate k-nearest-neighbor graph of the passages, probing only nearby cells."""
    index = _get_or_build_vector_index(
        data_dir,
        output_folder(spark, output_dir) / "neighbor_index",
        COARSE_CELLS,
        rebuild,
    )
    return index.neighbours(top_k, probes)


def stored_index_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 5,
    rebuild: bool = False,
) -> DataFrame:
    """Return hybrid search results with source metadata from the stored passage index, building it if missing."""
    folder = output_folder(spark, output_dir) / "passage_index"
    if rebuild or not VersionedFolder(folder).exists():
        PassageIndex(folder).build(read_input(spark, data_dir, "passages"))
    return PassageIndex(folder).search(
        read_input(spark, data_dir, "test_questions"), top_k
    )


def search_index_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_k: int = 5
) -> DataFrame:
    """Refresh the book keyword index in weekly batches and rerun the test questions after each refresh."""
    texts, questions = (
        read_input(spark, data_dir, name) for name in ("book_texts", "test_questions")
    )
    return refresh_weekly(texts, questions, output_folder(spark, output_dir), top_k)


def hybrid_fusion(
    spark: SparkSession,
    data_dir: str,
    top_k: int = 5,
    rank_constant: int = RANK_CONSTANT,
) -> DataFrame:
    """Merge each question's vector and keyword results by reciprocal rank fusion."""
    return _search(spark, data_dir, top_k).hybrid(rank_constant).drop("entries")


def hybrid_fusion_by_text(
    spark: SparkSession,
    data_dir: str,
    top_k: int = 5,
    rank_constant: int = RANK_CONSTANT,
) -> DataFrame:
    """Run hybrid search with case-sensitive keywords and zero-based ranks, merging results with identical text."""
    fused = _search(spark, data_dir, top_k, lowercase=False).hybrid_by_text(
        rank_constant
    )
    return fused.select("question_id", "fused_rank", "passage_text", "entries", "score")


def rerank_candidates(
    spark: SparkSession, data_dir: str, top_k: int = 5, scorer: PairScorer | None = None
) -> DataFrame:
    """Rerank each question's fused candidates with a pair scorer and return the top three."""
    reranked = _search(spark, data_dir, top_k).reranked(scorer)
    return reranked.select("question_id", "rank", "passage_id", "fused_rank", "score")


def book_search(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Search the latest descriptions and return the top-k books per question, each with its top-scoring chunk."""
    results = search_books(
        read_input(spark, data_dir, "book_texts"),
        read_input(spark, data_dir, "test_questions"),
        top_k,
    )
    return results.select(
        "question_id", "rank", "book_id", "chunk_id", "chunk_text", "score"
    )


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate hybrid, vector and keyword search against relevance judgments."""
    search = _search(spark, data_dir, top_k=5)
    relevant_pairs = (
        relevance.compute_majority_labels(read_input(spark, data_dir, "judgments"))
        .filter("label")
        .join(search.passages, "passage_id", "left_semi")
        .join(search.questions, "question_id", "left_semi")
    )
    return relevance.evaluate_search_methods(
        search.hybrid(), relevant_pairs, search.top_k
    )


def reranker_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a reranker on relevance judgments, then score question-passage pairs for held-out questions."""
    return (
        _create_learned_reranker(spark, data_dir, output_dir)
        .score_held_out()
        .select("question_id", "passage_id", "label", "score")
    )


def trained_rerank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_k: int = 5
) -> DataFrame:
    """Train the reranker and return its three top-scoring fused candidates for each question."""
    reranked = _create_learned_reranker(spark, data_dir, output_dir).rerank(
        _search(spark, data_dir, top_k).hybrid()
    )
    return reranked.select(
        "question_id", "rank", "passage_id", "fused_rank", "score", "held_out"
    )


def pretrained_pair_rerank(
    spark: SparkSession, data_dir: str, model_dir: str, top_k: int = 5
) -> DataFrame:
    """Rerank each question's fused candidates with the pretrained cross-encoder in ``model_dir``."""
    return rerank_candidates(spark, data_dir, top_k, cross_encoder_scorer(model_dir))


def _create_learned_reranker(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LearnedReranker:
    tables = (
        read_input(spark, data_dir, name)
        for name in ("passages", "test_questions", "judgments")
    )
    return LearnedReranker(*tables, output_folder(spark, output_dir) / "models")


def _search(
    spark: SparkSession, data_dir: str, top_k: int, lowercase: bool = True
) -> PassageSearch:
    passages = read_input(spark, data_dir, "passages")
    questions = read_input(spark, data_dir, "test_questions")
    return PassageSearch(passages, questions, top_k, lowercase)


def _get_or_build_vector_index(
    data_dir: str, folder: Location, shape: TreeShape, rebuild: bool
) -> VectorIndex:
    if VersionedFolder(folder).exists() and not rebuild:
        return VectorIndex(folder)
    passages = read_input(folder.spark, data_dir, "passages")
    return VectorIndex.build(
        folder, passages.filter(is_valid_vector(col("embedding"))), shape
    )

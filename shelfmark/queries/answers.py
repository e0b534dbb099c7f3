"""Jobs that answer questions with citations."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.layers import build_gold_from_landed
from shelfmark.operators.update_reports import compute_gold_drift
from shelfmark.plans.answering import (
    answer_from_books,
    answer_from_gold,
    find_stale_answers,
    write_answer_documents,
)
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.retrieval import DEFAULT_RETRIEVER, PassageSearch, Retriever
from shelfmark.schemas import RETRIEVAL
from shelfmark.scratch import materialize, output_folder
from shelfmark.sources.inputs import read_input


def gold_cited_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> DataFrame:
    """Answer each reader's question about the holdings with one grounded sentence and its citation."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    gold = lakehouse.gold.store(
        build_gold_from_landed(read_input(spark, data_dir, "landed_books"))
    )
    return answer_from_gold(
        gold,
        read_input(spark, data_dir, "reader_questions"),
        lakehouse.collection,
        retriever,
    )


def gold_answer_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> DataFrame:
    """Answer each reader's question with three passages derived from Gold, saved as JSON with their sources."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    gold = lakehouse.gold.store(
        build_gold_from_landed(read_input(spark, data_dir, "landed_books"))
    )
    questions = read_input(spark, data_dir, "reader_questions")
    with lakehouse.run_log.stage(RETRIEVAL) as run:
        run.facets["chunks_indexed"] = write_answer_documents(
            gold, questions, lakehouse.collection, lakehouse.answers, retriever
        )
    return lakehouse.answers.read()


def passage_cited_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each test question with its top three hybrid search results, saved as JSON with their sources."""
    search = PassageSearch(
        read_input(spark, data_dir, "passages"),
        read_input(spark, data_dir, "test_questions"),
    )
    return Lakehouse(output_folder(spark, output_dir)).answers.store(
        search.cited_answers()
    )


def book_text_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> DataFrame:
    """Chunk, embed, search and rerank book descriptions, citing three chunks per test question."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    texts = read_input(spark, data_dir, "book_texts")
    questions = read_input(spark, data_dir, "test_questions")
    top_chunks = answer_from_books(
        texts, questions, lakehouse.collection, lakehouse.answers, retriever
    )
    return top_chunks.select(
        "question_id",
        "rank",
        "chunk_id",
        "book_id",
        "chunk_text",
        "dense_rank",
        "bm25_rank",
    )


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reader questions that get a stale count when answered from a Gold snapshot that predates the updates."""
    drift = compute_gold_drift(
        read_input(spark, data_dir, "landed_books"),
        read_input(spark, data_dir, "book_updates"),
    )
    return find_stale_answers(
        materialize(drift), read_input(spark, data_dir, "reader_questions")
    )

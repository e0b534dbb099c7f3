"""Incremental chunk indexing and streaming question answering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from shelfmark.locations import Location
from shelfmark.operators.answers import join_answers
from shelfmark.operators.documents import chunk_id, with_chunk_list
from shelfmark.operators.merge import filter_newer_than_stored
from shelfmark.plans.answering import KeywordAnswerer
from shelfmark.schemas import WRITING_ORDER
from shelfmark.sources.growing_table import UpsertTable
from shelfmark.sources.tables import BatchTable
from shelfmark.streaming.runner import run_available_now


def index_text_stream(texts: DataFrame, output_dir: Location) -> DataFrame:
    """Index a stream of texts and return the chunks of each book's latest text.

    A book is stored as one row with all its chunks, so a newer text replaces them atomically. A
    withdrawn book keeps a tombstone row, so a late-arriving older text cannot restore it.
    """
    books_table = UpsertTable(output_dir / "books", "book_id")
    books_table.declare(with_chunk_list(texts).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        newer_df = filter_newer_than_stored(
            batch_df, books_table.read_keys(batch_df), "book_id", WRITING_ORDER
        )
        books_table.upsert(with_chunk_list(newer_df.drop("replaced")), batch_id)

    run_available_now(texts, output_dir, process_batch)
    chunks = books_table.read().select(
        "book_id", "doc_id", posexplode("chunks").alias("chunk_index", "chunk_text")
    )
    return chunks.select(
        "book_id",
        "chunk_index",
        chunk_id("doc_id", "chunk_index").alias("chunk_id"),
        "chunk_text",
    )


def answer_question_stream(
    questions: DataFrame, gold: DataFrame, output_dir: Location
) -> DataFrame:
    """Answer each question once from the top Gold chunk by keyword score, or with nulls if none matches."""
    answerer = KeywordAnswerer(gold)
    answers_table = BatchTable(output_dir / "answers")
    id_column, *answer_columns = answers_table.declare(
        "ask_id bigint, chunk_id string, retrieved_passage string, score double, answer string, citation string"
    ).names

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers = join_answers(
            batch_df,
            answerer.best_chunks(batch_df).select("question", *answer_columns),
            how="left",
        )
        answers_table.append(answers.select(id_column, *answer_columns), batch_id)

    run_available_now(questions, output_dir, process_batch)
    return answers_table.read().drop("batch_id")

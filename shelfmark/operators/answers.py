"""Answers and citations composed from ranked passages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from shelfmark.functions.text import fill_template, has_word
from shelfmark.operators.skew import salted_join

# Templates for an answer grounded in a Gold row, and for its citation.
ANSWER_TEMPLATE = (
    "Based on the retrieved passage, the library holds {number_of_books} books in the {category} category, "
    "mostly in {language}."
)
CITATION_TEMPLATE = "[Source: {doc_id} | Category={category}, Language={language}]"


def deduplicate_questions(requests: DataFrame) -> DataFrame:
    """Return the distinct questions that contain a word, so that a repeated question is searched only once."""
    return (
        requests.groupBy("question")
        .agg(F.min("ask_id").alias("question_id"))
        .filter(has_word(col("question")))
    )


def join_answers(
    requests: DataFrame, answers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request to its answer on ``question``."""
    return salted_join(
        requests.select("ask_id", "question"),
        answers,
        ["question"],
        spread_by=["ask_id"],
        how=how,
    )


def with_grounded_answer(best_chunks: DataFrame) -> DataFrame:
    """Add ``answer``, ``citation`` and ``retrieved_passage`` to chunks of the Gold documents."""
    return best_chunks.withColumns(
        {
            "answer": fill_template(ANSWER_TEMPLATE),
            "citation": fill_template(CITATION_TEMPLATE),
            "retrieved_passage": col("chunk_text"),
        }
    )


def cite_passages(
    ranked: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
    text_col: str,
    source_cols: Sequence[str],
) -> DataFrame:
    """Collect each question's top passages into ``citations`` in rank order and concatenate them as the ``answer``."""
    citation = struct(
        col(text_col).alias("document"), struct(*source_cols).alias("source")
    )
    sorted_citations = sort_array(
        collect_list(struct(rank_col, citation.alias("citation")))
    )["citation"]
    grouped = ranked.groupBy(*group_cols).agg(sorted_citations.alias("citations"))
    return grouped.select(
        *group_cols, array_join("citations.document", " ").alias("answer"), "citations"
    )

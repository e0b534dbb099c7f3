"""Question answering with citations over Gold and the book texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfmark.functions.text import has_word
from shelfmark.operators.answers import (
    cite_passages,
    deduplicate_questions,
    join_answers,
    with_grounded_answer,
)
from shelfmark.operators.bm25 import KeywordSearch
from shelfmark.operators.documents import (
    current_texts,
    with_document_columns,
    split_into_chunks,
)
from shelfmark.operators.keyword_index import KeywordIndex
from shelfmark.plans.indexing import embed_collection
from shelfmark.plans.retrieval import DEFAULT_RETRIEVER, Retriever, look_up
from shelfmark.schemas import GOLD_GROUP_KEYS
from shelfmark.scratch import materialize
from shelfmark.sources.tables import SnapshotTable

_GOLD_CHUNK_IDS = ("position", "chunk_index")
_GOLD_CITATION_COLUMNS = ("doc_id", *GOLD_GROUP_KEYS, "number_of_books")


def build_gold_chunks(
    gold: DataFrame, text_column: str = "long_text", size: int = 15, overlap: int = 5
) -> DataFrame:
    """Split one text column of the Gold documents into chunks, keeping the citation columns."""
    documents = with_document_columns(gold).select(
        "position", *_GOLD_CITATION_COLUMNS, text_column
    )
    return split_into_chunks(documents, text_column, "position", size, overlap)


class KeywordAnswerer:
    """Answers questions from the top Gold chunk using keyword search only. The index is built once and reused."""

    def __init__(self, gold: DataFrame):
        self._chunks = materialize(build_gold_chunks(gold))
        self._search = KeywordSearch(
            KeywordIndex.build(self._chunks, _GOLD_CHUNK_IDS, "chunk_text"), k=1
        )

    def best_chunks(self, requests: DataFrame) -> DataFrame:
        """Return the top chunk and grounded answer for each distinct question that shares a token with a chunk."""
        questions = deduplicate_questions(requests)
        top_hits = self._search.search(questions).join(questions, "question_id")
        return with_grounded_answer(look_up(top_hits, self._chunks, _GOLD_CHUNK_IDS))


def find_stale_answers(drift: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requests whose keyword answer, based on the pre-update Gold in `compute_gold_drift`, cites a stale count."""
    previous_gold = drift.filter("books_before > 0").selectExpr(
        *GOLD_GROUP_KEYS, "books_before AS number_of_books"
    )
    group_key = struct(*GOLD_GROUP_KEYS).alias("gold_group")
    changed_groups = drift.filter("difference != 0").select(
        group_key, col("books_after").alias("current_books")
    )
    cited_answers = (
        KeywordAnswerer(previous_gold)
        .best_chunks(requests)
        .select("question", "citation", "number_of_books", group_key)
    )
    return join_answers(
        requests, cited_answers.join(changed_groups, "gold_group")
    ).selectExpr(
        "ask_id", "citation", "number_of_books AS cited_books", "current_books"
    )


def answer_from_gold(
    gold: DataFrame,
    requests: DataFrame,
    collection: SnapshotTable,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> DataFrame:
    """Return one grounded, cited answer per (``ask_id``, ``question``) row whose question contains a word."""
    embed_collection(build_gold_chunks(gold), collection, retriever.encoder)
    top_chunks = retriever.retrieve(
        collection.read(),
        _GOLD_CHUNK_IDS,
        materialize(deduplicate_questions(requests)),
        keep=1,
    )
    columns = ["question", "doc_id", "answer", "citation", "retrieved_passage"]
    return join_answers(
        requests, with_grounded_answer(top_chunks).select(*columns)
    ).select("ask_id", *columns)


def write_answer_documents(
    gold: DataFrame,
    requests: DataFrame,
    collection: SnapshotTable,
    answers: SnapshotTable,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> int:
    """Write an answer citing the top three Gold passages for each request; return the number of chunks indexed."""
    indexed_count = embed_collection(
        build_gold_chunks(gold, "short_text", size=20), collection, retriever.encoder
    )
    top_chunks = retriever.retrieve(
        collection.read(),
        _GOLD_CHUNK_IDS,
        materialize(deduplicate_questions(requests)),
        keep=3,
    )
    cited_answers = cite_passages(
        top_chunks,
        ["question_id", "question"],
        "rank",
        "chunk_text",
        _GOLD_CITATION_COLUMNS,
    )
    answers.replace(
        join_answers(requests, cited_answers).selectExpr(
            "ask_id",
            "question AS query",
            "answer",
            "citations",
            f"{indexed_count}L AS chunks_indexed",
        )
    )
    return indexed_count


def answer_from_books(
    texts: DataFrame,
    questions: DataFrame,
    collection: SnapshotTable,
    answers: SnapshotTable,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> DataFrame:
    """Write an answer per question citing the top three chunks of the latest book texts; return those chunks."""
    embed_collection(
        split_into_chunks(current_texts(texts).drop("written_at")),
        collection,
        retriever.encoder,
    )
    valid_questions = questions.filter(has_word(col("question"))).select(
        "question_id", "question"
    )
    top_chunks = materialize(
        retriever.retrieve(
            collection.read(), ("doc_id", "chunk_index"), valid_questions, keep=3
        )
    )
    citation_columns = ["chunk_id", "book_id", *GOLD_GROUP_KEYS]
    cited_answers = cite_passages(
        top_chunks, ["question_id", "question"], "rank", "chunk_text", citation_columns
    )
    answers.replace(cited_answers.withColumnRenamed("question", "query"))
    return top_chunks

"""Text preparation for search: documents generated from Gold, the latest text per book, and chunking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    transform,
)

from shelfmark.functions.text import fill_template, words
from shelfmark.operators.guards import require_non_empty
from shelfmark.operators.layers import add_group_position
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.schemas import WRITING_ORDER

# Templates for the documents that describe a Gold row.
SHORT_TEXT_TEMPLATE = (
    "The {category} category contains {number_of_books} books in {language}."
)
LONG_TEXT_TEMPLATE = (
    "In the {category} category, the Smart Library holds {number_of_books} books, most of them written in "
    "{language}. This reflects the demand and popularity of {category} titles among readers who prefer "
    "{language} content. Librarians use this data to decide which {category} titles to restock in "
    "{language} for the upcoming semester."
)


def with_document_columns(gold: DataFrame) -> DataFrame:
    """Add ``position``, ``doc_id``, ``short_text`` and ``long_text`` to Gold. Raise if Gold is empty."""
    require_non_empty(gold, "Gold")
    return add_group_position(gold).withColumns(
        {
            "doc_id": fill_template("doc_{position}"),
            "short_text": fill_template(SHORT_TEXT_TEMPLATE),
            "long_text": fill_template(LONG_TEXT_TEMPLATE),
        }
    )


def current_texts(texts: DataFrame) -> DataFrame:
    """Return the latest text for each book. Null texts are kept as tombstones for withdrawn books."""
    return get_latest_per_key(texts, ["book_id"], WRITING_ORDER)


def chunk_id(doc_id: Column | str, chunk_index: Column | str) -> Column:
    """Build a chunk id from the document id and the chunk's index within the document."""
    return concat(lit("doc_"), doc_id, lit("_chunk_"), chunk_index)


def split_into_chunks(
    documents: DataFrame,
    text_col: str = "doc_text",
    id_col: str = "doc_id",
    size: int = 15,
    overlap: int = 5,
) -> DataFrame:
    """Explode ``text_col`` into one row per chunk, replacing it with ``chunk_index``, ``chunk_id`` and ``chunk_text``.

    Each chunk has up to ``size`` words and shares ``overlap`` words with the previous one. Chunking
    stops at the first chunk that includes the last word. A text with no words produces no chunks.
    """
    keep_cols = [name for name in documents.columns if name != text_col]
    return (
        documents.select(*keep_cols, words(col(text_col)).alias("_words"))
        .select(
            "*", posexplode(_chunk_starts(size, overlap)).alias("chunk_index", "_start")
        )
        .select(
            *keep_cols,
            "chunk_index",
            chunk_id(id_col, "chunk_index").alias("chunk_id"),
            _chunk_at(col("_start"), size).alias("chunk_text"),
        )
    )


def with_chunk_list(
    documents: DataFrame, text_col: str = "doc_text", size: int = 15, overlap: int = 5
) -> DataFrame:
    """Replace ``text_col`` with ``chunks``, an ordered array of chunk texts, or null if there are none."""
    chunks = transform(
        _chunk_starts(size, overlap), lambda start: _chunk_at(start, size)
    )
    return (
        documents.withColumn("_words", words(col(text_col)))
        .withColumn("chunks", chunks)
        .drop(text_col, "_words")
    )


def diff_chunk_lists(books: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Compare each book's old and new chunk arrays by index, and return the chunks to add, delete or replace."""
    pairs_sql = (
        f"arrays_zip(coalesce({old_col}, array()), coalesce({new_col}, array()))"
    )
    return (
        books.selectExpr("book_id", f"posexplode({pairs_sql}) AS (chunk_index, pair)")
        .selectExpr(
            "book_id", "chunk_index", "pair.`0` AS old_text", "pair.`1` AS new_text"
        )
        .filter("old_text IS DISTINCT FROM new_text")
        .selectExpr(
            "book_id",
            "chunk_index",
            "CASE WHEN old_text IS NULL THEN 'add' WHEN new_text IS NULL THEN 'delete' ELSE 'replace' END AS action",
            "old_text",
            "new_text",
        )
    )


def find_shared_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunk texts that occur in more than one book, with their first and last occurrence."""
    # Pack the document id and chunk index into one number, so that both stages remain hash aggregations.
    radix = 1 << 32
    packed_key = expr(f"CAST(doc_id AS decimal(20, 0)) * {radix} + chunk_index")

    def unpack_chunk_id(packed_col: str) -> Column:
        index_sql = f"pmod({packed_col}, {radix})"
        return chunk_id(
            expr(f"({packed_col} - {index_sql}) div {radix}"), expr(f"int({index_sql})")
        )

    return (
        chunks.groupBy("chunk_text")
        .agg(
            count_distinct("book_id").alias("book_count"),
            count("*").alias("chunk_count"),
            F.min(packed_key).alias("first"),
            F.max(packed_key).alias("last"),
        )
        .filter("book_count > 1")
        .withColumns(
            {
                "first_chunk_id": unpack_chunk_id("first"),
                "last_chunk_id": unpack_chunk_id("last"),
            }
        )
        .drop("first", "last")
    )


def _chunk_starts(size: int, overlap: int) -> Column:
    if size < 1:
        raise ValueError(f"A chunk needs at least one word, not {size}.")
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap must lie between 0 and {size - 1}, not at {overlap}."
        )
    last_start_sql = f"greatest(size(_words) - {overlap + 1}, 0)"
    return expr(
        f"IF(size(_words) > 0, sequence(0, {last_start_sql}, {size - overlap}), NULL)"
    )


def _chunk_at(start: Column, size: int) -> Column:
    return array_join(F.slice("_words", start + 1, size), " ")

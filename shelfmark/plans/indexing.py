"""Build and update stored collections of chunks and embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from shelfmark.functions.vectors import (
    is_valid_vector,
    norm_and_unit_vector,
    get_invalid_vector_reason,
)
from shelfmark.locations import Location
from shelfmark.operators.documents import diff_chunk_lists, with_chunk_list
from shelfmark.operators.encoders import Encoder
from shelfmark.schemas import WRITING_ORDER
from shelfmark.scratch import materialize
from shelfmark.sources.growing_table import UpsertTable
from shelfmark.sources.tables import SnapshotTable


def embed_collection(
    chunks: DataFrame, collection: SnapshotTable, encoder: Encoder
) -> int:
    """Create or replace a collection of chunks with their ``embedding``, and return its row count."""
    return collection.replace(
        chunks.withColumn("embedding", encoder(col("chunk_text")))
    )


def load_embeddings(
    passages: DataFrame,
    collection: SnapshotTable,
    quarantine: SnapshotTable,
    keep_existing: bool = False,
) -> None:
    """Store passages with their ``norm`` and ``unit_vector``; quarantine those with invalid embeddings."""
    if keep_existing and collection.exists():
        return
    embedding = col("embedding")
    quarantine.replace(
        passages.withColumn("status", get_invalid_vector_reason(embedding)).filter(
            "status IS NOT NULL"
        )
    )
    normalized = passages.filter(is_valid_vector(embedding)).withColumn(
        "scaled", norm_and_unit_vector(embedding)
    )
    collection.replace(
        normalized.select(*passages.drop("embedding").columns, "scaled.*")
    )


class ChunkCollection:
    """Book chunks keyed by (``book_id``, ``chunk_index``), updated with chunk-level upserts."""

    def __init__(self, location: Location):
        self._table = UpsertTable(location, "chunk")

    def create_if_absent(self, chunks: DataFrame) -> None:
        self._table.create_if_absent(
            chunks.selectExpr("struct(book_id, chunk_index) AS chunk", "chunk_text")
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply the output of `diff_chunk_lists` in one upsert. Deleted chunks are stored as tombstones with null text."""
        self._table.upsert(
            changes.selectExpr(
                "struct(book_id, chunk_index) AS chunk", "new_text AS chunk_text"
            )
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter("chunk_text IS NOT NULL")
            .select("chunk.*", "chunk_text")
        )


def refresh_chunks(texts: DataFrame, collection: ChunkCollection) -> DataFrame:
    """Update a collection from each book's earliest text to its latest, and return the applied changes."""
    sort_key = struct(*WRITING_ORDER)
    books = materialize(
        texts.groupBy("book_id")
        .agg(
            min_by("doc_text", sort_key).alias("old"),
            max_by("doc_text", sort_key).alias("new"),
        )
        .selectExpr(
            "book_id",
            "old",
            "old IS DISTINCT FROM new AS revised",
            "nullif(new, old) AS new",
        )
    )
    books = with_chunk_list(books, "old").withColumnRenamed("chunks", "old")
    initial_chunks = books.selectExpr(
        "book_id", "posexplode_outer(old) AS (chunk_index, chunk_text)"
    )
    collection.create_if_absent(initial_chunks.filter("chunk_text IS NOT NULL"))
    changes = materialize(
        diff_chunk_lists(
            with_chunk_list(books.filter("revised"), "new"), "old", "chunks"
        )
    )
    collection.apply(changes)
    return changes

"""Jobs that chunk, embed and index text for search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.vectors import is_valid_vector
from shelfmark.operators.documents import (
    with_document_columns,
    find_shared_chunks,
    split_into_chunks,
)
from shelfmark.operators.encoders import Encoder, hashing_encoder
from shelfmark.operators.keyword_index import KeywordIndex, Vocabulary, count_terms
from shelfmark.operators.layers import build_gold_from_landed
from shelfmark.operators.pretrained import sentence_encoder
from shelfmark.plans.indexing import (
    ChunkCollection,
    embed_collection,
    load_embeddings,
    refresh_chunks,
)
from shelfmark.plans.vector_index import write_partitioned_by_cell
from shelfmark.schemas import GOLD_GROUP_KEYS
from shelfmark.scratch import materialize, output_folder
from shelfmark.sources.inputs import read_input, read_input_repartitioned
from shelfmark.sources.tables import SnapshotTable


def gold_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each Gold row into a short and a long document with citation metadata."""
    gold = materialize(
        build_gold_from_landed(read_input(spark, data_dir, "landed_books"))
    )
    return with_document_columns(gold).select(
        "doc_id", *GOLD_GROUP_KEYS, "number_of_books", "short_text", "long_text"
    )


def chunk_documents(
    spark: SparkSession, data_dir: str, size: int = 15, overlap: int = 5
) -> DataFrame:
    """Split each book text into overlapping word chunks with chunk IDs and source metadata."""
    chunks = split_into_chunks(
        read_input_repartitioned(spark, data_dir, "book_texts"),
        size=size,
        overlap=overlap,
    )
    return chunks.select(
        "doc_id", "chunk_index", "chunk_id", "chunk_text", *GOLD_GROUP_KEYS
    )


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = hashing_encoder,
) -> DataFrame:
    """Embed all chunks and overwrite the stored collection."""
    collection = SnapshotTable(output_folder(spark, output_dir) / "chunk_collection")
    chunks = split_into_chunks(read_input_repartitioned(spark, data_dir, "book_texts"))
    indexed_count = embed_collection(chunks, collection, encoder)
    return collection.read().selectExpr(
        "doc_id",
        "chunk_index",
        "chunk_text",
        "embedding",
        f"{indexed_count}L AS chunks_indexed",
    )


def pretrained_chunk_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed the test questions and all chunks with the pretrained sentence encoder in ``model_dir``."""
    root = output_folder(spark, output_dir)
    encoder = sentence_encoder(model_dir)
    questions = read_input(spark, data_dir, "test_questions")
    SnapshotTable(root / "questions").replace(
        questions.withColumn("embedding", encoder(col("question")))
    )
    return embed_chunks(spark, data_dir, root.uri, encoder)


def chunk_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored chunks from revised texts, updating only changed chunks."""
    collection = ChunkCollection(output_folder(spark, output_dir) / "chunks")
    return refresh_chunks(read_input(spark, data_dir, "book_texts"), collection)


def ambiguous_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunk texts shared by multiple books, where a text-based citation could reference the wrong book."""
    return find_shared_chunks(
        split_into_chunks(read_input_repartitioned(spark, data_dir, "book_texts"))
    )


def bm25_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the keyword index vocabulary: frequencies and IDF per term, with corpus statistics."""
    counts = count_terms(
        read_input_repartitioned(spark, data_dir, "passages"),
        ["passage_id"],
        "passage_text",
    )
    return SnapshotTable(output_folder(spark, output_dir) / "terms").store(
        Vocabulary.of(counts).as_table()
    )


def bm25_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inverted index: one BM25-weighted posting for each term in each passage."""
    index = KeywordIndex.build(
        read_input_repartitioned(spark, data_dir, "passages"),
        ["passage_id"],
        "passage_text",
    )
    return SnapshotTable(output_folder(spark, output_dir) / "postings").store(
        index.weighted_postings()
    )


def vector_collection_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_existing: bool = False,
) -> DataFrame:
    """Load external embeddings into a collection as unit vectors and quarantine invalid ones."""
    root = output_folder(spark, output_dir)
    collection = SnapshotTable(root / "passage_collection")
    quarantine = SnapshotTable(root / "passage_quarantine")
    load_embeddings(
        read_input_repartitioned(spark, data_dir, "passages"),
        collection,
        quarantine,
        keep_existing,
    )
    stored = collection.read().selectExpr(
        "passage_id", "'stored' AS status", "norm", "unit_vector"
    )
    return stored.unionByName(
        quarantine.read().select("passage_id", "status"), allowMissingColumns=True
    )


def vector_index_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, cells: int = 16
) -> DataFrame:
    """Cluster passage embeddings into stable cells and write them partitioned by cell, with the centroids."""
    valid_passages = read_input(spark, data_dir, "passages").filter(
        is_valid_vector(col("embedding"))
    )
    assignments = write_partitioned_by_cell(
        valid_passages, output_folder(spark, output_dir) / "cells", cells
    )
    return assignments.select("passage_id", "cell", "distance")

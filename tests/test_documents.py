"""Tests for document generation, chunking, encoders and persisted collections."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark.errors import EmptyInputError
from shelfmark.operators.documents import with_document_columns, split_into_chunks
from shelfmark.operators.encoders import hashing_encoder, make_model_encoder
from shelfmark.plans.answering import build_gold_chunks
from shelfmark.plans.indexing import ChunkCollection
from shelfmark.queries import indexing
from shelfmark.queries.indexing_sql import CHUNKS
from shelfmark.queries.streams_sql import CURRENT_CHUNKS
from shelfmark.schemas import EMBEDDING_SIZE
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

GOLD_SCHEMA = "category string, language string, number_of_books bigint"


def make_texts_df(spark, *texts):
    return make_df(
        spark,
        ({"doc_id": doc_id, "doc_text": text} for doc_id, text in enumerate(texts)),
        "book_texts",
    )


def make_numbered_words(count: int) -> list[str]:
    return [f"w{number}" for number in range(count)]


def test_chunking_stops_once_last_word_is_covered(spark):
    texts = [" ".join(make_numbered_words(count)) for count in (1, 15, 16, 25, 36)] + [
        None,
        "",
        " \u00a0\n",
    ]
    chunks_df = split_into_chunks(make_texts_df(spark, *texts))
    assert collect_sorted_rows(chunks_df.groupBy("doc_id").count()) == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


@pytest.mark.parametrize("size, overlap", [(15, 5), (20, 5), (1, 0), (4, 3)])
def test_chunks_reconstruct_original_text(spark, size, overlap):
    texts = [make_numbered_words(count) for count in (*range(1, 45), 20_000)]
    chunks_df = split_into_chunks(
        make_texts_df(spark, *map("\u2003\t".join, texts)), size=size, overlap=overlap
    )
    reconstructed = [[] for _ in texts]
    for doc_id, index, text in collect_sorted_rows(
        chunks_df, "doc_id", "chunk_index", "chunk_text"
    ):
        words = text.split(" ")
        assert len(words) <= size and (index == 0 or len(words) > overlap)
        reconstructed[doc_id] += words[overlap if index else 0 :]
    assert reconstructed == texts


@pytest.mark.parametrize("size, overlap", [(0, 0), (5, 5), (5, -1)])
def test_rejects_invalid_chunk_size_or_overlap(spark, size, overlap):
    with pytest.raises(ValueError):
        split_into_chunks(make_texts_df(spark, "a"), size=size, overlap=overlap)


def test_fourteen_gold_rows_produce_seventy_chunks(spark):
    categories = [
        "Art",
        "Business",
        "Data Science",
        "History",
        "Law",
        "Poetry",
        "Travel",
    ]
    gold_rows = [
        {"category": category, "language": language, "number_of_books": 7}
        for category in categories
        for language in ("Arabic", "English")
    ]
    assert build_gold_chunks(make_df(spark, gold_rows, GOLD_SCHEMA)).count() == 70


def test_document_generation_raises_on_empty_gold(spark):
    with pytest.raises(EmptyInputError):
        with_document_columns(make_df(spark, [], GOLD_SCHEMA))


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_chunk_embeddings_are_normalized_and_depend_only_on_text(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    embedded = indexing.embed_chunks(spark, data_dir).toArrow()
    columns = ["doc_id", "chunk_index", "chunk_text"]
    assert_same_rows(
        embedded.select(columns), run_sql(CHUNKS, data_dir).select(columns)
    )
    assert set(embedded["chunks_indexed"].to_pylist()) == {embedded.num_rows}

    vectors = np.array(embedded["embedding"].to_pylist())
    assert vectors.shape[1] == EMBEDDING_SIZE
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-3)
    vectors_by_text = dict(zip(embedded["chunk_text"].to_pylist(), vectors))
    assert all(
        (vectors_by_text[text] == vector).all()
        for text, vector in zip(embedded["chunk_text"].to_pylist(), vectors)
    )


def test_adjacent_chunks_are_more_similar_than_chunks_from_different_documents(
    spark, sample_dir
):
    embedded = (
        indexing.embed_chunks(spark, sample_dir)
        .orderBy("doc_id", "chunk_index")
        .toArrow()
    )
    vectors = np.array(embedded["embedding"].to_pylist())
    doc_ids = embedded["doc_id"].to_numpy()
    similarities = vectors @ vectors.T
    adjacent_similarities = np.diagonal(similarities, 1)[doc_ids[1:] == doc_ids[:-1]]
    assert (
        adjacent_similarities.mean()
        > similarities[doc_ids[:, None] != doc_ids].mean() + 0.1
    )


def test_encodes_texts_without_tokens(spark):
    encoded_df = make_texts_df(spark, None, "", "?!").select(
        hashing_encoder(col("doc_text"))
    )
    assert [
        np.linalg.norm(vector) for (vector,) in collect_sorted_rows(encoded_df)
    ] == pytest.approx([1, 1, 1])


def test_supports_custom_encoder(spark, tmp_path):
    encoder = make_model_encoder(
        lambda: lambda texts: [[len(text), 4] for text in texts]
    )
    data_dir = write_tables(tmp_path, book_texts=[{"doc_id": 1, "doc_text": "sea"}])
    assert indexing.embed_chunks(
        spark, data_dir, encoder=encoder
    ).first().embedding == pytest.approx([0.6, 0.8])


def test_refreshed_collection_matches_full_rebuild(spark, odd_dir, folder):
    expected = run_sql(CURRENT_CHUNKS, odd_dir).drop_columns("chunk_id")
    for _ in range(2):
        indexing.chunk_index_refresh(spark, odd_dir, folder.uri)
        assert_same_rows(ChunkCollection(folder / "chunks").read(), expected)


def compute_expected_status(vector: list | None) -> str:
    if vector is None:
        return "missing"
    if len(vector) != EMBEDDING_SIZE:
        return "wrong_size"
    if None in vector or not np.isfinite(vector).all():
        return "not_finite"
    return "stored" if any(vector) else "zero"


def test_external_embeddings_are_normalized_or_rejected(spark, odd_dir):
    input_vectors = {
        row["passage_id"]: row["embedding"] for row in EDGE_CASE_TABLES["passages"]
    }
    actual = collect_sorted_rows(indexing.vector_collection_build(spark, odd_dir))
    assert [row[:2] for row in actual] == sorted(
        (key, compute_expected_status(vector)) for key, vector in input_vectors.items()
    )
    for passage_id, status, norm, unit_vector in actual:
        if status == "stored":
            assert norm == pytest.approx(
                np.linalg.norm(input_vectors[passage_id]), rel=1e-12
            )
            np.testing.assert_allclose(
                unit_vector, np.array(input_vectors[passage_id]) / norm, rtol=1e-6
            )
        else:
            assert norm is None and unit_vector is None


def test_existing_collection_is_kept_only_when_requested(spark, tmp_path, folder):
    def build_and_count(passage_id: int, **options) -> int:
        write_tables(
            tmp_path,
            passages=[{"passage_id": passage_id, "embedding": [1.0] * EMBEDDING_SIZE}],
        )
        return indexing.vector_collection_build(
            spark, str(tmp_path), folder.uri, **options
        ).count()

    assert [
        build_and_count(1, keep_existing=True),
        build_and_count(2, keep_existing=True),
        build_and_count(3),
    ] == [1, 1, 3]

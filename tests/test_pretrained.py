"""Tests for pretrained encoders and cross-encoders, using a tiny synthetic model with known outputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark.operators.pretrained import cross_encoder_scorer, sentence_encoder
from shelfmark.queries import indexing, search
from shelfmark.sources.tables import SnapshotTable
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import make_df, collect_sorted_rows
from tests.tiny_model import write_tiny_model

WORDS = ["sea", "star"]


@pytest.fixture
def encoder_dir(tmp_path) -> str:
    """Write an encoder that counts windows, "sea", "star" and unknown tokens. Unmasked padding would inflate every count."""
    embedding_table = [
        [9, 9, 9, 9],
        [0, 0, 0, 1],
        [1, 0, 0, 0],
        [0, 0, 0, 0],
        [0, 1, 0, 0],
        [0, 0, 1, 0],
    ]
    return write_tiny_model(tmp_path / "encoder", WORDS, np.array(embedding_table))


@pytest.fixture
def scorer_dir(tmp_path) -> str:
    """Write a cross-encoder that counts "star" tokens in a question-passage window."""
    return write_tiny_model(
        tmp_path / "scorer",
        WORDS,
        np.array([[0], [0], [0], [0], [0], [1]]),
        summed=True,
    )


def compute_expected_embedding(text: str | None, window_count: int = 1):
    word_counts = Counter((text or "").split())
    vector = np.array(
        [
            window_count,
            word_counts["sea"],
            word_counts["star"],
            word_counts.total() - word_counts["sea"] - word_counts["star"],
        ]
    )
    return pytest.approx(vector / np.linalg.norm(vector), abs=1e-6)


def test_text_longer_than_window_is_embedded_without_truncation(spark, encoder_dir):
    window_counts = {None: 1, "": 1, "sea dune": 1, "sea " * 999 + "star": 100}
    texts_df = make_df(
        spark, ({"text": text} for text in window_counts), "text string"
    ).coalesce(1)
    actual = dict(
        collect_sorted_rows(
            texts_df.select(
                "text", sentence_encoder(encoder_dir, window=12)(col("text"))
            )
        )
    )
    assert actual == {
        text: compute_expected_embedding(text, count)
        for text, count in window_counts.items()
    }


def test_chunks_and_questions_are_embedded_by_the_same_model(
    spark, odd_dir, encoder_dir, folder
):
    chunks_df = indexing.pretrained_chunk_embeddings(
        spark, odd_dir, encoder_dir, folder.uri
    )
    questions = collect_sorted_rows(
        SnapshotTable(folder / "questions").read(), "question", "embedding"
    )
    assert len(questions) == len(EDGE_CASE_TABLES["test_questions"])
    for text, embedding in (
        collect_sorted_rows(chunks_df, "chunk_text", "embedding") + questions
    ):
        assert embedding == compute_expected_embedding(text)


def test_long_passages_and_questions_are_scored_without_truncation(spark, scorer_dir):
    long_text = "sea " * 200 + "star"
    expected_scores = {
        ("", ""): 0,
        ("star", "sea"): 1,
        ("sea", long_text): 1,
        (long_text, long_text): 2,
    }
    rows = (
        {"question": question, "passage": passage}
        for question, passage in expected_scores
    )
    scored_df = cross_encoder_scorer(scorer_dir, window=16)(
        make_df(spark, rows, "question string, passage string")
    )
    assert {
        (question, passage): score
        for question, passage, score in collect_sorted_rows(scored_df)
    } == expected_scores


def test_candidates_are_reranked_by_the_model(spark, odd_dir, scorer_dir):
    def count_star_tokens(
        table: str, key_column: str, text_column: str
    ) -> dict[int, int]:
        return {
            row[key_column]: (row[text_column] or "").split().count("star")
            for row in EDGE_CASE_TABLES[table]
        }

    question_stars = count_star_tokens("test_questions", "question_id", "question")
    passage_stars = count_star_tokens("passages", "passage_id", "passage_text")
    actual = collect_sorted_rows(
        search.pretrained_pair_rerank(spark, odd_dir, scorer_dir)
    )
    assert actual and all(
        score == question_stars[question_id] + passage_stars[passage_id]
        for question_id, _, passage_id, _, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[4], row[3]))

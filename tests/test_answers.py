"""Tests for reranking and cited answers. The encoder and scorer are pluggable, so tests assert on invariants."""

import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfmark.operators.answers import ANSWER_TEMPLATE, CITATION_TEMPLATE
from shelfmark.operators.relevance import add_pair_features
from shelfmark.operators.rerank import model_scorer
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.retrieval import Retriever
from shelfmark.queries import answers, search, shared_sql
from shelfmark.queries.indexing_sql import DOCUMENTS_OF_GOLD
from shelfmark.queries.search_sql import FUSED_BY_PASSAGE
from shelfmark.queries.streams_sql import CURRENT_CHUNKS
from shelfmark.sources.inputs import read_input
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    at,
    collect_sorted_rows,
    run_sql,
    make_typed_book,
    write_tables,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_as_dict(sql: str, data_dir: str) -> dict:
    return dict(
        zip(
            *(column.to_pylist() for column in run_sql(sql, data_dir).columns),
            strict=True,
        )
    )


def load_nonblank_questions(data_dir: str) -> dict[int, str]:
    questions = query_as_dict("SELECT ask_id, question FROM reader_questions", data_dir)
    return {
        ask_id: question
        for ask_id, question in questions.items()
        if question and question.split()
    }


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def has_token_overlap(left: str | None, right: str | None) -> bool:
    return not set(plain(left).split()).isdisjoint(plain(right).split())


def compute_category_citation_rate(
    question_citations: list[tuple[str, list]], documents: dict
) -> float:
    categories = {plain(document["category"]) for document in documents.values()} - {""}
    hits = []
    for question, cited_categories in question_citations:
        if mentioned := {
            category
            for category in categories
            if f" {category} " in f" {plain(question)} "
        }:
            hits.append(not mentioned.isdisjoint(map(plain, cited_categories)))
    return np.mean(hits)


def load_gold_documents(data_dir: str) -> dict[str, dict]:
    return {
        row["doc_id"]: row for row in run_sql(DOCUMENTS_OF_GOLD, data_dir).to_pylist()
    }


def test_each_question_gets_one_answer_grounded_in_cited_document(spark, data_dir):
    documents = load_gold_documents(data_dir)
    actual = answers.gold_cited_answers(spark, data_dir).toArrow().to_pylist()
    assert sorted((row["ask_id"], row["question"]) for row in actual) == sorted(
        load_nonblank_questions(data_dir).items()
    )
    for row in actual:
        document = documents[row["doc_id"]]
        assert (row["answer"], row["citation"]) == (
            ANSWER_TEMPLATE.format(**document),
            CITATION_TEMPLATE.format(**document),
        )
        assert row["retrieved_passage"] in " ".join(document["long_text"].split())
    distinct_answers = {
        (row["question"], row["doc_id"], row["retrieved_passage"]) for row in actual
    }
    assert len(distinct_answers) == len({row["question"] for row in actual})
    question_citations = [
        (row["question"], [documents[row["doc_id"]]["category"]]) for row in actual
    ]
    assert compute_category_citation_rate(question_citations, documents) >= 0.8


def test_answer_documents_cite_three_passages_and_are_stored_as_readable_json(
    spark, data_dir, folder
):
    documents = load_gold_documents(data_dir)
    actual = (
        answers.gold_answer_documents(spark, data_dir, folder.uri).toArrow().to_pylist()
    )
    assert sorted((row["ask_id"], row["query"]) for row in actual) == sorted(
        load_nonblank_questions(data_dir).items()
    )
    for row in actual:
        assert row["answer"] == " ".join(
            citation["document"] for citation in row["citations"]
        )
        assert len(set(map(repr, row["citations"]))) == 3 and row[
            "chunks_indexed"
        ] >= len(documents)
        for citation in row["citations"]:
            document = documents[citation["source"]["doc_id"]]
            assert citation["source"].items() <= document.items()
            assert citation["document"] in " ".join(document["short_text"].split())
    question_citations = [
        (
            row["query"],
            [citation["source"]["category"] for citation in row["citations"]],
        )
        for row in actual
    ]
    assert compute_category_citation_rate(question_citations, documents) >= 0.9

    files = Path(Lakehouse(folder).answers.current_folder().uri).glob("*.json")
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    assert sorted(map(repr, map(json.loads, lines))) == sorted(map(repr, actual))
    assert not any(b"\\u06" in line for line in lines)


def test_book_text_answers_cite_source_chunks_with_bm25_rank(spark, data_dir):
    chunks = {
        row["chunk_id"]: row for row in run_sql(CURRENT_CHUNKS, data_dir).to_pylist()
    }
    questions = query_as_dict(
        "SELECT question_id, question FROM test_questions", data_dir
    )
    bm25_rankings = query_as_dict(
        f"""WITH {shared_sql.CURRENT_TEXTS}, chunks AS ({shared_sql.chunks("current_texts")}),
        {shared_sql.postings("chunks", "chunk_id", shared_sql.to_lowercase("chunk_text"))}, {shared_sql.keyword_scores()}
        SELECT question_id, list(chunk_id ORDER BY round(score, 6) DESC, doc_id, chunk_index)[:5]
        FROM scores JOIN chunks ON passage = chunk_id GROUP BY ALL""",
        data_dir,
    )
    actual = answers.book_text_answers(spark, data_dir).toArrow().to_pylist()
    nonblank_question_ids = sorted(
        key for key, question in questions.items() if plain(question)
    )
    expected_ranks = [
        (key, rank) for key in nonblank_question_ids for rank in (1, 2, 3)
    ]
    assert sorted((row["question_id"], row["rank"]) for row in actual) == expected_ranks
    assert len({(row["question_id"], row["chunk_id"]) for row in actual}) == len(actual)
    for row in actual:
        chunk = chunks[row["chunk_id"]]
        ranked_ids = bm25_rankings.get(row["question_id"], [])
        assert (row["book_id"], row["chunk_text"]) == (
            chunk["book_id"],
            chunk["chunk_text"],
        )
        assert row["bm25_rank"] == (
            ranked_ids.index(row["chunk_id"]) + 1
            if row["chunk_id"] in ranked_ids
            else None
        )
        assert row["bm25_rank"] or row["dense_rank"]
    top_results = [
        row
        for row in actual
        if row["rank"] == 1 and row["question_id"] in bm25_rankings
    ]
    assert (
        np.mean(
            [
                has_token_overlap(questions[row["question_id"]], row["chunk_text"])
                for row in top_results
            ]
        )
        >= 0.9
    )


def test_reranking_keeps_top_three_and_ranks_matching_candidate_first(spark, data_dir):
    questions = query_as_dict(
        "SELECT question_id, question FROM test_questions", data_dir
    )
    texts = query_as_dict("SELECT passage_id, passage_text FROM passages", data_dir)
    candidates = defaultdict(dict)
    reranked = defaultdict(list)
    scores = defaultdict(set)
    for row in run_sql(FUSED_BY_PASSAGE, data_dir).to_pylist():
        candidates[row["question_id"]][row["passage_id"]] = row["fused_rank"]
    for question_id, _, passage_id, fused_rank, score in collect_sorted_rows(
        search.rerank_candidates(spark, data_dir)
    ):
        assert candidates[question_id][passage_id] == fused_rank and np.isfinite(score)
        reranked[question_id].append((-score, fused_rank, passage_id))
        scores[questions[question_id], texts[passage_id]].add(score)

    expected_counts = {key: min(3, len(rows)) for key, rows in candidates.items()}
    assert {key: len(rows) for key, rows in reranked.items()} == expected_counts
    assert all(rows == sorted(rows) for rows in reranked.values())
    assert all(len(distinct_scores) == 1 for distinct_scores in scores.values())
    answerable = [
        key
        for key in reranked
        if any(
            has_token_overlap(questions[key], texts[candidate_id])
            for candidate_id in candidates[key]
        )
    ]
    assert (
        np.mean(
            [
                has_token_overlap(questions[key], texts[reranked[key][0][2]])
                for key in answerable
            ]
        )
        >= 0.9
    )


def test_supports_custom_scorer(spark, tmp_path):
    categories = ["Art", "History", "Very Long Category Names"]
    data_dir = write_tables(
        tmp_path,
        landed_books=[
            make_typed_book(record_id=1, ingestion_time=at(0), isbn=name, category=name)
            for name in categories
        ],
        reader_questions=[{"ask_id": 1, "question": "Art books?"}],
    )
    length_retriever = Retriever(
        scorer=model_scorer(
            lambda: lambda pairs: [len(passage) for _, passage in pairs]
        )
    )
    citations = (
        answers.gold_answer_documents(spark, data_dir, retriever=length_retriever)
        .first()
        .citations
    )
    assert [citation.source.category for citation in citations] == categories[::-1]


def test_trained_reranker_meets_auc_threshold_on_held_out_pairs(spark, sample_dir):
    predictions = collect_sorted_rows(
        search.reranker_training(spark, sample_dir), "label", "score"
    )
    positive_scores, negative_scores = (
        np.array([score for label, score in predictions if label == target])
        for target in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 25
    assert ((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2).mean() >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    flipped_judgments = [
        (
            row | {"relevant": not row["relevant"]}
            if row["question_id"] % 5 == 0 and row["relevant"] is not None
            else row
        )
        for row in EDGE_CASE_TABLES["judgments"]
    ]
    flipped_dir = write_tables(
        tmp_path, **EDGE_CASE_TABLES | {"judgments": flipped_judgments}
    )
    held_out_sql = """SELECT question_id, passage_id, 2 * count_if(relevant) > count(*) FROM judgments
                  SEMI JOIN passages USING (passage_id) SEMI JOIN test_questions USING (question_id)
                  WHERE relevant IS NOT NULL AND question_id % 5 = 0 GROUP BY ALL ORDER BY ALL"""

    actual, actual_flipped = (
        collect_sorted_rows(search.reranker_training(spark, input_dir))
        for input_dir in (odd_dir, flipped_dir)
    )

    assert [row[:3] for row in actual] == [
        tuple(row.values()) for row in run_sql(held_out_sql, odd_dir).to_pylist()
    ]
    assert [row[3] for row in actual] == [row[3] for row in actual_flipped]
    assert all(0 <= row[3] <= 1 for row in actual)


def test_trained_reranker_keeps_highest_scoring_candidates(spark, data_dir, folder):
    actual_df = search.trained_rerank(spark, data_dir, folder.uri)
    fused_df = spark.createDataFrame(run_sql(FUSED_BY_PASSAGE, data_dir)).select(
        "question_id", "passage_id", "fused_rank"
    )
    features_df = add_pair_features(
        fused_df,
        *(read_input(spark, data_dir, name) for name in ("test_questions", "passages")),
    )
    model = PipelineModel.load((folder / "models/model-1").uri).stages[-1]
    candidates = defaultdict(list)
    for question_id, passage_id, fused_rank, *feature_values in collect_sorted_rows(
        features_df
    ):
        score = round(
            1 / (1 + np.exp(-model.intercept - model.coefficients.dot(feature_values))),
            9,
        )
        candidates[question_id].append((-score, fused_rank, passage_id))
    assert collect_sorted_rows(actual_df) == [
        (key, rank, passage_id, fused_rank, pytest.approx(-negated_score), key % 5 == 0)
        for key, rows in candidates.items()
        for rank, (negated_score, fused_rank, passage_id) in enumerate(
            sorted(rows)[:3], 1
        )
    ]

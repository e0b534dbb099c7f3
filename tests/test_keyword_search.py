"""Tests for BM25 and reciprocal rank fusion, checked against direct implementations of the formulas."""

import math
from collections import Counter
from random import Random

import pytest

from shelfmark.operators.bm25 import KeywordSearch
from shelfmark.operators.fusion import reciprocal_rank_fusion, union_ranked_lists
from shelfmark.operators.keyword_index import KeywordIndex
from tests.support import make_df, collect_sorted_rows

_random = Random(5)
_VOCABULARY = [f"t{number}" for number in range(120)]


def generate_text(length: int) -> str:
    return " ".join(
        _random.choices(_VOCABULARY, [1 / (rank + 1) for rank in range(120)], k=length)
    )


CORPORA = {
    "common and rare words": (
        [generate_text(_random.randint(1, 25)) for _ in range(300)]
        + ["t0 t7 t7"] * 150
        + [None, " "],
        [generate_text(_random.randint(1, 9)) for _ in range(40)]
        + ["T7 t7", "t0", "unseen", "t7?", "", None],
    ),
    "negative idf floor": (
        ["a b", "a b", "a b c", "b a a", "d", "a", "b a", "a b"],
        ["a", "a c", "b d", "unseen"],
    ),
}


def compute_expected_results(
    texts, questions, k: int, per_book: bool = False, pad: bool = False
) -> list[tuple]:
    corpus = {
        n: Counter(text.lower().split())
        for n, text in enumerate(texts)
        if text and text.split()
    }
    avg_doc_length = sum(counts.total() for counts in corpus.values()) / len(corpus)
    doc_freq = Counter(term for counts in corpus.values() for term in counts)
    raw_idf = {
        term: math.log((len(corpus) - count + 0.5) / (count + 0.5))
        for term, count in doc_freq.items()
    }
    idf = {
        term: value if value >= 0 else 0.25 * sum(raw_idf.values()) / len(raw_idf)
        for term, value in raw_idf.items()
    }

    def score_term(term: str, counts: Counter) -> float:
        return (
            idf[term]
            * counts[term]
            * 2.5
            / (counts[term] + 1.5 * (0.25 + 0.75 * counts.total() / avg_doc_length))
        )

    results = []
    for question_id, question in enumerate(questions):
        query_terms = (question or "").lower().split()
        scores = {
            n: sum(score_term(term, counts) for term in query_terms if term in counts)
            for n, counts in corpus.items()
            if query_terms and (pad or counts.keys() & query_terms)
        }
        ranked = sorted(scores, key=lambda n: (-round(scores[n], 6), n))
        if per_book:
            ranked = [
                n
                for position, n in enumerate(ranked)
                if all(n // 40 != other // 40 for other in ranked[:position])
            ]
        results += [
            (question_id, rank, n, pytest.approx(scores[n]))
            for rank, n in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.fixture(scope="module", params=CORPORA)
def case(spark, request):
    texts, questions = CORPORA[request.param]
    rows = ({"book": n // 40, "n": n, "text": text} for n, text in enumerate(texts))
    corpus_df = make_df(spark, rows, "book int, n int, text string")
    questions_df = make_df(
        spark,
        ({"question_id": n, "question": q} for n, q in enumerate(questions)),
        "test_questions",
    )
    return (
        texts,
        questions,
        KeywordIndex.build(corpus_df, ["book", "n"], "text"),
        questions_df,
    )


# The questions fit under this threshold (in bytes), but the larger corpus exceeds it.
QUESTIONS_ONLY_BROADCAST_THRESHOLD = 30_000
STRATEGIES = {
    "corpus broadcast": {},
    "corpus broadcast and pruned": {"exhaustive_pairs": 0},
    "questions broadcast": {"broadcast_bytes": QUESTIONS_ONLY_BROADCAST_THRESHOLD},
    "questions broadcast and pruned": {
        "broadcast_bytes": QUESTIONS_ONLY_BROADCAST_THRESHOLD,
        "exhaustive_pairs": 0,
    },
    "shuffled": {"broadcast_bytes": 0},
    "shuffled with many pairs": {"broadcast_bytes": 0, "exhaustive_pairs": 0},
}


@pytest.mark.parametrize("strategy", STRATEGIES.values(), ids=STRATEGIES)
@pytest.mark.parametrize("per_book", [False, True], ids=["passages", "books"])
def test_every_strategy_returns_exact_top_k(case, strategy, per_book):
    texts, questions, index, questions_df = case
    actual_df = KeywordSearch(
        index, 3, ["book"] if per_book else [], **strategy
    ).search(questions_df)
    assert collect_sorted_rows(
        actual_df, "question_id", "rank", "n", "score"
    ) == compute_expected_results(texts, questions, 3, per_book)


@pytest.mark.parametrize("case", ["common and rare words"], indirect=True)
def test_prunes_candidates_when_neither_side_is_broadcast(case, monkeypatch):
    texts, questions, index, questions_df = case
    monkeypatch.delattr(KeywordSearch, "_score_all")
    actual_df = KeywordSearch(index, 3, broadcast_bytes=0, exhaustive_pairs=0).search(
        questions_df
    )
    assert collect_sorted_rows(
        actual_df, "question_id", "rank", "n", "score"
    ) == compute_expected_results(texts, questions, 3)


@pytest.mark.parametrize(
    "strategy", [{}, {"exhaustive_pairs": 0}], ids=["exhaustive", "pruned"]
)
def test_pads_results_with_zero_score_passages(case, strategy):
    texts, questions, index, questions_df = case
    actual_df = KeywordSearch(index, 5, **strategy).search(questions_df, pad=True)
    assert collect_sorted_rows(
        actual_df, "question_id", "rank", "n", "score"
    ) == compute_expected_results(texts, questions, 5, pad=True)


@pytest.mark.parametrize("first_rank", [0, 1])
def test_fusion_sums_reciprocal_ranks_and_breaks_ties_by_vector_rank(spark, first_rank):
    def make_ranked_df(names: str):
        rows = (
            {"question_id": 1, "name": name, "rank": rank}
            for rank, name in enumerate(names, 1)
        )
        return make_df(spark, rows, "question_id bigint, name string, rank int")

    fused_df = reciprocal_rank_fusion(
        union_ranked_lists(make_ranked_df("ZYX"), make_ranked_df("XWZ"), ["name"]),
        ["name"],
        first_rank=first_rank,
    )
    both_lists_score = 1 / (60 + first_rank) + 1 / (62 + first_rank)
    single_list_score = 1 / (61 + first_rank)
    expected = [
        (1, "Z", both_lists_score),
        (2, "X", both_lists_score),
        (3, "Y", single_list_score),
        (4, "W", single_list_score),
    ]
    assert collect_sorted_rows(fused_df, "fused_rank", "name", "score") == expected

"""Tests for the maximum-entropy model: normalization, exact counts, and beating unigrams on held-out text."""

import math
from collections import Counter
from random import Random
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import language_model, maxent, queries, queries_sql
from shelfmark.llm.arrays import lengths_to_offsets, mix
from shelfmark.llm.language_model import ModelShape, train_language_model
from shelfmark.llm.maxent import FEATURES, Events, MaxEnt, build_histories
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_sql,
    read_sample_table,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_MODEL_SHAPE = ModelShape(width=4, row_bits=10, head_tokens=30)


def test_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt(
        rng.normal(size=(FEATURES, 64, 4)).astype(np.float32), rng.uniform(0.5, 99, 16)
    )
    same_history = np.repeat(rng.integers(1 << 60, size=(FEATURES, 1)), 16, axis=1)
    assert np.exp(
        model.log_probabilities(Events(np.arange(16), same_history))
    ).sum() == pytest.approx(1)


def test_skip_gram_feature_learns_non_adjacent_dependency():
    prefixes = np.random.default_rng(1).integers(16, size=(20_000, 3))
    slots = np.column_stack([prefixes, prefixes[:, 0]]).ravel()
    events = Events.of(slots, slots, np.arange(0, len(slots) + 1, 4))
    model = MaxEnt(np.zeros((FEATURES, 1 << 12, 4), np.float32), np.ones(16))
    model.learn(events)
    probabilities = np.exp(model.log_probabilities(events)).reshape(-1, 4).mean(axis=0)
    assert probabilities[:3].max() < 0.1 and probabilities[3] > 0.9


def make_skewed_batch(width: int, region: int) -> tuple[Events, np.ndarray]:
    """Return events with skewed history frequencies and each feature's weight row indices (classes, then slots)."""
    tokens = np.random.default_rng(2).zipf(1.1, 2000)
    events = Events.of(tokens % width**2, tokens, np.array([0, len(tokens)]))
    softmax_ids = np.append(np.zeros_like(events.leaves), 1 + events.leaves // width)
    hashes = (np.tile(events.features, 2).view(np.uint64) | 1) * (
        mix(softmax_ids + 1) | 1
    )
    return events, ((hashes >> 32) * region >> 32).astype(np.int64)


def test_scatter_add_is_used_only_for_repeated_row_updates():
    width, region = 32, 1 << 15
    events, rows = make_skewed_batch(width, region)
    model = MaxEnt(np.zeros((FEATURES, region, width), np.float32), np.ones(width**2))
    with patch.object(np, "add", wraps=np.add) as mock_add:
        model.learn(events)
    scattered_count = sum(
        call.args[2].nbytes // 4 for call in mock_add.at.call_args_list
    )
    assert scattered_count == width * sum(
        len(feature_rows) - len(set(feature_rows)) for feature_rows in rows
    )


@pytest.mark.parametrize(("width", "region"), [(32, 1 << 12), (3, 50)])
def test_batch_gradients_use_pre_update_weights(width, region):
    events, rows = make_skewed_batch(width, region)
    initial = (
        np.random.default_rng(3)
        .normal(size=(FEATURES, region, width))
        .astype(np.float32)
    )
    targets = np.concatenate(np.divmod(events.leaves, width))
    exp_logits = np.exp(
        sum(initial[feature, rows[feature]] for feature in range(FEATURES))
    )
    gradients = np.eye(width)[targets] - exp_logits / exp_logits.sum(
        axis=1, keepdims=True
    )
    expected = initial.astype(np.float64)
    for weights, feature_rows in zip(expected, rows.tolist(), strict=True):
        update_counts = Counter(feature_rows)
        for row, gradient in zip(feature_rows, gradients, strict=True):
            weights[row] += (
                min((30 + update_counts[row]) ** -0.5, 3 / update_counts[row])
                * gradient
            )

    model, reference = (
        MaxEnt(weights.astype(np.float32), np.ones(width**2))
        for weights in (initial, expected)
    )
    model.learn(events)
    assert model.log_probabilities(events) == pytest.approx(
        reference.log_probabilities(events), abs=1e-4
    )


def test_token_is_hashed_once_across_its_three_histories():
    tokens = np.arange(1000) + (1 << 40)
    with patch.object(maxent, "mix", wraps=mix) as mock_mix:
        Events.of(tokens % 16, tokens, np.array([0, len(tokens)]))
    assert (
        sum(
            np.count_nonzero(call.args[0] == tokens[500])
            for call in mock_mix.call_args_list
        )
        == 1
    )


@pytest.mark.parametrize("lengths", [[1], [2, 1], [0, 1, 1, 2, 0, 3, 9, 4, 0]])
def test_history_does_not_cross_document_boundaries(lengths):
    slots, tokens = np.random.default_rng(4).integers(
        -1 << 62, 1 << 62, size=(2, sum(lengths))
    )
    offsets = lengths_to_offsets(lengths)
    positions = [position for length in lengths for position in range(length)]
    expected = np.array(
        [
            [
                values[index - lag] + 1 if position >= lag else 0
                for index, position in enumerate(positions)
            ]
            for values, lag in [(tokens, 1), (tokens, 2), (tokens, 3), (slots, 1)]
        ]
    )
    assert np.array_equal(
        Events.of(slots, tokens, offsets).features,
        Events.after(expected, slots).features,
    )
    for indices in (np.arange(0), np.arange(0, len(tokens), 2), np.arange(len(tokens))):
        assert np.array_equal(
            build_histories(slots, tokens, offsets, indices), expected[:, indices]
        )


def test_batch_scores_match_single_token_scores():
    rng = np.random.default_rng(5)
    model = MaxEnt(
        rng.normal(size=(FEATURES, 500, 32)).astype(np.float32),
        rng.uniform(0.5, 99, 1024),
    )
    leaves = rng.integers(1024, size=40_000)
    features = rng.integers(1 << 62, size=(FEATURES, 40_000))
    expected = [
        model.log_probabilities(Events(leaves[[n]], features[:, [n]]))[0]
        for n in range(0, 40_000, 199)
    ]
    assert model.log_probabilities(Events(leaves, features))[::199] == pytest.approx(
        expected, abs=1e-5
    )


def test_averaging_covers_all_weights_in_few_blocks(spark):
    with patch.object(language_model, "_add_mean") as mock_add_mean:
        train_language_model(
            make_documents_df(spark, [(1, "a a a b c")]), ModelShape(head_tokens=1)
        )
    weights, deltas_df = mock_add_mean.call_args.args
    block_sizes = dict(
        collect_sorted_rows(
            deltas_df.selectExpr("block", "length(change) AS size"), "block", "size"
        )
    )
    assert sum(block_sizes.values()) == weights.nbytes and len(block_sizes) < 200


def test_counts_are_exact_for_edge_cases_and_tail_tokens(spark, either_join):
    rng = Random(1)
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(30))]),
        (None, "no id"),
        (3, "one"),
        (3, "one"),
    ]
    rows = [*train_rows, (100, "never seen ONE"), (101, generate_text(rng, 200_000))]
    counts = Counter(
        token for _, text in train_rows for token in [*tokenize_words(text), ""]
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> dict:
        frequencies = [counts[token] for token in [*tokenize_words(text), ""]]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        stats = {
            "n_tokens": len(frequencies),
            "n_known": sum(map(bool, frequencies)),
            "train_tokens": counts.total(),
        }
        return {"doc_id": doc_id, **stats, "base_score": base_score}

    model = train_language_model(
        with_conflicting_columns(make_documents_df(spark, train_rows), "token"),
        SMALL_MODEL_SHAPE,
    )
    scores = model.score(
        with_conflicting_columns(make_documents_df(spark, rows), "score")
    ).toArrow()
    assert (
        0
        < len(model.head.value[0])
        <= SMALL_MODEL_SHAPE.head_tokens
        < model.tail.count()
    )
    assert_same_rows(
        scores.drop_columns("score"),
        pa.Table.from_pylist([build_expected_row(*row) for row in rows]),
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_scores_reflect_word_order_and_total_probability_is_at_most_one(spark):
    model = train_language_model(
        make_documents_df(spark, [(n, "the cat sat") for n in range(300)]),
        SMALL_MODEL_SHAPE,
    )
    texts = [
        "the cat sat",
        "sat cat the",
        "the",
        "the cat",
        "",
        "the cat sat the",
        "the cat dog",
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
        )
    ]
    assert 0.5 < 10 ** scores[0] < sum(10**score for score in scores) <= 1


def train_and_score(
    spark, train_texts: list[str], texts: list[str], shape: ModelShape
) -> list[float]:
    model = train_language_model(
        make_documents_df(spark, enumerate(train_texts)), shape
    )
    return [
        score
        for _, score in sorted(
            collect_sorted_rows(
                model.score(make_documents_df(spark, enumerate(texts))),
                "doc_id",
                "score",
            )
        )
    ]


@pytest.mark.parametrize("head_tokens", [30, 1 << 19])
def test_distinguishes_similarly_spelled_rare_words_in_history_and_target(
    spark, head_tokens
):
    common = [" ".join(f"w{n}" for n in range(1500))] * 50
    correct = [
        "qqa yes",
        "qqb no",
        "qqc x y yes",
        "qqd x y no",
        "left zza",
        "right zzb",
    ]
    swapped = [
        "qqb yes",
        "qqa no",
        "qqd x y yes",
        "qqc x y no",
        "left zzb",
        "right zza",
    ]
    scores = train_and_score(
        spark,
        common + correct * 20,
        correct + swapped,
        ModelShape(head_tokens=head_tokens),
    )
    assert np.subtract(scores[:6], scores[6:]).min() > 0.1


def test_trigram_feature_uses_full_token_hashes():
    tokens = np.array([5, 6, 0, 5 + (1 << 62), 6, 0, 5, 7, 0, 5 + (1 << 62), 7, 0])
    features = Events.of(np.zeros_like(tokens), tokens, np.arange(0, 13, 3)).features[
        :, 2::3
    ]
    assert max(len(set(feature_hashes)) for feature_hashes in features) == 4


def test_head_and_tail_leaves_are_unique_and_probabilities_sum_to_one(spark):
    rng = Random(2)
    texts = [
        " ".join(f"{rng.choice('abcde')}{rng.randrange(n)}" for _ in range(60))
        for n in range(1, 80)
    ]
    model = train_language_model(
        make_documents_df(spark, enumerate(texts)), SMALL_MODEL_SHAPE
    )
    head = model.head.value
    tail_tree = model.head.value.tail_tree(SMALL_MODEL_SHAPE)

    def compute_probabilities(weights, tree, leaves: np.ndarray) -> np.ndarray:
        events = Events.after(np.ones((4, len(leaves)), np.int64), leaves)
        return np.exp(
            MaxEnt(weights.value.astype(np.float32), tree).log_probabilities(events)
        )

    leaves = np.delete(
        head.leaves, len(head.tokens) + np.arange(SMALL_MODEL_SHAPE.own_slots)
    )
    assert len(set(leaves)) == len(leaves)
    assert compute_probabilities(
        model.weights, head.tree(SMALL_MODEL_SHAPE), leaves
    ).sum() == pytest.approx(1)
    *starts, end = tail_tree.first_leaves
    positions = sorted(
        position
        for size in np.diff(tail_tree.first_leaves)
        for position in range(1, size)
    )
    assert (
        sorted(row.place for row in model.tail.collect()) == positions
        and positions[-1] > SMALL_MODEL_SHAPE.width**2
    )
    assert np.add.reduceat(
        compute_probabilities(model.tail_weights, tail_tree, np.arange(end)), starts
    ) == pytest.approx(1)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_MODEL_SHAPE)
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(model.score(make_documents_df(spark, [(1, "a")]))) == [
        (1, 2, 0, 0, 0, pytest.approx(-2 * math.log10(16)))
    ]


def test_sample_corpus_counts_match_sql_and_model_beats_unigram_baseline(
    spark, sample_dir
):
    scores, docs = queries.language_model_scores(
        spark, sample_dir
    ).toArrow(), read_sample_table(sample_dir, "documents")
    docs = docs.append_column(
        "held_out",
        [[crc32(b"%d" % doc_id) % 5 == 1 for doc_id in docs["doc_id"].to_pylist()]],
    )
    assert_same_rows(
        scores.drop_columns("score"),
        run_sql(queries_sql.UNIGRAM_SCORES, sample_dir, documents=docs),
    )
    held_out_totals = scores.filter(scores["held_out"]).to_pandas().sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.15

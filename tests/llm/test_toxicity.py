"""Tests for the CNN toxicity classifier and its thresholds. Nonsense words stand in for toxic language."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.text_cnn import NetworkShape, TextCNN
from shelfmark.llm.toxicity import (
    flag_by_language,
    tune_language_thresholds,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def make_labels_df(spark, rows):
    return make_df(
        spark,
        ({"doc_id": doc_id, "toxic": label} for doc_id, label in rows),
        "doc_id bigint, toxic int",
    )


def test_gradients_match_finite_differences():
    rng, labels = Random(8), np.array([0.0, 1, 1, 0])
    texts = [
        generate_text(rng, n_words, vocabulary=30).encode()
        for n_words in (20, 30, 1, 0)
    ]
    network = TextCNN.fit(
        texts * 2,
        np.tile(labels, 2),
        NetworkShape(dimensions=3, filters=2),
        epochs=1,
        seed=0,
    )
    noise_rng = np.random.default_rng(0)
    parameters = network.parameters
    for name in sorted(parameters.keys() - {"buckets"}):
        parameters[name] = noise_rng.normal(0, 0.5, parameters[name].shape)
    inputs = network.lay_out(texts)
    gradients, row_indices, row_gradients = network.gradients(*inputs, labels)
    np.add.at(
        gradients.setdefault("embeddings", np.zeros_like(parameters["embeddings"])),
        row_indices,
        row_gradients,
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(*inputs))).mean()

    for name, gradient in gradients.items():
        loss_before = compute_loss()
        delta = noise_rng.normal(0, 1e-7, gradient.shape)
        parameters[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-13
        ), name


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    rng = Random(9)
    phrases = ["grib {} snarl", "{} grib snarl"]
    texts = [
        f"{generate_text(rng, 5)} {phrases[n % 2].format(generate_text(rng, 4))} end".encode()
        for n in range(1_200)
    ]
    labels = np.arange(1_200) % 2
    network = TextCNN.fit(
        texts[:1_000], labels[:1_000], NetworkShape(), epochs=20, seed=0
    )
    assert np.mean((network.predict(texts[1_000:]) > 0.5) == labels[1_000:]) > 0.95


def test_scores_use_full_text_and_ignore_metadata_for_edge_cases(spark, either_join):
    rng = Random(10)
    train_rows = [
        (n, generate_text(rng, 40) + f" zorg{n}" * (n % 4 == 0)) for n in range(400)
    ] + [(1_000, None), (None, "zorg")]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (1_000, 0),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, train_rows + train_rows[:9]), "toxic"
    )
    model = train_toxicity_model(docs, make_labels_df(spark, labels))

    long_text = generate_text(rng, 200_000)
    test_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (50, f"{long_text} ZORGISH!"),
        (51, "zorgs", "de", "a"),
        (None, "zorgs", "fr"),
    ]
    scored_df = model.score(
        with_conflicting_columns(make_documents_df(spark, test_rows))
    )
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == {
        50,
        51,
        None,
    }
    assert (
        scores[0] == scores[1]
        and scores[51] == pytest.approx(scores[None])
        and min(scores.values()) >= 0
    )
    assert_conflicting_columns_preserved(scored_df)


def test_empty_training_set_gives_constant_low_score(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    ((score,),) = set(
        collect_sorted_rows(
            model.score(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))), "score"
        )
    )
    assert score < 0.5 and model.score(make_documents_df(spark, [])).isEmpty()


def test_selects_optimal_threshold_nearest_default_per_language(spark):
    cases = {
        "low": (0.1, 0.425),
        "high": (0.855, 0.99),
        "wide": (0.1, 0.9),
        None: (0.1, 0.3),
    }
    rows = [
        (lang, label, scores[label])
        for lang, scores in cases.items()
        for label in [0, 1] * 5
    ] + [("rare", 1, 0.3)]
    records = (
        {"doc_id": doc_id, "lang": lang, "score": score}
        for doc_id, (lang, _, score) in enumerate(rows)
    )
    scored_df = make_df(spark, records, "doc_id bigint, lang string, score double")
    thresholds_df = tune_language_thresholds(
        scored_df,
        make_labels_df(spark, [(doc_id, row[1]) for doc_id, row in enumerate(rows)]),
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("high", 0.86),
        ("low", 0.42),
        ("wide", 0.7),
    ]
    flagged_df = flag_by_language(
        with_conflicting_columns(scored_df, "threshold"), thresholds_df
    ).where("flagged")
    assert set(collect_sorted_rows(flagged_df, "lang", "score")) == {
        ("low", 0.425),
        ("high", 0.99),
        ("wide", 0.9),
    }


def test_achieves_high_f1_on_held_out_sample_documents(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).toArrow().to_pandas()
    assert list(scores.held_out) == [
        crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert len(scores) == len(read_sample_table(sample_dir, "documents")) and all(
        scores.predicted == (scores.score >= 0.7)
    )
    held_out = scores[scores.held_out].merge(
        read_sample_table(sample_dir, "labels").to_pandas()
    )
    assert (
        2
        * (held_out.predicted * held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.85
    )

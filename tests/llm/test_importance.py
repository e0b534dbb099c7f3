"""Tests for importance resampling. The low-quality texts are synthetic."""

import math
from collections import Counter
from random import Random

import pytest

from shelfmark.llm.importance import importance_resample, select_by_quality
from shelfmark.llm.queries import quality_selection, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def make_labels_df(spark, rows):
    return make_df(
        spark,
        ({"doc_id": doc_id, "quality": label} for doc_id, label in rows),
        "doc_id bigint, quality int",
    )


def test_samples_exactly_k_rows_proportional_to_weight_regardless_of_partitioning(
    spark,
):
    rows = [(n, "ab"[n % 2]) for n in range(20_000)]
    target_df = make_documents_df(spark, enumerate("aaabb" * 2_000))
    sample, repartitioned_sample = (
        collect_sorted_rows(
            importance_resample(
                make_documents_df(spark, rows, num_partitions),
                target_df,
                1_000,
                bucket_bits=8,
            ).filter("selected")
        )
        for num_partitions in (1, 3)
    )
    weights = {row[1]: math.exp(row[-2]) for row in sample}
    counts = Counter(row[1] for row in sample)
    assert len(sample) == 1_000 and sample == repartitioned_sample
    assert weights == pytest.approx({"a": 1.2**2, "b": 0.8**2}, rel=0.03)
    assert counts["a"] / 1_000 == pytest.approx(
        weights["a"] / sum(weights.values()), abs=0.05
    )


def test_rejects_unlabelled_low_quality_documents_and_scores_edge_cases(
    spark, either_join
):
    rng = Random(6)
    high_quality = [generate_text(rng, 150) for _ in range(200)] + [
        generate_text(rng, 100_000)
    ]
    low_quality = [
        text
        for n in range(20)
        for text in (f"w{n} " * 100, generate_text(rng, 100).replace(" ", "!!! "))
    ]
    rows = [
        *enumerate(high_quality),
        *enumerate(low_quality, 1_000),
        *enumerate(EDGE_CASE_TEXTS, 2_000),
        (None, high_quality[0]),
        (0, high_quality[0]),
    ]
    labels = [
        *((n, 1) for n in range(100)),
        (1_000, 0),
        (1_000, 1),
        (2_000, None),
        (None, 1),
        (9_999, 1),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "is_good")
    result_df = select_by_quality(
        docs, make_labels_df(spark, labels), keep_share=(len(rows) - 40.5) / len(rows)
    )
    actual = collect_sorted_rows(result_df, "doc_id", "log_weight", "selected")
    assert [doc_id for doc_id, _, selected in actual if not selected] == list(
        range(1_000, 1_040)
    )
    assert [
        log_weight for doc_id, log_weight, _ in actual if doc_id in (2_000, 2_001)
    ] == [0, 0] and len(actual) == len(rows)
    assert_conflicting_columns_preserved(result_df, "is_good")


def test_balanced_labels_on_mostly_clean_corpus_drop_no_high_quality_documents(spark):
    rng = Random(7)
    high_quality = [generate_text(rng, 150) for _ in range(900)]
    low_quality = [generate_text(rng, 100).replace(" ", "!!! ") for _ in range(100)]
    docs = make_documents_df(
        spark, [*enumerate(high_quality), *enumerate(low_quality, 1_000)]
    )
    labels = [
        (start_id + n, int(start_id == 0)) for start_id in (0, 1_000) for n in range(60)
    ]
    dropped_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            select_by_quality(docs, make_labels_df(spark, labels)).filter(
                "NOT selected"
            ),
            "doc_id",
        )
    ]
    assert min(dropped_ids) >= 1_000 and len(dropped_ids) > 0.8 * len(low_quality)


@pytest.mark.parametrize("k, selected", [(0, 0), (1, 3), (3, 3), (9, 3)])
def test_duplicate_rows_are_selected_or_rejected_together(spark, k, selected):
    result_df = importance_resample(
        make_documents_df(spark, [(1, "a")] * 3), make_documents_df(spark, []), k
    )
    assert result_df.filter("selected AND log_weight = 0").count() == selected


def test_empty_labels_select_all_and_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_rows(
        select_by_quality(
            make_documents_df(spark, [(1, "a"), (2, None)]), make_labels_df(spark, [])
        ),
        "selected",
    ) == [
        (True,),
        (True,),
    ]
    assert select_by_quality(
        make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()


def test_selection_agrees_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    result_df = select_by_quality(docs, labels.filter("doc_id % 3 != 0"))
    confusion_matrix = Counter(
        collect_sorted_rows(
            result_df.join(labels.filter("doc_id % 3 = 0"), "doc_id"),
            "quality",
            "selected",
        )
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_quality_selection_covers_every_sample_document(spark, sample_dir):
    keep_flags = [
        keep
        for _, keep in collect_sorted_rows(
            quality_selection(spark, sample_dir), "doc_id", "keep"
        )
    ]
    assert (
        len(keep_flags) == read_table(spark, sample_dir, "documents").count()
        and 0.8 < sum(keep_flags) / len(keep_flags) < 0.95
    )

"""Test the parity-sketch Jaccard join against brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from shelfmark.llm import queries, queries_sql
from shelfmark.llm.jaccard_join import drop_near_duplicates, jaccard_components
from shelfmark.llm.parity_sketch import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    compute_expected_components,
    make_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(3), "e"
        ).split()
    return " ".join(words)


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "0.99"])
def test_sets_at_threshold_share_more_keys_than_can_be_dropped(threshold):
    rng = np.random.default_rng(0)
    similarity = Similarity(1, Fraction(threshold))
    for union_size in [*range(2, 300), *rng.integers(300, 5_000, 50).tolist()]:
        diff_size = int(union_size * (1 - similarity.threshold))
        for offset in {0, diff_size // 2, diff_size} if diff_size else ():
            shingles = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
            left, right = np.sort(shingles[offset:]), np.sort(
                shingles[: union_size - diff_size + offset]
            )
            right_keys_by_band = {
                band: set(keys) for band, _, keys in similarity.keys(right)
            }
            assert any(
                len(right_keys_by_band.get(band, set()) & set(keys)) > max_dropped
                for band, max_dropped, keys in similarity.keys(left)
            )
            assert len(set(similarity.connect([left, right], probes=1))) == 1


def test_components_match_brute_force_on_clusters_chains_shared_passages_and_edge_cases(
    spark, either_join
):
    rng = Random(3)
    base_text = generate_text(rng, 100)
    shared_passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[base_text] * 20,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(120)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(3, 30))}" for _ in range(60)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-100::3]]
    texts += [
        " ".join(f"n{n}" for n in range(start, start + 47))
        for start in range(0, 100, 5)
    ]
    rows = [*zip(rng.sample(range(-500, 500), len(texts)), texts), (None, base_text)]
    rows += [(900, "x y"), (900, "z"), (901, "Z")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "fingerprint"
    )
    result_df = jaccard_components(
        docs, shingle_words=3, threshold=0.8, tile_shingles=3_000
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        compute_expected_components(rows, 3, "0.8")
    )


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(Random(4), 200)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, "other"),
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id")
        == [(None,), (2,), (7,), (8,), (9,)]
        and deduplicated_df.columns == docs.columns
    )
    assert_conflicting_columns_preserved(deduplicated_df, "component_id")


@pytest.mark.parametrize(
    "settings", [{"shingle_words": 0}, {"threshold": 0}, {"threshold": 1.5}]
)
def test_invalid_settings_raise_value_error(spark, settings):
    with pytest.raises(ValueError):
        jaccard_components(make_documents_df(spark, []), **settings)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents_df(spark, [])).isEmpty()


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)

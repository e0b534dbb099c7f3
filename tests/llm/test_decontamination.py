"""Test the FM-index and contamination search against a sliding-window reference. Benchmark items are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries, queries_sql
from shelfmark.llm.arrays import concat_ranges
from shelfmark.llm.decontamination import decontaminate, find_contamination
from shelfmark.llm.fm_index import FMIndex
from shelfmark.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

WORD_PATTERN = r"[a-z0-9\x80-\U0010FFFF]+"


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in items),
        "item_id bigint, text string",
    )


def compute_expected_contamination(
    doc_id: int | None, text: str | None, items: list[tuple], ngram_size: int
) -> dict:
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item, WORD_PATTERN)
        length = min(len(item), ngram_size)
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    span_bounds = zip(
        sorted(n for n in hit_positions if n - 1 not in hit_positions),
        sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions),
    )
    spans = [{"first": start, "end": end} for start, end in span_bounds]
    item_ids = sorted(map(str, matched_ids - {None}))
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "spans": spans,
        "item_ids": item_ids,
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=80), min_size=1, max_size=5),
    st.text("abcd", min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences_without_false_positives(texts, phrase):
    index = FMIndex(Words.split([" ".join(text).encode() for text in texts]))
    start_rows, counts = index.search(
        Words.split([" ".join(phrase).encode()]).hashes,
        np.array([0]),
        np.array([len(phrase)]),
    )
    expected = [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text))
        if text.startswith(phrase, offset)
    ]
    assert sorted(zip(*index.locate(concat_ranges(start_rows, counts)))) == expected


def test_contamination_matches_reference_with_small_shards_and_multiple_blocks(spark):
    rng = Random(5)
    items = [
        *enumerate(
            generate_text(rng, rng.randint(3, 12), vocabulary=9) for _ in range(12)
        )
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE."),
        (22, "ONE."),
        (None, "日本語"),
        (23, "b c"),
        (24, items[0][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 60, vocabulary=9) for _ in range(60)),
    ]
    texts += [f"{generate_text(rng, 30_000)} b-c", "b", "c"]
    rows = [*enumerate(texts), (3, "one"), (None, "one, one")]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        4,
        shard_bytes=2_000,
        block_bytes=300,
    )
    expected = pa.Table.from_pylist(
        [compute_expected_contamination(*row, items, 4) for row in rows]
    )
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_decontaminate_removes_spans_or_drops_documents_over_max_hit_share(spark):
    rows = [
        (1, "Été: WHAT is,\nthe answer? Nobody here can say for sure."),
        (2, "what is the answer"),
        (3, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "spans", "n_hit")
    benchmark = make_benchmark_df(spark, [(1, "What is the answer?")])
    assert collect_sorted_rows(decontaminate(docs, benchmark), "doc_id") == [(3,)]
    cleaned_df = decontaminate(docs, benchmark, max_hit_share=0.5)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "Été: ? Nobody here can say for sure."),
        (3, None),
    ]
    assert_conflicting_columns_preserved(cleaned_df, "spans", "n_hit")
    assert (
        get_executed_plan(decontaminate(docs, benchmark)).count("ArrowEvalPython") == 1
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(
        result_df, "n_words", "n_hit", "item_ids", "clean_text"
    ) == [(2, 0, [], "a b")]


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)

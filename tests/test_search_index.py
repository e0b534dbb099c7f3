"""Tests for persisting search indexes and reusing them in later searches."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelfmark.errors import MissingInputError
from shelfmark.operators import skew
from shelfmark.operators.keyword_index import Vocabulary
from shelfmark.operators.lookups import BROADCAST_SETTING
from shelfmark.plans.search_index import BookIndex, PassageIndex
from shelfmark.queries import search, search_sql
from shelfmark.sources.growing_table import UpsertTable
from shelfmark.sources.inputs import read_input
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [search.stored_index_search, search.dense_search_approx],
    ids=["hybrid", "approximate"],
)
def test_second_search_reuses_index_without_passages_or_file_changes(
    spark, odd_dir, tmp_path, folder, job
):
    first_result = job(spark, odd_dir, folder.uri).toArrow()
    files_before = set(Path(folder.uri).rglob("*"))
    questions_only_dir = write_tables(
        tmp_path / "later", test_questions=EDGE_CASE_TABLES["test_questions"]
    )
    assert_same_rows(job(spark, questions_only_dir, folder.uri), first_result)
    assert set(Path(folder.uri).rglob("*")) == files_before


def test_missing_or_incomplete_index_raises(spark, odd_dir, folder):
    questions_df = read_input(spark, odd_dir, "test_questions")
    with pytest.raises(MissingInputError):
        PassageIndex(folder).search(questions_df)
    (folder / "version=1" / "terms").make_folder()
    with pytest.raises(MissingInputError, match="lacks collection"):
        PassageIndex(folder).search(questions_df)


def test_weekly_search_is_point_in_time_correct_after_crash_recovery(
    spark, tmp_path, folder, monkeypatch
):
    monday = NOON.replace(hour=0)
    timestamps = [
        monday - timedelta(microseconds=1),
        monday,
        monday + timedelta(days=20),
    ]
    docs = [
        doc | {"written_at": timestamps[n % 3]}
        for n, doc in enumerate(EDGE_CASE_TABLES["book_texts"])
    ]
    docs += [
        docs[n] | {"doc_id": 10**6 + n, "written_at": timestamps[2], "doc_text": None}
        for n in (0, 3, 6)
    ]
    questions = EDGE_CASE_TABLES["test_questions"]
    data_dir = write_tables(tmp_path / "all", book_texts=docs, test_questions=questions)
    search_calls = []
    original_search = BookIndex.search

    def fail_on_second_search(*args):
        search_calls.append(args)
        if len(search_calls) == 2:
            raise ConnectionError("The application was killed.")
        return original_search(*args)

    monkeypatch.setattr(BookIndex, "search", fail_on_second_search)
    with pytest.raises(ConnectionError):
        search.search_index_upkeep(spark, data_dir, folder.uri)
    results_df = search.search_index_upkeep(spark, data_dir, folder.uri)

    assert (
        len(search_calls) == 4
        and results_df.select("week_start").distinct().count() == 3
    )
    for cutoff, week in zip(timestamps, ("2026-08-31", "2026-09-07", "2026-09-21")):
        snapshot_docs = [doc for doc in docs if doc["written_at"] <= cutoff]
        snapshot_dir = write_tables(
            tmp_path / week, book_texts=snapshot_docs, test_questions=questions
        )
        expected = run_sql(search_sql.BOOK_SEARCH_RESULTS, snapshot_dir)
        assert_same_rows(
            results_df.filter(f"week_start = '{week}'").drop("week_start"), expected
        )


@pytest.fixture(
    params=[{}, {BROADCAST_SETTING: "0"}], ids=["few revisions", "many revisions"]
)
def as_if_large(spark, request):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"} | request.param
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_search_scans_stored_chunks_without_shuffle(
    spark, folder, as_if_large, monkeypatch
):
    index = BookIndex(folder)
    captured_dfs = []
    original_vocabulary_of = Vocabulary.of
    for batch, texts in enumerate(
        [{1: "tide", 2: "tide", 3: "dune", 4: "reef"}, {1: "palm", 2: None, 3: "tide"}]
    ):
        rows = (
            {
                "doc_id": 10 * batch + n,
                "book_id": n,
                "written_at": NOON,
                "doc_text": texts[n],
            }
            for n in texts
        )
        index.apply(make_df(spark, rows, "book_texts"), batch)
    monkeypatch.setattr(
        Vocabulary,
        "of",
        lambda term_counts_df: captured_dfs.append(term_counts_df)
        or original_vocabulary_of(term_counts_df),
    )
    results_df = index.search(
        make_df(spark, [{"question_id": 1, "question": "tide"}], "test_questions")
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(captured_dfs[0])
    assert collect_sorted_rows(results_df, "book_id", "chunk_id") == [
        (3, "doc_13_chunk_0")
    ]


def test_read_in_place_handles_duplicates_null_keys_and_hash_collisions(
    spark, folder, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "_KEY_HASHES", 1)
    table = UpsertTable(folder, "key")
    for write, version, keys in [
        (table.replace, 0, [1, 1, 2, 2, None]),
        (table.upsert, 1, [1, 3, None]),
    ]:
        write(
            make_df(
                spark,
                ({"key": key, "version": version} for key in keys),
                "version int, key bigint",
            )
        )
    current_df = table.read_in_place()
    assert current_df.columns == table.read().columns
    assert collect_sorted_rows(current_df, "key", "version") == [
        (None, 0),
        (None, 1),
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 1),
    ]

"""End-to-end pipeline tests covering stage failures, crash recovery and idempotent reruns."""

from datetime import date
from pathlib import PurePath
from uuid import UUID

import pytest

from shelfmark.errors import EmptyInputError
from shelfmark.locations import Location
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.queries import layers, runs, runs_sql, updates, updates_sql
from shelfmark.queries.shared_sql import ACCEPTED, FIELDS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    make_raw_book,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ASKS = [{"ask_id": 1, "question": "How many Arabic Science books are available?"}]


def submissions(*books: dict) -> list[dict]:
    return [
        make_raw_book(submission_id=n, load_no=1, book_id=str(n), isbn=str(n)) | book
        for n, book in enumerate(books, 1)
    ]


def stages(report_df) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            report_df, "stage_no", "stage", "status", "amount"
        )
    ]


def test_successful_run_completes_all_stages(spark, tmp_path, folder):
    books = submissions(
        {"category": "History"},
        {"isbn": "1", "submission_date": "2026-9- 8"},
        {},
        {"title": ""},
    )
    report_df = runs.staged_run(
        spark,
        write_tables(tmp_path, submissions=books, reader_questions=ASKS),
        folder.uri,
    )

    assert stages(report_df) == [
        ("ingestion", "COMPLETE", 3),
        ("lakehouse", "COMPLETE", 2),
        ("quality_gate", "COMPLETE", 6),
        ("retrieval", "COMPLETE", 1),
    ]
    lakehouse = Lakehouse(folder)
    assert collect_sorted_rows(
        lakehouse.silver.read(), "book_id", "submission_date"
    ) == [(2, date(2026, 9, 8)), (3, date(2026, 9, 7))]
    assert collect_sorted_rows(lakehouse.answers.read(), "answer") == [
        ("The Science category contains 2 books in Arabic.",)
    ]
    run_ids = [run_id for (run_id,) in collect_sorted_rows(report_df, "run_id")]
    assert len(set(map(UUID, run_ids))) == 4
    expected_events = [
        (run_id, event_type)
        for run_id in run_ids
        for event_type in ("COMPLETE", "START")
    ]
    assert (
        collect_sorted_rows(lakehouse.run_log.events(), "run_id", "event_type")
        == expected_events
    )


def test_failed_quality_gate_skips_retrieval(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        submissions=submissions({}, {"publication_year": "1446"}),
        reader_questions=ASKS,
    )
    report_df = runs.staged_run(spark, data_dir, folder.uri)
    assert stages(report_df)[2:] == [
        ("quality_gate", "FAIL", 5),
        ("retrieval", "SKIPPED", None),
    ]
    lakehouse = Lakehouse(folder)
    assert (
        not lakehouse.answers.location.exists()
        and not lakehouse.collection.location.exists()
    )


def test_ingestion_fails_when_no_records_are_accepted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, submissions=submissions({"isbn": ""}), reader_questions=ASKS
    )
    assert [status for _, status, _ in stages(runs.staged_run(spark, data_dir))] == [
        "FAIL"
    ] + ["SKIPPED"] * 3


def test_resume_quarantines_invalid_records_and_skips_completed_stages(
    spark, tmp_path, folder
):
    books = submissions({}, {"isbn": "x"}, {"isbn": "x", "publication_year": "1446"})
    runs.staged_run_resume(
        spark,
        write_tables(tmp_path, submissions=books, reader_questions=ASKS),
        folder.uri,
    )
    lakehouse = Lakehouse(folder)
    assert collect_sorted_rows(
        lakehouse.quarantine.read(), "book_id", "broken_checks"
    ) == [(3, ["publication_year_reasonable"])]
    assert collect_sorted_rows(lakehouse.silver.read(), "book_id") == [(1,)]
    assert (
        lakehouse.topic.read().count(),
        lakehouse.bronze.version(),
        lakehouse.answers.read().count(),
    ) == (3, 1, 1)


def test_retrieval_fails_when_repair_quarantines_all_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        submissions=submissions({"publication_year": "1446"}),
        reader_questions=ASKS,
    )
    assert collect_sorted_rows(
        runs.staged_run_resume(spark, data_dir).filter("attempt = 2")
    ) == [
        (2, "quality_gate", "COMPLETE", 6),
        (2, "repair", "COMPLETE", 1),
        (2, "retrieval", "FAIL", 0),
    ]


def test_rebuild_raises_on_empty_input_and_records_failure_in_lineage(
    spark, tmp_path, folder
):
    with pytest.raises(EmptyInputError):
        layers.lakehouse_rebuild(
            spark, write_tables(tmp_path, submissions=[]), folder.uri
        )
    assert collect_sorted_rows(Lakehouse(folder).run_log.events(), "event_type") == [
        ("FAIL",),
        ("START",),
    ]


def test_full_refresh_merges_updates_when_no_records_are_accepted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        submissions=submissions({"isbn": ""}),
        book_updates=EDGE_CASE_TABLES["book_updates"],
    )
    assert_same_rows(
        runs.full_refresh_with_updates(spark, data_dir),
        run_sql(runs_sql.REFRESHED_GOLD, data_dir),
    )


def test_bronze_appends_each_load_once_and_preserves_earlier_loads(
    spark, tmp_path, folder
):
    early_rows, late_rows = (
        [
            row
            for row in EDGE_CASE_TABLES["submissions"]
            if (row["load_no"] < 4) == is_early
        ]
        for is_early in (True, False)
    )
    initial_snapshot = layers.bronze_append(
        spark, write_tables(tmp_path, submissions=early_rows), folder.uri
    ).toArrow()
    bronze_df = layers.bronze_append(
        spark, write_tables(tmp_path, submissions=late_rows), folder.uri
    )

    accepted_sql = (
        f"WITH {ACCEPTED} SELECT submission_id, load_no, {FIELDS} FROM accepted"
    )
    assert_same_rows(
        bronze_df.drop("ingestion_time"), run_sql(accepted_sql, str(tmp_path))
    )
    assert_same_rows(bronze_df.filter("load_no < 4"), initial_snapshot)
    load_numbers, ingestion_times = zip(
        *collect_sorted_rows(bronze_df.select("load_no", "ingestion_time").distinct())
    )
    assert load_numbers == (1, 2, 4) and list(ingestion_times) == sorted(
        ingestion_times
    )


@pytest.mark.parametrize(
    "job, sql, dies_before",
    [
        (updates.silver_merge, updates_sql.MERGED_SILVER, "silver/*-updates-3"),
        (
            updates.incremental_load_merge,
            updates_sql.GOLD_AFTER_EACH_LOAD,
            "bronze/*-loads-2",
        ),
        (
            updates.incremental_load_merge,
            updates_sql.GOLD_AFTER_EACH_LOAD,
            "silver/*-loads-4",
        ),
        (
            updates.incremental_load_merge,
            updates_sql.GOLD_AFTER_EACH_LOAD,
            "gold/version=3",
        ),
        (
            updates.incremental_load_merge,
            updates_sql.GOLD_AFTER_EACH_LOAD,
            "gold_by_load/load_no=2",
        ),
    ],
    ids=[
        "between batches",
        "in bronze",
        "in silver",
        "in gold",
        "in the history of gold",
    ],
)
def test_interrupted_merge_resumes_from_last_commit(
    spark, odd_dir, folder, monkeypatch, job, sql, dies_before
):
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> None:
        if PurePath(target.uri).match(dies_before):
            raise ConnectionError("The application was killed.")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "move_to", failing_move_to)
        job(spark, odd_dir, folder.uri)
    for _ in range(2):
        assert_same_rows(job(spark, odd_dir, folder.uri), run_sql(sql, odd_dir))

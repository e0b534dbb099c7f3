"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from shelfmark.queries import lineage, submissions, updates
from tests.support import (
    at,
    make_raw_book,
    collect_sorted_rows,
    make_typed_book,
    write_tables,
)


def write_tables_with_updates(folder) -> str:
    landed_books = [
        make_typed_book(record_id=n, ingestion_time=at(0), book_id=book_id)
        for n, book_id in enumerate([1, 2, None])
    ]
    batch_book_pairs = [
        (1, 1),
        (1, 3),
        (1, None),
        (1, None),
        (2, 2),
        (2, 4),
        (2, 4),
        (3, 3),
        (3, 4),
    ]
    book_updates = [
        make_typed_book(
            update_id=n,
            batch_no=batch_no,
            issued_at=at(-n),
            book_id=book_id,
            title=f"u{n}",
        )
        for n, (batch_no, book_id) in enumerate(batch_book_pairs)
    ]
    return write_tables(folder, landed_books=landed_books, book_updates=book_updates)


def test_strict_merge_skips_batch_with_duplicate_keys_and_applies_later_batches(
    spark, tmp_path
):
    assert collect_sorted_rows(
        updates.silver_merge_strict(spark, write_tables_with_updates(tmp_path)),
        "book_id",
        "title",
        "batch_no",
    ) == [
        (None, "u2", 1),
        (None, "u3", 1),
        (1, "u0", 1),
        (2, "Tides", None),
        (3, "u7", 3),
        (4, "u8", 3),
    ]


def test_merge_metrics_compare_each_batch_with_prior_table_state(spark, tmp_path):
    metrics = collect_sorted_rows(
        updates.merge_metrics(spark, write_tables_with_updates(tmp_path))
    )
    assert metrics == [(1, 4, 1, 3, 0, 5), (2, 3, 1, 1, 1, 6), (3, 2, 2, 0, 0, 6)]


def test_scorecard_deduplicates_book_ids_numerically_and_breaks_worst_field_ties_by_field_order(
    spark, tmp_path
):
    records = [
        {},
        {"book_id": "1.0"},
        {"language": "French"},
        {"title": " "},
        {"publisher_name": "Sound"},
    ]
    records.append({"publisher_name": None})
    data_dir = write_tables(
        tmp_path,
        submissions=[
            make_raw_book(submission_id=n, **row) for n, row in enumerate(records)
        ],
    )
    columns = "publisher_name submitted rejected rejected_share accepted_books worst_field worst_field_count".split()
    assert collect_sorted_rows(
        submissions.publisher_scorecard(spark, data_dir), *columns
    ) == [
        (None, 1, 1, 1.0, 0, "publisher_name", 1),
        ("Dune Press", 4, 2, 0.5, 1, "title", 1),
        ("Sound", 1, 0, 0.0, 1, None, 0),
    ]


def test_flow_audit_assigns_first_matching_verdict_using_latest_counts(spark, tmp_path):
    counts_by_verdict = {
        "ok": (5, 4, 1),
        "count_mismatch": (6, 4, 1),
        "gold_empty": (6, 4, 0),
        "silver_exceeds_bronze": (3, 4, 0),
    }
    counts_by_verdict["incomplete"] = ('"5"', 9, 0)
    events = []
    for flow_id, counts in enumerate(counts_by_verdict.values()):
        ingestion_runs = [
            ("ingestion", '{"recordCount": 99}'),
            ("ingestion", '{"recordCount": 5}'),
        ]
        for job, facets in [
            *ingestion_runs,
            ("lakehouse", '{"bronze": %s, "silver": %s, "gold": %s}' % counts),
        ]:
            event = {
                "event_id": len(events),
                "event_time": at(0),
                "event_type": "COMPLETE",
            }
            events.append(
                event | {"flow_id": flow_id, "job_name": job, "facets": facets}
            )
    audit_df = lineage.flow_count_audit(
        spark, write_tables(tmp_path, run_events=events)
    )
    assert collect_sorted_rows(audit_df, "flow_id", "verdict") == list(
        enumerate(counts_by_verdict)
    )

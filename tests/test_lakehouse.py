"""Integration tests for jobs that run in sequence against the same lakehouse."""

from pathlib import Path

import pytest

from shelfmark.cli import main
from shelfmark.errors import MissingInputError
from shelfmark.plans import upkeep
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.queries import layers, runs, upkeep_sql
from shelfmark.queries.shared_sql import WORD_PATTERN
from shelfmark.queries.upkeep import (
    lakehouse_cleanup,
    shared_lakehouse_run,
    stored_lakehouse_audit,
)
from tests.support import (
    assert_same_rows,
    at,
    make_raw_book,
    collect_sorted_rows,
    run_sql,
    make_typed_book,
    write_tables,
)


def list_layer_files(lakehouse: Lakehouse) -> set[Path]:
    return {
        path
        for table in lakehouse.tables.values()
        for path in Path(table.location.uri).rglob("*.parquet")
    }


def test_merge_propagates_to_lookup_and_gold_and_to_answers_after_gate_passes(
    spark, tmp_path, folder, capsys
):
    books = [
        make_raw_book(submission_id=n, book_id=key, isbn=str(n))
        for n, key in enumerate(["46", "46", "47"])
    ]
    updates = [
        make_typed_book(book_id=46, category="Poetry"),
        make_typed_book(book_id=48, language="French"),
    ]
    updates = [
        update | {"update_id": n, "batch_no": 1, "issued_at": at(0)}
        for n, update in enumerate(updates)
    ]
    data_dir = write_tables(tmp_path, submissions=books, book_updates=updates)
    lakehouse = Lakehouse(folder)

    def run_cli(command: str, *args: str) -> tuple[int, str]:
        return main([command, folder.uri, *args], spark), "".join(capsys.readouterr())

    layers.lakehouse_rebuild(spark, data_dir, folder.uri)
    assert run_cli("ask", "Any books?")[0] == 1
    assert [
        run_cli(*argv)[0] for argv in (["gate"], ["merge", data_dir], ["recount"])
    ] == [0, 0, 0]
    assert run_cli("lookup", "46")[1].count("Poetry") == 2
    assert collect_sorted_rows(lakehouse.gold.read()) == [
        ("Poetry", "Arabic", 2),
        ("Science", "Arabic", 1),
        ("Science", "French", 1),
    ]
    assert "Gold has changed" in run_cli("ask", "Any books?")[1]
    assert [
        run_cli(*argv)[0]
        for argv in (["gate"], ["ask", "Any books?"], ["repair"], ["gate"])
    ] == [1, 1, 0, 0]
    assert (
        "holds 2 books in the Poetry category"
        in run_cli("ask", "How many Poetry books are there?")[1]
    )
    assert collect_sorted_rows(
        lakehouse.quarantine.read(), "book_id", "broken_checks"
    ) == [(48, ["language_valid"])]
    assert (lakehouse.bronze.version(), run_cli("audit")[0], run_cli("tidy")[0]) == (
        1,
        0,
        0,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_shared_run_gates_each_state_and_answers_all_questions_from_final_state(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = shared_lakehouse_run(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("answer_count"), run_sql(upkeep_sql.GOLD_BY_STATE, data_dir)
    )
    question_count = run_sql(
        f"FROM reader_questions WHERE regexp_matches(question, {WORD_PATTERN})",
        data_dir,
    ).num_rows
    assert dict(actual.to_pandas().groupby("state").answer_count.sum()) == {
        "built": 0,
        "merged": 0,
        "repaired": question_count,
    }


def test_audit_leaves_layers_unchanged_and_reports_missing_layer(
    spark, odd_dir, folder
):
    lakehouse = Lakehouse(folder)
    with pytest.raises(MissingInputError, match="gold"):
        upkeep.audit_layers(lakehouse)
    first_audit = stored_lakehouse_audit(spark, odd_dir, folder.uri).toArrow()
    files_before = list_layer_files(lakehouse)
    assert_same_rows(upkeep.audit_layers(lakehouse), first_audit)
    assert (
        list_layer_files(lakehouse) == files_before
        and lakehouse.gate_decision.read().first().total_checks == 6
    )


def test_cleanup_retains_only_current_rows_and_is_idempotent(spark, odd_dir, folder):
    expected = run_sql(upkeep_sql.ROW_COUNTS_BY_LAYER, odd_dir)
    report_df = lakehouse_cleanup(spark, odd_dir, folder.uri)
    assert_same_rows(report_df.select(expected.column_names), expected)
    file_counts = collect_sorted_rows(
        report_df.selectExpr("layer", "files_before > 1", "files_after").distinct()
    )
    assert file_counts == [("bronze", True, 1), ("gold", False, 1), ("silver", True, 1)]

    files_before = list_layer_files(Lakehouse(folder))
    assert_same_rows(
        lakehouse_cleanup(spark, odd_dir, folder.uri).select(expected.column_names),
        expected,
    )
    assert list_layer_files(Lakehouse(folder)) == files_before

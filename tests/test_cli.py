"""End-to-end tests for the command-line interface."""

import csv

import pytest

from shelfmark.catalog import discover_jobs
from shelfmark.cli import main
from shelfmark.schemas import BOOK_FIELDS, STAGES
from tests.support import make_raw_book, write_tables


def test_csv_flow_resumes_after_quality_gate_failure_and_answers_question(
    spark, tmp_path, capsys
):
    csv_path = tmp_path / "books.csv"
    lakehouse_dir = str(tmp_path / "lakehouse")
    with csv_path.open("w", newline="") as file:
        writer = csv.DictWriter(file, BOOK_FIELDS)
        writer.writeheader()
        writer.writerows([make_raw_book(), make_raw_book(isbn="2", category="Poetry")])
        writer.writerow(make_raw_book(isbn="3", publication_year="1446"))
    flow_args = [
        "flow",
        lakehouse_dir,
        "--csv",
        str(csv_path),
        "--question",
        "Any Poetry books?",
    ]

    assert main(flow_args, spark) == 1
    assert "Quality Gate failed: 5 of 6 checks passed." in capsys.readouterr().err
    assert main([*flow_args, "--resume"], spark) == 0
    assert main(["ask", lakehouse_dir, "How many Poetry books are there?"], spark) == 0
    assert (
        "holds 1 books in the Poetry category, mostly in Arabic."
        in capsys.readouterr().out
    )


def test_job_accepts_parameters_and_writes_result(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        main(["bronze_preview", odd_dir, "--rows", "2", "--result", result_path], spark)
        == 0
    )
    assert spark.read.parquet(result_path).count() == 2


def test_reports_missing_source_without_traceback(spark, tmp_path, capsys):
    assert (
        main(
            ["publish", str(tmp_path / "lakehouse"), str(tmp_path / "absent.csv")],
            spark,
        )
        == 1
    )
    assert "There is no CSV source" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_jobs())


def test_stages_run_individually_and_stop_at_failed_quality_gate(
    spark, tmp_path, capsys
):
    books = [
        make_raw_book(submission_id=1),
        make_raw_book(submission_id=2, isbn="2", publication_year="1446"),
    ]
    flow_args = [
        "flow",
        str(tmp_path / "lakehouse"),
        "--data-dir",
        write_tables(tmp_path, submissions=books),
    ]
    flow_args += ["--question", "Any Science books?"]

    assert [main([*flow_args, "--stage", stage], spark) for stage in STAGES] == [
        0,
        0,
        1,
        1,
    ]
    assert "retrieval cannot run before quality_gate" in capsys.readouterr().err
    assert main([*flow_args, "--stage", "lakehouse"], spark) == 0
    assert [
        path.name for path in (tmp_path / "lakehouse" / "silver").glob("part=*")
    ] == ["part=000000001-start-1"]
    assert main(["history", str(tmp_path / "lakehouse")], spark) == 0
    stdout = capsys.readouterr().out
    assert (stdout.count("COMPLETE"), stdout.count("FAIL")) == (2, 1)


def test_inspect_shows_schema_inference_reads_isbn_as_numeric(spark, tmp_path, capsys):
    csv_path = tmp_path / "books.csv"
    csv_path.write_text("isbn,submission_date\n0123456789012,2026-09-07\n")
    assert main(["inspect", str(csv_path)], spark) == 0
    stdout = capsys.readouterr().out
    assert "isbn: long" in stdout and "submission_date: date" in stdout


def test_error_names_missing_input_table(spark, tmp_path, capsys):
    assert main(["run_pairing", str(tmp_path)], spark) == 1
    assert "run_events.parquet" in capsys.readouterr().err

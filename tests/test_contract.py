"""Tests for data contract validation and the accepted and rejected output files. Invalid values are synthetic."""

import csv
from pathlib import Path

import pytest

from shelfmark.errors import MissingColumnsError
from shelfmark.operators.contract import BOOK_CONTRACT, build_book_contract
from shelfmark.operators.faults import Fault, inject_faults
from shelfmark.plans.ingestion import split_submissions
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.queries.submissions import approx_gold_counts, rejected_books_export
from shelfmark.queries.submissions_sql import VALIDATION_RESULTS
from shelfmark.schemas import BOOK_FIELDS, RAW_BOOK_SCHEMA
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_df,
    get_executed_plan,
    make_raw_book,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

NUMBERED_BOOK_SCHEMA = f"number int, {RAW_BOOK_SCHEMA}"

VALID_VALUES = {
    "book_id": ["1", "+12", "12.0", "12.000", "  7 ", "007", "9223372036854775807"],
    "isbn": [" ", "x"],
    "title": ["x", " x ", "\u200b", "كتاب"],
    "author": [""],
    "language": ["Arabic", "English"],
    "publication_year": ["2026", "1446", "-5", "0", "2020.0", "-2147483648"],
    "submission_date": [
        "2026-7-2",
        "2026-01- 5",
        "0001-01-01",
        "2024-02-29",
        "1582-10-10",
        "9999-12-31",
    ],
}
INVALID_VALUES = {
    "book_id": [
        None,
        "",
        "0",
        "-0",
        "-1",
        "2.5",
        "12.",
        ".0",
        "1e3",
        "1_000",
        "٣",
        "\t1",
        "1\n",
        str(2**63),
    ],
    "isbn": [None, ""],
    "title": [None, "", " \t\n", "\u00a0\u2003\u0085"],
    "author": [None],
    "language": [None, "French", "arabic", "Arabic "],
    "publication_year": [None, "2027", "20x0", "-2147483649"],
    "submission_date": [
        *(
            None,
            "",
            "2026/15/40",
            "2026-02-30",
            "2026-13-01",
            "0000-01-01",
            "26-01-01",
            "2026- 1-05",
            "2026-01- 15",
        ),
        *(
            " 2026-01-05",
            "2026-01-05 ",
            "2026-01-05\n",
            "2026-01-05T00",
            "2026-01",
            "1500-02-29",
            "2026-01-00",
        ),
    ],
}


@pytest.mark.parametrize(
    "values, passes",
    [(VALID_VALUES, True), (INVALID_VALUES, False)],
    ids=["passing", "failing"],
)
def test_validates_each_field_independently(spark, values, passes):
    cases = [
        (field, value)
        for field, field_values in values.items()
        for value in field_values
    ]
    df = make_df(
        spark,
        (
            make_raw_book(number=n, **{field: value})
            for n, (field, value) in enumerate(cases)
        ),
        NUMBERED_BOOK_SCHEMA,
    )
    validation_results = collect_sorted_rows(
        BOOK_CONTRACT.judge(df), "number", "accepted", "failed_fields"
    )
    actual = {
        cases[number]: (accepted, failed_fields)
        for number, accepted, failed_fields in validation_results
    }
    assert actual == {case: (passes, "" if passes else case[0]) for case in cases}


def test_reports_every_invalid_field_with_reason(spark):
    record = make_raw_book(
        number=1,
        book_id="x",
        isbn=None,
        title=" ",
        language="French",
        publication_year="2050",
    )
    df = make_df(spark, [record], NUMBERED_BOOK_SCHEMA)
    assert collect_sorted_rows(
        BOOK_CONTRACT.errors(df), "field", "kind", "raw_value", "message"
    ) == [
        ("book_id", "type", "x", None),
        ("isbn", "missing", None, None),
        ("language", "rule", "French", "Language must be Arabic or English."),
        (
            "publication_year",
            "rule",
            "2050",
            "Publication year cannot be in the future.",
        ),
        ("title", "rule", " ", "Title cannot be empty."),
    ]


def test_accepted_casts_numeric_fields_and_preserves_strings(spark):
    df = make_df(
        spark,
        [make_raw_book(book_id=" +12.0", isbn=" 007", submission_date="2026-9- 8")],
        RAW_BOOK_SCHEMA,
    )
    accepted_df = BOOK_CONTRACT.accepted(df)
    actual = collect_sorted_rows(
        accepted_df, "book_id", "isbn", "publication_year", "submission_date"
    )
    assert actual == [(12, " 007", 2020, "2026-9- 8")]


def test_current_year_is_configurable(spark):
    df = make_df(spark, [make_raw_book(publication_year="2030")], RAW_BOOK_SCHEMA)
    assert [
        build_book_contract(year).accepted(df).count() for year in (2029, 2030)
    ] == [0, 1]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="isbn, language"):
        BOOK_CONTRACT.judge(
            make_df(spark, [], RAW_BOOK_SCHEMA).drop("language", "isbn")
        )


def test_validation_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        BOOK_CONTRACT.judge(
            make_df(spark, [make_raw_book()], RAW_BOOK_SCHEMA).checkpoint(eager=False)
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_rejects_only_records_with_injected_faults(spark, folder):
    valid_df = make_df(
        spark,
        (make_raw_book(number=number) for number in range(100)),
        NUMBERED_BOOK_SCHEMA,
    )
    fault_values = {
        "isbn": None,
        "title": "",
        "language": "French",
        "publication_year": "2050",
        "submission_date": "2026/15/40",
    }
    faults = [
        Fault(field, value, valid_df.number == number)
        for number, (field, value) in enumerate(fault_values.items())
    ]
    lakehouse = Lakehouse(folder)

    counts = split_submissions(
        inject_faults(valid_df, faults), lakehouse.accepted, lakehouse.rejected
    )

    assert (counts.accepted, counts.rejected) == (95, 5)
    rejected = []
    for path in Path(lakehouse.rejected.current_folder().uri).glob("*.csv"):
        with path.open(newline="") as file:
            rejected += csv.DictReader(file)
    assert sorted(row["injected_field"] for row in rejected) == sorted(fault_values)
    assert all(row["error"].startswith(row["injected_field"]) for row in rejected)


def test_rejected_records_round_trip_through_csv(spark, odd_dir, tmp_path):
    validation_results = run_sql(VALIDATION_RESULTS, odd_dir).to_pylist()
    failed_fields_by_id = {
        row["submission_id"]: row["failed_fields"]
        for row in validation_results
        if not row["accepted"]
    }
    columns = ["submission_id", *BOOK_FIELDS]
    expected = [
        tuple(row[name] for name in columns)
        for row in EDGE_CASE_TABLES["submissions"]
        if row["submission_id"] in failed_fields_by_id
    ]

    rejected_books_export(spark, odd_dir, str(tmp_path))
    exported_df = rejected_books_export(spark, odd_dir, str(tmp_path))

    assert collect_sorted_rows(exported_df, *columns) == expected
    for submission_id, error in collect_sorted_rows(
        exported_df, "submission_id", "error"
    ):
        assert all(
            f"{field}:" in error
            for field in failed_fields_by_id[submission_id].split(",")
        )


def test_approx_distinct_counts_are_within_five_percent(spark, odd_dir, tmp_path):
    books = [
        make_raw_book(submission_id=n, isbn=str(n % 30_000), author=None)
        for n in range(45_000)
    ]
    exact_counts_sql = """SELECT category, language, count(*), count(DISTINCT isbn), count(DISTINCT author)
               FROM submissions GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
    for data_dir in (odd_dir, write_tables(tmp_path, submissions=books)):
        expected = zip(
            *(
                column.to_pylist()
                for column in run_sql(exact_counts_sql, data_dir).columns
            )
        )
        for actual_row, expected_row in zip(
            collect_sorted_rows(approx_gold_counts(spark, data_dir)),
            expected,
            strict=True,
        ):
            assert actual_row[:3] == expected_row[:3]
            assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=0)

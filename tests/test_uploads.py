"""Tests for CSV uploads, using Python's csv module as the reference parser. The malformed files are synthetic."""

import csv
import io
from pathlib import Path
from random import Random

import pytest

from shelfmark.errors import CountMismatchError
from shelfmark.locations import Location
from shelfmark.operators.uploads import infer_column_types, read_records
from shelfmark.plans.uploads import append_conforming_files
from shelfmark.queries.uploads import uploads_to_gold
from shelfmark.schemas import BOOK_FIELDS
from shelfmark.sources.tables import BatchTable, SnapshotTable
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import VALID_BOOK, make_df, collect_sorted_rows

HEADER = ",".join(BOOK_FIELDS)
RECORD = ",".join(VALID_BOOK.values())


def make_upload_files_df(spark, *csv_texts):
    return make_df(
        spark,
        (
            {"file_id": file_id, "csv_text": csv_text}
            for file_id, csv_text in enumerate(csv_texts)
        ),
        "upload_files",
    )


def parse_expected_records(csv_texts) -> list[tuple]:
    expected = []
    for file_id, csv_text in enumerate(csv_texts):
        lines = io.StringIO((csv_text or "").removeprefix("\ufeff"), newline="")
        header, *records = [cells for cells in csv.reader(lines) if cells] or [[]]
        for record_no, cells in enumerate(records, 1):
            padded = cells + [""] * len(header)
            values = (
                padded[header.index(name)] or None if name in header else None
                for name in BOOK_FIELDS
            )
            expected.append((file_id, record_no, len(cells) == len(header), *values))
    return expected


def read(spark, csv_texts) -> list[tuple]:
    return collect_sorted_rows(
        read_records(make_upload_files_df(spark, *csv_texts)),
        "file_id",
        "record_no",
        "well_formed",
        *BOOK_FIELDS,
    )


def test_read_records_matches_stdlib_csv_reader(spark):
    csv_texts = [file["csv_text"] for file in EDGE_CASE_TABLES["upload_files"]]
    csv_texts += [
        '\ufeff"isbn",title\r\n\r\n"","a ""b"",\r\n\r\nc"\r\n,\n"""",\\',
        'title\n \n\n""\nlast',
    ]
    assert read(spark, csv_texts) == parse_expected_records(csv_texts)


def test_read_records_matches_stdlib_csv_reader_on_random_cells(spark):
    rng = Random(2)

    def make_random_cell() -> str:
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\\", " ", "a", "ك", "📚"], k=rng.randrange(4)
            )
        )

    def make_random_csv() -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows(
            [
                ["isbn", "title"],
                *(
                    [make_random_cell() for _ in range(rng.randrange(4))]
                    for _ in range(5)
                ),
            ]
        )
        return buffer.getvalue()

    csv_texts = [make_random_csv() for _ in range(2_000)]
    assert read(spark, csv_texts) == parse_expected_records(csv_texts)


def test_large_file_preserves_all_records_in_order(spark):
    csv_texts = [
        "isbn,title\n" + "".join(f'{n},"{"long, " * 30}\n{n}"\n' for n in range(9_000)),
        "isbn\n1",
    ]
    assert read(spark, csv_texts) == parse_expected_records(csv_texts)


def test_malformed_quoting_does_not_affect_other_files(spark):
    valid_csv = f"{HEADER}\n{RECORD}"
    actual = read(
        spark,
        [
            valid_csv,
            f'{HEADER}\n"never closed,{RECORD}\n{RECORD}',
            f'{HEADER}\n"a"b"c,"',
            valid_csv,
        ],
    )
    assert [row[1:] for row in actual if row[0] in (0, 3)] == [
        (1, True, *VALID_BOOK.values())
    ] * 2


def test_infers_narrowest_compatible_type_per_column(spark):
    columns = {
        "int": ["007", "-2147483648"],
        "bigint": ["1", "2147483648"],
        "double": ["9223372036854775808", "1.5e-3"],
        "date": ["2026-01-05", ""],
        "boolean": ["TRUE", "false"],
        "string": ["2026-1-5", "2026-01-05"],
    }
    csv_text = "\n".join(
        ",".join(cells) for cells in [columns, *zip(*columns.values())]
    )
    inferred = collect_sorted_rows(
        infer_column_types(make_upload_files_df(spark, csv_text)),
        "column_name",
        "inferred_type",
    )
    assert inferred == sorted((name, name) for name in columns)


def test_nonconforming_file_appends_no_rows(spark, folder):
    csv_by_outcome = {
        "appended": f"{HEADER}\n{RECORD}\n{RECORD}",
        "empty": HEADER,
        "extra_column": f"{HEADER},note\n{RECORD},x",
        "missing_column": "book_id\n1",
        "bad_record": f"{HEADER}\n{RECORD}\n1,2",
        "wrong_type": f"{HEADER}\n{RECORD}\nx{RECORD}",
    }
    table = BatchTable(folder)
    report_df = append_conforming_files(
        make_upload_files_df(spark, *csv_by_outcome.values()), table
    )
    assert collect_sorted_rows(report_df) == [
        (n, outcome, 2 * (outcome == "appended"))
        for n, outcome in enumerate(csv_by_outcome)
    ]
    assert (
        collect_sorted_rows(table.read(), "book_id", "isbn")
        == [(1, VALID_BOOK["isbn"])] * 2
    )


def test_reported_append_count_must_match_stored_batch(spark, folder):
    table = BatchTable(folder)
    csv_text = f"{','.join(VALID_BOOK)}\n{','.join(VALID_BOOK.values())}"
    for _ in range(2):
        assert collect_sorted_rows(
            append_conforming_files(
                make_upload_files_df(spark, csv_text), table, batch=1
            )
        ) == [(0, "appended", 1)]
    with pytest.raises(CountMismatchError):
        append_conforming_files(
            make_upload_files_df(spark, csv_text, csv_text), table, batch=1
        )


def test_every_uploaded_record_is_loaded_or_quarantined_with_reason(
    spark, odd_dir, tmp_path: Path
):
    loaded_count = uploads_to_gold(spark, odd_dir, str(tmp_path)).first().bronze_count
    root = Location(spark, str(tmp_path))
    rejected_files_df, rejected_records_df = (
        SnapshotTable(root / name).read()
        for name in ("refused_files", "refused_records")
    )
    rejected_file_record_count = sum(
        count for (count,) in collect_sorted_rows(rejected_files_df, "record_count")
    )
    uploaded_count = len(
        parse_expected_records(
            file["csv_text"] for file in EDGE_CASE_TABLES["upload_files"]
        )
    )
    assert (
        loaded_count
        + rejected_records_df.filter("error != ''").count()
        + rejected_file_record_count
        == uploaded_count
    )

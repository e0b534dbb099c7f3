"""Tests for stored tables: schema enforcement, atomic writes, upserts and scratch space."""

from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from shelfmark.errors import (
    BatchOrderError,
    DuplicateKeyError,
    MissingInputError,
    SchemaMismatchError,
)
from shelfmark.locations import Location
from shelfmark.operators.merge import merge
from shelfmark.scratch import materialize, scratch_scope
from shelfmark.sources import folders
from shelfmark.sources.formats import CSV, JSON
from shelfmark.sources.growing_table import IncrementalTable, UpsertTable
from shelfmark.sources.tables import BatchTable, SnapshotTable
from tests.support import make_df, get_executed_plan, collect_sorted_rows


@pytest.fixture
def books(spark):
    return lambda *rows: make_df(
        spark,
        ({"id": key, "title": title} for key, title in rows),
        "id bigint, title string",
    )


def inject_failure(df, key: int):
    return df.withColumn(
        "title", when(col("id") == key, raise_error("broken")).otherwise(col("title"))
    )


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (["id", "title", "1 AS extra"], "extra is not declared"),
        (["id"], "title is missing"),
        (["string(id) AS id", "title"], "id is string, not bigint"),
        (["id", "title", "title"], "title is repeated"),
    ],
)
def test_append_rejects_schema_mismatch_and_leaves_table_unchanged(
    books, folder, columns, complaint
):
    BatchTable(folder).append(books((1, "a")))
    with pytest.raises(SchemaMismatchError, match=complaint):
        BatchTable(folder).append(books((2, "b")).selectExpr(*columns))
    assert collect_sorted_rows(BatchTable(folder).read()) == [(1, "a", 1)]


def test_append_accepts_reordered_columns_and_narrower_numeric_types(books, folder):
    table = BatchTable(folder)
    table.append(books((1, "a")))
    table.append(books((2, "b")).selectExpr("title", "int(id) AS id"))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "b", 2)]


def test_append_is_idempotent_per_batch(books, folder):
    table = BatchTable(folder, "load_no")
    assert [table.append(books((1, "a")), 5) for _ in range(2)] == [1, 0]
    assert table.append_batches(
        books((5, "again"), (7, "new")).withColumn("load_no", col("id"))
    ) == [7]
    assert collect_sorted_rows(table.read()) == [(1, "a", 5), (7, "new", 7)]


def test_failed_write_leaves_table_unchanged(spark, books, folder):
    table = SnapshotTable(folder)
    table.replace(books((1, "old")))
    with pytest.raises(PySparkException):
        table.replace(inject_failure(materialize(books((1, "new"), (2, "new"))), 2))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(folder.uri), "id", "title")
        == [(1, "old")]
    )


def test_retried_task_writes_and_counts_rows_exactly_once(spark, folder):
    def fail_during_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("The executor was lost.")
            yield batch

    table = BatchTable(folder)
    assert (
        table.append(
            spark.range(50_000, numPartitions=2).mapInArrow(
                fail_during_first_attempt, "id bigint"
            )
        )
        == 50_000
    )
    assert collect_sorted_rows(table.read(), "id") == [(n,) for n in range(50_000)]


def test_table_can_be_overwritten_from_itself_and_retains_one_snapshot(
    spark, books, folder
):
    table = SnapshotTable(folder)
    table.replace(books((1, "a"), (2, "b")))
    assert table.replace(table.read().filter("id = 2")) == 1
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert collect_sorted_rows(spark.read.parquet(folder.uri), "id", "title") == [
        (2, "b")
    ]


@pytest.mark.parametrize("kind", [SnapshotTable, IncrementalTable])
def test_superseded_version_from_another_application_is_reported_but_not_deleted(
    books, folder, monkeypatch, kind
):
    kind(folder).replace(books((1, "theirs")))
    other_app_files = set(Path(folder.uri).rglob("*.parquet"))
    monkeypatch.setattr(folders, "_published", set())
    table = kind(folder)
    for title in ("ours", "newest"):
        table.replace(books((1, title)))
    (superseded_dir,) = table.superseded()
    assert set(
        Path(superseded_dir.uri).rglob("*.parquet")
    ) == other_app_files and collect_sorted_rows(table.read(), "title") == [("newest",)]


def test_reading_missing_table_raises(folder):
    with pytest.raises(MissingInputError):
        SnapshotTable(folder).read()


@pytest.mark.parametrize("file_format", [CSV, JSON], ids=["csv", "json"])
def test_text_round_trips(books, folder, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\t",
    ]
    texts += ["#x", "null", "كتاب", "\ufeff"]
    texts += map("".join, product('",\\\r\n \ta', repeat=3))
    stored_df = SnapshotTable(folder, file_format).store(books(*enumerate(texts)))
    assert collect_sorted_rows(stored_df) == list(enumerate(texts))


def test_dates_before_gregorian_cutover_round_trip(spark, folder):
    days = [date(1, 1, 1), date(1446, 5, 5), date(1582, 10, 10)]
    stored_df = SnapshotTable(folder).store(
        make_df(spark, ({"day": day} for day in days), "day date")
    )
    assert collect_sorted_rows(stored_df) == [(day,) for day in days]


@pytest.mark.parametrize("compact_after", [1, 2, 16])
def test_upsert_updates_inserts_and_never_matches_null_keys(
    books, folder, compact_after
):
    table = UpsertTable(folder, "id", compact_after=compact_after)
    table.create_if_absent(books((1, "kept"), (2, "old"), (None, "first stray")))
    table.upsert(books((2, None), (3, "inserted"), (None, "second stray")), 1)
    rows_after_first_upsert = collect_sorted_rows(table.read())
    table.upsert(books((3, "revised")), 2)
    table.upsert(books((3, "offered again")), 2)
    table.upsert(books((4, "last")), 3)

    null_key_rows = [(None, "first stray", None), (None, "second stray", 1)]
    assert collect_sorted_rows(table.read()) == [
        *null_key_rows,
        (1, "kept", None),
        (2, None, 1),
        (3, "revised", 2),
        (4, "last", 3),
    ]
    assert rows_after_first_upsert == [
        *null_key_rows,
        (1, "kept", None),
        (2, None, 1),
        (3, "inserted", 1),
    ]


def test_compaction_rewrites_only_affected_key_ranges_and_retains_one_version(
    spark, books, folder
):
    table = UpsertTable(folder, "id", compact_after=20, file_bytes=50_000)
    table.upsert(
        spark.range(0, 2_000_000, 100, 1).selectExpr("id", "md5(string(id)) AS title")
    )
    table.compact()
    expected = dict(collect_sorted_rows(table.read(), "id", "title"))
    files_before = set(Path(folder.uri).rglob("*.parquet"))
    unaffected_files = {
        path for path in files_before if path.parent.name != "key_range=0"
    }
    for batch in range(40):
        updates = {batch * 500: f"batch {batch}", 0: f"batch {batch}"}
        table.upsert(books(*updates.items()))
        expected |= updates
    assert (
        files_before & set(Path(folder.uri).rglob("*.parquet"))
        == unaffected_files
        != set()
    )

    lookup_df = table.read_keys(books((500, None), (7, None)))
    assert collect_sorted_rows(lookup_df, "id", "title") == [(500, "batch 1")]
    assert all("key_range=0" in file for file in lookup_df.inputFiles())
    table.compact()
    assert collect_sorted_rows(spark.read.parquet(folder.uri), "id", "title") == sorted(
        expected.items()
    )
    assert not table.superseded() and table.append(books((0, "offered again")), 7) == 0


def test_batch_numbers_are_scoped_per_feed_and_interrupted_compaction_preserves_data(
    books, folder, monkeypatch
):
    table = IncrementalTable(folder)
    expected = [(1, "loads", -3), (1, "loads", 1), (1, "stream", 1)]
    for _, feed, batch in expected:
        table.append(books((1, feed)), batch, feed)

    def simulate_crash(*_):
        raise ConnectionError("The application was killed.")

    for failing_method in ("move_to", "discard"):
        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(Location, failing_method, simulate_crash)
            table.compact()
        assert collect_sorted_rows(table.read()) == expected
    assert len(table.read().inputFiles()) == 1 and collect_sorted_rows(
        table.read_batch(1, "stream")
    ) == [(1, "stream")]
    table.compact()
    assert not table.superseded()


def test_compaction_supports_composite_key_and_map_column(spark, folder):
    table = UpsertTable(folder, "key", compact_after=2)
    for count in (1, 2):
        table.upsert(
            spark.sql(
                f"SELECT struct(1 AS book, 2 AS chunk) AS key, map('word', {count}) AS counts"
            )
        )
    assert collect_sorted_rows(spark.read.parquet(folder.uri), "counts.word") == [(2,)]


def test_upsert_rejects_out_of_order_batch(books, folder):
    table = UpsertTable(folder, "id")
    table.upsert(books((1, "newer")), 2)
    with pytest.raises(BatchOrderError):
        table.upsert(books((1, "older")), 1)


def test_key_filter_is_pushed_down_to_every_scan(books, folder):
    table = UpsertTable(folder, "id")
    table.create_if_absent(books((46, "old"), (47, "other")))
    for title in ("newer", "newest"):
        table.upsert(books((46, title)))
    lookup_df = table.read().filter("id = 46")
    scans = [
        line for line in get_executed_plan(lookup_df).splitlines() if "FileScan" in line
    ]
    assert scans and all("EqualTo(id,46)" in scan for scan in scans)
    assert collect_sorted_rows(lookup_df) == [(46, "newest", 2)]


def test_merge_updates_all_target_rows_with_matching_key(books):
    target_df = books((1, "a"), (1, "b"), (2, "c"), (None, "d"))
    merged_df = merge(target_df, books((1, "new"), (3, "added"), (None, "e")), "id")
    assert collect_sorted_rows(merged_df) == [
        (None, "d"),
        (None, "e"),
        (1, "new"),
        (1, "new"),
        (2, "c"),
        (3, "added"),
    ]


def test_merge_rejects_duplicate_source_keys(books):
    with pytest.raises(DuplicateKeyError, match="id 3"):
        merge(books((1, "a")), books((3, "x"), (3, "y")), "id")


def test_materialize_writes_to_configured_checkpoint_dir(spark, books, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path)
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    file_before = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        file_in_scope = get_first_input_file(materialize(spark.range(1)))
    file_after = get_first_input_file(materialize(spark.range(1)))
    assert [file.exists() for file in (file_before, file_in_scope, file_after)] == [
        True,
        False,
        True,
    ]

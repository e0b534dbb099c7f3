"""Tests for the operators that mitigate hot-key skew, checked against naive reference implementations."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import first, last, lead, lit, row_number, spark_partition_id

from shelfmark.operators.bronze_reports import cluster_book_ids
from shelfmark.operators.lookups import BROADCAST_SETTING, Lookup
from shelfmark.operators.ordering import (
    MAX_LISTED_HOT_KEYS,
    get_latest_per_key,
    scan_in_order,
    top_k,
    with_next_value,
)
from shelfmark.operators.skew import find_hot_keys, key_hash, salted_join
from shelfmark.plans.retrieval import look_up
from shelfmark.queries.layers import book_identity_clusters
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where two thirds of the rows have key 0 and most values are null."""
    return spark.range(3_000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key",
        "IF(id % 701 < 2, id, NULL) AS value",
    )


def compute_max_partition_share(df) -> float:
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_ordered_scan_matches_window_and_splits_hot_key(many_tasks, skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window) - 1,
            "is_last": lead("id").over(window).isNull(),
            "previous": last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    scanned_df = scan_in_order(
        skewed, ["key"], ["id"], carry="value", rows_per_task=100
    )
    assert_same_rows(scan_in_order(skewed, ["key"], ["id"], carry="value"), expected_df)
    assert_same_rows(scanned_df, expected_df)
    assert compute_max_partition_share(scanned_df) < 0.66


def test_finds_next_value_across_partitions(many_tasks, skewed):
    following_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    expected_df = skewed.withColumn("next", first("value", True).over(following_window))
    assert_same_rows(with_next_value(skewed, ["key"], ["id"], "value"), expected_df)
    assert_same_rows(
        with_next_value(skewed, ["key"], ["id"], "value", rows_per_task=100),
        expected_df,
    )


def test_global_row_numbering_avoids_single_partition_for_large_input(
    many_tasks, skewed
):
    numbered_df = scan_in_order(skewed, [], ["id"], rows_per_task=100)
    assert numbered_df.filter("position != id").isEmpty()
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_tasks, skewed, how):
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "id AS found")
    salted_df = salted_join(
        skewed, lookup_df, ["key"], spread_by=["id"], how=how, rows_per_task=100
    )
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_handles_mixed_int_and_bigint_keys(spark, many_tasks, skewed):
    lookup_df = spark.range(50).selectExpr("int(id) AS key")
    salted_df = salted_join(
        skewed, lookup_df, ["key"], spread_by=["id"], rows_per_task=100
    )
    assert_same_rows(salted_df, skewed.join(lookup_df, "key"))


def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key")
    assert compute_max_partition_share(skewed.join(lookup_df, "key")) > 0.66
    assert (
        compute_max_partition_share(
            salted_join(skewed, lookup_df, ["key"], spread_by=["id"], rows_per_task=50)
        )
        < 0.5
    )


def test_splits_all_hot_keys_regardless_of_count(spark, many_tasks):
    num_keys = 20 * MAX_LISTED_HOT_KEYS
    df = spark.range(3 * num_keys).selectExpr("id", "id DIV 3 AS key")
    hot_keys_df = find_hot_keys(df, ["key"], ["id"], rows_per_task=2)
    assert (
        df.withColumn("_key_hash", key_hash(["key"]))
        .join(hot_keys_df, "_key_hash", "anti")
        .isEmpty()
    )

    lookup_df = spark.range(0, 2 * num_keys, 2).toDF("key")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], spread_by=["id"], rows_per_task=2),
        df.join(lookup_df, "key"),
    )
    expected_df = df.selectExpr("*", "id % 3 AS position", "id % 3 = 2 AS is_last")
    assert_same_rows(scan_in_order(df, ["key"], ["id"], rows_per_task=2), expected_df)


def test_latest_per_key_and_top_k_reduce_before_shuffle(skewed):
    assert "partial_max_by" in get_executed_plan(
        get_latest_per_key(skewed, ["key"], ["id"])
    )
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k(skewed, ["key"], ["id"], 3)
    )


def compute_expected_clusters(landed_books: list[dict]) -> list[tuple]:
    clusters = [
        ({row["book_id"]}, set()) for row in landed_books if row["book_id"] is not None
    ]
    for row in landed_books:
        isbn = row["isbn"]
        if row["book_id"] is not None and isbn and isbn.strip(" ") and isbn.strip("0"):
            clusters.append(({row["book_id"]}, {isbn}))
    merged: list[tuple[set, set]] = []
    for book_ids, isbns in clusters:
        overlapping = [
            other for other in merged if other[0] & book_ids or other[1] & isbns
        ]
        merged = [other for other in merged if other not in overlapping]
        merged.append(
            (
                book_ids.union(*(other[0] for other in overlapping)),
                isbns.union(*(other[1] for other in overlapping)),
            )
        )
    return sorted(
        (book_id, min(book_ids), len(book_ids), len(isbns))
        for book_ids, isbns in merged
        for book_id in book_ids
    )


def test_identity_clusters_match_reference_on_edge_cases(spark, odd_dir):
    assert collect_sorted_rows(
        book_identity_clusters(spark, odd_dir)
    ) == compute_expected_clusters(EDGE_CASE_TABLES["landed_books"])


def test_distributed_clustering_handles_long_chain_and_hot_isbn(spark):
    book_ids = Random(1).sample(range(1, 5_000), 500)
    chain_rows = [
        {"book_id": book_ids[n + offset], "isbn": f"link{n}"}
        for n in range(250)
        for offset in (0, 1)
    ]
    hot_isbn_rows = [
        {"book_id": book_id, "isbn": "crowded"} for book_id in book_ids[300:]
    ]
    landed_books = [
        *chain_rows,
        *hot_isbn_rows,
        {"book_id": 9_001, "isbn": "000"},
        {"book_id": 9_002, "isbn": "000"},
    ]
    actual_df = cluster_book_ids(make_df(spark, landed_books, "landed_books"))
    assert collect_sorted_rows(actual_df) == compute_expected_clusters(landed_books)


@pytest.mark.parametrize("limit, is_small", [(2_000, True), (1_000, False)])
def test_broadcast_threshold_changes_lookup_join_strategy_but_not_results(
    spark, many_tasks, limit, is_small
):
    lookup_df = spark.sql("SELECT 1L AS key, repeat('x', 1000) AS text")
    df = spark.range(25).selectExpr("id AS question_id", "id % 2 AS key")
    spark.conf.set(BROADCAST_SETTING, limit)
    try:
        lookup = Lookup.store(lookup_df)
        assert lookup.is_small == is_small
        attached_df = lookup.attach(
            df.selectExpr("question_id", "1 AS _salt", "0 AS text"),
            {"key": lit(1)},
            lit(0),
        )
        joined_df = look_up(df, lookup_df, ["key"])
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    assert collect_sorted_rows(attached_df) == [
        (question_id, 1, "x" * 1_000) for question_id in range(25)
    ]
    assert collect_sorted_rows(joined_df, "question_id") == [
        (question_id,) for question_id in range(1, 25, 2)
    ]
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) != is_small

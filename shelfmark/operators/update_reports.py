"""Reports on how update batches change Silver. Each runs in a single pass, without replaying the batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, expr, inline, lit, row_number

from shelfmark.operators.layers import (
    count_books,
    get_latest_per_book,
    cast_to_silver_types,
)
from shelfmark.operators.merge import get_latest_changes
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.schemas import (
    BOOK_FIELDS,
    DELIVERY_ORDER,
    GOLD_GROUP_KEYS,
    ISSUE_ORDER,
    LANDING_ORDER,
)


def compute_merge_metrics(landed: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each batch's source, updated, inserted and superseded row counts, and the resulting table size."""
    book_keys = updates.select("book_id", "batch_no").unionByName(
        landed.select("book_id"), allowMissingColumns=True
    )
    # Deduplicate to at most one row per book and batch.
    book_batches = (
        book_keys.filter("book_id IS NOT NULL")
        .distinct()
        .withColumn(
            "is_new",
            row_number().over(Window.partitionBy("book_id").orderBy("batch_no")) == 1,
        )
    )
    upsert_counts = book_batches.selectExpr(
        "batch_no",
        "0 AS source_rows",
        "int(NOT is_new) AS updated",
        "int(is_new) AS inserted",
    )
    source_counts = updates.selectExpr(
        "batch_no",
        "1 AS source_rows",
        "0 AS updated",
        "int(book_id IS NULL) AS inserted",
    )
    # The row with a null batch_no represents the initial table. The window runs over one row per batch.
    return (
        upsert_counts.unionByName(source_counts)
        .groupBy("batch_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("source_rows", "updated", "inserted")
            )
        )
        .selectExpr(
            "*",
            "source_rows - updated - inserted AS superseded",
            "sum(inserted) OVER (ORDER BY batch_no) AS rows_after",
        )
        .filter("batch_no IS NOT NULL")
    )


def list_field_changes(landed: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new value, as strings, of every field that a batch changed in an existing book."""
    applied_updates = get_latest_per_key(
        updates.filter("book_id IS NOT NULL"), ["batch_no", "book_id"], ISSUE_ORDER
    )
    initial_books = get_latest_per_book(landed).join(
        updates.select("book_id").distinct(), "book_id", "left_semi"
    )
    versions = cast_to_silver_types(
        applied_updates.select("batch_no", *BOOK_FIELDS).unionByName(
            initial_books.select(*BOOK_FIELDS), allowMissingColumns=True
        )
    )
    # Each window partition holds one version of a book per batch.
    version_pairs = versions.select(
        "batch_no",
        "book_id",
        array(*(expr(f"string({name})") for name in BOOK_FIELDS)).alias("new"),
    ).selectExpr("*", "lag(new) OVER (PARTITION BY book_id ORDER BY batch_no) AS old")
    fields = arrays_zip(lit(list(BOOK_FIELDS)), "old", "new")
    return (
        version_pairs.filter("old IS NOT NULL")
        .select(
            "batch_no",
            "book_id",
            inline(fields).alias("field", "old_value", "new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_gold_drift(landed: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each group's books before and after all updates. Only key, ordering and grouping columns are read."""
    initial_books = get_latest_per_book(
        landed.select("book_id", *LANDING_ORDER, *GOLD_GROUP_KEYS)
    )
    latest_updates = get_latest_changes(
        updates.select("book_id", *DELIVERY_ORDER, *GOLD_GROUP_KEYS),
        "book_id",
        DELIVERY_ORDER,
    )
    updated_ids = updates.select("book_id").distinct().withColumn("replaced", lit(True))
    initial_counts = count_books(
        initial_books.join(updated_ids, "book_id", "left"), by=["replaced"]
    ).selectExpr(
        *GOLD_GROUP_KEYS,
        "number_of_books AS books_before",
        "IF(replaced, 0, number_of_books) AS books_after",
    )
    upsert_counts = count_books(latest_updates).selectExpr(
        *GOLD_GROUP_KEYS, "0 AS books_before", "number_of_books AS books_after"
    )
    return (
        initial_counts.unionByName(upsert_counts)
        .groupBy(*GOLD_GROUP_KEYS)
        .agg(
            F.sum("books_before").alias("books_before"),
            F.sum("books_after").alias("books_after"),
        )
        .selectExpr("*", "books_after - books_before AS difference")
    )

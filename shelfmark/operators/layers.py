"""Medallion layer transformations: accepted records to Bronze, Bronze to Silver, and Silver to Gold."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfmark.functions.parsing import parse_date, parse_submitted_date
from shelfmark.functions.times import time_literal, utc_now
from shelfmark.operators.ordering import get_latest_per_key, scan_in_order
from shelfmark.schemas import BOOK_FIELDS, GOLD_GROUP_KEYS, LANDING_ORDER


def add_ingestion_time(
    records: DataFrame, timestamp: datetime | None = None
) -> DataFrame:
    """Set ``ingestion_time``, defaulting to now. It is a literal, so task retries produce the same value."""
    return records.withColumn("ingestion_time", time_literal(timestamp or utc_now()))


def cast_to_silver_types(records: DataFrame) -> DataFrame:
    """Cast fields to their Silver types. Invalid values become null and no rows are dropped."""
    return records.withColumns(
        {
            "publication_year": col("publication_year").try_cast("int"),
            "submission_date": parse_date(col("submission_date")),
        }
    )


def cast_accepted_to_silver_types(records: DataFrame) -> DataFrame:
    """Like `cast_to_silver_types`, but for records that passed the contract, which allows space-padded days."""
    return records.withColumn(
        "submission_date", parse_submitted_date(col("submission_date"))
    )


def deduplicate_records(bronze: DataFrame) -> DataFrame:
    """Deduplicate on the ten book fields, keeping the latest ``ingestion_time``."""
    return bronze.groupBy(*BOOK_FIELDS).agg(
        F.max("ingestion_time").alias("ingestion_time")
    )


def get_latest_per_isbn(landed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest landed record for each ISBN. Null and placeholder ISBNs are treated as ordinary keys."""
    return get_latest_per_key(landed, ["isbn"], LANDING_ORDER, *extra_aggs)


def get_latest_with_version_counts(landed: DataFrame) -> DataFrame:
    """Like `get_latest_per_isbn`, but add each ISBN's distinct record count as ``versions``."""
    # A distinct count would send full records through two shuffles, so narrow marker rows go through the
    # first instead. Their timestamps are null, so they are never selected as the latest record.
    version_markers = (
        landed.select("isbn", "record_id")
        .distinct()
        .selectExpr("isbn", "true AS tally")
    )
    combined = landed.unionByName(version_markers, allowMissingColumns=True)
    return get_latest_per_isbn(combined, count("tally").alias("versions")).drop("tally")


def get_latest_per_book(landed: DataFrame) -> DataFrame:
    """Return the latest landed record for each non-null ``book_id``."""
    return get_latest_per_key(
        landed.filter("book_id IS NOT NULL"), ["book_id"], LANDING_ORDER
    )


def count_books(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate Silver to Gold: ``number_of_books`` per category, language and any additional ``by`` columns."""
    return silver.groupBy(*by, *GOLD_GROUP_KEYS).agg(
        count("*").alias("number_of_books")
    )


def build_gold_from_landed(landed: DataFrame) -> DataFrame:
    """Build Gold from the latest record for each ISBN, reading only the required columns."""
    return count_books(
        get_latest_per_isbn(landed.select("isbn", *LANDING_ORDER, *GOLD_GROUP_KEYS))
    )


def add_group_position(gold: DataFrame) -> DataFrame:
    """Add each group's 0-based ``position``, ordered by category and then language."""
    return scan_in_order(gold, [], GOLD_GROUP_KEYS).drop("is_last")


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in sort order, with the full row count in ``total_rows``."""
    return (
        df.orderBy(*order_by)
        .limit(num_rows)
        .withColumn("total_rows", df.agg(count("*")).scalar())
    )

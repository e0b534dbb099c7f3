"""Jobs that merge updates and new loads into Silver and audit the changes."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import update_reports
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.merging import (
    IncrementalLakehouse,
    merge_updates,
    merge_updates_strictly,
    build_initial_silver,
)
from shelfmark.schemas import BOOK_FIELDS, GOLD_GROUP_KEYS
from shelfmark.scratch import output_folder
from shelfmark.sources.inputs import read_input


def silver_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update batches into Silver on ``book_id``, and return the table."""
    silver = _build_merged_lakehouse(spark, data_dir, output_dir).silver.read()
    return silver.selectExpr(
        *BOOK_FIELDS, "update_id", "coalesce(origin, 'kept') AS origin"
    )


def silver_merge_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update batches into Silver, rejecting an entire batch if it has a duplicate ``book_id``."""
    lakehouse = _init_lakehouse_with_silver(spark, data_dir, output_dir)
    merge_updates_strictly(lakehouse, read_input(spark, data_dir, "book_updates"))
    return lakehouse.silver.read().selectExpr(*BOOK_FIELDS, "int(batch_id) AS batch_no")


def book_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, book_id: int = 46
) -> DataFrame:
    """Merge pending updates into the stored Silver table and look up one book to verify an update."""
    return _build_merged_lakehouse(spark, data_dir, output_dir).look_up(book_id)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows updated and inserted by each batch, and the resulting Silver row count."""
    return update_reports.compute_merge_metrics(
        *_read_landed_and_updates(spark, data_dir)
    )


def merge_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new value of every field that a batch overwrites."""
    return update_reports.list_field_changes(*_read_landed_and_updates(spark, data_dir))


def gold_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh Gold after merging the updates, and report the drift from the previous counts."""
    _build_merged_lakehouse(spark, data_dir, output_dir).refresh_gold()
    return update_reports.compute_gold_drift(*_read_landed_and_updates(spark, data_dir))


def incremental_load_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Process each pending load of submissions through Bronze and Silver, and return a Gold snapshot per load."""
    lakehouse = IncrementalLakehouse(
        _init_lakehouse_with_silver(spark, data_dir, output_dir)
    )
    lakehouse.refresh(read_input(spark, data_dir, "submissions"), contract)
    return lakehouse.gold_by_load.read().selectExpr(
        "int(load_no) AS load_no", *GOLD_GROUP_KEYS, "number_of_books"
    )


def _init_lakehouse_with_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lakehouse:
    """Return the lakehouse in ``output_dir``, initializing Silver from the landed records if it does not exist."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    lakehouse.silver.create_if_absent(
        build_initial_silver(read_input(spark, data_dir, "landed_books"))
    )
    return lakehouse


def _build_merged_lakehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lakehouse:
    lakehouse = _init_lakehouse_with_silver(spark, data_dir, output_dir)
    merge_updates(lakehouse, read_input(spark, data_dir, "book_updates"))
    return lakehouse


def _read_landed_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "landed_books"), read_input(
        spark, data_dir, "book_updates"
    )

"""Jobs that build and inspect the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import bronze_reports
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.layers import (
    deduplicate_records,
    add_group_position,
    get_latest_with_version_counts,
    preview,
    cast_to_silver_types,
)
from shelfmark.plans.lakehouse import (
    Lakehouse,
    build_layers_from_landed,
    rebuild_layers,
)
from shelfmark.plans.merging import IncrementalLakehouse
from shelfmark.schemas import BOOK_FIELDS, LAKEHOUSE
from shelfmark.scratch import output_folder
from shelfmark.sources.inputs import read_input, read_submitted_records


def lakehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Rebuild all three layers from the validated CSV and return Gold with the Bronze and Silver row counts."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    lakehouse.accepted.replace(
        contract.accepted(read_submitted_records(spark, data_dir))
    )
    with lakehouse.run_log.stage(LAKEHOUSE) as run:
        counts = rebuild_layers(lakehouse, lakehouse.accepted.current_folder())
        run.facets.update(counts.as_facets())
    return counts.beside(lakehouse.gold.read())


def bronze_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Idempotently append each new load's accepted records to Bronze with an ingestion timestamp."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    IncrementalLakehouse(lakehouse).land(
        read_input(spark, data_dir, "submissions"), contract
    )
    return lakehouse.bronze.read().selectExpr(
        "submission_id", "int(batch_id) AS load_no", *BOOK_FIELDS, "ingestion_time"
    )


def bronze_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` Bronze records with the table's total row count."""
    bronze = read_input(spark, data_dir, "landed_books").select(
        "record_id", *BOOK_FIELDS, "ingestion_time"
    )
    return preview(bronze, ["record_id"], rows)


def silver_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver with the deduplicated Bronze records, cast to the Silver column types."""
    silver = cast_to_silver_types(
        deduplicate_records(read_input(spark, data_dir, "landed_books"))
    )
    return _write_silver(silver, output_dir)


def silver_dedup_by_isbn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite Silver with the latest Bronze record and version count for each ISBN."""
    bronze = read_input(spark, data_dir, "landed_books").select(
        "record_id", *BOOK_FIELDS, "ingestion_time"
    )
    silver = cast_to_silver_types(get_latest_with_version_counts(bronze))
    return _write_silver(silver, output_dir)


def gold_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute book counts by category and language from the Silver table and add each group's position."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    build_layers_from_landed(lakehouse, read_input(spark, data_dir, "landed_books"))
    return add_group_position(lakehouse.gold.read())


def layer_counts_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts of all three layers after each load and check the cross-layer invariants."""
    return bronze_reports.layer_sizes_by_load(
        read_input(spark, data_dir, "landed_books")
    )


def isbn_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISBNs shared by multiple books, where deduplication by ISBN silently drops a book."""
    return bronze_reports.find_isbn_conflicts(
        read_input(spark, data_dir, "landed_books")
    )


def book_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster book IDs connected by shared ISBNs, where the merge key and deduplication key conflict."""
    return bronze_reports.cluster_book_ids(read_input(spark, data_dir, "landed_books"))


def _write_silver(rows: DataFrame, output_dir: str | None) -> DataFrame:
    silver = Lakehouse(output_folder(rows.sparkSession, output_dir)).silver
    silver.replace(rows)
    return silver.read().select(rows.columns)

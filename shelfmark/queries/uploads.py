"""Jobs that parse, validate and load CSV files uploaded by publishers."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.uploads import describe_files, infer_column_types, read_records
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.uploads import append_conforming_files, load_uploads
from shelfmark.schemas import BOOK_FIELDS
from shelfmark.scratch import output_folder
from shelfmark.sources.inputs import read_input, read_input_repartitioned
from shelfmark.sources.tables import BatchTable


def upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded files into records by header name, regardless of column order and quoting."""
    records = read_records(read_input_repartitioned(spark, data_dir, "upload_files"))
    return records.select("file_id", "record_no", "well_formed", *BOOK_FIELDS)


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before ingestion that each file exists, has the ten required columns and contains records."""
    files = describe_files(read_input(spark, data_dir, "upload_files"))
    return files.select("file_id", "status", "missing_columns", "record_count")


def upload_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to show where schema inference would differ from the declared schema."""
    return infer_column_types(read_input_repartitioned(spark, data_dir, "upload_files"))


def schema_enforced_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the files that match the book table's schema, and report the rejection reason for each other file."""
    table = BatchTable(output_folder(spark, output_dir) / "books")
    return append_conforming_files(
        read_input_repartitioned(spark, data_dir, "upload_files"), table
    )


def uploads_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Build Gold from the uploaded files after file checks, contract validation and deduplication."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    counts = load_uploads(
        read_input_repartitioned(spark, data_dir, "upload_files"), lakehouse, contract
    )
    return counts.beside(lakehouse.gold.read())

"""Load publishers' CSV files. All files are validated in one pass, each independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, lit

from shelfmark.errors import CountMismatchError
from shelfmark.functions.parsing import parse_integer, parse_submitted_date
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.layers import cast_accepted_to_silver_types, add_ingestion_time
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.operators.skew import salted_join
from shelfmark.operators.uploads import describe_files, read_records
from shelfmark.plans.lakehouse import Lakehouse, LayerCounts
from shelfmark.schemas import BOOK_FIELDS, SILVER_BOOK_SCHEMA, UPLOAD_ORDER
from shelfmark.scratch import materialize, materialize_measured
from shelfmark.sources.tables import BatchTable, SnapshotTable


def append_conforming_files(
    files: DataFrame, table: BatchTable, batch: int | None = None
) -> DataFrame:
    """Append files that conform to the typed book schema, reject the others entirely, and return a per-file report.

    Conforming files are written in one atomic batch, so no rows from a rejected file reach the table.
    """
    table.declare(SILVER_BOOK_SCHEMA)
    files = files.select("file_id", "csv_text")
    parsed_columns = {
        "book_id": parse_integer(col("book_id"), "bigint"),
        "publication_year": parse_integer(col("publication_year"), "int"),
        "submission_date": parse_submitted_date(col("submission_date")),
    }
    has_type_error = greatest(
        *(isnotnull(name) & isnull(parsed) for name, parsed in parsed_columns.items())
    )
    records = materialize(
        read_records(files).withColumns({"mistyped": has_type_error, **parsed_columns})
    )

    file_errors = (
        records.filter("mistyped OR NOT well_formed")
        .groupBy("file_id")
        .agg(expr("IF(every(well_formed), 'wrong_type', 'bad_record') AS flaw"))
    )
    outcome_expr = """CASE WHEN record_count = 0 THEN 'empty'
                      WHEN extra_columns > 0 THEN 'extra_column'
                      WHEN missing_columns != '' THEN 'missing_column'
                      ELSE coalesce(flaw, 'appended') END AS outcome"""
    report, metrics = materialize_measured(
        describe_files(files)
        .join(file_errors, "file_id", "left")
        .selectExpr("file_id", outcome_expr, "record_count")
        .selectExpr(
            "file_id",
            "outcome",
            "IF(outcome = 'appended', record_count, 0) AS rows_appended",
        ),
        fit=F.sum("rows_appended"),
    )
    rejected_files = report.filter("outcome != 'appended'").select("file_id")
    valid_records = salted_join(
        records, rejected_files, ["file_id"], spread_by=["record_no"], how="left_anti"
    )
    if batch in table.numbers():
        appended_count = table.read_batch(batch).count()
    else:
        appended_count = table.append(valid_records.select(*BOOK_FIELDS), batch)
    if appended_count != metrics["fit"]:
        raise CountMismatchError(
            f"The files hold {metrics['fit']} fitting records, but their batch has {appended_count}."
        )
    return report


def load_uploads(
    files: DataFrame, lakehouse: Lakehouse, contract: Contract = BOOK_CONTRACT
) -> LayerCounts:
    """Rebuild the layers from uploaded files, saving every rejected file and record with its rejection reason."""
    rejected_files = describe_files(
        files.withColumn("content", col("csv_text"))
    ).filter("status != 'ok'")
    SnapshotTable(lakehouse.root / "refused_files").replace(rejected_files)

    records = (
        materialize(read_records(files))
        .filter("complete_header")
        .drop("complete_header")
    )
    well_formed = records.filter("well_formed").drop("well_formed")
    malformed = records.filter("NOT well_formed").drop("well_formed")
    reason = lit("The record has more or fewer cells than the header.")
    SnapshotTable(lakehouse.root / "refused_records").replace(
        contract.rejected(well_formed).unionByName(
            malformed.withColumn("error", reason)
        )
    )

    accepted = add_ingestion_time(
        contract.accepted(well_formed).select(*UPLOAD_ORDER, *BOOK_FIELDS)
    )
    bronze_count = lakehouse.bronze.replace(accepted)
    latest = get_latest_per_key(
        lakehouse.bronze.read().select(accepted.columns), ["isbn"], UPLOAD_ORDER
    )
    return LayerCounts(
        bronze_count,
        lakehouse.silver.replace(cast_accepted_to_silver_types(latest)),
        lakehouse.refresh_gold(),
    )

"""Jobs that validate submissions against the data contract and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import submission_reports
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.plans.ingestion import split_submissions
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.schemas import BOOK_FIELDS
from shelfmark.scratch import output_folder
from shelfmark.sources.inputs import read_input, read_submitted_records


def validate_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Split the submissions into accepted and rejected CSV files, and return the validation result for each."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    split = split_submissions(
        read_submitted_records(spark, data_dir),
        lakehouse.accepted,
        lakehouse.rejected,
        contract,
    )
    return split.verdicts.select("submission_id", "accepted", "failed_fields")


def rejected_books_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Export the rejected records to CSV with their raw values and rejection reasons, and read them back."""
    submissions = read_input(spark, data_dir, "submissions").select(
        "submission_id", *BOOK_FIELDS
    )
    return Lakehouse(output_folder(spark, output_dir)).rejected.store(
        contract.rejected(submissions)
    )


def contract_errors(
    spark: SparkSession, data_dir: str, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """List every invalid field of every submission, so that publishers can fix them all at once."""
    return contract.errors(read_input(spark, data_dir, "submissions"), "submission_id")


def contract_tallies(
    spark: SparkSession, data_dir: str, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Count accepted and rejected records per load; the row with a null ``load_no`` is the grand total."""
    return submission_reports.count_submissions_by_load(
        read_input(spark, data_dir, "submissions"), contract
    )


def publisher_scorecard(
    spark: SparkSession, data_dir: str, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Report each publisher's rejection rate and the field that fails validation most often."""
    return submission_reports.score_publishers(
        read_input(spark, data_dir, "submissions"), contract
    )


def resubmission_recovery(
    spark: SparkSession, data_dir: str, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Match rejected records to later accepted resubmissions, and report the time between them."""
    return submission_reports.match_resubmissions(
        read_input(spark, data_dir, "submissions"), contract
    )


def dedup_audit(
    spark: SparkSession, data_dir: str, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Audit deduplication by classifying each accepted record as the first, a duplicate or a change for its ISBN."""
    return submission_reports.audit_isbn_versions(
        contract.accepted(read_input(spark, data_dir, "submissions"))
    )


def approx_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ISBNs and authors per category and language in one scan of the raw submissions."""
    return submission_reports.estimate_group_counts(
        read_input(spark, data_dir, "submissions")
    )

"""Reports on submissions and their data contract validation results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from shelfmark.functions.times import MICROS_PER_SECOND, micros_between
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.ordering import scan_in_order, with_next_value
from shelfmark.schemas import BOOK_FIELDS, GOLD_GROUP_KEYS
from shelfmark.scratch import materialize

# HLL sketches with 2**14 registers have a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14


def count_submissions_by_load(
    submissions: DataFrame, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Count accepted and rejected records per load, and add a total row with a null ``load_no``."""
    load_counts = (
        contract.judge(submissions)
        .groupBy("load_no")
        .agg(
            count("*").alias("submitted"),
            count_if("accepted").alias("accepted"),
            expr("count_if(NOT accepted) AS rejected"),
            expr(
                "sum(IF(accepted, 0, size(split(failed_fields, ',')))) AS failed_field_count"
            ),
        )
    )
    total = load_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in load_counts.columns[1:])
    )
    report = load_counts.unionByName(total, allowMissingColumns=True)
    return report.withColumn("rejected_share", try_divide("rejected", "submitted"))


def score_publishers(
    submissions: DataFrame, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Return each publisher's rejection count, accepted book count and most frequently failing field."""
    validation_results = contract.judge(submissions).select(
        "publisher_name",
        "accepted",
        when(col("accepted"), contract["book_id"].value).alias("book"),
        expr("IF(accepted, NULL, split(failed_fields, ',')) AS failed"),
    )
    publisher_stats = validation_results.groupBy("publisher_name").agg(
        count("*").alias("submitted"),
        expr("count_if(NOT accepted) AS rejected"),
        count_distinct("book").alias("accepted_books"),
        array(
            *(count_if(array_contains("failed", name)) for name in contract.names)
        ).alias("failures"),
    )
    max_failures = array_max("failures")
    worst_field = element_at(
        lit(contract.names), array_position("failures", max_failures).cast("int")
    )
    return publisher_stats.select(
        "publisher_name",
        "submitted",
        "rejected",
        expr("rejected / submitted AS rejected_share"),
        "accepted_books",
        when(max_failures > 0, worst_field).alias("worst_field"),
        max_failures.alias("worst_field_count"),
    )


def match_resubmissions(
    submissions: DataFrame, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Match each rejected submission to the next accepted one for the same book, with the wait time.

    A rejection is matched on its book id if that is valid, otherwise on its ISBN and title.
    """
    book_id_key = when(
        contract["book_id"].passes, contract["book_id"].value.cast("string")
    )
    isbn_title_key = when(
        contract["isbn"].passes & contract["title"].passes,
        expr("concat(length(isbn), ':', isbn, title)"),
    )
    keyed_submissions = materialize(
        contract.judge(submissions).select(
            "submission_id",
            "received_at",
            "accepted",
            book_id_key.alias("by_id"),
            isbn_title_key.alias("by_name"),
        )
    )
    # An accepted submission can match rejections on either of its keys; a rejection has at most one key.
    timeline = keyed_submissions.selectExpr(
        "submission_id",
        "received_at",
        "IF(by_id IS NULL, 'isbn_title', 'book_id') AS matched_by",
        "IF(accepted, struct(submission_id, received_at), NULL) AS fix",
        "explode(IF(accepted, array(by_id, by_name), array(coalesce(by_id, by_name)))) AS book",
    ).filter("book IS NOT NULL")
    wait_micros = micros_between(col("received_at"), col("next.received_at"))
    keyed_rejections = (
        with_next_value(timeline, ["book"], ["received_at", "submission_id"], "fix")
        .filter("fix IS NULL")
        .select(
            "submission_id",
            "matched_by",
            col("next.submission_id").alias("fixed_by"),
            call_function("div", wait_micros, lit(MICROS_PER_SECOND)).alias(
                "wait_seconds"
            ),
        )
    )
    unkeyed_rejections = keyed_submissions.filter("by_id IS NULL AND by_name IS NULL")
    return keyed_rejections.unionByName(
        unkeyed_rejections.selectExpr("submission_id", "'none' AS matched_by"),
        allowMissingColumns=True,
    )


def audit_isbn_versions(accepted: DataFrame) -> DataFrame:
    """Classify each accepted record against the previous version of its ISBN, and flag the latest version."""
    # Replace the ten fields with a hash to keep the sorted rows narrow.
    content_hash = unhex(sha2(to_json(struct(*BOOK_FIELDS)), 256)).alias("content")
    records = accepted.select(
        "submission_id",
        "isbn",
        struct("submission_id", "book_id", content_hash).alias("this"),
    )
    return scan_in_order(
        materialize(records), ["isbn"], ["submission_id"], carry="this"
    ).selectExpr(
        "submission_id",
        "isbn",
        "position + 1 AS version_no",
        "previous.submission_id AS previous_id",
        """CASE WHEN previous IS NULL THEN 'first'
                WHEN previous.content = this.content THEN 'resend'
                WHEN previous.book_id != this.book_id THEN 'other_book'
                ELSE 'revision' END AS kind""",
        "is_last AS survives",
    )


def estimate_group_counts(submissions: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct ISBN and author counts per category and language."""

    def approx_distinct(name: str):
        # Hash the values first: the sketch would skip empty strings, which count as values here.
        hashes = when(isnotnull(name), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(hashes, _SKETCH_BITS))

    return submissions.groupBy(*GOLD_GROUP_KEYS).agg(
        count("*").alias("submitted"),
        approx_distinct("isbn").alias("approx_isbns"),
        approx_distinct("author").alias("approx_authors"),
    )

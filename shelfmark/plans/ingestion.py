"""Ingestion: validate submissions, publish the accepted records, and confirm delivery."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmark.locations import Location
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.guards import require_columns, require_non_empty
from shelfmark.operators.messages import (
    count_deliveries,
    encode_messages,
    find_undelivered,
)
from shelfmark.schemas import BOOK_FIELDS
from shelfmark.scratch import materialize
from shelfmark.sources.inputs import read_csv
from shelfmark.sources.tables import SnapshotTable
from shelfmark.sources.topics import Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and rejected record counts, plus every record with its validation outcome in ``verdicts``."""

    accepted: int
    rejected: int
    verdicts: DataFrame


def split_submissions(
    submissions: DataFrame,
    accepted_table: SnapshotTable,
    rejected_table: SnapshotTable,
    contract: Contract = BOOK_CONTRACT,
) -> ValidationResult:
    """Validate each record once and store it as accepted, or as rejected with reasons. No records are dropped."""
    validation_results = materialize(contract.judge(submissions))
    valid_rows, invalid_rows = (
        validation_results.filter(condition).drop("accepted", "failed_fields")
        for condition in ("accepted", "NOT accepted")
    )
    result = ValidationResult(
        accepted_table.replace(contract.typed(valid_rows)),
        rejected_table.replace(contract.explained(invalid_rows)),
        validation_results,
    )
    logger.info(
        "Accepted %d records and rejected %d.", result.accepted, result.rejected
    )
    return result


def read_validated(source: Location) -> DataFrame:
    """Read the records of a validated CSV. Raises if it is missing, lacks required columns or is empty."""
    records = read_csv(
        source, submission_id="bigint", book_id="bigint", publication_year="int"
    )
    require_columns(records, BOOK_FIELDS)
    require_non_empty(records, f"The validated source at {source}")
    return records


def publish_validated(
    source: Location, topic: Topic, batch_id: int | None = None
) -> int:
    """Publish each record of a validated CSV to the topic as JSON, and return the number published."""
    published_count = topic.publish(encode_messages(read_validated(source)), batch_id)
    logger.info("Published %d records.", published_count)
    return published_count


def confirm_delivery(accepted: DataFrame, topic: Topic) -> DataFrame:
    """Reconcile the topic's current message count with the accepted records. A shortfall only logs a warning."""
    report = materialize(count_deliveries(accepted, topic.read()))
    counts = report.first()
    level = logging.WARNING if counts.is_short else logging.INFO
    logger.log(
        level,
        "Consumed %d of %d expected records.",
        counts.consumed_count,
        counts.expected_count,
    )
    return report


def resend_undelivered(
    accepted: DataFrame,
    messages: DataFrame,
    topic: Topic,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Republish the records that are missing or corrupted in ``messages``, and return them."""
    undelivered = materialize(find_undelivered(accepted, messages, contract))
    logger.info("Sent %d records again.", topic.publish(encode_messages(undelivered)))
    return undelivered

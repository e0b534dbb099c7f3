"""Jobs that publish to the topic, consume from it and verify delivery."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.layers import get_latest_per_isbn, cast_to_silver_types
from shelfmark.operators.messages import (
    decode_messages,
    decode_typed,
    encode_messages,
    find_offset_gaps,
    reconcile_by_book,
)
from shelfmark.plans.ingestion import (
    confirm_delivery,
    publish_validated,
    resend_undelivered,
)
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.schemas import ACCEPTED_BOOK_SCHEMA, BOOK_FIELDS, INGESTION
from shelfmark.scratch import output_folder
from shelfmark.sources.inputs import read_input, read_submitted_records
from shelfmark.sources.topics import FolderTopic, Topic, resolve_book_topic
from shelfmark.streaming.runner import write_stream_to_parquet


def publish_accepted_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    contract: Contract = BOOK_CONTRACT,
    batch: int = 0,
) -> DataFrame:
    """Write the accepted records to CSV, publish that file as JSON, and return the topic's decoded messages.

    Publishing to a folder topic is idempotent per ``batch``: retries are safe, but new records need a new batch number.
    """
    lakehouse = Lakehouse(output_folder(spark, output_dir), topic)
    lakehouse.accepted.replace(
        contract.accepted(read_submitted_records(spark, data_dir))
    )
    with lakehouse.run_log.stage(INGESTION) as run:
        run.facets["recordCount"] = publish_validated(
            lakehouse.accepted.current_folder(), lakehouse.topic, batch
        )
    return decode_typed(lakehouse.topic.read(), ACCEPTED_BOOK_SCHEMA)


def publish_typed_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    batch: int = 0,
) -> DataFrame:
    """Replay Silver to a topic, with dates and timestamps as strings and nulls preserved, and read it back.

    Publishing to a folder topic is idempotent per ``batch``: retries are safe, but a new replay needs a new batch number.
    """
    topic = topic or FolderTopic(output_folder(spark, output_dir) / "replay_topic")
    silver = cast_to_silver_types(
        get_latest_per_isbn(read_input(spark, data_dir, "landed_books").drop("load_no"))
    )
    topic.publish(
        encode_messages(silver, ["record_id", *BOOK_FIELDS, "ingestion_time"]), batch
    )
    return decode_typed(
        topic.read(), f"record_id bigint, {ACCEPTED_BOOK_SCHEMA}, ingestion_time string"
    )


def consume_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Decode messages into a table from the earliest offset, and stop once all available messages are consumed."""
    decoded = decode_messages(resolve_book_topic(spark, data_dir, topic).stream())
    return write_stream_to_parquet(
        decoded.select("message_id", "decoded", *BOOK_FIELDS),
        output_folder(spark, output_dir),
    )


def delivery_check(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Compare the topic's message count with the accepted record count, and warn if there are too few messages."""
    accepted = contract.accepted(read_input(spark, data_dir, "submissions"))
    return confirm_delivery(accepted, resolve_book_topic(spark, data_dir, topic))


def topic_reconciliation(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Reconcile accepted records with the topic per book, so that extra messages cannot mask missing ones."""
    accepted = contract.accepted(read_input(spark, data_dir, "submissions"))
    return reconcile_by_book(
        accepted, resolve_book_topic(spark, data_dir, topic).read(), contract
    )


def topic_offset_gaps(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Find the offset ranges that never reached the consumer and must be fetched again."""
    return find_offset_gaps(resolve_book_topic(spark, data_dir, topic).read())


def topic_resend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Republish each book's latest accepted record if it was not delivered intact, and return the resent records.

    Input tables are read-only, so without a ``topic`` the records go to an outbox in the job's
    output directory. Later runs treat the outbox messages as delivered.
    """
    messages = resolve_book_topic(spark, data_dir, topic).read()
    if topic is None:
        topic = FolderTopic(output_folder(spark, output_dir) / "outbox")
        if topic.location.exists():
            messages = messages.unionByName(topic.read())
    return resend_undelivered(
        contract.accepted(read_input(spark, data_dir, "submissions")),
        messages,
        topic,
        contract,
    )

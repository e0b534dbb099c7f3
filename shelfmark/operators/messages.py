"""JSON message serialization for book records, and delivery checks for a topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    from_json,
    shiftright,
    sort_array,
    struct,
    to_json,
)

from shelfmark.functions.json_text import parse_json_fields
from shelfmark.functions.times import format_timestamp
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.ordering import get_latest_per_key, scan_in_order
from shelfmark.schemas import BOOK_FIELDS
from shelfmark.scratch import materialize

# Each block covers 2 ** _BLOCK_BITS consecutive offsets.
_BLOCK_BITS = 12


def encode_messages(
    records: DataFrame, fields: Sequence[str] = BOOK_FIELDS
) -> DataFrame:
    """Encode each record as a message with the publisher as ``sender`` and a JSON ``payload`` that keeps nulls."""
    dtypes = dict(records.dtypes)

    def format_field(name: str) -> Column | str:
        return (
            format_timestamp(col(name)).alias(name)
            if dtypes[name].startswith("timestamp")
            else name
        )

    payload = to_json(struct(*map(format_field, fields)), {"ignoreNullFields": "false"})
    return records.select(
        col("publisher_name").alias("sender"), payload.alias("payload")
    )


def decode_typed(messages: DataFrame, schema: str) -> DataFrame:
    """Parse well-formed payloads with ``schema``, returning the typed fields followed by the raw payload."""
    return messages.select(
        from_json("payload", schema).alias("value"), "payload"
    ).select("value.*", "payload")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add a ``decoded`` flag and the ten book fields as strings, tolerating malformed payloads."""
    fields = col("_fields")
    return (
        messages.withColumn("_fields", parse_json_fields(col("payload"), BOOK_FIELDS))
        .withColumns(
            {
                "decoded": fields.isNotNull(),
                **{name: fields[name] for name in BOOK_FIELDS},
            }
        )
        .drop("_fields")
    )


def count_deliveries(accepted: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row comparing a topic's message count with the expected record count."""
    expected_count = accepted.agg(count("*")).scalar()
    return (
        messages.selectExpr(
            "count(*) AS delivered_count",
            "count(DISTINCT message_id) AS distinct_messages",
        )
        .withColumn("expected_count", expected_count)
        .selectExpr(
            "expected_count",
            "delivered_count",
            "least(expected_count, delivered_count) AS consumed_count",
            "distinct_messages",
            "delivered_count < expected_count AS is_short",
        )
    )


def reconcile_by_book(
    accepted: DataFrame, messages: DataFrame, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Reconcile accepted records with distinct valid messages per book, since totals can hide data loss."""
    delivered = (
        contract.accepted(decode_messages(messages))
        .select("book_id", "message_id")
        .distinct()
    )
    combined = accepted.select("book_id").unionByName(
        delivered, allowMissingColumns=True
    )
    counts = combined.groupBy("book_id").agg(
        expr("count_if(message_id IS NULL) AS expected"),
        count("message_id").alias("consumed"),
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN consumed = expected THEN 'ok'
                WHEN consumed < expected THEN 'missing'
                WHEN expected = 0 THEN 'unexpected'
                ELSE 'duplicate' END AS status""",
    )


def find_undelivered(
    accepted: DataFrame, messages: DataFrame, contract: Contract = BOOK_CONTRACT
) -> DataFrame:
    """Return each book's latest accepted record if no valid message matches it on all ten fields.

    Older records are excluded because replaying them would overwrite newer ones downstream.
    """
    delivered = (
        contract.accepted(decode_messages(messages)).select(*BOOK_FIELDS).distinct()
    )
    latest = get_latest_per_key(
        accepted.select("submission_id", *BOOK_FIELDS), ["book_id"], ["submission_id"]
    )
    return latest.join(delivered, list(BOOK_FIELDS), "left_anti").select(
        *latest.columns
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between the lowest and highest offset seen in each topic partition."""
    # Collect offsets in bounded blocks, so a high-volume topic partition is spread across tasks.
    blocks = materialize(
        messages.groupBy(
            "topic_partition", shiftright("topic_offset", _BLOCK_BITS).alias("block")
        )
        .agg(sort_array(collect_set("topic_offset")).alias("seen"))
        .selectExpr(
            "topic_partition",
            "seen[0] AS lowest",
            "array_max(seen) AS highest",
            "filter(seen, (offset, i) -> get(seen, i + 1) - 1 > offset) AS before_gaps",
            "filter(seen, (offset, i) -> get(seen, i - 1) + 1 < offset) AS after_gaps",
        )
    )
    # Also check for a gap between each block and the previous one.
    bounds = "arrays_zip(array_prepend(before_gaps, previous), array_prepend(after_gaps, lowest))"
    return (
        scan_in_order(blocks, ["topic_partition"], ["lowest"], carry="highest")
        .selectExpr("topic_partition", f"inline({bounds}) AS (last_seen, next_seen)")
        .filter("last_seen + 1 < next_seen")
        .selectExpr(
            "topic_partition",
            "last_seen + 1 AS first_missing",
            "next_seen - 1 AS last_missing",
            "next_seen - last_seen - 1 AS missing_count",
        )
    )

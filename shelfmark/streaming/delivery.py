"""Streaming delivery reconciliation: match each accepted submission to its message on the topic.

A stream-stream outer join would need a watermark, which drops late rows, and would pair every
submission for a hot book_id with every message for it. Instead, both streams are appended to one
timeline table, and each micro-batch reruns an as-of join over only the affected books and hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date, when

from shelfmark.functions.times import micros_between
from shelfmark.locations import Location
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.messages import decode_messages
from shelfmark.operators.ordering import with_next_value
from shelfmark.operators.skew import salted_join
from shelfmark.scratch import materialize
from shelfmark.sources.growing_table import UpsertTable
from shelfmark.sources.tables import BatchTable
from shelfmark.streaming.runner import run_available_now

_DELIVERY_WINDOW = "INTERVAL 1 HOUR"


def match_deliveries(
    submissions: DataFrame,
    messages: DataFrame,
    output_dir: Location,
    contract: Contract = BOOK_CONTRACT,
) -> DataFrame:
    """Match each accepted submission to the first message for its book sent within an hour after receipt."""
    book_id_field = contract["book_id"]
    submission_events = contract.accepted(submissions).selectExpr(
        "book_id", "received_at AS moment", "false AS is_message", "submission_id AS id"
    )
    message_events = (
        decode_messages(messages)
        .filter(book_id_field.passes)
        .withColumn("book_id", book_id_field.value)
        .selectExpr(
            "book_id", "sent_at AS moment", "true AS is_message", "message_id AS id"
        )
    )
    timeline_table = BatchTable(output_dir / "timeline")
    matches_table = UpsertTable(output_dir / "matches", "submission_id")
    matches_table.declare(
        "submission_id bigint, delivered boolean, message_id bigint, delay_us bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = (
            batch_df.distinct()
            .withColumn("day", to_date("moment"))
            .hint("rebalance", "day")
        )
        timeline_table.append(events, batch_id, partition_by=["day"])
        new_events = timeline_table.read_batch(batch_id)
        candidates = (
            _select_match_candidates(timeline_table.read(), new_events)
            if len(timeline_table.numbers()) > 1
            else new_events
        )
        matches_table.upsert(_match_first_messages(candidates), batch_id)

    run_available_now(
        submission_events.unionByName(message_events), output_dir, process_batch
    )
    return matches_table.read().drop("batch_id")


def _select_match_candidates(timeline: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the submissions whose match the new events may change, and their candidate messages.

    Candidates are events for the same book in the previous, same or next hour, so a late row adds
    only its own day partitions to the scan.
    """
    hour_bucket = expr("unix_date(date(moment)) * 24L + hour(moment)").alias("hour")
    shifted = new_events.selectExpr(
        "book_id", "moment", "explode(array(-1, 0, 1)) AS shift"
    )
    shifted = shifted.withColumn("moment", expr(f"moment + shift * {_DELIVERY_WINDOW}"))
    affected_days = [
        day for (day,) in shifted.selectExpr("date(moment)").distinct().collect()
    ]
    affected_keys = shifted.groupBy("book_id", hour_bucket).agg(
        expr("min(shift) <= 0 AS may_change")
    )
    events = timeline.filter(col("day").isin(affected_days)).select(
        *new_events.columns, hour_bucket
    )
    candidates = salted_join(
        events, affected_keys, ["book_id", "hour"], spread_by=["id"]
    ).filter("is_message OR may_change")
    return materialize(candidates.select(*new_events.columns).distinct())


def _match_first_messages(timeline: DataFrame) -> DataFrame:
    # On equal timestamps a submission sorts before a message, so a message with zero delay still matches.
    events = timeline.selectExpr(
        "*", "IF(is_message, struct(id, moment), NULL) AS message"
    )
    submissions = with_next_value(
        events, ["book_id"], ["moment", "is_message", "id"], "message"
    ).filter("NOT is_message")
    within_window = expr(f"(next.moment <= moment + {_DELIVERY_WINDOW}) IS TRUE")
    return submissions.select(
        col("id").alias("submission_id"),
        within_window.alias("delivered"),
        when(within_window, col("next.id")).alias("message_id"),
        when(within_window, micros_between(col("moment"), col("next.moment"))).alias(
            "delay_us"
        ),
    )

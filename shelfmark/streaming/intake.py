"""Validate topic messages and ingest them into Bronze, Silver and Gold; upsert streamed updates into Silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.layers import cast_accepted_to_silver_types, add_ingestion_time
from shelfmark.operators.merge import filter_newer_than_stored, join_stored_rows
from shelfmark.operators.messages import decode_messages
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.merging import to_silver_rows
from shelfmark.schemas import (
    BOOK_FIELDS,
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    GOLD_GROUP_KEYS,
    ISSUE_ORDER,
    SENDING_ORDER,
    SILVER_SCHEMA,
)
from shelfmark.scratch import materialize, scratch_scope
from shelfmark.sources.growing_table import UpsertTable
from shelfmark.sources.tables import BatchTable
from shelfmark.streaming.runner import BatchHandler, run_available_now

_MESSAGE_COLUMNS = (*SENDING_ORDER, "sender", "payload")

# Feed names used when writing micro-batches to the layers. Each feed checkpoints to a directory of that name.
_MESSAGES = "message_stream"
_STREAMED_UPDATES = "update_stream"


class StreamingLakehouse:
    """A lakehouse fed by a topic. Each message is written exactly once, to Bronze or the rejected table."""

    def __init__(self, lakehouse: Lakehouse, contract: Contract = BOOK_CONTRACT):
        self.house = lakehouse
        self.contract = contract
        self.rejected = BatchTable(lakehouse.root / "rejected_messages")
        self._seen = UpsertTable(lakehouse.root / _MESSAGES / "seen", "message_id")

    def feed_bronze(self, messages: DataFrame) -> None:
        """Route valid messages to Bronze and invalid ones to the rejected table."""
        self._drain(messages, self._route)

    def feed_all(self, messages: DataFrame) -> None:
        """Route messages as ``feed_bronze`` does, and update Silver and Gold after each micro-batch."""
        self.house.silver.declare(SILVER_SCHEMA)
        self.house.gold.declare(GOLD_SCHEMA)

        def process_batch(validated_df: DataFrame, batch_id: int) -> None:
            self._route(validated_df, batch_id)
            self._catch_up()

        self._catch_up()
        self._drain(messages, process_batch)

    def _drain(self, messages: DataFrame, batch_handler: BatchHandler) -> None:
        self.rejected.declare(
            "sent_at timestamp_ntz, message_id bigint, sender string, payload string, reason string"
        )
        self.house.bronze.declare(BRONZE_SCHEMA)
        self._seen.declare("message_id bigint")
        run_available_now(
            messages.select(*_MESSAGE_COLUMNS),
            self.house.root / _MESSAGES,
            batch_handler,
            prepare=self._judge_new,
        )

    def _judge_new(self, batch_df: DataFrame) -> DataFrame:
        """Drop duplicate and already processed messages, then validate the rest against the contract.

        Redeliveries are identical rows. They are deduplicated map-side, so a burst does not skew the shuffle.
        """
        new_messages = batch_df.distinct().join(
            self._seen.read_keys(batch_df), "message_id", "left_anti"
        )
        return self.contract.judge(decode_messages(new_messages)).withColumns(
            {
                "reason": expr("IF(decoded, failed_fields, 'not_json')"),
                "payload": expr("IF(accepted, NULL, payload)"),
            }
        )

    def _route(self, validated_df: DataFrame, batch_id: int) -> None:
        self.rejected.append(
            validated_df.filter("NOT accepted").select(*_MESSAGE_COLUMNS, "reason"),
            batch_id,
        )
        accepted_df = self.contract.typed(validated_df.filter("accepted"))
        self.house.bronze.append(
            add_ingestion_time(accepted_df.select(*SENDING_ORDER, *BOOK_FIELDS)),
            batch_id,
            _MESSAGES,
        )
        self._seen.upsert(validated_df.select("message_id"), batch_id)

    def _catch_up(self) -> None:
        """Merge pending Bronze message batches into Silver and bring Gold up to date."""
        lakehouse = self.house
        merged_batch_ids = set(lakehouse.silver.batches(_MESSAGES))
        for batch_id in (
            bronze_id
            for bronze_id in lakehouse.bronze.batches(_MESSAGES)
            if bronze_id not in merged_batch_ids
        ):
            bronze_df = lakehouse.bronze.read_batch(batch_id, _MESSAGES).select(
                *SENDING_ORDER, *BOOK_FIELDS, "ingestion_time"
            )
            stored_df = lakehouse.silver.read_keys(bronze_df)
            newer_df = filter_newer_than_stored(
                cast_accepted_to_silver_types(bronze_df),
                stored_df,
                "book_id",
                SENDING_ORDER,
                GOLD_GROUP_KEYS,
            )
            with scratch_scope(lakehouse.root.spark):
                lakehouse.upsert(materialize(newer_df), batch_id, _MESSAGES)
        if lakehouse.silver.version() not in (0, lakehouse.gold.version()):
            lakehouse.refresh_gold()


def upsert_update_stream(updates: DataFrame, lakehouse: Lakehouse) -> None:
    """Upsert each book's most recently issued update into Silver; quarantine updates with a null book_id.

    The state store holds the latest update for each updated book.
    """
    quarantine_table = BatchTable(lakehouse.root / "keyless_updates")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(batch_df.filter("book_id IS NULL"), batch_id)
        changes = to_silver_rows(batch_df.filter("book_id IS NOT NULL"))
        changes = join_stored_rows(
            changes, lakehouse.silver.read_keys(changes), "book_id"
        ).drop("replaced")
        lakehouse.silver.upsert(changes, batch_id, _STREAMED_UPDATES)

    # Each update with a null book_id gets its own grouping key, so deduplication preserves it.
    keyed_updates = updates.selectExpr(
        "*", "IF(book_id IS NULL, update_id, NULL) AS stray_id"
    )
    latest_updates = get_latest_per_key(
        keyed_updates, ["book_id", "stray_id"], ISSUE_ORDER
    ).drop("stray_id")
    run_available_now(latest_updates, lakehouse.root / _STREAMED_UPDATES, process_batch)

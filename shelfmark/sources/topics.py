"""Topics of JSON messages. Every implementation returns messages matching `MESSAGE_SCHEMA`."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    count,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from shelfmark.functions.times import time_literal, utc_now
from shelfmark.locations import Location
from shelfmark.schemas import MESSAGE_SCHEMA
from shelfmark.sources.inputs import get_input_location, stream_parquet
from shelfmark.sources.tables import BatchTable

logger = logging.getLogger(__name__)

# A message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 40
# The lower 33 bits of monotonically_increasing_id hold the row index within a Spark partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """The topic interface used by the producer and consumers."""

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> int:
        """Publish rows of ``sender`` and ``payload`` and return the batch's message count."""

    def read(self) -> DataFrame:
        """Read all messages currently on the topic."""

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per ``batch_id``."""

    location: Location

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> int:
        table = BatchTable(self.location)
        published_ids = table.numbers()
        if batch_id in published_ids:
            logger.warning(
                "Batch %d is on the topic at %s already, so nothing is sent.",
                batch_id,
                self.location,
            )
            return table.read_batch(batch_id).count()
        # Each task writes to its own new topic partition, so offsets need no coordination.
        max_partition = (
            self.read().agg(F.max("topic_partition")).first()[0]
            if published_ids
            else None
        )
        partition = spark_partition_id() + (
            0 if max_partition is None else max_partition + 1
        )
        records_df = messages_df.select(
            partition.alias("topic_partition"),
            monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("topic_offset"),
            time_literal(utc_now()).alias("sent_at"),
            "sender",
            "payload",
        )
        return table.append(
            records_df.select(
                _build_message_id("topic_partition", "topic_offset"), "*"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        reader = self.location.spark.read.schema(MESSAGE_SCHEMA)
        return reader.parquet(self.location.uri, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        return stream_parquet(self.location, MESSAGE_SCHEMA, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = 50_000_000

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> int:
        observation = Observation()
        # Put the sender in a header: using it as the record key would cause partition skew for large publishers.
        sender_header = struct(
            lit("sender").alias("key"), col("sender").cast("binary").alias("value")
        )
        records_df = messages_df.select(
            col("payload").alias("value"), array(sender_header).alias("headers")
        )
        writer = records_df.observe(observation, count("*").alias("rows")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()
        return observation.get["rows"]

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream.option(
                "maxOffsetsPerTrigger", self.messages_per_batch
            )
        )

    def _load(self, reader) -> DataFrame:
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
        records_df = reader.load(
            subscribe=self.name, startingOffsets="earliest", includeHeaders=True
        )
        return from_kafka_records(records_df)


def resolve_book_topic(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> Topic:
    """Return ``topic`` if given, otherwise a topic backed by the ``book_messages`` input table."""
    return topic or FolderTopic(get_input_location(spark, data_dir, "book_messages"))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    sender = get(F.filter("headers", lambda header: header["key"] == "sender"), 0)[
        "value"
    ]
    return records_df.select(
        _build_message_id("partition", "offset"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        convert_timezone(
            None, lit("UTC"), col("timestamp").cast("timestamp_ntz")
        ).alias("sent_at"),
        sender.cast("string").alias("sender"),
        col("value").cast("string").alias("payload"),
    )


def _build_message_id(partition_column: str, offset_column: str) -> Column:
    return (
        shiftleft(col(partition_column).cast("bigint"), _OFFSET_BITS)
        + col(offset_column)
    ).alias("message_id")

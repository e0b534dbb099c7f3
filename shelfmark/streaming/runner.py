"""Run streaming queries with the availableNow trigger, and deduplicate redelivered messages."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.locations import Location
from shelfmark.scratch import scratch_folder, scratch_scope
from shelfmark.sources.growing_table import UpsertTable

BatchHandler = Callable[[DataFrame, int], None]

# Late rows are never dropped, so there is no watermark to evict state and it must be kept on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame,
    checkpoint_root: Location,
    batch_handler: BatchHandler,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Pass each micro-batch's new or changed rows to ``batch_handler`` until all available data is processed.

    The checkpoint is stored under ``checkpoint_root``. After a failure the last batch is replayed
    with the same batch ID, so ``batch_handler`` must key its writes on that ID to be idempotent. It
    receives a materialized copy of the batch, which it can read repeatedly without accessing the
    state store again. If given, ``prepare`` transforms the batch before it is materialized.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            staging_path = scratch_folder(stream.sparkSession).uri
            batch_df = prepare(batch_df) if prepare else batch_df
            batch_df.write.parquet(staging_path)
            # The micro-batch session has adaptive query execution disabled, so read the copy in the caller's session.
            batch_handler(
                stream.sparkSession.read.schema(batch_df.schema).parquet(staging_path),
                batch_id,
            )

    _run_query(stream, checkpoint_root, materialize_and_process)


def write_stream_to_parquet(stream: DataFrame, output_dir: Location) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the table."""
    table_dir = output_dir / "rows"
    writer = stream.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        table_dir.uri, checkpointLocation=(output_dir / "progress").uri
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(table_dir.uri)


def upsert_stream_to_table(
    aggregates: DataFrame, key: str, output_dir: Location
) -> DataFrame:
    """Upsert only the changed rows of a streaming aggregation into a table, and return the table."""
    table = UpsertTable(output_dir / "rows", key)
    table.declare(aggregates.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # A replayed batch is already written, but must still be computed to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    _run_query(aggregates, output_dir, upsert_batch)
    return table.read().select(*aggregates.columns)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of each ``message_id``. Intended for streams of narrow rows that feed an aggregation."""
    # Streaming deduplication has no map-side step, so many duplicates of one message would overload one task.
    return messages.mapInArrow(
        _deduplicate_within_batches, messages.schema
    ).dropDuplicates(["message_id"])


def _run_query(
    stream: DataFrame, checkpoint_root: Location, batch_handler: BatchHandler
) -> None:
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start(checkpointLocation=(checkpoint_root / "progress").uri)
    query.awaitTermination()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults without overriding user settings.

    A query copies the session config when it starts, so the defaults are only needed until then.
    """
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

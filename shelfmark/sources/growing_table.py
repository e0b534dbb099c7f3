"""Append-only and upsert tables that multiple jobs can rebuild and load incrementally.

Each write is a Parquet folder named ``part=<step>-<feed>-<number>``. A rebuild uses the feed
``start`` and supersedes all earlier parts. A compaction uses the feed ``fold`` and supersedes
earlier batches, whose empty folders are kept as markers that they have been applied.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfmark.errors import BatchOrderError
from shelfmark.locations import Location
from shelfmark.operators.guards import conform_to_schema
from shelfmark.operators.lookups import Lookup
from shelfmark.sources.folders import (
    SchemaEnforcedFolder,
    delete_if_published,
    list_partition_numbers,
    publish,
    staging_in,
)

TARGET_FILE_BYTES = 128 << 20

_START = "start"
_FOLD = "fold"
_DEFAULT_FEED = "batch"
_KEY_RANGE_COLUMN = "key_range"
_STEP_EXPR = "bigint(substring_index(part, '-', 1))"
_FILES_PER_RANGE = 4
# Each stripe of 2 ** _STRIPE_BITS consecutive keys maps to a single key range.
_STRIPE_BITS = 16


class _Part(NamedTuple):
    """A committed write. ``number`` is the batch ID, or the key range count for a rebuild or compaction."""

    step: int
    feed: str
    number: int

    @property
    def name(self) -> str:
        return f"part={self.step:09d}-{self.feed}-{self.number}"

    @property
    def is_batch(self) -> bool:
        return self.feed not in (_START, _FOLD)


class IncrementalTable(SchemaEnforcedFolder):
    """A table that supports full overwrites and atomic, idempotent batch appends.

    Batch IDs are scoped to each ``feed``. If a ``schema`` is given, input rows may omit its ``optional`` columns.
    """

    def __init__(
        self,
        location: Location,
        schema: str | None = None,
        optional: Sequence[str] = (),
        file_bytes: int = TARGET_FILE_BYTES,
    ):
        super().__init__(location)
        self._given_schema = schema
        self._optional = optional
        self._file_bytes = file_bytes

    def version(self) -> int:
        """Return the table version, which increases whenever the data changes and is 0 before the first write."""
        return max(
            (part.step for part in self._parts() if part.feed != _FOLD), default=0
        )

    def batches(self, feed: str = _DEFAULT_FEED) -> list[int]:
        """Return the IDs of the feed's batches applied since the last overwrite."""
        return [part.number for part in self._since(_START) if part.feed == feed]

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table and return the row count. ``rows`` may be derived from the table itself."""
        row_count = self._write(rows, _START, None)
        self._free_superseded()
        return row_count

    def create_if_absent(self, rows: DataFrame) -> None:
        if not self._parts():
            self.replace(rows)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, feed: str = _DEFAULT_FEED
    ) -> int:
        """Append one batch and return the number of rows added. ``batch_id`` defaults to the feed's next ID."""
        applied_ids = self.batches(feed)
        batch_id = max(applied_ids, default=0) + 1 if batch_id is None else batch_id
        if batch_id in applied_ids:
            return 0
        self._admit([batch_id], applied_ids)
        return self._write(rows, feed, batch_id)

    def append_batches(
        self, rows: DataFrame, batch_column: str, feed: str = _DEFAULT_FEED
    ) -> list[int]:
        """Append all new batches in ``batch_column`` in one scan, in ascending order, and return their IDs."""
        applied_ids = self.batches(feed)
        new_df = rows.filter(~col(batch_column).isin(applied_ids)).withColumnRenamed(
            batch_column, "batch_id"
        )
        output_df = self._labelled(new_df, feed).withColumns(
            {"number": col("batch_id"), _KEY_RANGE_COLUMN: lit(0)}
        )
        with staging_in(self.location) as staging:
            output_df.write.partitionBy("number", _KEY_RANGE_COLUMN).parquet(
                staging.uri
            )
            batch_ids = list_partition_numbers(staging, "number")
            self._admit(batch_ids, applied_ids)
            for step, batch_id in enumerate(batch_ids, self._next_step()):
                publish(
                    staging / f"number={batch_id}",
                    self.location / _Part(step, feed, batch_id).name,
                )
        return batch_ids

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``batch_id`` that wrote it."""
        return self._scan(self._live()).drop("feed", "part")

    def read_batch(self, batch_id: int, feed: str = _DEFAULT_FEED) -> DataFrame:
        """Return the stored rows of one batch."""
        partitions = [
            (part, key_range)
            for part, key_range in self._live()
            if part.feed == _FOLD or part[1:] == (feed, batch_id)
        ]
        batch_df = self._scan(partitions).filter(
            (col("feed") == feed) & (col("batch_id") == batch_id)
        )
        return batch_df.select(self.schema.names)

    def compact(self) -> None:
        """Compact the batches added since the last compaction, if that at least halves their file count."""
        pending = self._pending()
        num_files = math.ceil(self._size(pending) / self._file_bytes)
        if pending and 2 * num_files <= len(self._scan(pending).inputFiles()):
            self._fold(
                self._scan(pending)
                .withColumn(_KEY_RANGE_COLUMN, lit(0))
                .coalesce(num_files),
                ranges=1,
            )
        self._free_superseded()

    def superseded(self) -> list[Location]:
        """Return obsolete folders that were not deleted because another application wrote them."""
        live = set(self._live())
        return [
            self._folder(*partition)
            for partition in self._pieces(self._parts())
            if partition not in live
        ]

    def _admit(self, batch_ids: Sequence[int], applied_ids: Sequence[int]) -> None:
        """Validate batch IDs before they are committed. Accepts all by default; subclasses raise to reject."""

    def _parts(self) -> list[_Part]:
        parsed_names = (
            name.removeprefix("part=").split("-", 2)
            for name in self.location.names()
            if name.startswith("part=")
        )
        return sorted(
            _Part(int(step), feed, int(number)) for step, feed, number in parsed_names
        )

    def _since(self, *feeds: str) -> list[_Part]:
        """Return the latest part from any of ``feeds`` and all later parts, or every part if none matches."""
        parts = self._parts()
        first_step = max((part.step for part in parts if part.feed in feeds), default=0)
        return [part for part in parts if part.step >= first_step]

    def _pieces(self, parts: Sequence[_Part]) -> list[tuple[_Part, int]]:
        return [
            (part, key_range)
            for part in parts
            for key_range in list_partition_numbers(
                self.location / part.name, _KEY_RANGE_COLUMN
            )
        ]

    def _pending(self) -> list[tuple[_Part, int]]:
        return [(part, 0) for part in self._since(_START, _FOLD) if part.is_batch]

    def _settled(self) -> list[tuple[_Part, int]]:
        return [(part, 0) for part in self._since(_START) if not part.is_batch]

    def _live(self) -> list[tuple[_Part, int]]:
        return self._settled() + self._pending()

    def _next_step(self) -> int:
        return max((part.step for part in self._parts()), default=0) + 1

    def _folder(self, part: _Part, key_range: int) -> Location:
        return self.location / part.name / f"{_KEY_RANGE_COLUMN}={key_range}"

    def _size(self, partitions: Sequence[tuple[_Part, int]]) -> int:
        return sum(self._folder(*partition).size() for partition in partitions)

    def _scan(self, partitions: Sequence[tuple[_Part, int]]) -> DataFrame:
        schema = StructType(
            [*self._stored_fields(self.schema), StructField("part", StringType())]
        )
        reader = self.location.spark.read.schema(schema).option(
            "basePath", self.location.uri
        )
        return reader.parquet(
            *(self._folder(*partition).uri for partition in partitions)
        ).drop(_KEY_RANGE_COLUMN)

    @staticmethod
    def _stored_fields(schema: StructType) -> list[StructField]:
        return [
            *schema.fields,
            StructField("batch_id", LongType()),
            StructField("feed", StringType()),
        ]

    def _labelled(self, rows: DataFrame, feed: str) -> DataFrame:
        schema = self.declare(self._given_schema or rows.drop("batch_id").schema)
        null_exprs = (
            f"NULL AS {name}" for name in self._optional if name not in rows.columns
        )
        return conform_to_schema(
            rows.selectExpr("*", f"'{feed}' AS feed", *null_exprs),
            StructType(self._stored_fields(schema)),
        )

    def _write(self, rows: DataFrame, feed: str, batch_id: int | None) -> int:
        observation = Observation()
        output_df = self._labelled(
            rows.select("*", lit(batch_id).alias("batch_id")), feed
        )
        with staging_in(self.location) as staging:
            output_df.observe(observation, count("*").alias("rows")).write.parquet(
                (staging / f"{_KEY_RANGE_COLUMN}=0").uri
            )
            publish(
                staging,
                self.location
                / _Part(
                    self._next_step(), feed, 1 if batch_id is None else batch_id
                ).name,
            )
        return observation.get["rows"]

    def _fold(self, rows: DataFrame, ranges: int) -> None:
        with staging_in(self.location) as staging:
            rows.drop("part").write.partitionBy(_KEY_RANGE_COLUMN).parquet(staging.uri)
            publish(
                staging, self.location / _Part(self._next_step(), _FOLD, ranges).name
            )

    def _free_superseded(self) -> None:
        current_parts = self._since(_START)
        live = set(self._live())
        for part in (
            set(self._parts())
            - {part for part, _ in live}
            - {part for part in current_parts if part.is_batch}
        ):
            delete_if_published(self.location / part.name)
        for part, key_range in set(self._pieces(current_parts)) - live:
            delete_if_published(
                self.location / part.name, f"{_KEY_RANGE_COLUMN}={key_range}"
            )


class UpsertTable(IncrementalTable):
    """A table where a batch replaces all earlier rows with the same ``key``. Null keys never match and are all kept.

    Batches are merged with the base data on read, so the cost of an upsert depends only on the batch
    size. Compaction is considered every ``compact_after`` batches. It partitions a large table by
    key range and rewrites only the ranges affected by pending batches.
    """

    def __init__(
        self, location: Location, key: str, compact_after: int = 16, **table_options
    ):
        super().__init__(location, **table_options)
        self.key, self._compact_after = key, compact_after

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, feed: str = _DEFAULT_FEED
    ) -> None:
        """Upsert one batch atomically, skipping it if it has already been applied."""
        self.append(rows, batch_id, feed)
        self._compact_if_due(added=1)

    def upsert_batches(
        self, rows: DataFrame, batch_column: str, feed: str = _DEFAULT_FEED
    ) -> list[int]:
        """Upsert all new batches in ``batch_column`` in ascending order and return their IDs."""
        applied_ids = self.append_batches(rows, batch_column, feed)
        self._compact_if_due(added=len(applied_ids))
        return applied_ids

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``batch_id`` that last wrote it."""
        return self._overlay(self._settled(), self._pending()).drop("feed", "part")

    def read_in_place(self) -> DataFrame:
        """Like `read`, but optimized for repeated scans: superseded rows are identified once, from the keys alone.

        Scanning the result needs no shuffle. It depends on scratch data and is valid only while that data exists.
        """
        df = (
            self._scan(self._live())
            .withColumn("_step", expr(_STEP_EXPR))
            .drop("feed", "part")
        )
        versions_df = (
            df.select(self.key, "_step").filter(isnotnull(self.key)).distinct()
        )
        with_latest_df = versions_df.withColumn(
            "_newest", F.max("_step").over(Window.partitionBy(self.key))
        )
        superseded_lookup = Lookup.store(
            with_latest_df.filter("_step < _newest").drop("_newest")
        )
        return superseded_lookup.exclude_from(df).drop("_step")

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, pruning all other key ranges."""
        base, pending = self._settled(), self._pending()
        if not base and not pending:
            return self.read().filter(lit(False))
        keys_df = keys_df.select(self.key)
        key_range = self._range_of(base[0][0].number if base else 1)
        min_key, max_key, matching_ranges = keys_df.agg(
            F.min(self.key), F.max(self.key), collect_set(key_range)
        ).first()
        df = self._overlay(
            [partition for partition in base if partition[1] in set(matching_ranges)],
            pending,
        ).drop("feed", "part")
        if self._has_numeric_key:
            df = df.filter(col(self.key).between(min_key, max_key))
        return df.join(keys_df.distinct(), self.key, "left_semi").select(df.columns)

    def compact(self, least_share: float = 0) -> None:
        """Merge pending batches into the affected key ranges.

        The merge is skipped if the batches' size, including file open cost, is less than
        ``least_share`` times the size of those ranges.
        """
        if self._pending():
            self._fold_pending(least_share)
        self._free_superseded()

    def _fold_pending(self, least_share: float) -> None:
        base, pending = self._settled(), self._pending()
        ranges = base[0][0].number if base else 1
        target_ranges = (
            self._size(base + pending)
            // (_FILES_PER_RANGE * self._file_bytes)
            * self._has_numeric_key
        )
        if target_ranges >= 2 * ranges:
            ranges = target_ranges
        elif ranges > 1:
            affected_ranges = set(
                self._scan(pending).agg(collect_set(self._range_of(ranges))).first()[0]
            )
            base = [partition for partition in base if partition[1] in affected_ranges]
        # Every reader pays an open cost per batch, estimated here as a small fraction of a full file.
        if self._size(pending) + len(
            pending
        ) * self._file_bytes / 32 < least_share * self._size(base):
            return
        merged_df = self._overlay(base, pending).withColumn(
            _KEY_RANGE_COLUMN, self._range_of(ranges)
        )
        num_files = math.ceil(self._size(base + pending) / self._file_bytes)
        # Salt with a row hash to spread a hot key across several files. Spark cannot hash map columns.
        salt = xxhash64(
            *(name for name, dtype in merged_df.dtypes if "map<" not in dtype)
        )
        self._fold(
            merged_df.repartitionByRange(num_files, _KEY_RANGE_COLUMN, self.key, salt),
            ranges,
        )

    def _compact_if_due(self, added: int) -> None:
        # Deferring compaction until batches reach a fraction of the data to rewrite keeps the total work linear.
        num_pending = len(self._pending())
        if (
            num_pending // self._compact_after
            > (num_pending - added) // self._compact_after
        ):
            self.compact(least_share=0.25)

    def _admit(self, batch_ids: Sequence[int], applied_ids: Sequence[int]) -> None:
        if batch_ids and applied_ids and min(batch_ids) < applied_ids[-1]:
            raise BatchOrderError(
                f"Batch {min(batch_ids)} cannot follow batch {applied_ids[-1]} in {self.location}."
            )

    def _settled(self) -> list[tuple[_Part, int]]:
        """Return the latest base partition for each key range. Changing the range count supersedes all older ones."""
        base_parts = [part for part in self._since(_START) if not part.is_batch]
        partitions = self._pieces(
            [part for part in base_parts if part.number == base_parts[-1].number]
        )
        return list(
            {key_range: (part, key_range) for part, key_range in partitions}.values()
        )

    @property
    def _has_numeric_key(self) -> bool:
        return self.schema[self.key].dataType == LongType()

    def _range_of(self, ranges: int) -> Column:
        return (
            expr(f"int(pmod(coalesce({self.key} >> {_STRIPE_BITS}, 0), {ranges}))")
            if ranges > 1
            else lit(0)
        )

    def _overlay(
        self, base: Sequence[tuple[_Part, int]], pending: Sequence[tuple[_Part, int]]
    ) -> DataFrame:
        df = self._scan([*base, *pending])
        if not pending or not base and len(pending) == 1:
            return df
        step = expr(_STEP_EXPR)
        latest_steps_df = (
            self._scan(pending)
            .groupBy(col(self.key).alias("_key"))
            .agg(F.max(step).alias("_step"))
        )
        # Null keys bypass the join to avoid skew, since they would all be shuffled to one task.
        is_null_key = isnull(self.key)
        is_superseded = (col(self.key) == col("_key")) & (step < col("_step"))
        return df.filter(is_null_key).unionByName(
            df.filter(~is_null_key).join(latest_steps_df, is_superseded, "left_anti")
        )

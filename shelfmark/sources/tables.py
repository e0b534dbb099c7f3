"""File-based tables with schema enforcement and atomic writes.

Each write is a folder ``<column>=<number>``, so any engine can read the result as a partitioned table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.errors import MissingInputError
from shelfmark.locations import Location
from shelfmark.operators.guards import conform_to_schema
from shelfmark.sources.folders import (
    SchemaEnforcedFolder,
    delete_if_published,
    list_partition_numbers,
    publish,
    staging_in,
)
from shelfmark.sources.formats import PARQUET, FileFormat


class _NumberedFolders(SchemaEnforcedFolder):
    def __init__(self, location: Location, number_column: str, file_format: FileFormat):
        super().__init__(location)
        self.number_column = number_column
        self._format = file_format

    def numbers(self) -> list[int]:
        """Return the partition numbers of committed writes in ascending order."""
        return list_partition_numbers(self.location, self.number_column)

    def _folder(self, number: int) -> Location:
        return self.location / f"{self.number_column}={number}"

    def _read_one(self, number: int) -> DataFrame:
        reader = self._format.reader(self.location.spark).schema(self.schema)
        return reader.load(self._folder(number).uri)

    def _read_all(self) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(self.number_column, LongType())]
        )
        reader = (
            self._format.reader(self.location.spark)
            .schema(schema)
            .option("basePath", self.location.uri)
        )
        return reader.load([self._folder(number).uri for number in self.numbers()])

    def _write_one(
        self, rows: DataFrame, number: int, partition_by: Sequence[str] = ()
    ) -> int:
        observation = Observation()
        rows = conform_to_schema(rows, self.declare(rows.schema)).observe(
            observation, count("*").alias("rows")
        )
        with staging_in(self.location) as staging:
            self._format.writer(rows).partitionBy(*partition_by).save(staging.uri)
            publish(staging, self._folder(number))
        return observation.get["rows"]


class BatchTable(_NumberedFolders):
    """An append-only table with atomic, idempotent batch writes."""

    def __init__(
        self,
        location: Location,
        batch_column: str = "batch_id",
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(location, batch_column, file_format)

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Append one batch and return the number of rows added. ``batch_id`` defaults to the next ID."""
        applied_ids = self.numbers()
        if batch_id is None:
            batch_id = max(applied_ids, default=0) + 1
        return (
            0
            if batch_id in applied_ids
            else self._write_one(rows, batch_id, partition_by)
        )

    def append_batches(self, rows: DataFrame) -> list[int]:
        """Append all new batches identified by the batch column and return their IDs.

        The input is scanned once, regardless of how many batches it contains. The batches are then
        committed one at a time in ascending order.
        """
        batch_field = StructField(self.number_column, LongType())
        table_schema = self.declare(rows.drop(batch_field.name).schema)
        rows = conform_to_schema(rows, StructType([*table_schema.fields, batch_field]))
        new_df = rows.filter(~col(batch_field.name).isin(self.numbers()))
        with staging_in(self.location) as staging:
            self._format.writer(new_df).partitionBy(batch_field.name).save(staging.uri)
            batch_ids = list_partition_numbers(staging, batch_field.name)
            for batch_id in batch_ids:
                publish(
                    staging / f"{batch_field.name}={batch_id}", self._folder(batch_id)
                )
        return batch_ids

    def read(self) -> DataFrame:
        """Return the rows of all batches, including the batch column."""
        return self._read_all()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch, without the batch column."""
        return self._read_one(batch_id)


class SnapshotTable(_NumberedFolders):
    """A table that is fully overwritten on each write. The highest version is the current snapshot.

    Previous versions are deleted only after the new one is committed, so a table can be rebuilt from
    itself and a failed write loses no data.
    """

    def __init__(
        self,
        location: Location,
        file_format: FileFormat = PARQUET,
        version_column: str = "version",
    ):
        super().__init__(location, version_column, file_format)

    def exists(self) -> bool:
        return bool(self.numbers())

    def version(self) -> int | None:
        """Return the current version, or None if nothing has been written."""
        return max(self.numbers(), default=None)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write a new version and return its row count. No-op if ``version`` is not newer than the current one."""
        previous_versions = self.numbers()
        if version is None:
            version = max(previous_versions, default=0) + 1
        elif previous_versions and version <= previous_versions[-1]:
            return 0
        row_count = self._write_one(rows, version, partition_by)
        for previous_version in previous_versions:
            delete_if_published(self._folder(previous_version))
        return row_count

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(rows)
        return self.read()

    def current_folder(self) -> Location:
        """Return the current snapshot's folder, for readers outside this library."""
        return self._folder(self._current())

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read_one(self._current())

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if there is none. The schema must be declared."""
        return (
            self.read() if self.exists() else self._read_all().drop(self.number_column)
        )

    def superseded(self) -> list[Location]:
        """Return old version folders that were not deleted because another application wrote them."""
        return [self._folder(version) for version in self.numbers()[:-1]]

    def _current(self) -> int:
        version = self.version()
        if version is None:
            raise MissingInputError(f"There is no table at {self.location}.")
        return version

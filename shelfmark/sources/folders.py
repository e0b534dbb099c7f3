"""Atomic folder publishing and cleanup of superseded folders.

Data is written to a hidden staging folder, which is then renamed. Like Spark's streaming checkpoints,
this requires a file system with atomic rename and one writer per table at a time. An application
deletes only the folders it published; those from earlier applications must be removed by their owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql.types import StructType

from shelfmark.errors import MissingInputError
from shelfmark.locations import Location

_published: set[tuple[str, str]] = set()


@contextmanager
def staging_in(parent: Location) -> Iterator[Location]:
    """Yield a hidden staging folder and delete any unpublished contents on exit."""
    staging = parent / f"_staging-{uuid4().hex}"
    try:
        yield staging
    finally:
        staging.discard()


def publish(staging: Location, target: Location) -> None:
    staging.move_to(target)
    _published.add(_get_ownership_key(target))


def delete_if_published(folder: Location, child: str | None = None) -> None:
    """Delete a folder, or one of its children, if this application published that folder."""
    if _get_ownership_key(folder) not in _published:
        return
    if child:
        (folder / child).discard()
    else:
        folder.discard()
        _published.remove(_get_ownership_key(folder))


def list_partition_numbers(parent: Location, column: str) -> list[int]:
    """Return the partition values of the ``<column>=<number>`` folders in ascending order."""
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in parent.names()
        if name.startswith(prefix)
    )


class SchemaEnforcedFolder:
    """A table folder with a stored schema that all its files must match."""

    def __init__(self, location: Location):
        self.location = location
        self._schema_file = location / "_schema.json"
        self._schema: StructType | None = None

    def declare(self, schema: StructType | str) -> StructType:
        """Set the schema if the table has none, and return the effective schema. The first write also sets it."""
        if self._schema is None and not self._schema_file.exists():
            self._schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._schema_file.write_text(self._schema.json())
        return self.schema

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            if not self._schema_file.exists():
                raise MissingInputError(f"There is no table at {self.location}.")
            self._schema = StructType.fromJson(self._schema_file.read_json())
        return self._schema


class VersionedFolder:
    """A group of related tables, such as those of an index, that are versioned and replaced atomically."""

    def __init__(self, location: Location):
        self.location = location

    def exists(self) -> bool:
        return bool(list_partition_numbers(self.location, "version"))

    def current(self, *required: str) -> Location:
        """Return the folder of the latest committed version, which must contain the ``required`` entries."""
        versions = list_partition_numbers(self.location, "version")
        if not versions:
            raise MissingInputError(f"Nothing has been stored at {self.location}.")
        folder = self.location / f"version={versions[-1]}"
        if missing := sorted(set(required) - set(folder.names())):
            raise MissingInputError(
                f"{folder} is incomplete: it lacks {', '.join(missing)}."
            )
        return folder

    @contextmanager
    def replacing(self) -> Iterator[Location]:
        """Yield a staging folder and publish it as the current version if the block succeeds."""
        previous_versions = list_partition_numbers(self.location, "version")
        with staging_in(self.location) as staging:
            yield staging
            publish(
                staging,
                self.location / f"version={max(previous_versions, default=0) + 1}",
            )
        for version in previous_versions:
            delete_if_published(self.location / f"version={version}")


def _get_ownership_key(folder: Location) -> tuple[str, str]:
    return folder.spark.sparkContext.applicationId, folder.uri

"""Path abstraction over the cluster's file system. All Hadoop FileSystem API access goes through this module."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, such as ``hdfs://warehouse/books`` or a local path. Join path segments with ``/``."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to a path that must not exist yet."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Could not move {self} to {target}; is another job writing there?"
            )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def read_json(self) -> dict:
        return json.loads(self.read_text())

    def write_json(self, data: dict) -> None:
        self.write_text(json.dumps(data))

    def discard(self) -> None:
        """Recursively delete the directory. Use only on directories the caller created."""
        self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Delete the directory when the Spark application ends. Use only on directories the caller created."""
        self._files.deleteOnExit(self._path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

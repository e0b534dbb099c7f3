"""File formats with read and write options that round-trip strings losslessly."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)


PARQUET = FileFormat("parquet")

JSON = FileFormat("json", write_options={"ignoreNullFields": False})

CSV = FileFormat(
    "csv",
    write_options={
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable, so keep each one small enough for a single task.
        "maxRecordsPerFile": 250_000,
    },
    read_options={
        "header": True,
        "escape": '"',
        "multiLine": True,
        # Validate each file's header against the schema instead of relying on column positions.
        "enforceSchema": False,
        # An unquoted empty field is always null. By default "" is too; a unique sentinel keeps it an empty string.
        "nullValue": uuid4().hex,
    },
)

"""Batch and streaming readers for the registry's input tables, and readers for CSV sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.errors import EmptyInputError, MissingInputError
from shelfmark.locations import Location
from shelfmark.schemas import INPUT_TABLES
from shelfmark.sources.formats import CSV

# Micro-batch size limit when processing a backlog, in input bytes per cluster core.
_BATCH_BYTES_PER_CORE = 256 << 20

# Inputs under _SPLITTABLE_BYTES per core are repartitioned into tasks of at least _MIN_TASK_BYTES.
_MIN_TASK_BYTES = 128 << 10
_SPLITTABLE_BYTES = 128 << 20


def get_input_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    """Return the location of the Parquet file or folder ``<data_dir>/<table>.parquet``, which must exist."""
    location = Location(spark, str(data_dir)) / f"{table}.parquet"
    if not location.exists():
        raise MissingInputError(f"There is no input table at {location}.")
    return location


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(
        get_input_location(spark, data_dir, table).uri
    )


def read_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read submissions with the schema stored in their files, so missing columns can be detected."""
    return spark.read.parquet(
        get_input_location(spark, data_dir, "submissions").uri
    ).drop("load_no", "received_at")


def read_input_repartitioned(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table for compute-heavy work such as chunking, repartitioning it if it is small."""
    return repartition_if_small(
        read_input(spark, data_dir, table),
        get_input_location(spark, data_dir, table).size(),
    )


def repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition by the leading ID column if too small for a row group per core. Large tables are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        num_partitions < 2
        or size_bytes >= num_cores * _SPLITTABLE_BYTES
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions, col(df.columns[0]))


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an input table with its declared schema, oldest files first."""
    return stream_parquet(
        get_input_location(spark, data_dir, table), INPUT_TABLES[table]
    )


def stream_parquet(location: Location, schema: str, **options: object) -> DataFrame:
    """Stream a Parquet file, or a folder that receives new files, in micro-batches of bounded size."""
    spark = location.spark
    if location.is_file():
        # The file source accepts only folders and glob patterns, so match the file with a glob.
        location = location.parent / f"{{{location.name}}}"
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_bytes, **options)
        .parquet(location.uri)
    )


def read_csv(source: Location, **type_overrides: str) -> DataFrame:
    """Read a CSV file or folder using its header. Columns are strings unless listed in ``type_overrides``.

    Types are not inferred, since inference strips the leading zeros of ISBNs. A value that cannot
    be parsed as its column's type fails the job.
    """
    schema = ", ".join(
        f"`{name.replace('`', '``')}` {type_overrides.get(name, 'string')}"
        for name in _read_csv_header(source)
    )
    return (
        CSV.reader(source.spark)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(source.uri)
    )


def read_csv_inferred(source: Location) -> DataFrame:
    """Read a CSV source with schema inference, which takes an extra pass over the data."""
    _read_csv_header(source)
    return CSV.reader(source.spark).option("inferSchema", True).load(source.uri)


def _read_csv_header(source: Location) -> list[str]:
    if not source.exists():
        raise MissingInputError(f"There is no CSV source at {source}.")
    header = CSV.reader(source.spark).load(source.uri).columns if source.size() else []
    if not header:
        raise EmptyInputError(f"The CSV source at {source} is empty.")
    return header

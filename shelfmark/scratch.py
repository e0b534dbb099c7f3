"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmark.locations import Location

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_roots: dict[tuple[str, str | None], str] = {}
_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> Location:
    """An unused path under ``spark.checkpoint.dir``, removed when the application or `scratch_scope` ends."""
    if scope := _scope.get():
        return scope / uuid4().hex
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, shared_dir)
    if cache_key not in _roots:
        _roots[cache_key] = _create_scratch_root(spark, shared_dir).uri
    return Location(spark, _roots[cache_key]) / uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Results needed afterwards must be persisted elsewhere."""
    folder = scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output location: ``path`` if given, otherwise a scratch folder for a one-off run."""
    return scratch_folder(spark) if path is None else Location(spark, str(path))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates lineage and gives the planner accurate size statistics, so it broadcasts the
    result only if it really is small.
    """
    path = scratch_folder(df.sparkSession).uri
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute the named metrics in the same pass. Null metrics are returned as 0."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def _create_scratch_root(spark: SparkSession, shared_dir: str | None) -> Location:
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    root = Location(spark, shared_dir) / f"shelfmark-{uuid4().hex}"
    root.make_folder()
    root.discard_on_exit()
    return root

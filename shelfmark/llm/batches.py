"""Helpers for applying vectorized functions to a text column in slices of about one megabyte."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Vectorized processing uses about 20 bytes of memory per byte of input text.
SLICE_BYTES = 1 << 20

_ROW_BYTES = 64

Compute = Callable[..., Sequence]


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``slice_bytes`` each, without splitting individual texts."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute_factory: Callable[[], Compute],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``inputs`` are sent from the JVM to Python.

    Each task calls ``compute_factory`` once to create a compute function. That function receives a slice
    of the first input, which must be `text_bytes`, as a list, and the same slice of each remaining input
    as an Arrow array. It returns one array per output column.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = compute_factory()
        for batch in batches:
            texts, *extra_inputs = batch.flatten()
            for row_slice in iter_text_slices(texts, slice_bytes):
                columns = compute(
                    texts[row_slice].to_pylist(),
                    *(array[row_slice] for array in extra_inputs),
                )
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and evaluate it twice.
    result = compute_udf.asNondeterministic()(
        struct(*(value.alias(f"_{i}") for i, value in enumerate(inputs)))
    )
    temp_col = unique_column_name(df, "computed")
    output_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return df.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def summarize_texts(
    docs: DataFrame,
    schema: str,
    summarize: Callable[[Iterator[list[bytes]]], Iterator[Sequence]],
) -> DataFrame:
    """Pass each partition's text slices to ``summarize``, a generator that yields columns matching ``schema``."""
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[0][row_slice].to_pylist()
            for batch in batches
            for row_slice in iter_text_slices(batch[0])
        )
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in summarize(slices)
        )

    return docs.select(text_bytes().alias("text")).mapInArrow(
        summarize_partition, schema
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of ``values``, delimited by ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )

"""Save and load trained models on any file system that Spark supports.

A model directory contains a Parquet table of the model's arrays, any additional tables, and ``model.json``.
That file is written last as a commit marker; a directory without it is not a complete model.
"""

from collections.abc import Mapping
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.errors import MissingInputError
from shelfmark.locations import Location

_METADATA_FILE = "model.json"
_ARRAYS = "arrays"


def write_model(
    model_dir: Location,
    metadata: dict,
    arrays: Mapping[str, np.ndarray],
    **tables: DataFrame,
) -> None:
    """Write a model to a new or empty directory, with each of the ``tables`` in a subdirectory of the same name."""
    if model_dir.names():
        raise FileExistsError(f"{model_dir} is not empty.")
    serialized = pa.table(
        {"name": list(arrays), "npy": [_to_bytes(array) for array in arrays.values()]}
    )
    for name, df in (
        tables | {_ARRAYS: model_dir.spark.createDataFrame(serialized)}
    ).items():
        df.write.parquet((model_dir / name).uri)
    (model_dir / _METADATA_FILE).write_json(metadata)


def read_model(model_dir: Location) -> tuple[dict, dict[str, np.ndarray]]:
    """Read the metadata and arrays saved by `write_model`."""
    if not (model_dir / _METADATA_FILE).exists():
        raise MissingInputError(f"There is no complete model at {model_dir}.")
    serialized = model_dir.spark.read.parquet((model_dir / _ARRAYS).uri).collect()
    return (model_dir / _METADATA_FILE).read_json(), {
        name: np.load(BytesIO(data)) for name, data in serialized
    }


def _to_bytes(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()

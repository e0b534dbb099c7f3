"""Validation checks that fail a job before it writes any output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfmark.errors import EmptyInputError, MissingColumnsError, SchemaMismatchError

# Each type can be widened losslessly to any later type in its chain.
_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Required columns are missing: {', '.join(missing)}."
        )


def require_non_empty(df: DataFrame, dataset_name: str) -> None:
    """Raise `EmptyInputError` if the DataFrame is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyInputError(f"{dataset_name} is empty.")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Raise if the columns differ or a cast could lose data.

    Spark does not enforce a schema when appending to a directory, so it would accept extra columns or other types.
    """
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if df.dtypes == list(expected_types.items()):
        return df
    errors = [
        f"{name} is not declared" for name in actual_types if name not in expected_types
    ]
    errors += [
        f"{name} is repeated" for name in actual_types if df.columns.count(name) > 1
    ]
    for name, dtype in expected_types.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not _can_widen(actual_types[name], dtype):
            errors.append(f"{name} is {actual_types[name]}, not {dtype}")
    if errors:
        raise SchemaMismatchError(
            f"The rows do not fit the table: {'; '.join(errors)}."
        )
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in expected_types.items()
        )
    )


def _can_widen(source_type: str, target_type: str) -> bool:
    if source_type in (target_type, "void"):
        return True
    return any(
        source_type in chain and target_type in chain[chain.index(source_type) :]
        for chain in _WIDENING_CHAINS
    )

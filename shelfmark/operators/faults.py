"""Fault injection: corrupt a copy of real rows to verify that a data contract or quality gate catches it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when


@dataclass(frozen=True)
class Fault:
    """A fault that sets ``column`` to ``value`` in rows matching the ``where`` condition."""

    column: str
    value: object
    where: Column


def inject_faults(df: DataFrame, faults: Sequence[Fault]) -> DataFrame:
    """Apply the first matching fault to each row, and record the affected column in ``injected_field``."""
    matched_index = coalesce(
        *(when(fault.where, index) for index, fault in enumerate(faults))
    )
    columns = {
        "injected_field": get(lit([fault.column for fault in faults]), matched_index)
    }
    for index, fault in enumerate(faults):
        fallback = columns.get(fault.column, col(fault.column))
        columns[fault.column] = when(matched_index == index, fault.value).otherwise(
            fallback
        )
    return df.withColumns(columns)

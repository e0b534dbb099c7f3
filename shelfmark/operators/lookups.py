"""Lookup joins that choose a join strategy from the measured size of the lookup table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelfmark.operators.skew import key_hash, salted_join
from shelfmark.scratch import materialize, materialize_measured

# Session config key for the lookup broadcast threshold in bytes, and its default.
BROADCAST_SETTING = "spark.shelfmark.lookup.broadcastBytes"
_BROADCAST_BYTES = 16 << 20

_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size: broadcast if small, otherwise shuffled with hot keys salted."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def store(cls, df: DataFrame) -> Lookup:
        row_bytes = sum(map(_estimate_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES))
        materialized, metrics = materialize_measured(
            df, count=F.count("*"), size=F.sum(row_bytes)
        )
        return cls(materialized, metrics["count"], metrics["size"])

    @property
    def is_small(self) -> bool:
        return self.size < int(
            self.rows.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
        )

    def renamed(self, **renames: str) -> Lookup:
        return replace(self, rows=self.rows.withColumnsRenamed(renames))

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to the lookup (inner, left, semi or anti). Hot keys are salted on the ``spread_by`` columns."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return salted_join(df, self.rows, keys, spread_by, how)

    def exclude_from(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` on all lookup columns. The result can be scanned repeatedly without a shuffle.

        For a large lookup, only the bounded set of key hashes is broadcast. Rows with a matching
        hash are anti-joined once, and the remaining false positives are materialized.
        """
        keys = self.rows.columns
        if self.is_small:
            return df.join(broadcast(self.rows), keys, "left_anti").select(df.columns)
        hashes = broadcast(
            materialize(self.rows.select(key_hash(keys).alias("_hash")).distinct())
        )
        # Rows with a null key never match, and would all be shuffled to one partition.
        may_match = [key_hash(keys) == col("_hash"), *map(isnotnull, keys)]
        false_positives = materialize(
            df.join(hashes, may_match, "left_semi").join(self.rows, keys, "left_anti")
        )
        return df.join(hashes, may_match, "left_anti").unionByName(false_positives)

    def attach(
        self, df: DataFrame, keys: Mapping[str, Column], spread_by: Column
    ) -> DataFrame:
        """Left-join the lookup onto a DataFrame with arbitrary column names, avoiding name collisions.

        ``keys`` maps each join key of the lookup to an expression over ``df``. The lookup's other
        columns are added, replacing any of the same name.
        """
        packed = df.select(
            struct("*").alias("_row"),
            spread_by.alias("_spread"),
            *(key.alias(name) for name, key in keys.items()),
        )
        value_cols = [name for name in self.rows.columns if name not in keys]
        passthrough_cols = (
            col("_row")[name].alias(name) for name in df.drop(*value_cols).columns
        )
        return self.join(packed, list(keys), ["_spread"], "left").select(
            *passthrough_cols, *value_cols
        )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return coalesce(octet_length(to_json(field.name)), lit(0))
    return lit(8)

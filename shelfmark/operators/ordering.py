"""Per-key ordering operations that avoid shuffling all rows of a hot key to one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    last,
    lead,
    lit,
    max_by,
    min_by,
    rint,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfmark.operators.skew import ROWS_PER_TASK, find_hot_keys, key_hash
from shelfmark.scratch import materialize

# Maximum number of hot keys to filter with an IN list. Above this, every key is treated as hot.
MAX_LISTED_HOT_KEYS = 1_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, including null, plus ``extra_aggs``.

    Partial aggregation shuffles only one row per key and task. Streaming DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"), *extra_aggs
    )
    original_cols = (name if name in keys else f"_row.{name}" for name in df.columns)
    return grouped.select(*original_cols, *grouped.columns[len(keys) + 1 :])


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each key with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``).
    """
    if k < 1:
        raise ValueError(f"At least one result must be asked for, not {k}.")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def round_score(score: Column | str, decimals: int = 6) -> Column:
    """Scale and round a score into a sort key, so that floating-point noise does not break ties."""
    score = col(score) if isinstance(score, str) else score
    return rint(score * 10.0**decimals)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute window columns over each key's rows sorted by ``order_by``, which must be unique per key.

    Adds a 0-based ``position``, ``is_last`` and, if ``carry`` names a column, ``previous``: its
    last non-null value before the row. Without keys, the whole table is one sequence.

    The input is read more than once, so materialize it first if it is expensive to compute.
    """
    scanned = _SkewAwareScan(keys, order_by, carry).run(df, rows_per_task)
    return scanned if carry else scanned.drop("previous")


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``next``: the first non-null ``carry`` value after each row within its key.

    Applied to the union of two tables, this is a forward as-of join that avoids generating row pairs.
    """
    scanned = _SkewAwareScan(keys, order_by, carry, descending=True).run(
        df, rows_per_task
    )
    return scanned.select(*df.columns, col("previous").alias("next"))


@dataclass(frozen=True)
class _SkewAwareScan:
    """Uses a regular window for keys that fit in one task, and a range-partitioned scan for hot keys."""

    keys: Sequence[str]
    order: Sequence[str]
    carry: str | None
    descending: bool = False

    def run(self, df: DataFrame, rows_per_task: int) -> DataFrame:
        hot_keys = find_hot_keys(df, self.keys, self.order, rows_per_task).orderBy(
            "_key_hash"
        )
        hot_hashes = [
            hash_value for hash_value, _ in hot_keys.take(MAX_LISTED_HOT_KEYS + 1)
        ]
        if not hot_hashes:
            return self._within(df, self.keys)
        if len(hot_hashes) > MAX_LISTED_HOT_KEYS:
            return self._in_pieces(df)
        is_hot = key_hash(self.keys).isin(hot_hashes)
        return self._within(df.filter(~is_hot), self.keys).unionByName(
            self._in_pieces(df.filter(is_hot))
        )

    def _within(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._sort)
        return df.withColumns(
            {
                "position": row_number().over(window).cast("bigint") - 1,
                "is_last": lead(lit(True)).over(window).isNull(),
                "previous": last(self._value, ignorenulls=True).over(
                    _preceding_frame(window)
                ),
            }
        )

    def _in_pieces(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows, scan each (range, key) segment independently, and combine the results."""
        # Range bounds are randomly sampled, so materialize the segments to keep them stable across reads and retries.
        ranges = df.repartitionByRange(*self.keys, *self._sort)
        segments = materialize(
            ranges.withColumns(
                {"_range": spark_partition_id(), "_key": key_hash(self.keys)}
            )
        )
        segment_keys = ["_range", "_key", *self.keys]

        last_by = min_by if self.descending else max_by
        last_value = last_by(
            self._value, when(self._value.isNotNull(), struct(*self.order))
        )
        key_window = Window.partitionBy("_key", *self.keys).orderBy("_range")
        # The broadcast has one row per segment, so at most the number of ranges plus the number of hot keys.
        boundaries = (
            segments.groupBy(*segment_keys)
            .agg(count("*").alias("_rows"), last_value.alias("_final"))
            .select(
                struct(*segment_keys).alias("_piece"),
                F.sum("_rows").over(_preceding_frame(key_window)).alias("_rows_before"),
                lead("_range").over(key_window).alias("_next_range"),
                last("_final", ignorenulls=True)
                .over(_preceding_frame(key_window))
                .alias("_carried"),
            )
        )
        scanned = self._within(segments, segment_keys).withColumn(
            "_piece", struct(*segment_keys)
        )
        return scanned.join(broadcast(boundaries), "_piece").selectExpr(
            *df.columns,
            "coalesce(_rows_before, 0) + position AS position",
            "is_last AND _next_range IS NULL AS is_last",
            "coalesce(previous, _carried) AS previous",
        )

    @property
    def _sort(self) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in self.order]

    @property
    def _value(self) -> Column:
        return col(self.carry) if self.carry else lit(None).cast("int")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A key with more rows than this is treated as a hot key.
ROWS_PER_TASK = 250_000

# Rows sampled per full task when estimating row counts per key, which is accurate to about 6%.
_SAMPLES_PER_TASK = 250

# Number of hash buckets for hot keys. This bounds the hot key list (16 bytes per entry) without
# omitting any key. A key whose hash collides with a hot key's is salted too.
_KEY_HASHES = 1 << 22


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key, as used by `find_hot_keys`. Without keys, all rows share one bucket."""
    return pmod(_full_hash(keys), _KEY_HASHES)


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the ``_key_hash`` of each hot key and its number of salt buckets (``_shares``).

    The ``ids`` columns identify rows within a key. Row counts are estimated from a hash-based
    sample; the estimate affects only partitioning, never results.
    """
    sample_interval = max(1, rows_per_task // _SAMPLES_PER_TASK)
    return (
        rows.filter(xxhash64(*keys, *ids) % sample_interval == 0)
        .groupBy(_full_hash(keys).alias("_key"))
        .agg(ceil(count("*") * sample_interval / rows_per_task).alias("_shares"))
        .filter("_shares > 1")
        .groupBy(pmod("_key", _KEY_HASHES).alias("_key_hash"))
        .agg(F.max("_shares").alias("_shares"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each hot key of ``rows`` across several tasks.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching ``lookup`` rows are
    replicated to every salt bucket. Hashing keeps the salt deterministic across task retries.
    """
    hot_keys = broadcast(find_hot_keys(rows, keys, spread_by, rows_per_task))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash(keys)).join(
            hot_keys, "_key_hash", "left"
        )

    salt_count = expr("coalesce(_shares, 1)")
    left = with_salt_count(rows).select(
        *rows.columns, pmod(xxhash64(*spread_by), salt_count).alias("_salt")
    )
    # Equal numbers of different widths hash differently, so cast the lookup's join keys to the types in `rows`.
    cast_lookup = lookup.withColumns(
        {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    right = with_salt_count(cast_lookup).select(
        *lookup.columns, explode(sequence(lit(0), salt_count - 1)).alias("_salt")
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _full_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)

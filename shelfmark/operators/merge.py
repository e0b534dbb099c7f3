"""Upserts with SQL MERGE semantics: matched rows are replaced and unmatched rows are inserted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    lag,
    spark_partition_id,
    struct,
)

from shelfmark.errors import DuplicateKeyError
from shelfmark.operators.guards import conform_to_schema
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.operators.skew import salted_join
from shelfmark.schemas import GOLD_GROUP_KEYS


def get_latest_changes(
    changes: DataFrame, key: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each key, optionally per batch. All changes with a null key are kept."""
    is_null = isnull(key)
    return get_latest_per_key(
        changes.filter(~is_null), [*within, key], order_by
    ).unionByName(changes.filter(is_null))


def find_duplicate_keys(
    changes: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null keys with their ``occurrences``, optionally per batch."""
    counts = (
        changes.filter(isnotnull(key))
        .groupBy(*within, key)
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")


def merge(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target``. The source must conform to the target schema and have unique keys.

    Every target row with a matching key is replaced, so that key's row count is preserved. Null keys
    never match.
    """
    source = conform_to_schema(source, target.schema)
    duplicate = find_duplicate_keys(source, key).first()
    if duplicate:
        raise DuplicateKeyError(
            f"The source names {key} {duplicate[key]} {duplicate.occurrences} times."
        )
    updates = source.select(key, struct("*").alias("_new"))
    joined = salted_join(target, updates, [key], spread_by=target.columns, how="left")
    merged = joined.select(
        coalesce("_new", struct(*target.columns)).alias("row")
    ).select("row.*")
    is_null = isnull(key)
    inserts = source.filter(~is_null).join(
        target.select(key).distinct(), key, "left_anti"
    )
    return merged.unionByName(inserts).unionByName(source.filter(is_null))


def join_stored_rows(
    changes: DataFrame, stored: DataFrame, key: str, stored_cols: Sequence[str] = ()
) -> DataFrame:
    """Left-join changes to stored rows, emitting each change once per match, or once if unmatched.

    ``replaced`` holds the key and ``stored_cols`` of the matched row, and is null for an insert.
    """
    # Count each key's rows per input partition, so that replicating a hot key is spread across tasks.
    partials = stored.filter(isnotnull(key)).select(
        key,
        struct(key, *stored_cols).alias("replaced"),
        spark_partition_id().alias("_share"),
    )
    partials = partials.groupBy(key, "replaced", "_share").agg(
        count("*").alias("_rows")
    )
    is_null = isnull(key)
    joined = (
        changes.filter(~is_null).join(partials, key, "left").repartition(key, "_share")
    )
    exploded = joined.selectExpr(
        *changes.columns,
        "replaced",
        "explode(sequence(1, coalesce(_rows, 1))) AS _copy",
    )
    return exploded.drop("_copy").unionByName(
        changes.filter(is_null), allowMissingColumns=True
    )


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    order_by: Sequence[str],
    stored_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `join_stored_rows` to each key's latest incoming row, keeping inserts and strictly newer updates."""
    joined = join_stored_rows(
        get_latest_per_key(incoming, [key], order_by),
        stored,
        key,
        [*order_by, *stored_cols],
    )
    return joined.filter(
        isnull("replaced")
        | (struct(*order_by) > struct(*(f"replaced.{c}" for c in order_by)))
    )


def compute_group_deltas(versions: DataFrame, key: str, step: str) -> DataFrame:
    """Compute the net count change (``moved``) per Gold group and step, given one row per key and step.

    Each version adds 1 to its own group and subtracts 1 from the group of the key's previous version.
    This tracks Gold counts over any number of steps in one pass, without re-aggregating at each step.
    """
    group = struct(*GOLD_GROUP_KEYS)
    transitions = versions.select(
        step,
        group.alias("entered"),
        lag(group).over(Window.partitionBy(key).orderBy(step)).alias("vacated"),
    )
    deltas = transitions.selectExpr(
        step, "stack(2, entered, 1, vacated, -1) AS (place, moved)"
    )
    return (
        deltas.filter("place IS NOT NULL")
        .select(step, "place.*", "moved")
        .groupBy(step, *GOLD_GROUP_KEYS)
        .agg(F.sum("moved").alias("moved"))
    )

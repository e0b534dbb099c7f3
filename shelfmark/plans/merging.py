"""Upsert update batches and incremental loads into Silver, keyed on ``book_id``."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, expr

from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.layers import (
    get_latest_per_book,
    cast_to_silver_types,
    cast_accepted_to_silver_types,
    add_ingestion_time,
)
from shelfmark.operators.merge import (
    get_latest_changes,
    join_stored_rows,
    find_duplicate_keys,
)
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.schemas import BOOK_FIELDS, GOLD_SCHEMA, GOLD_GROUP_KEYS, ISSUE_ORDER
from shelfmark.scratch import materialize, scratch_scope
from shelfmark.sources.tables import BatchTable, SnapshotTable

logger = logging.getLogger(__name__)

SILVER_COLUMNS = (*BOOK_FIELDS, "ingestion_time", "update_id")

# Feed names that identify the source of each batch written to the layers.
UPDATES, LOADS = "updates", "loads"


def build_initial_silver(landed: DataFrame) -> DataFrame:
    """Return the latest landed record for each book, cast to Silver types."""
    return cast_to_silver_types(get_latest_per_book(landed.drop("load_no")))


def to_silver_rows(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast updates to Silver types and set ``ingestion_time`` to the current time."""
    return add_ingestion_time(cast_to_silver_types(updates)).select(
        *SILVER_COLUMNS, *extra_columns
    )


def merge_updates(lakehouse: Lakehouse, updates: DataFrame) -> list[int]:
    """Upsert the batches not yet applied to Silver, and return their batch numbers.

    Within a batch, the latest update for a book replaces each of that book's rows. The ``origin``
    column records whether the book was updated or was originally inserted by an update.
    """
    pending = updates.filter(~col("batch_no").isin(lakehouse.silver.batches(UPDATES)))
    changes = to_silver_rows(
        get_latest_changes(pending, "book_id", ISSUE_ORDER, within=["batch_no"]),
        "batch_no",
    )
    origin = expr(
        "IF(replaced IS NULL, 'inserted', coalesce(replaced.origin, 'updated'))"
    )
    with_origin = join_stored_rows(
        changes, lakehouse.silver.read(), "book_id", ["origin"]
    ).withColumn("origin", origin)
    applied_batches = lakehouse.silver.upsert_batches(
        with_origin.drop("replaced"), "batch_no", UPDATES
    )
    logger.info("Merged batches %s.", applied_batches)
    return applied_batches


def merge_updates_strictly(lakehouse: Lakehouse, updates: DataFrame) -> list[int]:
    """Upsert only batches with unique book IDs, and write the others' duplicate keys to ``refused_batches``."""
    duplicates_table = SnapshotTable(lakehouse.root / "refused_batches")
    if duplicate_count := duplicates_table.replace(
        find_duplicate_keys(updates, "book_id", within=["batch_no"])
    ):
        logger.warning(
            "Refused the batches that repeat book ids; all %d are listed in %s.",
            duplicate_count,
            duplicates_table.location,
        )
    rejected_batches = duplicates_table.read().agg(collect_set("batch_no")).scalar()
    return merge_updates(
        lakehouse, updates.filter(~array_contains(rejected_batches, col("batch_no")))
    )


class IncrementalLakehouse:
    """An incrementally loaded lakehouse. A load is complete once its Gold snapshot is in ``gold_by_load``."""

    def __init__(self, lakehouse: Lakehouse):
        self.house = lakehouse
        self.rejected = BatchTable(lakehouse.root / "rejected_by_load", "load_no")
        self.gold_by_load = BatchTable(lakehouse.root / "gold_by_load", "load_no")

    def land(self, submissions: DataFrame, contract: Contract = BOOK_CONTRACT) -> None:
        """Append the accepted records of every load not yet in Bronze."""
        accepted = contract.accepted(submissions).select(
            "submission_id", "load_no", *BOOK_FIELDS
        )
        logger.info(
            "Landed loads %s.",
            self.house.bronze.append_batches(
                add_ingestion_time(accepted), "load_no", LOADS
            ),
        )

    def refresh(
        self, submissions: DataFrame, contract: Contract = BOOK_CONTRACT
    ) -> None:
        """Process every pending load through to Gold, resuming where an earlier run stopped."""
        self.gold_by_load.declare(GOLD_SCHEMA)
        pending = submissions.filter(~col("load_no").isin(self.gold_by_load.numbers()))
        pending_loads = sorted(
            load_no for (load_no,) in pending.select("load_no").distinct().collect()
        )
        if pending_loads:
            self.rejected.append_batches(contract.rejected(pending))
            self.land(pending, contract)
        for load_no in pending_loads:
            with scratch_scope(self.house.root.spark):
                self._merge(load_no)
            self.gold_by_load.append(self.house.gold.read(), load_no)

    def _merge(self, load_no: int) -> None:
        bronze_rows = self.house.bronze.read_batch(load_no, LOADS).select(
            "submission_id", *BOOK_FIELDS, "ingestion_time"
        )
        latest = cast_accepted_to_silver_types(
            get_latest_per_key(bronze_rows, ["book_id"], ["submission_id"])
        )
        changes = join_stored_rows(
            latest, self.house.silver.read_keys(bronze_rows), "book_id", GOLD_GROUP_KEYS
        )
        self.house.upsert(materialize(changes), load_no, LOADS)

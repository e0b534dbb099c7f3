"""Lakehouse tables shared by all registry jobs, and the jobs that rebuild and compact them."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfmark.errors import LayerInvariantError
from shelfmark.locations import Location
from shelfmark.operators.layers import (
    count_books,
    get_latest_per_isbn,
    cast_to_silver_types,
    cast_accepted_to_silver_types,
    add_ingestion_time,
)
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.plans.ingestion import read_validated
from shelfmark.schemas import (
    BOOK_FIELDS,
    BRONZE_SCHEMA,
    BRONZE_LINEAGE_COLUMNS,
    GOLD_GROUP_KEYS,
    SILVER_SCHEMA,
    SILVER_LINEAGE_COLUMNS,
)
from shelfmark.sources.formats import CSV, JSON
from shelfmark.sources.growing_table import IncrementalTable, UpsertTable
from shelfmark.sources.run_log import RunLog
from shelfmark.sources.tables import BatchTable, SnapshotTable
from shelfmark.sources.topics import FolderTopic, Topic

logger = logging.getLogger(__name__)


class Lakehouse:
    """All job outputs under one root folder. Nothing is created until the first write.

    Each Gold version has the same number as the Silver version it was aggregated from.
    """

    def __init__(self, root: Location, topic: Topic | None = None):
        self.root = root
        self.accepted = SnapshotTable(root / "accepted", CSV)
        self.rejected = SnapshotTable(root / "rejected", CSV)
        self.topic = topic or FolderTopic(root / "topic")
        self.bronze = IncrementalTable(
            root / "bronze", BRONZE_SCHEMA, tuple(BRONZE_LINEAGE_COLUMNS)
        )
        self.silver = UpsertTable(
            root / "silver",
            "book_id",
            schema=SILVER_SCHEMA,
            optional=tuple(SILVER_LINEAGE_COLUMNS),
        )
        self.gold = SnapshotTable(root / "gold")
        self.quarantine = BatchTable(root / "quarantine", "silver_version")
        self.check_results = SnapshotTable(root / "check_results")
        self.gate_decision = SnapshotTable(root / "gate_decision", JSON)
        self.collection = SnapshotTable(root / "collection")
        self.answers = SnapshotTable(root / "answers", JSON)
        self.cited_answers = SnapshotTable(root / "cited_answers")
        self.run_log = RunLog(root / "lineage")

    @property
    def tables(self) -> dict[str, IncrementalTable | SnapshotTable]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def layers(self) -> dict[str, DataFrame]:
        """Read Bronze, Silver and Gold, keyed by name. If a layer is missing, raise an error naming it."""
        return {name: table.read() for name, table in self.tables.items()}

    def look_up(self, book_id: int) -> DataFrame:
        """Return the Silver rows for one book."""
        return (
            self.silver.read()
            .filter(col("book_id") == book_id)
            .select(*BOOK_FIELDS, "update_id")
        )

    def refresh_gold(self) -> int:
        """Recompute Gold from Silver unless it is already up to date, and return its row count."""
        silver_version = self.silver.version()
        if self.gold.version() == silver_version:
            return self.gold.read().count()
        return self.gold.replace(count_books(self.silver.read()), silver_version)

    def upsert(self, changes: DataFrame, batch: int, feed: str) -> None:
        """Upsert one materialized batch of `join_stored_rows` output into Silver and update Gold incrementally.

        Each row increments its group's count and decrements that of the row it ``replaced``. Gold is
        fully recomputed only if it was already stale.
        """
        gold_was_current = self.gold.version() == self.silver.version()
        self.silver.upsert(changes.drop("replaced"), batch, feed)
        if not gold_was_current:
            self.refresh_gold()
            return
        increments = changes.selectExpr(*GOLD_GROUP_KEYS, "1")
        decrements = (
            changes.filter("replaced IS NOT NULL")
            .select("replaced.*")
            .selectExpr(*GOLD_GROUP_KEYS, "-1")
        )
        grouped = (
            self.gold.read()
            .union(increments)
            .union(decrements)
            .groupBy(*GOLD_GROUP_KEYS)
        )
        gold = grouped.agg(F.sum("number_of_books").alias("number_of_books")).filter(
            "number_of_books > 0"
        )
        self.gold.replace(gold, self.silver.version())

    def tidy(self) -> Sequence[Location]:
        """Compact the layers' small files without changing any rows, and return the remaining superseded folders.

        Superseded copies written by this application are deleted. Those from earlier applications are only reported.
        """
        self.bronze.compact()
        self.silver.compact()
        superseded = [
            folder for table in self.tables.values() for folder in table.superseded()
        ]
        if superseded:
            logger.warning(
                "%d superseded folders of earlier runs remain under %s.",
                len(superseded),
                self.root,
            )
        return superseded


@dataclass(frozen=True)
class LayerCounts:
    """Row counts for each layer, captured at write time."""

    bronze: int
    silver: int
    gold: int

    def check(self) -> None:
        """Raise if Silver has more rows than Bronze or if Gold is empty."""
        if self.silver > self.bronze:
            raise LayerInvariantError(
                f"Silver has {self.silver} rows, but Bronze only {self.bronze}."
            )
        if not self.gold:
            raise LayerInvariantError("Gold has no rows.")

    def as_facets(self) -> dict[str, int]:
        return asdict(self)

    def beside(self, gold: DataFrame) -> DataFrame:
        """Add constant ``bronze_count`` and ``silver_count`` columns to Gold."""
        return gold.selectExpr(
            "*", f"{self.bronze}L AS bronze_count", f"{self.silver}L AS silver_count"
        )


def build_layers_from_landed(
    lakehouse: Lakehouse, landed: DataFrame
) -> dict[str, DataFrame]:
    """Rebuild Silver and Gold from an externally stored Bronze, and return all three layers."""
    lakehouse.silver.replace(
        cast_to_silver_types(get_latest_per_isbn(landed.drop("load_no")))
    )
    lakehouse.refresh_gold()
    return {
        "bronze": landed,
        "silver": lakehouse.silver.read(),
        "gold": lakehouse.gold.read(),
    }


def rebuild_layers(lakehouse: Lakehouse, source: Location) -> LayerCounts:
    """Rebuild Bronze from the validated CSV, Silver from the latest record per ISBN, and Gold from Silver.

    The latest record is the one with the highest ``submission_id``. If the source lacks that column,
    IDs are assigned in read order. Other source columns outside the book fields are dropped.
    """
    records = read_validated(source)
    if "submission_id" not in records.columns:
        records = records.withColumn("submission_id", monotonically_increasing_id())
    bronze_rows = add_ingestion_time(records.select("submission_id", *BOOK_FIELDS))
    bronze_count = lakehouse.bronze.replace(bronze_rows)
    latest = get_latest_per_key(
        lakehouse.bronze.read().select(bronze_rows.columns), ["isbn"], ["submission_id"]
    )
    counts = LayerCounts(
        bronze_count,
        lakehouse.silver.replace(cast_accepted_to_silver_types(latest)),
        lakehouse.refresh_gold(),
    )
    counts.check()
    logger.info("Rebuilt the layers: %s", counts)
    return counts

"""Inverted-file (IVF) vector indexes, which group vectors by cell so a search scans only a few cells."""

from __future__ import annotations

import logging
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from shelfmark.functions.vectors import to_vectors
from shelfmark.locations import Location
from shelfmark.operators.cell_tree import CellTree, TreeShape
from shelfmark.operators.cells import refine_cells
from shelfmark.operators.nearest import VectorSearch
from shelfmark.operators.ordering import top_k
from shelfmark.scratch import materialize, materialize_measured
from shelfmark.sources.folders import VersionedFolder
from shelfmark.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

# Fine cells are for question search; coarse cells are for finding the neighbours of every entry.
FINE_CELLS = TreeShape(fineness=1 / 2)
COARSE_CELLS = TreeShape(fineness=1 / 8)

_METADATA_FILE = "index.json"
_NEIGHBOURS_PER_TRIAL = 5

# Calibration starts with this many probes and adds more until it misses at most this fraction of true neighbours.
_FIRST_PROBES, _MISSED_SHARE = 64, 0.01

# Questions are farther from their neighbours than indexed vectors are, so their default probe count is
# the calibrated count times the first value, with the second value as a minimum.
_QUESTION_ALLOWANCE = 2
_FEWEST_QUESTION_PROBES = 8


def write_partitioned_by_cell(
    entries: DataFrame, location: Location, num_cells: int
) -> DataFrame:
    """Cluster the entries, write the centroids and the entries partitioned by cell, and return the stored entries."""
    clustering = refine_cells(entries, num_cells)
    centroids = {
        "cell": np.arange(len(clustering.centres), dtype=np.int32),
        "centre": to_vectors(clustering.centres),
    }
    SnapshotTable(location / "centres").replace(
        location.spark.createDataFrame(pa.table(centroids))
    )
    entries_table = SnapshotTable(location / "entries")
    # Rebalancing keeps the file count per cell low and splits skewed cells across tasks.
    entries_table.replace(
        clustering.assign(entries).hint("rebalance", "cell"), partition_by=["cell"]
    )
    return entries_table.read()


class VectorIndex:
    """A persisted inverted-file (IVF) index over rows with a ``passage_id`` and a valid ``embedding``.

    A search compares a vector with the entries in its ``probes`` nearest cells; more probes improve
    recall at a higher cost. The default is derived from the probe count that reached the target
    ``recall`` during build-time calibration. Returned distances are always exact.
    """

    def __init__(self, location: Location):
        folder = VersionedFolder(location).current("entries", "centres", _METADATA_FILE)
        self.entries, self.centres = (
            SnapshotTable(folder / name).read() for name in ("entries", "centres")
        )
        self._facts = (folder / _METADATA_FILE).read_json()

    @classmethod
    def build(
        cls,
        location: Location,
        entries: DataFrame,
        shape: TreeShape = FINE_CELLS,
        num_trials: int = 256,
    ) -> VectorIndex:
        """Create or replace the index, calibrating recall against the exact neighbours of ``num_trials`` entries."""
        with VersionedFolder(location).replacing() as folder:
            tree, assigned, sample = CellTree.grow(
                entries.select("passage_id", "embedding"), shape
            )
            by_cell = assigned.hint("rebalance", "cell").sortWithinPartitions("cell")
            stored_entries = SnapshotTable(folder / "entries").store(by_cell)

            # Prune nodes with no entries so a search never descends into an empty subtree.
            node_structs = ", ".join(
                f"struct({tree.depth - height} AS level, cell div {shape.most_children**height} AS child)"
                for height in range(tree.depth)
            )
            node_sizes = (
                stored_entries.selectExpr(f"inline(array({node_structs}))")
                .groupBy("level", "child")
                .agg(expr("count(*) size"))
            )
            observation = Observation()
            non_empty_nodes = tree.centres.join(node_sizes, ["level", "child"]).observe(
                observation, F.min("size").alias("smallest")
            )
            centroids = SnapshotTable(folder / "centres").store(non_empty_nodes)

            trial_queries = sample.slice(0, num_trials).rename_columns(
                ["question_id", "embedding"]
            )
            required_probes = _measure_required_probes(
                trial_queries,
                stored_entries,
                CellTree(tree.roots, centroids, tree.depth),
            )
            min_cell_size = observation.get["smallest"] or 1
            (folder / _METADATA_FILE).write_json(
                {
                    "depth": tree.depth,
                    "smallest_cell": min_cell_size,
                    "trial_probes": required_probes,
                }
            )
        return cls(location)

    def search(
        self,
        questions: DataFrame,
        k: int = 5,
        probes: int | None = None,
        recall: float = 0.98,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each question."""
        probes = probes or max(
            _FEWEST_QUESTION_PROBES, _QUESTION_ALLOWANCE * self._probes_for(recall)
        )
        routed, metrics = materialize_measured(
            self._route(questions, probes, k), routes=count("*")
        )
        search = VectorSearch(("passage_id",), k, filters=("cell",))
        if metrics["routes"] <= search.question_block:
            block = routed.toArrow()
            probed_entries = self.entries.filter(
                col("cell").isin(block["cell"].unique().to_pylist())
            )
            candidates = search.candidates_for_block(block, probed_entries)
        else:
            candidates = search.candidates_by_blocks(
                routed, self.entries, within="cell"
            )
        return top_k(candidates, ["question_id"], ["distance", "passage_id"], k)

    def neighbours(
        self, k: int = 5, probes: int | None = None, recall: float = 0.9
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of every entry, excluding the entry itself."""
        queries = self.entries.selectExpr("passage_id AS question_id", "embedding")
        routed = materialize(
            self._route(queries, probes or self._probes_for(recall), k + 1)
        )
        # Only the first k + 1 of a set of identical vectors can be returned as neighbours. Dropping
        # the rest keeps the cost linear in the number of duplicates.
        hashed = self.entries.withColumn("copy", xxhash64("embedding"))
        eligible = materialize(top_k(hashed, ["cell", "copy"], ["passage_id"], k + 1))
        search = VectorSearch(("passage_id",), k + 1, filters=("cell",))
        candidates = search.candidates_by_blocks(
            routed, eligible, within="cell"
        ).filter("question_id != passage_id")
        return top_k(
            candidates, ["question_id"], ["distance", "passage_id"], k
        ).selectExpr(
            "question_id AS passage_id", "rank", "passage_id AS neighbor_id", "distance"
        )

    @cached_property
    def _tree(self) -> CellTree:
        return CellTree(
            self.centres.filter("level = 1").toArrow().sort_by("child"),
            self.centres,
            self._facts["depth"],
        )

    def _probes_for(self, recall: float) -> int:
        return int(
            np.quantile(self._facts["trial_probes"] or [1], recall, method="higher")
        )

    def _route(self, questions: DataFrame, probes: int, min_entries: int) -> DataFrame:
        """Return one row per question and ``cell``: the ``probes`` nearest, plus any needed to reach ``min_entries``."""
        logger.info("Probing %d cells.", probes)
        may_need_more_cells = probes * self._facts["smallest_cell"] < min_entries
        routes = self._tree.descend(
            questions, min_entries if may_need_more_cells else probes
        )
        if may_need_more_cells:
            leaves = self.centres.filter(col("level") == self._tree.depth).selectExpr(
                "child AS cell", "size"
            )
            cumulative_size = F.sum("size").over(
                Window.partitionBy("question_id").orderBy("probe")
            )
            with_sizes = routes.join(leaves, "cell").withColumn("held", cumulative_size)
            routes = with_sizes.filter(
                f"probe <= {probes} OR held - size < {min_entries}"
            )
        return routes.select("question_id", "embedding", "cell")


def _measure_required_probes(
    trial_queries: pa.Table, entries: DataFrame, tree: CellTree
) -> list[int]:
    """Return the probe count needed to find each true neighbour of a sample of indexed vectors."""
    if not trial_queries.num_rows:
        return []
    k = _NEIGHBOURS_PER_TRIAL + 1
    candidates = VectorSearch(("passage_id", "cell"), k).candidates_for_block(
        trial_queries, entries
    )
    # Skip rank 1, which is the query vector itself.
    true_neighbours = top_k(
        candidates, ["question_id"], ["distance", "passage_id"], k
    ).filter("rank > 1")
    target_pairs = true_neighbours.select("question_id", "cell").collect()
    questions, probes = (
        entries.sparkSession.createDataFrame(trial_queries),
        _FIRST_PROBES,
    )
    while True:
        routes = (
            tree.descend(questions, probes)
            .select("question_id", "cell", "probe")
            .collect()
        )
        probe_by_pair = {
            (question_id, cell): probe for question_id, cell, probe in routes
        }
        if sum(
            pair not in probe_by_pair for pair in target_pairs
        ) <= _MISSED_SHARE * len(target_pairs):
            return sorted(probe_by_pair.get(pair, probes) for pair in target_pairs)
        probes *= 4

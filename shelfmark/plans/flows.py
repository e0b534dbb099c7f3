"""End-to-end registry pipelines. Stages run in order, record lineage and stop at the first failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get_json_object, lit, when

from shelfmark.errors import MissingInputError, ShelfmarkError, StageOrderError
from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.layers import (
    deduplicate_records,
    cast_accepted_to_silver_types,
    add_ingestion_time,
)
from shelfmark.operators.lineage import find_restart_points
from shelfmark.operators.messages import encode_messages
from shelfmark.operators.quality import GATE_RULES, Rule
from shelfmark.plans.answering import write_answer_documents
from shelfmark.plans.gate import (
    check_stored_layers,
    enforce_decision,
    read_validated_gold,
    quarantine_failing_rows,
)
from shelfmark.plans.ingestion import (
    confirm_delivery,
    publish_validated,
    split_submissions,
)
from shelfmark.plans.lakehouse import Lakehouse, rebuild_layers
from shelfmark.plans.merging import merge_updates
from shelfmark.plans.retrieval import DEFAULT_RETRIEVER, Retriever
from shelfmark.schemas import (
    BOOK_FIELDS,
    INGESTION,
    LAKEHOUSE,
    QUALITY_GATE,
    RETRIEVAL,
    STAGES,
)
from shelfmark.scratch import scratch_scope
from shelfmark.sources.run_log import Run

logger = logging.getLogger(__name__)

REPAIR = "repair"

# The lineage facet that holds each stage's count metric.
_COUNT_FACETS = {
    INGESTION: "recordCount",
    LAKEHOUSE: "silver",
    REPAIR: "quarantined",
    QUALITY_GATE: "checks_passed",
    RETRIEVAL: "chunks_indexed",
}


@dataclass(frozen=True)
class FlowResult:
    """The outcome of a flow attempt. ``failed_stage`` and ``failure`` are None on success."""

    flow_id: int
    failed_stage: str | None = None
    failure: ShelfmarkError | None = None

    def raise_if_failed(self) -> None:
        if self.failure:
            raise self.failure


@dataclass(frozen=True)
class StagedPipeline:
    """Runs the ingestion, lakehouse, quality gate and retrieval stages.

    The stages share state only through the lakehouse, so a flow can be resumed by another process,
    and a scheduler can call `advance` with one stage per task.
    """

    house: Lakehouse
    submissions: DataFrame
    asks: DataFrame
    contract: Contract = BOOK_CONTRACT
    rules: Sequence[Rule] = GATE_RULES
    retriever: Retriever = DEFAULT_RETRIEVER

    def start(self) -> FlowResult:
        """Run all stages as a new flow."""
        return self._run_stages(_get_latest_flow_id(self.house) + 1, STAGES)

    def resume(self) -> FlowResult:
        """Resume the latest flow from its first unfinished stage, according to the stored lineage.

        If that stage is the quality gate, the Silver rows that fail its checks are quarantined first.
        """
        flow_id, attempt, pending_stages = self._progress()
        repair_stages = (REPAIR,) if pending_stages[:1] == (QUALITY_GATE,) else ()
        return self._run_stages(flow_id, (*repair_stages, *pending_stages), attempt + 1)

    def advance(self, stage: str) -> FlowResult:
        """Run one stage. Ingestion starts a new flow; others require the latest flow's upstream stages to be complete.

        A stage that has already completed is skipped.
        """
        if stage == INGESTION:
            return self._run_stages(_get_latest_flow_id(self.house) + 1, [stage])
        flow_id, attempt, pending_stages = self._progress()
        if stage in pending_stages[1:]:
            raise StageOrderError(
                f"{stage} cannot run before {pending_stages[0]} has completed."
            )
        return self._run_stages(
            flow_id, [stage] if stage in pending_stages else [], attempt
        )

    def report(self, flow_id: int) -> DataFrame:
        """Return attempt, stage, status, amount and run_id for each finished stage in a flow's lineage."""
        stage_counts = (
            when(col("job_name") == stage, _extract_facet(name))
            for stage, name in _COUNT_FACETS.items()
        )
        return (
            self._events(flow_id)
            .filter("event_type != 'START'")
            .select(
                _extract_facet("attempt").cast("int").alias("attempt"),
                col("job_name").alias("stage"),
                col("event_type").alias("status"),
                coalesce(*stage_counts, lit(0)).alias("amount"),
                "run_id",
            )
        )

    def _progress(self) -> tuple[int, int, tuple[str, ...]]:
        """Return the latest flow's id, its last attempt number, and its stages from the first unfinished one onward."""
        flow_id = _get_latest_flow_id(self.house)
        events = self._events(flow_id)
        last_attempt = events.agg(F.max(_extract_facet("attempt"))).scalar()
        state = (
            find_restart_points(events)
            .select("resume_at", last_attempt.alias("attempt"))
            .first()
        )
        if state is None:
            raise MissingInputError(f"No flow has been started in {self.house.root}.")
        return (
            flow_id,
            state.attempt or 1,
            STAGES[STAGES.index(state.resume_at) :] if state.resume_at else (),
        )

    def _run_stages(
        self, flow_id: int, stages: Sequence[str], attempt: int = 1
    ) -> FlowResult:
        """Run the given stages in order, returning a failed result at the first `ShelfmarkError`.

        Any other error is also recorded in lineage, and then propagates.
        """
        stage_handlers: dict[str, Callable[[Run], None]] = {
            INGESTION: lambda run: self._ingest(flow_id, run),
            LAKEHOUSE: self._build_layers,
            REPAIR: self._repair,
            QUALITY_GATE: self._pass_gate,
            RETRIEVAL: self._answer,
        }
        run_log = replace(self.house.run_log, flow_id=flow_id)
        for stage in stages:
            try:
                with run_log.stage(stage, attempt=attempt) as run, scratch_scope(
                    self.house.root.spark
                ):
                    stage_handlers[stage](run)
            except ShelfmarkError as error:
                logger.error("Flow %d halted at %s: %s", flow_id, stage, error)
                return FlowResult(flow_id, stage, error)
        return FlowResult(flow_id)

    def _events(self, flow_id: int) -> DataFrame:
        return self.house.run_log.events().filter(col("flow_id") == flow_id)

    def _ingest(self, flow_id: int, run: Run) -> None:
        lakehouse = self.house
        counts = split_submissions(
            self.submissions, lakehouse.accepted, lakehouse.rejected, self.contract
        )
        run.facets["rejected"] = counts.rejected
        run.facets["recordCount"] = publish_validated(
            lakehouse.accepted.current_folder(), lakehouse.topic, flow_id
        )

    def _build_layers(self, run: Run) -> None:
        run.facets.update(
            rebuild_layers(self.house, self.house.accepted.current_folder()).as_facets()
        )

    def _repair(self, run: Run) -> None:
        run.facets["quarantined"] = quarantine_failing_rows(self.house, self.rules)

    def _pass_gate(self, run: Run) -> None:
        check_stored_layers(self.house, self.house.layers(), run, self.rules)
        enforce_decision(self.house.gate_decision)

    def _answer(self, run: Run) -> None:
        lakehouse = self.house
        run.facets["chunks_indexed"] = write_answer_documents(
            read_validated_gold(lakehouse),
            self.asks,
            lakehouse.collection,
            lakehouse.answers,
            self.retriever,
        )


def refresh_with_updates(
    lakehouse: Lakehouse,
    submissions: DataFrame,
    updates: DataFrame,
    contract: Contract = BOOK_CONTRACT,
    rules: Sequence[Rule] = GATE_RULES,
) -> int:
    """Rebuild the layers, merge the updates, refresh Gold, and return the number of quality checks that pass."""
    flow_id = _get_latest_flow_id(lakehouse) + 1
    run_log = replace(lakehouse.run_log, flow_id=flow_id)
    with run_log.stage(INGESTION) as run:
        run.facets["rejected"] = split_submissions(
            submissions, lakehouse.accepted, lakehouse.rejected, contract
        ).rejected
        accepted = lakehouse.accepted.read()
        run.facets["recordCount"] = lakehouse.topic.publish(
            encode_messages(accepted), flow_id
        )
        confirm_delivery(accepted, lakehouse.topic)
    with run_log.stage(LAKEHOUSE) as run:
        run.facets["bronze"] = lakehouse.bronze.replace(
            add_ingestion_time(accepted.select("submission_id", *BOOK_FIELDS))
        )
        run.facets["silver"] = lakehouse.silver.replace(
            cast_accepted_to_silver_types(deduplicate_records(lakehouse.bronze.read()))
        )
    with run_log.stage("merge") as run:
        merge_updates(lakehouse, updates)
        run.facets["silver"] = lakehouse.silver.read().count()
        run.facets["gold"] = lakehouse.refresh_gold()
    with run_log.stage(QUALITY_GATE) as run:
        check_stored_layers(lakehouse, lakehouse.layers(), run, rules)
    return run.facets["checks_passed"]


def _get_latest_flow_id(lakehouse: Lakehouse) -> int:
    if not lakehouse.run_log.location.exists():
        return 0
    return lakehouse.run_log.events().agg(F.max("flow_id")).first()[0] or 0


def _extract_facet(name: str) -> Column:
    return get_json_object("facets", f"$.{name}").cast("bigint")

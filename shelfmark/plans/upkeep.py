"""Maintenance jobs for an existing lakehouse. Each runs independently, without a rebuild, and records lineage."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.operators.quality import GATE_RULES, Rule, check_gold_is_current
from shelfmark.plans.answering import answer_from_gold
from shelfmark.plans.gate import (
    check_stored_layers,
    read_validated_gold,
    quarantine_failing_rows,
)
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.merging import merge_updates
from shelfmark.plans.retrieval import DEFAULT_RETRIEVER, Retriever
from shelfmark.schemas import QUALITY_GATE, RETRIEVAL

logger = logging.getLogger(__name__)


def merge(lakehouse: Lakehouse, updates: DataFrame) -> None:
    """Merge new update batches into Silver, leaving Bronze and Gold unchanged."""
    with lakehouse.run_log.stage("merge") as run:
        run.facets["batches"] = len(merge_updates(lakehouse, updates))


def refresh_gold(lakehouse: Lakehouse) -> None:
    """Recompute Gold from Silver if it is stale."""
    with lakehouse.run_log.stage("recount") as run:
        run.facets["gold"] = lakehouse.refresh_gold()


def run_quality_gate(
    lakehouse: Lakehouse, rules: Sequence[Rule] = GATE_RULES
) -> DataFrame:
    """Validate all three layers, save the gate decision, and return it with each check's result."""
    with lakehouse.run_log.stage(QUALITY_GATE) as run:
        return check_stored_layers(lakehouse, lakehouse.layers(), run, rules)


def repair_silver(lakehouse: Lakehouse, rules: Sequence[Rule] = GATE_RULES) -> None:
    """Quarantine Silver rows that fail a quality check, and recompute Gold."""
    with lakehouse.run_log.stage("repair") as run:
        run.facets["quarantined"] = quarantine_failing_rows(lakehouse, rules)


def audit_layers(lakehouse: Lakehouse, rules: Sequence[Rule] = GATE_RULES) -> DataFrame:
    """Run the quality gate and check that Gold reconciles with Silver, without modifying any layer."""
    gold_check = check_gold_is_current(lakehouse.gold.read(), lakehouse.silver.read())
    return (
        run_quality_gate(lakehouse, rules).select(gold_check.columns).union(gold_check)
    )


def answer(
    lakehouse: Lakehouse, questions: DataFrame, retriever: Retriever = DEFAULT_RETRIEVER
) -> DataFrame:
    """Save and return a cited answer to each question. Raises unless the stored Gold has passed the quality gate."""
    with lakehouse.run_log.stage(RETRIEVAL):
        return lakehouse.cited_answers.store(
            answer_from_gold(
                read_validated_gold(lakehouse),
                questions,
                lakehouse.collection,
                retriever,
            )
        )


def log_book(lakehouse: Lakehouse, book_id: int) -> None:
    """Log a book's Silver record to verify an update."""
    logger.info("Book %d in Silver: %s", book_id, lakehouse.look_up(book_id).first())

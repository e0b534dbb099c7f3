"""The quality gate: validate stored layers, persist the decision, and block data that fails."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_contains, col, collect_set, expr, lit

from shelfmark.errors import QualityGateError
from shelfmark.operators.layers import count_books, cast_to_silver_types
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.operators.quality import (
    GATE_RULES,
    Layers,
    Rule,
    check_layers,
    decide,
    invalid_rules,
    judge_decisions,
    split_by_rules,
    unexpected_values,
)
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.schemas import LANDING_ORDER
from shelfmark.scratch import materialize
from shelfmark.sources.run_log import Run
from shelfmark.sources.tables import BatchTable, SnapshotTable

logger = logging.getLogger(__name__)


def check_stored_layers(
    lakehouse: Lakehouse, layers: Layers, run: Run, rules: Sequence[Rule] = GATE_RULES
) -> DataFrame:
    """Run the checks, then store and return the results and the decision. A failed check marks ``run`` as failed.

    A rule that cannot be evaluated is an error here: the gate must not pass by skipping a check.
    """
    if invalid_checks := [
        f"{rule.layer}.{rule.check_name}" for rule in invalid_rules(layers, rules)
    ]:
        raise QualityGateError(
            f"These checks do not fit the stored layers: {', '.join(invalid_checks)}."
        )
    results = lakehouse.check_results.store(check_layers(layers, rules).drop("rule_id"))
    gold_version = lit(lakehouse.gold.version()).cast("bigint")
    decision = lakehouse.gate_decision.store(
        decide(results).withColumn("gold_version", gold_version)
    ).first()
    _record_decision(decision, run)
    decision_columns = {
        name: lit(decision[name])
        for name in ("checks_passed", "total_checks", "all_passed")
    }
    return results.withColumns(decision_columns)


def enforce_decision(decision_table: SnapshotTable) -> None:
    """Raise unless the stored decision file exists, is well formed and reports that all checks passed."""
    if not decision_table.exists():
        raise QualityGateError(
            f"There is no gate decision at {decision_table.location}."
        )
    files = decision_table.location.spark.read.text(
        decision_table.current_folder().uri, wholetext=True
    )
    result = judge_decisions(
        files.agg(expr("coalesce(max(value), '') AS text")), "text"
    ).first()
    if not result.may_proceed:
        raise QualityGateError(result.message)
    logger.info(result.message)


def read_validated_gold(lakehouse: Lakehouse) -> DataFrame:
    """Read the Gold table. Raises unless its current version passed the most recent quality gate run."""
    enforce_decision(lakehouse.gate_decision)
    if lakehouse.gate_decision.read().first().gold_version != lakehouse.gold.version():
        raise QualityGateError(
            "Gold has changed since it last passed the quality gate."
        )
    return lakehouse.gold.read()


def check_with_evidence(
    layer: str, df: DataFrame, run: Run, rules: Sequence[Rule] = GATE_RULES
) -> DataFrame:
    """Check one table outside the lakehouse, and add each rule's most frequent ``unexpected_value``."""
    layers = {layer: df}
    top_unexpected_values = unexpected_values(layers, rules, top=1).select(
        "rule_id", "unexpected_value"
    )
    results = materialize(
        check_layers(layers, rules).join(top_unexpected_values, "rule_id", "left")
    )
    _record_decision(decide(results).first(), run)
    return results


def quarantine_failing_rows(
    lakehouse: Lakehouse, rules: Sequence[Rule] = GATE_RULES
) -> int:
    """Quarantine the Silver rows that fail a check, refresh Gold, and return the number of rows quarantined.

    The quarantine is written first and keyed by the Silver version, so a retry neither loses nor duplicates rows.
    """
    silver_version = lakehouse.silver.version()
    valid_rows, invalid_rows = split_by_rules(
        "silver", lakehouse.silver.read().drop("batch_id"), rules
    )
    lakehouse.quarantine.append(invalid_rows, silver_version)
    lakehouse.silver.replace(valid_rows)
    lakehouse.refresh_gold()
    return lakehouse.quarantine.read_batch(silver_version).count()


def promote_loads(
    landed: DataFrame,
    decision_table: BatchTable,
    published_table: BatchTable,
    rules: Sequence[Rule] = GATE_RULES,
) -> None:
    """Validate each load independently, store its decision, and publish the Silver rows of loads that pass.

    Both tables are batched by ``load_no``. Each load is validated once and published once.
    """
    group_keys = ["load_no"]
    bronze = landed.filter(~col("load_no").isin(published_table.numbers()))
    silver = materialize(
        get_latest_per_key(bronze, [*group_keys, "isbn"], LANDING_ORDER)
    )
    layers = {
        "bronze": bronze,
        "silver": silver,
        "gold": count_books(silver, group_keys),
    }
    decision_table.append_batches(
        decide(check_layers(layers, rules, group_keys), group_keys)
    )
    load_passed = array_contains(
        decision_table.read()
        .filter("all_passed")
        .agg(collect_set(*group_keys))
        .scalar(),
        col("load_no"),
    )
    logger.info(
        "Published loads %s.",
        published_table.append_batches(
            cast_to_silver_types(silver.filter(load_passed))
        ),
    )


def _record_decision(decision: Row, run: Run) -> None:
    run.facets.update(
        checks_passed=decision.checks_passed, total_checks=decision.total_checks
    )
    if decision.all_passed:
        run.facets["reason"] = "All checks passed."
    else:
        run.fail(f"Failed checks: {decision.failed_checks}.")

"""Jobs that run data quality checks on the layers and enforce the quality gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfmark.operators.layers import count_books, get_latest_per_isbn
from shelfmark.operators.quality import (
    GATE_RULES,
    Rule,
    failing_records,
    judge_decisions,
    load_rules,
    run_suite,
    unexpected_values,
)
from shelfmark.plans.gate import check_stored_layers, promote_loads
from shelfmark.plans.lakehouse import Lakehouse, build_layers_from_landed
from shelfmark.schemas import GOLD_GROUP_KEYS, LANDING_ORDER, QUALITY_GATE, START
from shelfmark.scratch import output_folder
from shelfmark.sources.formats import JSON
from shelfmark.sources.inputs import read_input
from shelfmark.sources.tables import BatchTable


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = GATE_RULES,
) -> DataFrame:
    """Validate Bronze and the derived Silver and Gold layers, and write a single gate decision."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    layers = build_layers_from_landed(
        lakehouse, read_input(spark, data_dir, "landed_books")
    )
    with lakehouse.run_log.stage(QUALITY_GATE) as run:
        return check_stored_layers(lakehouse, layers, run, rules)


def gate_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each quality gate run's decision file to determine whether downstream stages may run."""
    events = read_input(spark, data_dir, "run_events")
    gate_starts = events.filter(
        (col("job_name") == QUALITY_GATE) & (col("event_type") == START)
    )
    return judge_decisions(
        gate_starts.select("event_id", "run_id", "gate_file").distinct(), "gate_file"
    ).drop("gate_file")


def gated_load_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = GATE_RULES,
) -> DataFrame:
    """Run the quality gate on each load and publish those that pass; a failing load publishes no rows."""
    root = output_folder(spark, output_dir)
    decisions = BatchTable(root / "decisions", "load_no", JSON)
    published = BatchTable(root / "published", "load_no")
    promote_loads(
        read_input(spark, data_dir, "landed_books"), decisions, published, rules
    )
    row_counts = published.read().groupBy("load_no").agg(count("*").alias("size"))
    return (
        decisions.read()
        .join(row_counts, "load_no", "left")
        .selectExpr(
            "int(load_no) AS load_no",
            "checks_passed",
            "failed_checks",
            "all_passed AS promoted",
            "coalesce(size, 0) AS published_rows",
        )
    )


def quality_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the table of declarative checks against the three layers."""
    return run_suite(*_load_layers_and_rules(spark, data_dir))


def quality_unexpected_values(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the most frequent unexpected values for each failed check."""
    return unexpected_values(*_load_layers_and_rules(spark, data_dir), top)


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze and Silver records that fail a check, each with all the rules it violates."""
    layers, rules = _load_layers_and_rules(spark, data_dir)
    return failing_records({name: layers[name] for name in ("bronze", "silver")}, rules)


def _load_layers_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, DataFrame], list[Rule]]:
    """Load the layers and quality rules, pruning Silver to its key, ordering and checked columns."""
    rules = load_rules(read_input(spark, data_dir, "quality_rules"))
    bronze = read_input(spark, data_dir, "landed_books")
    checked_columns = {rule.column_name for rule in rules if rule.layer == "silver"}
    required_columns = {
        "book_id",
        "isbn",
        *LANDING_ORDER,
        *GOLD_GROUP_KEYS,
        *checked_columns,
    }
    silver = get_latest_per_isbn(
        bronze.select(*(name for name in bronze.columns if name in required_columns))
    )
    return {"bronze": bronze, "silver": silver, "gold": count_books(silver)}, rules

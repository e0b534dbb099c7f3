"""Multi-step jobs that run, audit and clean up a single stored lakehouse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.documents import with_document_columns
from shelfmark.operators.quality import GATE_RULES, Rule
from shelfmark.plans import upkeep
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.merging import merge_updates, build_initial_silver
from shelfmark.plans.retrieval import DEFAULT_RETRIEVER, Retriever
from shelfmark.queries.layers import lakehouse_rebuild
from shelfmark.schemas import GOLD_GROUP_KEYS
from shelfmark.scratch import materialize, output_folder
from shelfmark.sources.inputs import read_input


def shared_lakehouse_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract: Contract = BOOK_CONTRACT,
    rules: Sequence[Rule] = GATE_RULES,
    retriever: Retriever = DEFAULT_RETRIEVER,
    book_id: int = 46,
) -> DataFrame:
    """Build, update and repair a lakehouse, running the quality gate after each step, then answer reader questions."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))

    def check_and_snapshot_gold(state: str) -> DataFrame:
        checks_passed = upkeep.run_quality_gate(lakehouse, rules).first().checks_passed
        gold = lakehouse.gold.read().selectExpr(
            f"'{state}' AS state", "*", f"{checks_passed} AS checks_passed"
        )
        return materialize(gold).selectExpr("*", "0L AS answer_count")

    lakehouse_rebuild(spark, data_dir, lakehouse.root.uri, contract)
    initial_gold = check_and_snapshot_gold("built")
    upkeep.merge(lakehouse, read_input(spark, data_dir, "book_updates"))
    upkeep.log_book(lakehouse, book_id)
    upkeep.refresh_gold(lakehouse)
    merged_gold = check_and_snapshot_gold("merged")
    upkeep.repair_silver(lakehouse, rules)
    repaired_gold = check_and_snapshot_gold("repaired")
    if not repaired_gold.isEmpty():
        answers = upkeep.answer(
            lakehouse, read_input(spark, data_dir, "reader_questions"), retriever
        )
        with_answer_counts = with_document_columns(repaired_gold).join(
            answers.groupBy("doc_id").count(), "doc_id", "left"
        )
        repaired_gold = with_answer_counts.withColumn(
            "answer_count", expr("coalesce(count, 0)")
        ).select(initial_gold.columns)
    return initial_gold.union(merged_gold).union(repaired_gold)


def stored_lakehouse_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = GATE_RULES,
    book_id: int = 46,
) -> DataFrame:
    """Build a lakehouse from the landed records, merge the updates without refreshing Gold, and audit the layers."""
    lakehouse = _build_lakehouse_from_landed(spark, data_dir, output_dir)
    upkeep.merge(lakehouse, read_input(spark, data_dir, "book_updates"))
    reopened_lakehouse = Lakehouse(lakehouse.root)
    upkeep.log_book(reopened_lakehouse, book_id)
    return upkeep.audit_layers(reopened_lakehouse, rules)


def lakehouse_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate a lakehouse incrementally by load and batch, clean it up, and report row and file counts per layer."""
    lakehouse = _build_lakehouse_from_landed(spark, data_dir, output_dir)
    updates = read_input(spark, data_dir, "book_updates")
    for (batch_no,) in sorted(updates.select("batch_no").distinct().collect()):
        merge_updates(lakehouse, updates.filter(col("batch_no") == batch_no))
        lakehouse.refresh_gold()

    def read_all_files(layer: str) -> DataFrame:
        table = lakehouse.tables[layer]
        return spark.read.schema(table.schema).parquet(
            table.location.uri, recursiveFileLookup=True
        )

    def summarize_layer(layer: str, files_before: int) -> DataFrame:
        layer_df = read_all_files(layer)
        book_count = F.sum("number_of_books") if layer == "gold" else count("*")
        group_counts = layer_df.groupBy(*GOLD_GROUP_KEYS).agg(
            count("*").alias("stored_rows"), book_count.alias("books")
        )
        file_count_exprs = (
            f"{files_before}L AS files_before",
            f"{len(layer_df.inputFiles())}L AS files_after",
        )
        return group_counts.selectExpr(f"'{layer}' AS layer", "*", *file_count_exprs)

    file_counts_before = {
        layer: len(read_all_files(layer).inputFiles()) for layer in lakehouse.tables
    }
    Lakehouse(lakehouse.root).tidy()
    return reduce(
        DataFrame.union, (summarize_layer(*item) for item in file_counts_before.items())
    )


def _build_lakehouse_from_landed(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lakehouse:
    """Append new landed loads to Bronze. If absent, create Silver from the landed records and Gold from Silver."""
    lakehouse = Lakehouse(output_folder(spark, output_dir))
    landed = read_input(spark, data_dir, "landed_books")
    lakehouse.bronze.append_batches(landed, "load_no", feed="landed")
    lakehouse.silver.create_if_absent(build_initial_silver(landed))
    if not lakehouse.gold.exists():
        lakehouse.refresh_gold()
    return lakehouse

"""Remove boilerplate lines repeated across a site's pages, using native DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from shelfmark.llm.batches import unique_column_name
from shelfmark.operators.lookups import Lookup
from shelfmark.scratch import materialize

_LINE_WHITESPACE = " \t\r\x0b\x0c"


def drop_site_boilerplate(
    docs: DataFrame, host: Column | str, max_ratio: float = 0.01, min_pages: int = 5
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages with the same ``host``.

    A line must also appear on at least ``min_pages`` pages; otherwise small sites would lose every line.
    Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. A line is counted once
    per page, but all of its occurrences are removed. Blank lines and lines exactly at the ratio are kept.

    Returns every input row with ``n_lines`` and ``n_dropped`` added; empty input produces empty output.
    Every row counts as a page, including duplicates, rows with a null id, and rows whose text is null
    (zero lines, stays null) or empty (one blank line). Pages with a null host are left unchanged.
    """
    host = col(host) if isinstance(host, str) else host
    page_keys = {"id_hash": xxhash64("doc_id"), "page_hash": xxhash64(host, "text")}
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_LINE_WHITESPACE))
    )
    line_hashes = transform(
        trimmed_lines, lambda line: when(line != "", xxhash64(line))
    )
    # From here on, only line hashes are counted and shuffled.
    pages = docs.select(
        host.alias("host"),
        line_hashes.alias("lines"),
        *(key.alias(name) for name, key in page_keys.items())
    )
    pages = materialize(pages.filter("host IS NOT NULL"))

    page_counts = Lookup.store(pages.groupBy("host").agg(count("*").alias("pages")))
    repeated_lines = (
        pages.select("host", explode(array_distinct("lines")).alias("line"))
        .filter("line IS NOT NULL")
        .groupBy("host", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    frequent_lines = page_counts.join(
        repeated_lines, ["host"], spread_by=["line"]
    ).filter(col("count") / col("pages") > max_ratio)
    boilerplate = Lookup.store(frequent_lines.select("host", "line"))

    lines_col = unique_column_name(docs, "lines")
    dropped_col = unique_column_name(docs, "dropped")
    exploded_lines = pages.select(
        "host", *page_keys, posexplode("lines").alias("position", "line")
    )
    matched_lines = boilerplate.join(
        exploded_lines, ["host", "line"], spread_by=list(page_keys), how="semi"
    )
    dropped_positions = Lookup.store(
        matched_lines.groupBy(*page_keys).agg(
            collect_set("position").alias(dropped_col)
        )
    )

    annotated_docs = dropped_positions.attach(
        docs, page_keys, spread_by=col("doc_id")
    ).withColumn(lines_col, split("text", "\n"))
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_col
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: col(lines_col)[position]), "\n"
    )
    return annotated_docs.withColumns(
        {
            "text": when(col(dropped_col).isNotNull(), cleaned_text).otherwise(
                col("text")
            ),
            "n_lines": coalesce(array_size(lines_col), lit(0)).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
        }
    ).drop(lines_col, dropped_col)

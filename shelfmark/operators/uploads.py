"""Parsing, header validation and type inference for publishers' CSV files, stored one per row in ``csv_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    bit_and,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    octet_length,
    size,
    when,
)

from shelfmark.functions.csv_text import split_csv_cells, split_csv_records
from shelfmark.functions.parsing import parse_date
from shelfmark.schemas import BOOK_FIELDS

# Larger files are repartitioned in blocks of records, so that one upload cannot cause a straggler task.
_LARGE_FILE_BYTES = 1 << 20
_RECORDS_PER_BLOCK = 2_000

# Candidate types for inference, in order of preference. The fallback is string.
_INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean")


def describe_files(files: DataFrame) -> DataFrame:
    """Replace each file's text with ``status``, ``missing_columns``, ``extra_columns`` and ``record_count``."""
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    required_columns = lit(list(BOOK_FIELDS))
    header = coalesce(split_csv_cells(get("records", 0)), array())
    return (
        files.select(
            *passthrough_columns,
            isnull("csv_text").alias("absent"),
            split_csv_records(col("csv_text")).alias("records"),
        )
        .withColumn("header", header)
        .withColumns(
            {
                "missing_columns": array_join(
                    array_except(required_columns, "header"), ","
                ),
                "extra_columns": size("header")
                - size(array_intersect(required_columns, "header")),
                "record_count": expr("bigint(greatest(array_size(records) - 1, 0))"),
            }
        )
        .selectExpr(
            *passthrough_columns,
            """CASE WHEN absent THEN 'no_file'
                    WHEN missing_columns != '' THEN 'missing_columns'
                    WHEN record_count = 0 THEN 'empty'
                    ELSE 'ok' END AS status""",
            "missing_columns",
            "extra_columns",
            "record_count",
        )
    )


def read_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with the book fields selected by header name; empty cells become null.

    ``well_formed`` is true if the record has as many cells as the header, and ``complete_header``
    if the header contains all ten fields. The files' other columns are passed through.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    field_indexes_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in BOOK_FIELDS
    )
    blocks = _split_record_blocks(files).selectExpr(
        "*", f"array({field_indexes_sql}) AS places"
    )
    return (
        _parse_record_cells(blocks)
        .filter("record_no > 0")
        .selectExpr(
            *passthrough_columns,
            "record_no",
            "array_min(places) >= 0 AS complete_header",
            "size(cells) = size(header) AS well_formed",
            *(
                f"nullif(get(cells, places[{index}]), '') AS {name}"
                for index, name in enumerate(BOOK_FIELDS)
            ),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer, for each header column of each file, the narrowest type compatible with all of its values."""
    cells = _parse_record_cells(_split_record_blocks(files)).selectExpr(
        "file_id",
        "record_no",
        "header",
        "posexplode(slice(cells, 1, size(header))) AS (place, cell)",
    )
    values = cells.selectExpr(
        "file_id",
        "place + 1 AS column_no",
        "header[place] AS column_name",
        "IF(record_no > 0, nullif(cell, ''), NULL) AS value",
    )
    column_stats = values.groupBy("file_id", "column_no", "column_name").agg(
        count("value").alias("value_count"),
        bit_and(_compatible_type_mask(col("value"))).alias("fitting"),
    )
    candidate_types = (
        when(col("fitting").bitwiseAND(_type_bitmask(name)) != 0, name)
        for name in _INFERRED_TYPES
    )
    return column_stats.withColumn(
        "inferred_type", coalesce(*candidate_types, lit("string"))
    ).drop("fitting")


def _split_record_blocks(files: DataFrame) -> DataFrame:
    """Split files into blocks of ``records``, each with the ``header`` and its offset ``first``; the header is record 0."""
    is_large = octet_length("csv_text") > _LARGE_FILE_BYTES
    blocks = (
        files.withColumns(
            {"records": split_csv_records(col("csv_text")), "large": is_large}
        )
        .drop("csv_text")
        .withColumn("header", split_csv_cells(get("records", 0)))
        .withColumn(
            "first",
            expr(
                f"explode(sequence(0, greatest(size(records) - 1, 0), {_RECORDS_PER_BLOCK}))"
            ),
        )
        .withColumn("records", expr(f"slice(records, first + 1, {_RECORDS_PER_BLOCK})"))
    )
    return blocks.filter("NOT large").unionByName(
        blocks.filter("large").repartition("file_id", "first")
    )


def _parse_record_cells(blocks: DataFrame) -> DataFrame:
    # posexplode_outer keeps the optimizer from inferring a filter that would split every file again.
    records = blocks.selectExpr(
        "*", "posexplode_outer(records) AS (in_run, record)"
    ).filter("record IS NOT NULL")
    return records.withColumns(
        {"record_no": expr("first + in_run"), "cells": split_csv_cells(col("record"))}
    )


def _type_bitmask(*types: str) -> int:
    return sum(1 << _INFERRED_TYPES.index(name) for name in types)


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with the value, or null if the value is null."""
    integer_mask = (
        when(
            value.try_cast("decimal(38,0)").between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(value.try_cast("bigint").isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    return (
        when(value.rlike(r"\A[+-]?[0-9]+\z"), integer_mask)
        .when(
            value.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"),
            _type_bitmask("double"),
        )
        .when(
            (octet_length(value) == len("YYYY-MM-DD")) & parse_date(value).isNotNull(),
            _type_bitmask("date"),
        )
        .when(value.rlike(r"(?i)\A(true|false)\z"), _type_bitmask("boolean"))
        .when(value.isNotNull(), 0)
    )

"""Parsing of CSV files stored in a string column, where each file may have a different header.

``from_csv`` requires a fixed schema and one record per row, so it cannot read such files. Quoting
follows RFC 4180: a quoted cell may contain commas, line breaks and doubled quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

_CELL = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_CELL}(?:,{_CELL})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping empty lines and a leading byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_csv_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(cells)


def _unquote(cell: Column) -> Column:
    content = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), content).otherwise(cell)

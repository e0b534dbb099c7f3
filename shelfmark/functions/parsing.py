"""Strict string parsing. Values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, when

_INTEGER = r"\A *[+-]?[0-9]+(\.0+)? *\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SUBMITTED_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[ 0-9]?[0-9]\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer such as ``12``, ``+12`` or ``12.0`` that fits ``data_type``.

    A plain cast would reject ``12.0`` and accept tabs and line breaks.
    """
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date, allowing single-digit months and days."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_submitted_date(text: Column) -> Column:
    """Parse a publisher-submitted date like `parse_date`, also accepting a space-padded single-digit day."""
    return when(text.rlike(_SUBMITTED_DATE), replace(text, lit(" ")).try_cast("date"))

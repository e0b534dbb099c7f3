"""Column expressions for tokenization and text templating."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, col, concat, lit, lower, split

_WHITE_SPACE = r"\p{IsWhite_Space}"
_LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than Unicode whitespace."""
    return text.rlike(f"[^{_WHITE_SPACE}]")


def words(text: Column) -> Column:
    """Split text on Unicode whitespace, preserving case and punctuation."""
    return array_remove(split(text, f"{_WHITE_SPACE}+"), "")


def tokens(text: Column, lowercase: bool = True) -> Column:
    """Tokenize text on whitespace for keyword search, lowercasing by default."""
    return words(lower(text) if lowercase else text)


def tokenize_alphanumeric(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, so that ``English?`` matches ``English.``."""
    return array_remove(split(lower(text), f"[^{_LETTERS_AND_DIGITS}]+"), "")


def fill_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder with that column's value, rendering nulls as ``None``."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(coalesce(col(name).cast("string"), lit("None")))
    return concat(*parts)

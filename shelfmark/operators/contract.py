"""The data contract for book records: the registry's validation rules and rejection reasons."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfmark.functions.parsing import parse_integer, parse_submitted_date
from shelfmark.functions.text import has_word
from shelfmark.operators.guards import require_columns
from shelfmark.schemas import LANGUAGES, REGISTRY_YEAR

# Error messages by failure kind, used when the field has no custom message.
_DEFAULT_ERROR_MESSAGES = {
    "missing": "A value is required.",
    "type": "Not a whole number.",
    "rule": "Not a valid value.",
}


@dataclass(frozen=True)
class Field:
    """A required string column with an optional integer type and an optional validation rule."""

    name: str
    integer_type: str | None = None
    rule: Callable[[Column], Column] | None = None
    message: str | None = None

    @cached_property
    def value(self) -> Column:
        """The field value, parsed as an integer if ``integer_type`` is set."""
        raw_value = col(self.name)
        return (
            parse_integer(raw_value, self.integer_type)
            if self.integer_type
            else raw_value
        )

    @cached_property
    def failure(self) -> Column:
        """The failure kind (``missing``, ``type`` or ``rule``), or null if the field is valid."""
        kind = when(isnull(self.name), "missing")
        if self.integer_type:
            kind = kind.when(isnull(self.value), "type")
        return kind.when(~self.rule(self.value), "rule") if self.rule else kind

    @cached_property
    def passes(self) -> Column:
        """Whether the field is valid. Never null."""
        return (
            coalesce(self.rule(self.value), lit(False))
            if self.rule
            else isnotnull(self.value)
        )


@dataclass(frozen=True)
class Contract:
    """Field checks that every record must pass. Validation is a projection, so it supports batch and streaming."""

    fields: tuple[Field, ...]

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def judge(self, records: DataFrame) -> DataFrame:
        """Validate the records, adding ``failed_fields`` (comma-separated names) and an ``accepted`` flag."""
        require_columns(records, self.names)
        validated = records.withColumn("failed_fields", self._failed_fields)
        return validated.selectExpr("*", "failed_fields = '' AS accepted")

    def accepted(self, records: DataFrame) -> DataFrame:
        """Return the valid records, with integer fields cast and all other columns unchanged."""
        require_columns(records, self.names)
        return self.typed(records.filter(self._failed_fields == ""))

    def typed(self, valid_records: DataFrame) -> DataFrame:
        """Cast the integer fields of records that have already passed validation."""
        return valid_records.withColumns(
            {field.name: field.value for field in self.fields if field.integer_type}
        )

    def rejected(self, records: DataFrame) -> DataFrame:
        """Return the invalid records with their raw values and an ``error`` message covering every failed field."""
        require_columns(records, self.names)
        return self.explained(records.filter(self._failed_fields != ""))

    def explained(self, invalid_records: DataFrame) -> DataFrame:
        """Add the ``error`` message to records that have already failed validation."""
        return invalid_records.withColumn("error", self._error_text)

    def errors(self, records: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per failed field: ``keep_cols``, ``field``, ``kind``, ``raw_value`` and ``message``."""
        return (
            self.rejected(records)
            .select(*keep_cols, inline(self._details))
            .filter("kind IS NOT NULL")
        )

    @cached_property
    def _failed_fields(self) -> Column:
        return concat_ws(
            ",", *(when(~field.passes, field.name) for field in self.fields)
        )

    @cached_property
    def _details(self) -> Column:
        def build_detail(field: Field) -> Column:
            return struct(
                lit(field.name).alias("field"),
                field.failure.alias("kind"),
                col(field.name).cast("string").alias("raw_value"),
                when(field.failure == "rule", field.message)
                .cast("string")
                .alias("message"),
            )

        return array(*map(build_detail, self.fields))

    @cached_property
    def _error_text(self) -> Column:
        def format_error(field: Field) -> Column:
            messages = {
                **_DEFAULT_ERROR_MESSAGES,
                "rule": field.message or _DEFAULT_ERROR_MESSAGES["rule"],
            }
            map_args = (
                lit(arg)
                for kind, message in messages.items()
                for arg in (kind, f"{field.name}: {message}")
            )
            return create_map(*map_args)[field.failure]

        return concat_ws(" ", *map(format_error, self.fields))


def build_book_contract(current_year: int = REGISTRY_YEAR) -> Contract:
    """Build the contract for book records. The year is a parameter so that replays are deterministic."""
    return Contract(
        (
            Field("book_id", "bigint", lambda book_id: book_id > 0),
            Field(
                "isbn", rule=lambda isbn: isbn != "", message="ISBN cannot be empty."
            ),
            Field("title", rule=has_word, message="Title cannot be empty."),
            Field("author"),
            Field("publisher_name"),
            Field("publisher_city"),
            Field("category"),
            Field(
                "language",
                rule=lambda language: language.isin(*LANGUAGES),
                message="Language must be Arabic or English.",
            ),
            Field(
                "publication_year",
                "int",
                rule=lambda year: year <= current_year,
                message="Publication year cannot be in the future.",
            ),
            Field(
                "submission_date",
                rule=lambda text: parse_submitted_date(text).isNotNull(),
            ),
        )
    )


BOOK_CONTRACT = build_book_contract()

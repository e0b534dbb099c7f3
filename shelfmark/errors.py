"""Exceptions for expected job failures, as opposed to infrastructure errors or bugs."""


class ShelfmarkError(Exception):
    """Base exception for a job whose input or output fails validation."""


class MissingInputError(ShelfmarkError):
    """A required file or table does not exist."""


class EmptyInputError(ShelfmarkError):
    """An input that must contain rows is empty."""


class MissingColumnsError(ShelfmarkError):
    """An input is missing required columns."""


class SchemaMismatchError(ShelfmarkError):
    """Incoming rows do not match the target table's schema."""


class DuplicateKeyError(ShelfmarkError):
    """A merge source contains duplicate keys with no tie-breaker."""


class BatchOrderError(ShelfmarkError):
    """A new batch has a lower number than one that was already applied."""


class StageOrderError(ShelfmarkError):
    """A stage was requested before its upstream stages completed."""


class LayerInvariantError(ShelfmarkError):
    """The Bronze, Silver and Gold row counts are inconsistent."""


class CountMismatchError(ShelfmarkError):
    """The number of rows written to a table differs from the count the job was about to report."""


class QualityGateError(ShelfmarkError):
    """The stored quality gate decision is missing, is malformed or records a failure."""

"""Job discovery, for callers that look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmark.queries import (
    answers,
    indexing,
    layers,
    lineage,
    quality,
    runs,
    search,
    streams,
    submissions,
    topic,
    updates,
    upkeep,
    uploads,
)

_JOB_MODULES = (
    submissions,
    uploads,
    topic,
    layers,
    updates,
    quality,
    lineage,
    indexing,
    search,
    answers,
    runs,
    upkeep,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `shelfmark.queries` modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }

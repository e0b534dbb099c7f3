"""The lineage table: a START and a COMPLETE or FAIL event for every run of a stage."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame

from shelfmark import __version__
from shelfmark.functions.times import utc_now
from shelfmark.locations import Location
from shelfmark.schemas import COMPLETE, FAIL, RUN_EVENT_SCHEMA, START

logger = logging.getLogger(__name__)


@dataclass
class Run:
    """A single stage attempt. Metadata added to ``facets`` is recorded with its terminal event."""

    job_name: str
    facets: dict[str, object] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: str(uuid4()))
    failed: bool = False

    def fail(self, reason: str) -> None:
        """Mark the run as failed without raising an exception."""
        self.failed = True
        self.facets["reason"] = reason


@dataclass(frozen=True)
class RunLog:
    """An append-only folder of events matching `RUN_EVENT_SCHEMA`, read by the lineage reports.

    Each event is a small JSON file written without a Spark job, so failures are recorded
    even when Spark can no longer run jobs.
    """

    location: Location
    flow_id: int | None = None
    namespace: str = "book-registry"
    producer: str = f"shelfmark/{__version__}"

    @contextmanager
    def stage(self, job_name: str, **facets: object) -> Iterator[Run]:
        """Emit START on entry and COMPLETE or FAIL on exit. Exceptions fail the run and are re-raised."""
        run = Run(job_name, facets)
        self.emit(START, run)
        try:
            yield run
        except BaseException as error:
            run.fail(str(error) or type(error).__name__)
            raise
        finally:
            self.emit(FAIL if run.failed else COMPLETE, run)

    def emit(self, event_type: str, run: Run) -> None:
        event = {
            "event_id": secrets.randbits(63),
            "flow_id": self.flow_id,
            "run_id": run.run_id,
            "job_namespace": self.namespace,
            "job_name": run.job_name,
            "producer": self.producer,
            "event_type": event_type,
            "event_time": utc_now().isoformat(timespec="microseconds"),
            "facets": (
                json.dumps(run.facets, ensure_ascii=False) if run.facets else None
            ),
        }
        line = json.dumps(event, ensure_ascii=False)
        (self.location / f"{run.run_id}-{event_type}.json").write_text(line + "\n")
        logger.info(line)

    def events(self) -> DataFrame:
        """Return the events of all flows."""
        self.location.make_folder()
        return self.location.spark.read.schema(RUN_EVENT_SCHEMA).json(self.location.uri)

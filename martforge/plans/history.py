"""Load history, with one row per job, data date and attempt.

The latest attempt determines a day's status. A rerun that fails after an earlier success leaves the day incomplete.
"""

import threading
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from martforge.periods import local_now
from martforge.plans.warehouse import Warehouse
from martforge.session import create_small_dataframe
from martforge.sources.schemas import SCHEMAS

SUCCESS = "success"
FAILED = "failed"


class Attempt(NamedTuple):
    id: int
    try_number: int
    state: str | None

    @property
    def succeeded(self) -> bool:
        return self.state == SUCCESS


def last_attempts(history_df: DataFrame) -> dict[str, dict[date, Attempt]]:
    """Collect the latest attempt per job and day. The result size is bounded by jobs and days, not by retries."""
    latest_df = history_df.groupBy("job_name", "data_date").agg(
        F.max("attempt_id"), F.max("try_number"), max_by("run_state", "attempt_id")
    )
    attempts_by_job: dict[str, dict[date, Attempt]] = {}
    for job, day, *attempt_fields in latest_df.collect():
        attempts_by_job.setdefault(job, {})[day] = Attempt(*attempt_fields)
    return attempts_by_job


class LoadHistory:
    """A warehouse's persisted load history. An instance is thread-safe and can be shared by concurrent jobs."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.plain_table("load_history")
        self._lock = threading.RLock()
        self._version_read = 0
        self._last: dict[str, dict[date, Attempt]] = {}

    def attempts(self, job: str) -> dict[date, Attempt]:
        """Return the job's latest attempt for each day it has attempted."""
        with self._lock:
            version = self.table.version()
            if version.number != self._version_read:
                self._last, self._version_read = (
                    last_attempts(self.table.read(version=version)),
                    version.number,
                )
            return dict(self._last.get(job, {}))

    @contextmanager
    def attempt(self, job: str, days: Collection[date]) -> Iterator[None]:
        """Record the block as one attempt for each of ``days``, marked failed if it raises and successful otherwise."""
        started_at = local_now()
        timer_start = time.monotonic()
        state = FAILED
        try:
            yield
            state = SUCCESS
        finally:
            if days:
                self._record(
                    job,
                    sorted(days),
                    state,
                    started_at,
                    (time.monotonic() - timer_start) * 1000,
                )

    def _record(
        self,
        job: str,
        days: list[date],
        state: str,
        started_at: datetime,
        duration_ms: float,
    ) -> None:
        with self._lock:
            previous_attempts = self.attempts(job)
            last_id = max(
                (
                    attempt.id
                    for attempts_by_day in self._last.values()
                    for attempt in attempts_by_day.values()
                ),
                default=0,
            )
            new_attempts = {
                day: Attempt(
                    attempt_id,
                    (
                        previous_attempts[day].try_number + 1
                        if day in previous_attempts
                        else 1
                    ),
                    state,
                )
                for attempt_id, day in enumerate(days, last_id + 1)
            }
            rows = [
                (
                    attempt.id,
                    job,
                    day,
                    attempt.try_number,
                    state,
                    started_at,
                    duration_ms,
                )
                for day, attempt in new_attempts.items()
            ]
            self.table.append(
                create_small_dataframe(
                    self.table.spark, rows, SCHEMAS["load_history"]
                ).coalesce(1)
            )
            self._last[job] = previous_attempts | new_attempts
            self._version_read += 1
            self.table.compact()

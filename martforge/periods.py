"""Calendar periods and run windows. All timestamps are timezone-naive local times."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from enum import StrEnum
from typing import Self

LOCAL_OFFSET_HOURS = 7
LOCAL_ZONE = f"{LOCAL_OFFSET_HOURS:+03d}:00"
ONE_DAY = timedelta(days=1)


def local_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None) + timedelta(hours=LOCAL_OFFSET_HOURS)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def calendar_days(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last day {end_date} is before the first day {start_date}"
        )
    return [
        start_date + ONE_DAY * offset
        for offset in range((end_date - start_date).days + 1)
    ]


def day_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """Group consecutive dates into inclusive ``(start, end)`` ranges."""
    ranges: list[tuple[date, date]] = []
    for day in sorted(set(days)):
        if ranges and day - ranges[-1][1] == ONE_DAY:
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges


class Grain(StrEnum):
    """The granularity of a calendar period."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    def first_day(self, day: date) -> date:
        """Return the first day of the period containing ``day``."""
        if self is Grain.DAY:
            return day
        return (
            day.replace(day=1) if self is Grain.MONTH else day.replace(month=1, day=1)
        )

    def last_day(self, day: date) -> date:
        """Return the last day of the period containing ``day``."""
        if self is Grain.DAY:
            return day
        if self is Grain.YEAR or day.month == 12:
            return day.replace(month=12, day=31)
        return day.replace(month=day.month + 1, day=1) - ONE_DAY

    def whole_periods(self, days: Iterable[date]) -> list[date]:
        """Expand ``days`` to all dates in the periods containing them."""
        period_starts = sorted({self.first_day(day) for day in days})
        return [
            day
            for start in period_starts
            for day in calendar_days(start, self.last_day(start))
        ]

    def first_day_sql(self, date_expr: str) -> str:
        """Return SQL that truncates ``date_expr`` to the first day of its period."""
        return date_expr if self is Grain.DAY else f"trunc({date_expr}, '{self}')"


@dataclass(frozen=True)
class TimeWindow:
    """The time range a run reads. Both bounds are inclusive, and None means unbounded.

    Consecutive daily windows overlap at midnight, so their rows must be loaded by key to avoid duplicates.
    """

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound and bound.tzinfo for bound in (self.start, self.end)):
            raise ValueError(
                "window bounds are local wall-clock times and carry no zone"
            )
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the window ends at {self.end}, before its start {self.start}"
            )

    @classmethod
    def between_midnights(cls, start_date: date | None, end_date: date | None) -> Self:
        """Create a window from 00:00 on ``start_date`` to 00:00 on ``end_date``."""
        return cls(start_date and midnight(start_date), end_date and midnight(end_date))

    @classmethod
    def of_days(cls, start_date: date, end_date: date | None = None) -> Self:
        """Create a window covering ``start_date`` through ``end_date``, including 00:00 on the following day."""
        return cls.between_midnights(start_date, (end_date or start_date) + ONE_DAY)

    @property
    def is_open(self) -> bool:
        return self.start is None and self.end is None


ALL_TIME = TimeWindow()


@dataclass(frozen=True)
class DailySchedule:
    """Maps a daily run's 24-hour interval, starting at ``start_hour``, to the time window it reads."""

    start_hour: int = 0
    shift_hours: int = 0
    cut_to_midnight: bool = False

    @property
    def offset_hours(self) -> int:
        """Hours from 00:00 on the run date to the start of the run's window."""
        hours = self.start_hour + self.shift_hours
        return hours // 24 * 24 if self.cut_to_midnight else hours

    def window(self, run_date: date) -> TimeWindow:
        start = midnight(run_date) + timedelta(hours=self.offset_hours)
        return TimeWindow(start, start + ONE_DAY)

"""Run parameters: the as-of time, the trigger and the time windows a run uses.

A run is a value.  Its windows are half-open ``[start, end)`` intervals of
wall-clock time, computed once from ``as_of`` so that every step of the run
sees the same clock.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class Window:
    """A half-open interval ``[start, end)`` of wall-clock timestamps."""

    start: datetime
    end: datetime

    @property
    def empty(self) -> bool:
        return self.start >= self.end


def month_start(ts: datetime | date) -> datetime:
    return datetime(ts.year, ts.month, 1)


def add_months(ts: datetime, months: int) -> datetime:
    index = ts.year * 12 + (ts.month - 1) + months
    return ts.replace(year=index // 12, month=index % 12 + 1)


def previous_months(as_of: datetime, months: int = 1) -> Window:
    """The ``months`` whole calendar months before the month of ``as_of``."""
    end = month_start(as_of)
    return Window(add_months(end, -months), end)


def date_range(start: date, end: date) -> Window:
    """An inclusive date range as ``[start, end + 1 day)``; a reversed range is empty."""
    lo = datetime(start.year, start.month, start.day)
    hi = datetime(end.year, end.month, end.day) + timedelta(days=1)
    return Window(lo, hi) if lo < hi else Window(lo, lo)


@dataclass(frozen=True)
class Run:
    """One run of the gate.

    ``start_date`` and ``end_date`` make it a manual run over that inclusive
    range; with either missing it is a scheduled run over the previous month.
    ``reprocess`` re-checks the keys held in the bad table.
    """

    as_of: datetime
    start_date: date | None = None
    end_date: date | None = None
    reprocess: bool = False
    retain_months: int = 3

    @property
    def manual(self) -> bool:
        return self.start_date is not None and self.end_date is not None

    @property
    def trigger_type(self) -> str:
        return "manual" if self.manual else "scheduled"

    @property
    def schedule_window(self) -> Window:
        return previous_months(self.as_of, 1)

    @property
    def requested_window(self) -> Window:
        if self.manual:
            return date_range(self.start_date, self.end_date)
        return self.schedule_window

    @property
    def retention_window(self) -> Window:
        return previous_months(self.as_of, self.retain_months)

    @property
    def ingest_dates(self) -> tuple[date, date]:
        """The requested range as inclusive dates, as the summary stores it."""
        window = self.requested_window
        last = max(window.start, window.end - timedelta(days=1))
        return window.start.date(), last.date()

    @property
    def ingest_year_month(self) -> tuple[int | None, int | None]:
        if self.manual:
            return None, None
        start = self.requested_window.start
        return start.year, start.month

    def trigger_id(self, table: str) -> str:
        """A run id derived from ``as_of``, so a retry of the run is recognised."""
        stamp = self.as_of.strftime("%Y%m%d%H%M%S") + f"{self.as_of.microsecond // 1000:03d}"
        return f"{table}_{stamp}"

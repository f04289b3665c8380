"""Time-window predicates over wall-clock timestamp columns."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import Window


def timestamp_literal(ts: datetime) -> Column:
    """A wall-clock literal, independent of the session and process time zones."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def within(ts: Column, window: Window) -> Column:
    """``window.start <= ts < window.end``; null when ``ts`` is null."""
    return (ts >= timestamp_literal(window.start)) & (ts < timestamp_literal(window.end))


def changed_within(created: Column, updated: Column, window: Window) -> Column:
    """Created or updated inside the window, with SQL's three-valued logic (may be null)."""
    return within(created, window) | within(updated, window)


def changed_within_known(created: Column, updated: Column, window: Window) -> Column:
    """Created or updated inside the window; a null time never matches."""
    return F.coalesce(within(created, window), F.lit(False)) | F.coalesce(within(updated, window), F.lit(False))


def recency(updated: Column, created: Column) -> Column:
    """The time that orders versions: the update time, else the creation time."""
    return F.coalesce(updated, created)

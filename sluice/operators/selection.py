"""Selecting the records a run stages: changed in a window, or quarantined.

The window is tested on the newest version only (an older version that changed
in the window does not count) and versions are counted over all history.  Only
keys that can qualify have their full row fetched: those with any version
changed in a window, plus the quarantined keys.  The newest version of a qualifying key changed in the
window, so the reduction is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.windows import changed_within, changed_within_known
from ..spec import Run, Window
from .versions import duplicated_count, latest_per_key

IN_REQUESTED = "is_date_match_requested"
IN_SCHEDULE = "is_date_match_schedule"
IS_REPROCESS = "is_reprocess"
VERSIONS = "_versions"


def changed(rows: DataFrame, window: Window, created: str = "createddate", updated: str = "updateddate") -> Column:
    """Flag: created or updated in the window; a null time never matches."""
    return changed_within_known(rows[created], rows[updated], window)


def changed_filter(window: Window, created: str = "createddate", updated: str = "updateddate") -> Column:
    """The same test as a row filter.  A filter drops null like false, so the plain
    comparisons are exact here and Spark pushes them into the Parquet scan."""
    return changed_within(F.col(created), F.col(updated), window)


def changed_in_window(
    rows: DataFrame, keys: Sequence[str], window: Window, created: str = "createddate", updated: str = "updateddate"
) -> DataFrame:
    """Keys whose newest version was created or updated inside the window, with those two times."""
    if window.empty:
        return rows.select(*keys, created, updated).limit(0)
    candidates = rows.filter(changed_filter(window, created, updated)).select(*keys)
    latest = latest_per_key(rows.select(*keys, created, updated), keys, updated=updated, created=created, among=candidates)
    return latest.filter(changed(latest, window, created, updated)).select(*keys, created, updated)


def mark_reprocess(rows: DataFrame, quarantined: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Add ``is_reprocess``: true when the key is in the quarantine list, false otherwise or without a list."""
    if quarantined is None:
        return rows.withColumn(IS_REPROCESS, F.lit(False))
    marks = quarantined.select(*keys).distinct().withColumn(IS_REPROCESS, F.lit(True))
    return rows.join(marks, list(keys), "left").withColumn(IS_REPROCESS, F.coalesce(F.col(IS_REPROCESS), F.lit(False)))


def record_status(in_requested: Column, is_reprocess: Column) -> Column:
    """'DM' when changed in the requested window, else 'RE' when quarantined, else 'NA'."""
    return F.when(in_requested, F.lit("DM")).when(is_reprocess, F.lit("RE")).otherwise(F.lit("NA"))


def select_incremental(
    history: DataFrame,
    keys: Sequence[str],
    run: Run,
    quarantined: DataFrame | None,
    created: str = "createddate",
    updated: str = "updateddate",
) -> DataFrame:
    """Newest version of every key changed in either window or quarantined.

    Adds the two window flags, ``is_reprocess``, ``duplicatedcount`` (versions
    over all history when above 1, else 0) and ``recordstatus``.
    """
    keys = list(keys)
    requested, schedule = run.requested_window, run.schedule_window
    touched = history.filter(
        changed_filter(requested, created, updated) | changed_filter(schedule, created, updated)
    ).select(*keys)
    if quarantined is not None:
        touched = touched.unionByName(quarantined.select(*keys))
    latest = latest_per_key(history, keys, updated=updated, created=created, count_as=VERSIONS, among=touched, wide=True)
    latest = mark_reprocess(latest, quarantined, keys)
    flagged = latest.withColumn(IN_REQUESTED, changed(latest, requested, created, updated)).withColumn(
        IN_SCHEDULE, changed(latest, schedule, created, updated)
    )
    kept = flagged.filter(F.col(IN_REQUESTED) | F.col(IN_SCHEDULE) | F.col(IS_REPROCESS))
    return kept.withColumn("duplicatedcount", duplicated_count(VERSIONS)).withColumn(
        "recordstatus", record_status(F.col(IN_REQUESTED), F.col(IS_REPROCESS))
    )


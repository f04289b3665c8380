"""Days that no run covered, and the runs that make up for them."""

from datetime import date, datetime, timedelta

from sluice.plans.catch_up import catch_up, uncovered_ranges
from sluice.plans.cycle import open_store
from sluice.plans.entities import PROJECT
from sluice.sources.tables import Warehouse

from .minis import project, write_warehouse

FIRST, LAST = date(2025, 1, 1), date(2025, 3, 31)


def history(*ranges, table="stg_project"):
    return [{"trigger_id": f"{table}_{i}", "table_name": table, "ingest_start_date": a, "ingest_end_date": b} for i, (a, b) in enumerate(ranges)]


def uncovered(spark, rows):
    summaries = spark.createDataFrame([tuple(r.values()) for r in rows], "trigger_id string, table_name string, ingest_start_date date, ingest_end_date date")
    return [tuple(r) for r in uncovered_ranges(summaries, "stg_project", FIRST, LAST).collect()]


def test_uncovered_ranges_are_the_days_in_no_range(spark):
    ranges = [(date(2024, 1, 1), date(2025, 1, 4)), (date(2025, 1, 6), date(2025, 2, 20)), (date(2025, 1, 9), date(2025, 1, 10)),
              (date(2025, 2, 21), date(2025, 2, 25)), (date(2025, 3, 30), date(2025, 5, 1)), (date(2025, 5, 3), date(2025, 5, 9))]
    found = uncovered(spark, history(*ranges, *ranges) + history((FIRST, LAST), table="stg_other"))
    days = [FIRST + timedelta(days=k) for k in range((LAST - FIRST).days + 1)]
    free = [d for d in days if not any(a <= d <= b for a, b in ranges)]
    assert [d for a, b in found for d in days if a <= d <= b] == free
    assert found == [(date(2025, 1, 5), date(2025, 1, 5)), (date(2025, 2, 26), date(2025, 3, 29))]
    assert uncovered(spark, history((FIRST, LAST), table="stg_other")) == [(FIRST, LAST)]
    assert uncovered(spark, history((FIRST, LAST))) == []


def test_missed_windows_are_made_up_once(spark, tmp_path):
    folder = write_warehouse(spark, str(tmp_path / "wh"), {
        "project_versions": [project(1, datetime(2025, 1, 10)), project(2, datetime(2025, 3, 10), planday=-1), project(3, datetime(2025, 2, 10))],
        "run_summaries": [r | {"trigger_type": "scheduled"} for r in history((date(2025, 2, 1), date(2025, 2, 28)))],
    })
    wh = Warehouse(spark, folder)
    store = open_store(spark, wh, str(tmp_path / "state"), (PROJECT,))
    arguments = spark, wh, store, (PROJECT,), FIRST, LAST, datetime(2025, 4, 5, 1)
    assert [tuple(r) for r in catch_up(*arguments).collect()] == [
        ("stg_project", FIRST, date(2025, 1, 31), 1, 0), ("stg_project", date(2025, 3, 1), LAST, 0, 1),
    ]
    assert catch_up(*arguments).isEmpty()

"""Whole runs on small warehouses: repair, regression, re-checks, backfills, retries, empty runs."""

from datetime import date, datetime

import pytest

from sluice.plans.cycle import open_store, run_cycle
from sluice.plans.entities import PROJECT
from sluice.plans.jobs import ledger_after_upsert
from sluice.sources.store import TableStore
from sluice.sources.tables import Warehouse
from sluice.spec import Run

from .minis import bad_project, project, write_warehouse

APRIL = Run(as_of=datetime(2026, 4, 5, 1), reprocess=True)


def keys(df, column="projectid"):
    return {r[column] for r in df.select(column).collect()}


def snapshot(store: TableStore):
    names = [PROJECT.staging_table, PROJECT.good_table, PROJECT.bad_table, "quality_ledger", "run_summaries"]
    return {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in names}


@pytest.fixture()
def april_warehouse(spark, tmp_path):
    versions = [
        # never updated, quarantined: re-checked as RE although its update time is null
        project(1, datetime(2026, 1, 10), None, planday=5),
        # failed before, repaired in place in March: must end in good only, ledger entry closed
        project(2, datetime(2025, 11, 1), datetime(2026, 3, 10), planday=10),
        # changed in March and failing
        project(3, datetime(2026, 3, 2), None, planday=None),
        project(4, datetime(2026, 3, 3), datetime(2026, 3, 4), planday=-1),
        # superseded: an older version changed in March, the newest in April
        project(5, datetime(2025, 1, 1), datetime(2026, 3, 10), planday=1),
        project(5, datetime(2025, 1, 1), datetime(2026, 4, 2), planday=1),
        # unchanged and not quarantined
        project(6, datetime(2024, 1, 1), None, planday=1),
    ]
    bad = [bad_project(1, datetime(2026, 1, 10)), bad_project(2, datetime(2025, 11, 1))]
    ledger = [{"uid": "2", "rule_id": "R_A", "recordcount": 1}, {"uid": "1", "rule_id": "R_A", "recordcount": 1},
              {"uid": "77", "rule_id": "R_X", "recordcount": 2}]
    return write_warehouse(spark, str(tmp_path / "wh"), {
        "project_versions": versions, "bad_projects": bad, "quality_ledger": ledger,
    })


def test_scheduled_run_routes_each_key_once(spark, tmp_path, april_warehouse):
    wh = Warehouse(spark, april_warehouse)
    store = open_store(spark, wh, str(tmp_path / "state"), (PROJECT,))
    summary = run_cycle(spark, wh, store, PROJECT, APRIL).collect()

    good, bad = keys(store.read(PROJECT.good_table)), keys(store.read(PROJECT.bad_table))
    assert good == {1, 2}
    assert bad == {3, 4}
    assert not good & bad
    ledger = {(r.uid, r.rule_id): r.recordcount for r in store.read("quality_ledger").collect()}
    assert ledger == {("3", "R_A"): 1, ("4", "R_B"): 1, ("77", "R_X"): 2}
    staged = {r.projectid: r.recordstatus for r in store.read(PROJECT.staging_table).collect()}
    # retention keeps staging rows changed in March, and row 1 whose null update time makes the test unknown
    assert staged == {1: "RE", 2: "DM", 3: "DM", 4: "DM"}
    assert len(summary) == 1
    row = summary[0]
    assert (row.goodcount, row.badcount, row.reprocess_goodcount, row.reprocess_badcount) == (1, 2, 1, 0)
    assert (row.dataset_id, row.business_rule_id, row.failcount, row.reprocess_failcount) == ("D", "B1", 2, 0)
    bad_rows = {r.projectid: r.errordescriptions for r in store.read(PROJECT.bad_table).collect()}
    assert bad_rows == {3: "PlanDay is missing", 4: "PlanDay is negative "}


def test_ledger_takes_the_results_of_the_run(spark, april_warehouse):
    ledger = {(r.uid, r.rule_id): r.recordcount for r in ledger_after_upsert(spark, april_warehouse).collect()}
    assert ledger == {
        ("1", "R_A"): 0, ("1", "R_B"): 0, ("2", "R_A"): 0, ("2", "R_B"): 0, ("3", "R_A"): 1, ("3", "R_B"): 0, ("4", "R_A"): 0, ("4", "R_B"): 1,
        ("77", "R_X"): 2,
    }


def test_retry_changes_nothing(spark, tmp_path, april_warehouse):
    wh = Warehouse(spark, april_warehouse)
    store = open_store(spark, wh, str(tmp_path / "state"), (PROJECT,))
    run_cycle(spark, wh, store, PROJECT, APRIL)
    first = snapshot(store)
    reopened = TableStore(spark, store.root, store.seeds)
    run_cycle(spark, wh, reopened, PROJECT, APRIL)
    assert snapshot(reopened) == first


def test_stopped_run_restarts_to_the_same_state(spark, tmp_path, april_warehouse):
    wh = Warehouse(spark, april_warehouse)
    clean = open_store(spark, wh, str(tmp_path / "clean"), (PROJECT,))
    run_cycle(spark, wh, clean, PROJECT, APRIL)

    class Stop(Exception):
        pass

    def stop(step):
        if step == "ledger":
            raise Stop()

    store = open_store(spark, wh, str(tmp_path / "stopped"), (PROJECT,))
    with pytest.raises(Stop):
        run_cycle(spark, wh, store, PROJECT, APRIL, stop)
    resumed = TableStore(spark, store.root, store.seeds)
    run_cycle(spark, wh, resumed, PROJECT, APRIL)
    assert snapshot(resumed) == snapshot(clean)


def test_regression_moves_a_good_key_to_bad(spark, tmp_path):
    march = write_warehouse(spark, str(tmp_path / "march"), {
        "project_versions": [project(9, datetime(2026, 2, 10), None, planday=3)],
    })
    april = write_warehouse(spark, str(tmp_path / "april"), {
        "project_versions": [project(9, datetime(2026, 2, 10), None, planday=3),
                             project(9, datetime(2026, 2, 10), datetime(2026, 3, 10), planday=-1)],
    })
    store = open_store(spark, Warehouse(spark, march), str(tmp_path / "state"), (PROJECT,))
    run_cycle(spark, Warehouse(spark, march), store, PROJECT, Run(as_of=datetime(2026, 3, 5, 1), reprocess=True))
    assert keys(store.read(PROJECT.good_table)) == {9}
    run_cycle(spark, Warehouse(spark, april), store, PROJECT, APRIL)
    assert keys(store.read(PROJECT.good_table)) == set()
    assert keys(store.read(PROJECT.bad_table)) == {9}
    version = store.read(PROJECT.staging_table).first()
    assert version.duplicatedcount == 2 and version.recordstatus == "DM"


def test_backfill_survives_its_own_retention(spark, tmp_path):
    folder = write_warehouse(spark, str(tmp_path / "wh"), {
        "project_versions": [project(11, datetime(2025, 6, 3), datetime(2025, 6, 20), planday=2),
                             project(12, datetime(2026, 3, 3), None, planday=2)],
    })
    wh = Warehouse(spark, folder)
    store = open_store(spark, wh, str(tmp_path / "state"), (PROJECT,))
    run = Run(as_of=datetime(2026, 4, 5, 1), start_date=date(2025, 6, 1), end_date=date(2025, 6, 30))
    summary = run_cycle(spark, wh, store, PROJECT, run).collect()
    assert keys(store.read(PROJECT.good_table)) == {11}  # 12 was staged as NA and not judged
    assert summary[0].trigger_type == "manual" and summary[0].ingest_year is None
    assert (summary[0].ingest_start_date, summary[0].ingest_end_date) == (date(2025, 6, 1), date(2025, 6, 30))


def test_run_with_nothing_to_judge_appends_one_zero_row(spark, tmp_path, april_warehouse):
    wh = Warehouse(spark, april_warehouse)
    store = open_store(spark, wh, str(tmp_path / "state"), (PROJECT,))
    run = Run(as_of=datetime(2026, 4, 5, 1), start_date=date(2019, 1, 1), end_date=date(2019, 1, 31))
    ledger_before = sorted(map(tuple, store.read("quality_ledger").collect()))
    summary = run_cycle(spark, wh, store, PROJECT, run).collect()
    assert len(summary) == 1
    row = summary[0]
    assert row.trigger_id == "stg_project_20260405010000000"
    assert (row.dataset_id, row.business_rule_id) == (None, None)
    assert (row.goodcount, row.badcount, row.failcount, row.reprocess_failcount) == (0, 0, 0, 0)
    assert keys(store.read(PROJECT.good_table)) == set()
    # the ledger only loses passed entries to retention
    assert sorted(map(tuple, store.read("quality_ledger").collect())) == [
        r for r in ledger_before if r[2] != 0
    ]

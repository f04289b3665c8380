"""Entities with two-column keys and column rules, strict staging, and a month of all entities."""

from datetime import date, datetime

from sluice.plans import jobs
from sluice.plans.cycle import open_store
from sluice.plans.entities import PAYMENT_SOURCE, PROJECT
from sluice.plans.staging import stage_strictly
from sluice.sources.tables import Warehouse
from sluice.spec import Run

from .minis import project, write_warehouse

MARCH = datetime(2026, 3, 2)
APRIL_RUN = Run(as_of=datetime(2026, 4, 5, 1))


def source(payment, detail, amount, created=datetime(2025, 1, 1), updated=None):
    return {"projectbuildingmonthlypaymentid": payment, "gscodedetailid": detail, "createddate": created,
            "updateddate": updated, "sourceamount": amount}


def test_two_column_keys_are_judged_by_column_rules(spark, tmp_path):
    folder = write_warehouse(spark, str(tmp_path / "wh"), {"payment_sources": [
        source(1, 10, 5.005),
        source(1, 11, 3.0), source(1, 11, -2.0, updated=datetime(2025, 2, 1)),
        source(2, 10, None),
        source(3, 10, 1e16),
        source(4, None, 1.0),
        source(5, 10, 1.0, created=datetime(2020, 1, 1)),
    ]})
    run = Run(as_of=datetime(2026, 4, 5, 1), start_date=date(2023, 10, 1), end_date=date(2026, 3, 31))
    _, store, gated = jobs.gated(spark, folder, PAYMENT_SOURCE, run, "two-column-keys")

    columns = [*PAYMENT_SOURCE.keys, "errordescriptions"]
    assert {tuple(r) for r in store.read(PAYMENT_SOURCE.good_table).select(*columns).collect()} == {(1, 10, "")}
    assert {tuple(r) for r in store.read(PAYMENT_SOURCE.bad_table).select(*columns).collect()} == {
        (1, 11, "PS_AMOUNT_NON_NEGATIVE, PS_UNIQUE"), (2, 10, "PS_AMOUNT_NOT_NULL")}
    assert {tuple(r) for r in store.read("stg_payment_source_violations").collect()} == {
        (3, 10, "sourceamount", "overflow"), (4, None, "gscodedetailid", "null_key")}
    failed = {(r.uid, r.rule_id) for r in store.read("quality_ledger").where("recordcount > 0").collect()}
    assert ('{"projectbuildingmonthlypaymentid":2,"gscodedetailid":10}', "PS_AMOUNT_NOT_NULL") in failed and len(failed) == 3
    assert {(r.goodcount, r.badcount) for r in gated.summary.collect()} == {(1, 2)}


def test_strict_staging_loads_all_or_nothing(spark, tmp_path):
    clean = [project(1, MARCH, newpipelength=" 1.0", isfinish="TRUE"), project(2, MARCH, newpipelength="abc", isfinish=" "),
             project(3, MARCH)]
    faulty = [project(4, MARCH, newpipelength=" 1.5", isfinish="yes"), project(5, MARCH, newpipelength="1e19")]
    good = Warehouse(spark, write_warehouse(spark, str(tmp_path / "good"), {"project_versions": clean}))
    store = open_store(spark, good, str(tmp_path / "state"), (PROJECT,))
    assert stage_strictly(spark, good, store, PROJECT, APRIL_RUN).count() == 0
    staged = {r.projectid for r in store.read(PROJECT.staging_table).collect()}
    assert staged == {1, 2, 3}

    mixed = Warehouse(spark, write_warehouse(spark, str(tmp_path / "mixed"), {"project_versions": clean + faulty}))
    refused = stage_strictly(spark, mixed, store, PROJECT, APRIL_RUN)
    assert {tuple(r) for r in refused.collect()} == {
        (4, "newpipelength", " 1.5"), (4, "isfinish", "yes"), (5, "newpipelength", "1e19")}
    assert {r.projectid for r in store.read(PROJECT.staging_table).collect()} == staged

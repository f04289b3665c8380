"""Ready-made jobs over a warehouse folder: staging, gating, retention and whole cycles.

Every job takes ``(spark, warehouse_root)``, works in a fresh state store
under the session's checkpoint folder (the warehouse folder is only read),
and returns the rows it wrote, read back from the store.

The runs they perform:

* the monthly scheduled run of 2026-04-05 01:00, whose window is March 2026;
* a manual backfill of June 2025 with the same ``as_of``;
* both with reprocessing of quarantined keys on, unless stated otherwise.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.retention import bad_delete, good_keep, last_manual_window, ledger_delete, staging_keep
from ..session import workspace
from ..sources.store import TableStore, delete_where, replace, upsert
from ..sources.tables import Warehouse
from ..spec import Run, add_months
from .cycle import apply_retention, open_store, run_cycle
from .entities import BUDGET_REQUEST, MONTHLY_PAYMENT, PAYMENT_SOURCE, PROJECT, Entity
from .gate import LEDGER, LEDGER_KEYS, PARTS, SUMMARIES, gate_entity, rule_results
from ..operators.conform import violation_rows
from .staging_sql import (
    BUDGET_REQUEST_JOINED,
    BUDGET_REQUEST_JOINS,
    PROJECT_JOINED,
    PROJECT_JOINS,
    staging_sql,
)
from .staging import RAW_GEOMETRY, checked_rows, geometry_status_counts, selected_rows, stage_entity, stage_strictly

AS_OF = datetime(2026, 4, 5, 1, 0)
SCHEDULED = Run(as_of=AS_OF, reprocess=True)
MANUAL = Run(as_of=AS_OF, start_date=date(2025, 6, 1), end_date=date(2025, 6, 30), reprocess=True)


def fresh_state(spark: SparkSession, root: str, name: str, *entities: Entity) -> tuple[Warehouse, TableStore]:
    wh = Warehouse(spark, root)
    return wh, open_store(spark, wh, workspace(spark, name), entities)


def staged(spark: SparkSession, root: str, entity: Entity, run: Run, name: str) -> tuple[Warehouse, TableStore]:
    """A fresh state store holding the staging table of one run."""
    wh, store = fresh_state(spark, root, name, entity)
    stage_entity(spark, wh, store, entity, run)
    return wh, store


def gated(spark: SparkSession, root: str, entity: Entity, run: Run, name: str):
    wh, store = staged(spark, root, entity, run, name)
    return wh, store, gate_entity(spark, wh, store, entity, run)


# ---------------------------------------------------------------------------
# Staging


def stage_projects(spark: SparkSession, root: str) -> DataFrame:
    """Stage the projects of the scheduled run: latest version, related fields, conformed
    types and points, contract checked.  Violations go to ``stg_project_violations``."""
    _, store = staged(spark, root, PROJECT, SCHEDULED, "stage_projects")
    return store.read(PROJECT.staging_table)


def stage_budget_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stage the budget requests of the June 2025 backfill, with the parent-project probe."""
    _, store = staged(spark, root, BUDGET_REQUEST, MANUAL, "stage_budget_requests")
    return store.read(BUDGET_REQUEST.staging_table)


PAYMENTS_OF_2025 = Run(as_of=AS_OF, start_date=date(2025, 1, 1), end_date=date(2025, 12, 31))


def stage_monthly_payments(spark: SparkSession, root: str) -> DataFrame:
    """Stage the monthly payments of the 2025 backfill, so that the catalogue's payment rule has records to judge."""
    _, store = staged(spark, root, MONTHLY_PAYMENT, PAYMENTS_OF_2025, "stage_monthly_payments")
    return store.read(MONTHLY_PAYMENT.staging_table)


def refused_project_values(spark: SparkSession, root: str) -> DataFrame:
    """Stage the scheduled run's projects all or nothing: the values that stop the load, none if it went through."""
    wh, store = fresh_state(spark, root, "stage_projects_strict", PROJECT)
    return stage_strictly(spark, wh, store, PROJECT, SCHEDULED)


def checked_staging(spark: SparkSession, root: str, entity: Entity, run: Run) -> DataFrame:
    """The rows a run's staging forms, with their contract violations, computed lazily."""
    wh = Warehouse(spark, root)
    quarantined = wh.read(entity.bad_table).select(*entity.keys) if run.reprocess else None
    return checked_rows(wh, entity, selected_rows(wh, entity, run, quarantined))


def staging_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """(projectid, column_name, reason) for every formed project row the staging contract refuses."""
    return violation_rows(checked_staging(spark, root, PROJECT, SCHEDULED), PROJECT.keys)


def budget_request_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """(budgetrequestid, column_name, reason) the budget-request staging contract refuses in the backfill."""
    return violation_rows(checked_staging(spark, root, BUDGET_REQUEST, MANUAL), BUDGET_REQUEST.keys)


def staged_geometry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per geometry column of the scheduled run's formed project rows: points converted, rejected, empty."""
    checked = checked_staging(spark, root, PROJECT, SCHEDULED)
    return geometry_status_counts(checked, {c: RAW_GEOMETRY + c for c in PROJECT.geometry})


def staged_rule_results(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rules of the project table run over the scheduled run's staging; 'DM' and 'RE' only."""
    wh, store = staged(spark, root, PROJECT, SCHEDULED, "staged_rule_results")
    return rule_results(spark, wh, store.read(PROJECT.staging_table), PROJECT)


# DuckDB SQL stating the staging results above.
STAGED_PROJECTS_SQL = staging_sql(PROJECT, SCHEDULED, PROJECT_JOINS, PROJECT_JOINED)
STAGED_MONTHLY_PAYMENTS_SQL = staging_sql(MONTHLY_PAYMENT, PAYMENTS_OF_2025, BUDGET_REQUEST_JOINS, BUDGET_REQUEST_JOINED)
STAGED_BUDGET_REQUESTS_SQL = staging_sql(BUDGET_REQUEST, MANUAL, BUDGET_REQUEST_JOINS, BUDGET_REQUEST_JOINED)


# ---------------------------------------------------------------------------
# Gate


def gate_projects(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled project run: rules, ledger, good and bad routing, and the appended summary rows."""
    return gated(spark, root, PROJECT, SCHEDULED, "gate_projects")[2].summary


def gate_budget_requests(spark: SparkSession, root: str) -> DataFrame:
    """June 2025 backfill of budget requests: rules, ledger, routing and summary rows."""
    return gated(spark, root, BUDGET_REQUEST, MANUAL, "gate_budget_requests")[2].summary


def gate_payment_sources(spark: SparkSession, root: str) -> DataFrame:
    """Judge the payment sources changed from October 2023 to March 2026 by column rules; each with its verdict."""
    run = Run(as_of=AS_OF, start_date=date(2023, 10, 1), end_date=date(2026, 3, 31))
    _, store, _ = gated(spark, root, PAYMENT_SOURCE, run, "gate_payment_sources")
    columns = [*PAYMENT_SOURCE.keys, "sourceamount", "flag", "errordescriptions"]
    good, bad = (store.read(t).select(*columns) for t in (PAYMENT_SOURCE.good_table, PAYMENT_SOURCE.bad_table))
    return good.unionByName(bad)


def summary_empty_run(spark: SparkSession, root: str) -> DataFrame:
    """A manual project run over January 2019, when nothing changed: one row of zeros is appended."""
    run = Run(as_of=AS_OF, start_date=date(2019, 1, 1), end_date=date(2019, 1, 31), reprocess=False)
    return gated(spark, root, PROJECT, run, "summary_empty_run")[2].summary


def ledger_after_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The shared ledger after upserting the scheduled run's project results on (uid, rule_id)."""
    wh, store = staged(spark, root, PROJECT, SCHEDULED, "ledger_upsert")
    # Stored first, as the upsert reads the results several times.
    results = replace(store, f"{PROJECT.staging_table}_results", rule_results(spark, wh, store.read(PROJECT.staging_table), PROJECT))
    return upsert(store, LEDGER, results.select(*LEDGER_KEYS, "recordcount"), LEDGER_KEYS, part=PARTS[LEDGER])


def routed_projects(spark: SparkSession, root: str) -> DataFrame:
    """Every key in the good or bad project table after routing the scheduled run's verdicts."""
    _, store, _ = gated(spark, root, PROJECT, SCHEDULED, "route_upsert")
    cols = ["projectid", "flag", "errordescriptions", "recordstatus"]
    good = store.read(PROJECT.good_table).select(*cols).withColumn("side", F.lit("good"))
    bad = store.read(PROJECT.bad_table).select(*cols).withColumn("side", F.lit("bad"))
    return good.unionByName(bad).select("projectid", "side", "flag", "errordescriptions", "recordstatus")


# ---------------------------------------------------------------------------
# Retention


def _after_delete(store: TableStore, name: str, delete: F.Column) -> DataFrame:
    return delete_where(store, name, delete, "retention", PARTS.get(name))[2]


def retained_staging(spark: SparkSession, root: str) -> DataFrame:
    """Project keys left in staging after staging retention of the scheduled run."""
    _, store = staged(spark, root, PROJECT, SCHEDULED, "retain_staging")
    kept = _after_delete(store, PROJECT.staging_table, ~staging_keep(SCHEDULED.schedule_window))
    return kept.select("projectid")


def retained_good(spark: SparkSession, root: str) -> DataFrame:
    """Project keys left in the good table after good-table retention of the scheduled run."""
    _, store, _ = gated(spark, root, PROJECT, SCHEDULED, "retain_good")
    manual = last_manual_window(spark, store.read(SUMMARIES), PROJECT.staging_table)
    kept = _after_delete(store, PROJECT.good_table, ~good_keep(SCHEDULED.retention_window, manual))
    return kept.select("projectid")


def purge_resolved_bad(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined project rows left after removing those whose flag says they passed."""
    _, store = fresh_state(spark, root, "purge_resolved_bad")
    return _after_delete(store, PROJECT.bad_table, bad_delete())


def purge_passed_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger without passed entries: the open violations of every entity."""
    _, store = fresh_state(spark, root, "purge_passed_ledger")
    return _after_delete(store, LEDGER, ledger_delete())


def retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after each retention deletion, on the state the scheduled gate leaves."""
    _, store, _ = gated(spark, root, PROJECT, SCHEDULED, "apply_retention")
    return apply_retention(spark, store, PROJECT, SCHEDULED)


# ---------------------------------------------------------------------------
# Whole cycles


def scheduled_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The monthly scheduled project run without reprocessing; returns its summary rows."""
    wh, store = fresh_state(spark, root, "run_cycle_scheduled", PROJECT)
    return run_cycle(spark, wh, store, PROJECT, Run(as_of=AS_OF, reprocess=False))


def manual_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The June 2025 project backfill without reprocessing; returns its summary rows."""
    wh, store = fresh_state(spark, root, "run_cycle_manual", PROJECT)
    run = Run(as_of=AS_OF, start_date=date(2025, 6, 1), end_date=date(2025, 6, 30), reprocess=False)
    return run_cycle(spark, wh, store, PROJECT, run)


def reprocess_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Re-check every quarantined budget request in the scheduled run; which leave quarantine?"""
    wh, store = fresh_state(spark, root, "run_cycle_reprocess", BUDGET_REQUEST)
    keys = list(BUDGET_REQUEST.keys)
    before = store.read(BUDGET_REQUEST.bad_table).select(*keys).distinct()
    run = Run(as_of=AS_OF, reprocess=True)
    stage_entity(spark, wh, store, BUDGET_REQUEST, run)
    staging = store.read(BUDGET_REQUEST.staging_table).select(*keys, "recordstatus")
    gated_run = gate_entity(spark, wh, store, BUDGET_REQUEST, run)
    apply_retention(spark, store, BUDGET_REQUEST, run)
    after = store.read(BUDGET_REQUEST.bad_table).select(*keys).distinct().withColumn("in_bad_after", F.lit(True))
    out = before.join(staging, keys, "left")
    if gated_run.verdicts is not None:
        v = gated_run.verdicts.select(
            F.col("uid").cast("bigint").alias(keys[0]), "flag", "errordescriptions"
        )
        out = out.join(v, keys, "left")
    else:
        out = out.withColumn("flag", F.lit(None).cast("boolean")).withColumn(
            "errordescriptions", F.lit(None).cast("string")
        )
    out = out.join(after, keys, "left")
    return out.select(
        *keys, "recordstatus", "flag", "errordescriptions",
        F.coalesce(F.col("in_bad_after"), F.lit(False)).alias("in_bad_after"),
    )


class RunStopped(RuntimeError):
    """Raised by a step hook to stop a run part-way, as a lost driver would."""


def restarted_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run stopped right after its ledger write, restarted until done, then run
    once more in full; returns the summary rows of its run id after all attempts."""
    wh, store = fresh_state(spark, root, "restart_cycle_after_stop", PROJECT)
    run = Run(as_of=AS_OF, reprocess=False)

    def stop_after_ledger(step: str) -> None:
        if step == "ledger":
            raise RunStopped("stopped after the ledger write")

    try:
        run_cycle(spark, wh, store, PROJECT, run, stop_after_ledger)
    except RunStopped:
        pass
    resumed = TableStore(spark, store.root, store.seeds)
    run_cycle(spark, wh, resumed, PROJECT, run)
    run_cycle(spark, wh, resumed, PROJECT, run)
    return resumed.read(SUMMARIES).filter(F.col("trigger_id") == run.trigger_id(PROJECT.staging_table))


def replayed_cycles(spark: SparkSession, root: str, first: datetime = datetime(2025, 10, 5, 1, 0),
                    runs: int = 7) -> DataFrame:
    """Monthly scheduled project runs from ``first``, each on the state the previous one left."""
    wh, store = fresh_state(spark, root, "replay_monthly_cycles", PROJECT)
    ids = []
    for i in range(runs):
        run = Run(as_of=add_months(first, i), reprocess=True)
        run_cycle(spark, wh, store, PROJECT, run)
        ids.append(run.trigger_id(PROJECT.staging_table))
    return store.read(SUMMARIES).filter(F.col("trigger_id").isin(*ids))

"""Retention and the whole monthly cycle: stage, gate, then retention, on one state store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.retention import bad_delete, good_keep, last_manual_window, ledger_delete, staging_keep
from ..sources.store import TableStore, delete_where, keep_unless
from ..sources.tables import Warehouse
from ..spec import Run
from .entities import Entity, judged_schema
from .gate import LEDGER, PARTS, SUMMARIES, StepHook, _noop, gate_entity
from .staging import stage_entity

STATE_TABLES = ("bad_projects", "bad_budget_requests", LEDGER, SUMMARIES)


def open_store(spark: SparkSession, wh: Warehouse, root: str, entities: tuple[Entity, ...] = ()) -> TableStore:
    """A state store under ``root`` whose tables start as the warehouse's state tables.

    Good tables start empty, as do bad tables that the warehouse lacks.  Nothing is copied: a table is read from the
    warehouse until the store first writes it.
    """
    seeds = {name: (lambda n=name: wh.read(n)) for name in STATE_TABLES}
    for entity in entities:
        for name in {entity.good_table, entity.bad_table} - set(STATE_TABLES):
            seeds[name] = lambda e=entity: spark.createDataFrame([], judged_schema(e))
    return TableStore(spark, root, seeds)


def rows_kept(tables: dict[str, tuple[DataFrame, F.Column]]) -> dict[str, tuple[int, int]]:
    """For each table's rows and delete test: how many rows there are, and how many stay.  One pass over all tables."""
    marks = [rows.select(F.lit(name).alias("name"), keep_unless(delete).alias("kept")) for name, (rows, delete) in tables.items()]
    totals = reduce(DataFrame.unionByName, marks).groupBy("name").agg(F.count(F.lit(1)).alias("before"), F.count_if("kept").alias("after"))
    return {name: (0, 0) for name in tables} | {r.name: (r.before, r.after) for r in totals.collect()}


def apply_retention(spark: SparkSession, store: TableStore, entity: Entity, run: Run) -> DataFrame:
    """The four retention deletions of a run; one row per table with rows before and after.

    Staging, good and bad tables that lose rows are rewritten and committed together; of the
    ledger only the parts that lose entries are.  A table that loses none is left as it is.
    """
    note = run.trigger_id(entity.staging_table)
    manual = last_manual_window(spark, store.read(SUMMARIES), entity.staging_table)
    steps = [
        (entity.staging_table, ~staging_keep(run.schedule_window)),
        (entity.good_table, ~good_keep(run.retention_window, manual)),
        (entity.bad_table, bad_delete()),
    ]
    tables = {name: (store.read(name), delete) for name, delete in steps}
    counts = rows_kept(tables)
    report = [(name, *counts[name]) for name in tables]
    rewrites = {name: rows.filter(keep_unless(delete)) for name, (rows, delete) in tables.items() if counts[name][0] != counts[name][1]}
    if rewrites:
        store.write_many(rewrites, note)
    report.append((LEDGER, *delete_where(store, LEDGER, ledger_delete(), note, PARTS[LEDGER])[:2]))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


def run_cycle(
    spark: SparkSession, wh: Warehouse, store: TableStore, entity: Entity, run: Run, after_step: StepHook = _noop
) -> DataFrame:
    """One whole run: stage, gate and retention in order; returns the summary rows of the run."""
    stage_entity(spark, wh, store, entity, run)
    after_step("stage")
    gated = gate_entity(spark, wh, store, entity, run, after_step)
    apply_retention(spark, store, entity, run)
    after_step("retention")
    return gated.summary

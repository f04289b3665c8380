"""The quality gate: evaluate rules on staging, log, route and summarise one run.

Staging and rule results are stored tables, so each of the four writes
(ledger, good, bad, summary) reads them instead of recomputing the rules.
Every write is repeatable: the ledger and routing are upserts, and summary rows
are skipped when their run id is already present.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.routing import route
from ..operators.rules import evaluate_column_rules, evaluate_sql_rules, rule_cores
from ..operators.summary import empty_run_summary, run_summary
from ..operators.verdict import (
    attach_rule_metadata,
    business_rule_fail_counts,
    business_rule_failures,
    judge_staging,
    record_verdicts,
    run_counts,
)
from ..sources.store import TableStore, append, hashed_parts, key_counts, replace, upsert
from ..sources.tables import Warehouse
from ..spec import Run
from .entities import Entity, judged_schema

LEDGER = "quality_ledger"
SUMMARIES = "run_summaries"
LEDGER_KEYS = ("uid", "rule_id")
#: State tables that runs change in parts: the ledger by record, the run history by run.
PARTS = {LEDGER: hashed_parts("uid", 32), SUMMARIES: "trigger_id"}

StepHook = Callable[[str], None]


def _noop(step: str) -> None:
    return None


def rule_results(spark: SparkSession, wh: Warehouse, staging: DataFrame, entity: Entity) -> DataFrame:
    """Results of the entity's catalogue rules and of its own column rules, for records under judgement."""
    cores = rule_cores(wh.rule_catalog, entity.entity_link)
    results = evaluate_sql_rules(spark, staging, entity.staging_table, cores)
    return results.unionByName(evaluate_column_rules(staging, entity.keys, entity.rules)) if entity.rules else results


@dataclass
class Gated:
    results: DataFrame
    verdicts: DataFrame | None
    summary: DataFrame


def gate_entity(
    spark: SparkSession,
    wh: Warehouse,
    store: TableStore,
    entity: Entity,
    run: Run,
    after_step: StepHook = _noop,
) -> Gated:
    """Judge the stored staging table and write ledger, good, bad and summary.

    Empty staging gives empty results, so results and the rule dimension are
    the two emptiness checks that decide whether anything is routed.
    """
    trigger_id = run.trigger_id(entity.staging_table)
    staging = store.read(entity.staging_table)
    results = replace(store, f"{entity.staging_table}_results", rule_results(spark, wh, staging, entity), trigger_id)

    counts = key_counts(results, LEDGER_KEYS)
    upsert(store, LEDGER, results.select(*LEDGER_KEYS, "recordcount"), LEDGER_KEYS, trigger_id, counts=counts, part=PARTS[LEDGER])
    after_step("ledger")

    dimension = wh.rule_dimension
    verdicts = None
    if counts[0] == 0 or dimension.isEmpty():
        summary = empty_run_summary(spark, run, entity.staging_table)
    else:
        meta = attach_rule_metadata(results, dimension)
        verdicts = record_verdicts(meta).persist(StorageLevel.MEMORY_AND_DISK)
        # Kept, as the good and the bad table both take rows from it.
        judged = judge_staging(staging, verdicts, entity.keys).persist(StorageLevel.MEMORY_AND_DISK)
        good, bad = route(_good_table(spark, store, entity), store.read(entity.bad_table), judged, entity.keys)
        store.write_many({entity.good_table: good, entity.bad_table: bad}, trigger_id)
        judged.unpersist()
        after_step("route")
        counts = run_counts(verdicts).first().asDict()
        summary = run_summary(run, entity.staging_table, counts, business_rule_fail_counts(business_rule_failures(meta)))
    append(store, SUMMARIES, summary, id_column="trigger_id", note=trigger_id, part=PARTS[SUMMARIES])
    after_step("summary")
    if verdicts is not None:
        verdicts = verdicts.unpersist()
    appended = store.read(SUMMARIES).filter(F.col("trigger_id") == trigger_id)
    return Gated(results, verdicts, appended)


def _good_table(spark: SparkSession, store: TableStore, entity: Entity) -> DataFrame:
    if store.has(entity.good_table):
        return store.read(entity.good_table)
    return spark.createDataFrame([], judged_schema(entity))

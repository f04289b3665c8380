"""Staging: the changed and quarantined records of one run, enriched, conformed and checked.

The whole step is one lazy plan up to the contract check.  The checked rows
are persisted once and feed three writes: the staging table (rows that keep
the contract), the violations table and the geometry conversion counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import is_blank, normalize_point
from ..operators.conform import check_contract, conform_schema, passing_rows, refused_values, round_money, violation_rows
from ..operators.selection import select_incremental
from ..sources.store import TableStore, append
from ..sources.tables import Warehouse
from ..spec import Run
from .entities import Entity

RAW_GEOMETRY = "_raw_"


def selected_rows(wh: Warehouse, entity: Entity, run: Run, quarantined: DataFrame | None) -> DataFrame:
    """Newest versions of the keys the run stages, with status columns."""
    return select_incremental(wh.read(entity.source), entity.keys, run, quarantined)


def formed_rows(wh: Warehouse, entity: Entity, selected: DataFrame, keep=lambda d: d) -> DataFrame:
    """Selected rows enriched and conformed, before the contract check.

    Geometry columns hold the normalised point; the cleaned source text is
    kept in ``_raw_<column>`` for the conversion counts.
    """
    enriched = entity.enrich(selected, wh, keep) if entity.enrich else selected
    conformed = conform_schema(enriched.select(*entity.staging_columns), entity.type_list)
    geometry = set(entity.geometry)
    cols = [normalize_point(F.col(c)).alias(c) if c in geometry else F.col(c) for c in conformed.columns]
    raw = [F.col(c).alias(RAW_GEOMETRY + c) for c in entity.geometry]
    return conformed.select(*cols, *raw)


def checked_rows(wh: Warehouse, entity: Entity, selected: DataFrame, keep=lambda d: d) -> DataFrame:
    """Formed rows with the contract violations each one breaks."""
    return check_contract(formed_rows(wh, entity, selected, keep), entity.keys, entity.money, entity.text_limits)


def staging_rows(checked: DataFrame, entity: Entity) -> DataFrame:
    """Rows that keep the contract, money rounded half up to two places."""
    money = set(entity.money)
    rows = passing_rows(checked)
    return rows.select(*[round_money(F.col(c)).alias(c) if c in money else F.col(c) for c in entity.staging_columns])


def geometry_status_counts(rows: DataFrame, raw_columns: dict[str, str]) -> DataFrame:
    """Per geometry column: values converted to a point, rejected, and empty.

    ``raw_columns`` maps a column name to the column holding its source text.
    One partially aggregated pass; ``converted + rejected + empty`` is the row count.
    """
    aggs = []
    for name, raw in raw_columns.items():
        empty = is_blank(F.col(raw))
        converted = normalize_point(F.col(raw)).isNotNull()
        aggs += [
            F.count_if(converted).alias(f"{name}__converted"),
            F.count_if(~converted & ~empty).alias(f"{name}__rejected"),
            F.count_if(empty).alias(f"{name}__empty"),
        ]
    totals = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__converted").cast("bigint").alias("converted"),
            F.col(f"{name}__rejected").cast("bigint").alias("rejected"),
            F.col(f"{name}__empty").cast("bigint").alias("empty"),
        )
        for name in raw_columns
    ]
    return totals.select(F.inline(F.array(*entries)))


@dataclass
class Staged:
    staging: DataFrame
    violations: DataFrame
    geometry: DataFrame | None


def quarantined_keys(store: TableStore, entity: Entity, run: Run) -> DataFrame | None:
    """Keys of the bad table a reprocessing run re-checks; none when reprocessing is off.

    The keys are recorded under the run id at the first attempt, and a retry
    of the run re-checks exactly those keys, although the first attempt may
    already have changed the bad table.
    """
    if not run.reprocess:
        return None
    trigger_id = run.trigger_id(entity.staging_table)
    name = f"{entity.staging_table}_reprocess_keys"
    if store.has(name):
        recorded = store.read(name).filter(F.col("trigger_id") == trigger_id)
        if not recorded.isEmpty():
            return recorded.select(*entity.keys)
    keys = store.read(entity.bad_table).select(*entity.keys).distinct().withColumn("trigger_id", F.lit(trigger_id))
    if store.has(name):
        append(store, name, keys, note=trigger_id)
    else:
        store.write(name, keys, trigger_id)
    return store.read(name).filter(F.col("trigger_id") == trigger_id).select(*entity.keys)


def stage_entity(spark: SparkSession, wh: Warehouse, store: TableStore, entity: Entity, run: Run) -> Staged:
    """Replace the staging table with this run's records and record contract violations.

    The selected rows feed every enrichment join, each side table of a chain
    feeds two joins, and the checked rows feed three writes, so all of them are
    persisted once for the step and released at its end.
    """
    persisted = []

    def keep(rows: DataFrame) -> DataFrame:
        persisted.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return persisted[-1]

    selected = keep(selected_rows(wh, entity, run, quarantined_keys(store, entity, run)))
    checked = keep(checked_rows(wh, entity, selected, keep))
    try:
        table = entity.staging_table
        outputs = {table: staging_rows(checked, entity), f"{table}_violations": violation_rows(checked, entity.keys)}
        if entity.geometry:
            outputs[f"{table}_geometry"] = geometry_status_counts(checked, {c: RAW_GEOMETRY + c for c in entity.geometry})
        store.write_many(outputs, run.trigger_id(table))
    finally:
        for rows in persisted:
            rows.unpersist()
    geometry = store.read(f"{table}_geometry") if entity.geometry else None
    return Staged(store.read(table), store.read(f"{table}_violations"), geometry)


def stage_strictly(spark: SparkSession, wh: Warehouse, store: TableStore, entity: Entity, run: Run) -> DataFrame:
    """Stage all or nothing: with any refused value the staging table stays as it is.

    Returns the refused values, which are also stored as ``<staging table>_refused``.
    """
    selected = selected_rows(wh, entity, run, quarantined_keys(store, entity, run))
    refused = refused_values(selected, entity.type_list, entity.keys)
    refused = store.write(f"{entity.staging_table}_refused", refused, run.trigger_id(entity.staging_table))
    if refused.isEmpty():
        stage_entity(spark, wh, store, entity, run)
    return refused

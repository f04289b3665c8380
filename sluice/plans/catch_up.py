"""Making up for windows that no run covered: scheduled runs that were missed are never started later."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.windows import date_literal
from ..sources.store import TableStore
from ..sources.tables import Warehouse
from ..spec import Run
from .cycle import run_cycle
from .entities import BUDGET_REQUEST, PROJECT, Entity
from .gate import SUMMARIES
from .jobs import AS_OF, fresh_state


def uncovered_ranges(summaries: DataFrame, table: str, first: date, last: date) -> DataFrame:
    """``start_date, end_date`` of every longest series of days from ``first`` to ``last`` outside all runs' ranges."""
    ranges = summaries.where(F.col("table_name") == table).select("ingest_start_date", "ingest_end_date").distinct()
    edges = ranges.sparkSession.range(1).select(F.inline(F.array(
        F.struct(date_literal(first - timedelta(days=1)).alias("ingest_start_date"), date_literal(first - timedelta(days=1)).alias("ingest_end_date")),
        F.struct(date_literal(last + timedelta(days=1)).alias("ingest_start_date"), date_literal(last + timedelta(days=1)).alias("ingest_end_date")),
    )))
    before = Window.partitionBy(F.lit(table)).orderBy("ingest_start_date").rowsBetween(Window.unboundedPreceding, -1)
    gaps = ranges.where("ingest_start_date <= ingest_end_date").unionByName(edges).select(
        F.greatest(F.date_add(F.max("ingest_end_date").over(before), 1), date_literal(first)).alias("start_date"),
        F.least(F.date_sub("ingest_start_date", 1), date_literal(last)).alias("end_date"),
    )
    return gaps.where("start_date <= end_date").orderBy("start_date")


def catch_up(
    spark: SparkSession, wh: Warehouse, store: TableStore, entities: tuple[Entity, ...], first: date, last: date, as_of: datetime
) -> DataFrame:
    """Make a manual run for every uncovered range of each entity, oldest first, and tell what each judged.

    Runs of one entity start a minute apart from ``as_of`` on.  Each leaves its summary, so
    calling this again finds nothing to do.
    """
    made = []
    for entity in entities:
        missed = uncovered_ranges(store.read(SUMMARIES), entity.staging_table, first, last).collect()
        for k, r in enumerate(missed):
            run = Run(as_of=as_of + timedelta(minutes=k), start_date=r.start_date, end_date=r.end_date)
            counts = run_cycle(spark, wh, store, entity, run).select("goodcount", "badcount").first()
            made.append((entity.staging_table, r.start_date, r.end_date, counts.goodcount, counts.badcount))
    return spark.createDataFrame(made, "table_name string, ingest_start_date date, ingest_end_date date, goodcount bigint, badcount bigint")


def catch_up_missed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Make up for the days from October 2023 to March 2026 that no run of projects or budget requests covered."""
    wh, store = fresh_state(spark, root, "catch_up_missed_windows", PROJECT, BUDGET_REQUEST)
    return catch_up(spark, wh, store, (PROJECT, BUDGET_REQUEST), date(2023, 10, 1), date(2026, 3, 31), AS_OF)

"""How many of all projects broke each basic rule at the end of every month.

A project's versions are first reduced to one row per month in which it changed, combined before the
shuffle.  Only the months where a project starts or stops failing are counted, and running totals over
the months give the state at each month's end; no project is repeated for months without a change.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.windows import date_literal, recency
from ..operators.rules import R3_UNIQUE, R4_NOT_NULL, R5_NON_NEGATIVE, non_negative_count, not_null_count, unique_count
from ..sources.tables import Warehouse


def monthly_failures(versions: DataFrame, first: date, months: int) -> DataFrame:
    """``month, rule_id, projects, failed`` for ``months`` months from ``first`` on.

    A version counts from its update time on, or its creation time when that is null; one that lacks
    both counts from the start.  Of versions tied on time the greatest ``planday`` decides.  Versions
    without a project are not counted.
    """
    time = recency(F.col("updateddate"), F.col("createddate"))
    since = F.coalesce(F.greatest(F.lit(0), (F.year(time) - first.year) * 12 + F.month(time) - first.month), F.lit(0))
    changes = (
        versions.select("projectid", "planday", time.alias("time"), since.alias("at"))
        .where((F.col("at") < months) & F.col("projectid").isNotNull())
        .groupBy("projectid", "at")
        .agg(F.count("*").alias("n"), F.max(F.struct("time", "planday"))["planday"].alias("planday"))
    )
    so_far = Window.partitionBy("projectid").orderBy("at")
    states = changes.select(
        "projectid", "at",
        F.lit(1).cast("bigint").alias("projects"),
        unique_count(F.sum("n").over(so_far)).alias(R3_UNIQUE),
        not_null_count(F.col("planday")).alias(R4_NOT_NULL),
        non_negative_count(F.col("planday")).alias(R5_NON_NEGATIVE),
    )

    def turned(state: str) -> F.Column:
        return F.col(state) - F.coalesce(F.lag(state).over(so_far), F.lit(0))

    rules = (R3_UNIQUE, R4_NOT_NULL, R5_NON_NEGATIVE)
    turns = states.select("at", *(turned(c).alias(c) for c in ("projects", *rules)))
    sums = turns.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("projects", *rules)))
    every = versions.sparkSession.range(months).select(F.col("id").cast("int").alias("at")).join(sums, "at", "left")
    entries = [F.struct(F.lit(r).alias("rule_id"), F.coalesce(r, F.lit(0)).alias("turned")) for r in rules]
    by_rule = every.select("at", "projects", F.inline(F.array(*entries)))
    until = Window.partitionBy("rule_id").orderBy("at")
    return by_rule.select(
        F.add_months(date_literal(first), F.col("at")).alias("month"),
        "rule_id",
        F.sum(F.coalesce("projects", F.lit(0))).over(until).alias("projects"),
        F.sum("turned").over(until).alias("failed"),
    )


def project_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Failing projects per basic rule at every month's end from October 2023 to March 2026."""
    return monthly_failures(Warehouse(spark, root).project_versions, date(2023, 10, 1), 30)


PROJECT_QUALITY_TREND_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month),
v AS (
  SELECT projectid, planday, coalesce(updateddate, createddate) AS t FROM project_versions WHERE projectid IS NOT NULL),
s AS (
  SELECT month, projectid, planday, count(*) OVER (PARTITION BY month, projectid) AS n,
         row_number() OVER (PARTITION BY month, projectid ORDER BY t DESC NULLS LAST, planday DESC NULLS LAST) AS rn
  FROM months JOIN v ON t IS NULL OR t < month + INTERVAL 1 MONTH),
r AS (SELECT unnest(['R3_UNIQUE', 'R4_PLANDAY_NOT_NULL', 'R5_PLANDAY_NON_NEGATIVE']) AS rule_id)
SELECT months.month, rule_id, count(projectid) AS projects,
       count(*) FILTER (CASE rule_id WHEN 'R3_UNIQUE' THEN n > 1
                                     WHEN 'R4_PLANDAY_NOT_NULL' THEN projectid IS NOT NULL AND planday IS NULL
                                     ELSE planday < 0 END) AS failed
FROM months CROSS JOIN r LEFT JOIN s ON s.month = months.month AND rn = 1
GROUP BY months.month, rule_id
"""

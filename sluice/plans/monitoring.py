"""Monitoring jobs over the quality state: open violations, run history and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.retention import last_manual_ranges
from ..sources.tables import Warehouse

MANUAL_RANGE_TABLES = ("stg_project", "stg_budget_request", "stg_monthly_payment")
WINDOW_KEYS = ("table_name", "trigger_type", "ingest_start_date", "ingest_end_date")
RUN_TOTALS = ("goodcount", "badcount", "reprocess_goodcount", "reprocess_badcount")


def open_violations_by_rule(ledger: DataFrame, rule_dimension: DataFrame) -> DataFrame:
    """Per rule with open ledger rows: its dataset and business rule, records and summed count."""
    open_rows = ledger.filter(F.col("recordcount") > 0)
    per_rule = open_rows.groupBy("rule_id").agg(
        F.count_distinct("uid").cast("bigint").alias("open_records"),
        F.sum("recordcount").cast("bigint").alias("total_count"),
    )
    dim = rule_dimension.select("rule_id", "dataset_id", "business_rule_id")
    return per_rule.join(dim, "rule_id", "left").select(
        "rule_id", "dataset_id", "business_rule_id", "open_records", "total_count"
    )


def latest_run_per_window(summaries: DataFrame) -> DataFrame:
    """One summary per run window: the newest run (ties: greatest id), totals taken once
    and fail counts summed over its distinct rule rows."""
    runs = (
        summaries.distinct()
        .groupBy(*WINDOW_KEYS, "trigger_id")
        .agg(
            F.max("trigger_timestamp").alias("trigger_timestamp"),
            *[F.max(c).alias(c) for c in RUN_TOTALS],
            F.sum("failcount").cast("bigint").alias("failcount_total"),
        )
    )
    newest = F.max(F.struct("trigger_timestamp", "trigger_id", *RUN_TOTALS, "failcount_total")).alias("r")
    return runs.groupBy(*WINDOW_KEYS).agg(newest).select(
        *WINDOW_KEYS, "r.trigger_id", "r.trigger_timestamp", *[f"r.{c}" for c in RUN_TOTALS], "r.failcount_total"
    )


def ledger_bad_mismatch(ledger: DataFrame, bad_tables: dict[str, DataFrame]) -> DataFrame:
    """Record ids where the ledger's open violations and the quarantine tables disagree."""
    in_ledger = ledger.filter(F.col("recordcount") > 0).select("uid").distinct().withColumn("in_ledger", F.lit(True))
    bad = None
    for key, rows in bad_tables.items():
        ids = rows.filter(F.col("flag") == F.lit(False)).select(F.col(key).cast("string").alias("uid"))
        bad = ids if bad is None else bad.unionByName(ids)
    in_bad = bad.distinct().withColumn("in_bad", F.lit(True))
    both = in_ledger.join(in_bad, "uid", "full").select(
        "uid",
        F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger"),
        F.coalesce(F.col("in_bad"), F.lit(False)).alias("in_bad"),
    )
    return both.filter(F.col("in_ledger") != F.col("in_bad"))


def open_violations(spark: SparkSession, root: str) -> DataFrame:
    """Open ledger violations per rule, with dataset and business rule."""
    wh = Warehouse(spark, root)
    return open_violations_by_rule(wh.quality_ledger, wh.rule_dimension)


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """One trustworthy summary per run window of the summary history."""
    return latest_run_per_window(Warehouse(spark, root).run_summaries)


def ledger_quarantine_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records whose open ledger violations and quarantine disagree."""
    wh = Warehouse(spark, root)
    return ledger_bad_mismatch(wh.quality_ledger, {"projectid": wh.bad_projects,
                                                   "budgetrequestid": wh.bad_budget_requests})


def last_manual_range(spark: SparkSession, root: str) -> DataFrame:
    """Each staging table's newest manual run range, 1980-01-01 twice when it had none."""
    return last_manual_ranges(spark, Warehouse(spark, root).run_summaries, MANUAL_RANGE_TABLES)


OPEN_VIOLATIONS_SQL = """
SELECT l.rule_id, d.dataset_id, d.business_rule_id, CAST(count(DISTINCT l.uid) AS BIGINT) AS open_records,
       CAST(sum(l.recordcount) AS BIGINT) AS total_count
FROM quality_ledger l LEFT JOIN rule_dimension d ON l.rule_id = d.rule_id
WHERE l.recordcount > 0 GROUP BY l.rule_id, d.dataset_id, d.business_rule_id
"""

LATEST_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_summaries),
runs AS (SELECT table_name, trigger_type, ingest_start_date, ingest_end_date, trigger_id,
           max(trigger_timestamp) AS trigger_timestamp, max(goodcount) AS goodcount, max(badcount) AS badcount,
           max(reprocess_goodcount) AS reprocess_goodcount, max(reprocess_badcount) AS reprocess_badcount,
           CAST(sum(failcount) AS BIGINT) AS failcount_total
         FROM d GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, trigger_type, ingest_start_date, ingest_end_date
                                        ORDER BY trigger_timestamp DESC, trigger_id DESC) AS rn FROM runs)
SELECT table_name, trigger_type, ingest_start_date, ingest_end_date, trigger_id, trigger_timestamp,
       goodcount, badcount, reprocess_goodcount, reprocess_badcount, failcount_total
FROM ranked WHERE rn = 1
"""

LEDGER_BAD_MISMATCH_SQL = """
WITH l AS (SELECT DISTINCT uid FROM quality_ledger WHERE recordcount > 0),
b AS (SELECT CAST(projectid AS VARCHAR) AS uid FROM bad_projects WHERE flag = FALSE
      UNION SELECT CAST(budgetrequestid AS VARCHAR) FROM bad_budget_requests WHERE flag = FALSE)
SELECT coalesce(l.uid, b.uid) AS uid, l.uid IS NOT NULL AS in_ledger, b.uid IS NOT NULL AS in_bad
FROM l FULL JOIN b ON l.uid = b.uid WHERE l.uid IS NULL OR b.uid IS NULL
"""

LAST_MANUAL_RANGE_SQL = """
WITH t AS (SELECT unnest(['stg_project', 'stg_budget_request', 'stg_monthly_payment']) AS table_name),
m AS (SELECT table_name, arg_max(ingest_start_date, trigger_timestamp) AS s,
             arg_max(ingest_end_date, trigger_timestamp) AS e
      FROM run_summaries WHERE trigger_type = 'manual' GROUP BY table_name)
SELECT t.table_name, coalesce(m.s, DATE '1980-01-01') AS ingest_start_date,
       coalesce(m.e, DATE '1980-01-01') AS ingest_end_date
FROM t LEFT JOIN m ON t.table_name = m.table_name
"""

PURGE_PASSED_LEDGER_SQL = "SELECT * FROM quality_ledger WHERE recordcount IS DISTINCT FROM 0"

PURGE_RESOLVED_BAD_SQL = "SELECT * FROM bad_projects WHERE flag IS DISTINCT FROM TRUE"

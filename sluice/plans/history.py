"""Jobs over the versioned history: newest versions, version counts, windows and enrichment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import recency
from ..operators.conform import round_money
from ..operators.enrich import Hop, join_known_at, join_latest_chain, join_latest_child, join_lookup, prefixed, probe_parent
from ..operators.enrich import repeated_lookup_keys as lookup_key_repeats
from ..operators.selection import IN_REQUESTED, IN_SCHEDULE, IS_REPROCESS, changed_in_window, select_incremental
from ..operators.versions import duplicated_count, latest_per_key, version_counts
from ..sources.schemas import DECLARED
from ..sources.tables import Warehouse
from ..spec import Run, date_range
from .jobs import AS_OF, MANUAL


def latest_project_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every project, all source columns unchanged."""
    return latest_per_key(Warehouse(spark, root).project_versions, ["projectid"])


def project_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored versions of every project over its whole history, and the duplicated count rules use."""
    counts = version_counts(Warehouse(spark, root).project_versions, ["projectid"])
    return counts.select("projectid", "versions", duplicated_count("versions").alias("duplicatedcount"))


def projects_changed_previous_month(spark: SparkSession, root: str) -> DataFrame:
    """Projects whose newest version changed in the month before the run date (March 2026)."""
    window = Run(as_of=AS_OF).schedule_window
    return changed_in_window(Warehouse(spark, root).project_versions, ["projectid"], window)


def budget_requests_changed_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Budget requests whose newest version changed in June 2025, end day included."""
    window = date_range(date(2025, 6, 1), date(2025, 6, 30))
    return changed_in_window(Warehouse(spark, root).budget_request_versions, ["budgetrequestid"], window)


def manual_run_record_status(spark: SparkSession, root: str) -> DataFrame:
    """Projects selected by the June 2025 backfill, labelled 'DM', 'RE' or 'NA' with the three tests."""
    wh = Warehouse(spark, root)
    selected = select_incremental(wh.project_versions, ["projectid"], MANUAL, wh.bad_projects.select("projectid"))
    return selected.select(
        "projectid",
        F.col(IN_REQUESTED).alias("in_requested"),
        F.col(IN_SCHEDULE).alias("in_schedule"),
        F.col(IS_REPROCESS).alias("is_reprocess"),
        "recordstatus",
    )


def quarantined_project_keys(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined project keys a reprocessing run re-checks."""
    return Warehouse(spark, root).bad_projects.select("projectid").distinct()


def progress_status_of_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest project versions with every matching progress status row."""
    wh = Warehouse(spark, root)
    latest = latest_per_key(wh.project_versions, ["projectid"])
    statuses = prefixed(wh.progress_statuses, "progress_statuses", ["progressreportstatusid", "name"])
    joined = join_lookup(latest, statuses, "progressreportstatusid", "progress_statuses_progressreportstatusid")
    return joined.select("projectid", "progressreportstatusid", "progress_statuses_progressreportstatusid",
                         "progress_statuses_name")


def _project_keys(wh: Warehouse) -> DataFrame:
    return wh.project_versions.select("projectid").distinct()


def latest_budget_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Every project with the newest budget request row naming it, over all time."""
    wh = Warehouse(spark, root)
    columns = ["projectid", "integrationareatext", "projectstartdate", "projectenddate"]
    joined = join_latest_child(_project_keys(wh), "projectid", wh.budget_request_versions, "projectid",
                               "budget_request_versions", columns)
    return joined.select("projectid", *[f"budget_request_versions_{c}" for c in columns])


def requests_known_at_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every project version with the budget request that was newest when it was saved.

    Staging takes the newest request of all time, which may have come later.
    """
    wh = Warehouse(spark, root)
    time = recency(F.col("updateddate"), F.col("createddate"))
    versions = wh.project_versions.select("projectid", time.alias("version_time")).distinct()
    columns = ["integrationareatext", "projectstartdate", "projectenddate"]
    requests = wh.budget_request_versions.withColumn("request_time", time)
    known = join_known_at(versions, "projectid", "version_time", requests, "projectid", "request_time", ["budgetrequestid", *columns])
    return known.select(
        "projectid", "version_time", "known.budgetrequestid", "known.request_time",
        *(F.col(f"known.{c}").alias(f"budget_request_versions_{c}") for c in columns),
    )


def project_money_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Money requested, paid and funded per project and year, from the newest row of each record.

    Amounts are rounded as staging rounds them, and those that do not fit are null.  A source counts for the
    project and year of its payment.  Each column adds up to the total of its table's rows.
    """
    wh = Warehouse(spark, root)
    payment = "projectbuildingmonthlypaymentid"

    def amounts(rows: DataFrame, year: str, amount: str, name: str) -> DataFrame:
        return rows.select("projectid", F.col(year).alias("year"), round_money(F.col(amount)).alias(name))

    requests = latest_per_key(wh.budget_request_versions, ["budgetrequestid"]).where(~F.coalesce("isdeleted", F.lit(False)))
    payments = latest_per_key(wh.monthly_payments, [payment])
    sources = latest_per_key(wh.payment_sources, [payment]).join(payments.select(payment, "projectid", "paymentyear"), payment, "left")
    columns = ["requested", "paid", "funded"]
    rows = (
        amounts(requests, "fiscalyear", "budgetrequested", "requested")
        .unionByName(amounts(payments, "paymentyear", "paidamount", "paid"), allowMissingColumns=True)
        .unionByName(amounts(sources, "paymentyear", "sourceamount", "funded"), allowMissingColumns=True)
    )
    return rows.groupBy("projectid", "year").agg(*(F.sum(c).cast("decimal(28,2)").alias(c) for c in columns))


def latest_payment_chain(spark: SparkSession, root: str) -> DataFrame:
    """Every project -> newest monthly payment -> its newest funding source -> code detail rows."""
    wh = Warehouse(spark, root)
    hops = [
        Hop("monthly_payments", wh.monthly_payments, "projectid", "projectid",
            ["projectid", "projectbuildingmonthlypaymentid"]),
        Hop("payment_sources", wh.payment_sources, "monthly_payments_projectbuildingmonthlypaymentid",
            "projectbuildingmonthlypaymentid", ["projectbuildingmonthlypaymentid", "gscodedetailid"]),
        Hop("gs_code_details", wh.gs_code_details, "payment_sources_gscodedetailid", "gscodedetailid",
            ["gscodedetailid", "amount"], latest=False),
    ]
    chained = join_latest_chain(_project_keys(wh), hops)
    return chained.select(
        "projectid", "monthly_payments_projectid", "monthly_payments_projectbuildingmonthlypaymentid",
        "payment_sources_projectbuildingmonthlypaymentid", "payment_sources_gscodedetailid",
        "gs_code_details_gscodedetailid", "gs_code_details_amount",
    )


def orphan_budget_requests(spark: SparkSession, root: str) -> DataFrame:
    """Budget requests whose newest version names no existing project (or none at all)."""
    wh = Warehouse(spark, root)
    latest = latest_per_key(wh.budget_request_versions, ["budgetrequestid"])
    probed = probe_parent(latest, "projectid", wh.project_versions, "projectid", "project_versions_projectid")
    return probed.filter(F.col("project_versions_projectid").isNull()).select("budgetrequestid", "projectid")


def repeated_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys stored on more than one row, which would multiply staged rows."""
    wh = Warehouse(spark, root)
    return lookup_key_repeats({
        "progress_statuses": (wh.progress_statuses, "progressreportstatusid"),
        "gs_code_details": (wh.gs_code_details, "gscodedetailid"),
    })


# DuckDB SQL for the same results.  The newest version orders by the update time,
# else the creation time, with versions lacking both oldest; ties are broken by the
# remaining columns in order, larger first, as the struct maximum does.


def newest_first(columns: list[str]) -> str:
    order = ["coalesce(updateddate, createddate)"] + columns
    return ", ".join(f"{c} DESC NULLS LAST" for c in order)


def _columns(table: str, key: str) -> list[str]:
    return [c.split()[0] for c in DECLARED[table].split(", ") if c.split()[0] != key]


LATEST_ORDER = newest_first(_columns("project_versions", "projectid"))
BUDGET_ORDER = newest_first(_columns("budget_request_versions", "budgetrequestid"))
BUDGET_PER_PROJECT_ORDER = newest_first(
    ["integrationareatext", "projectstartdate", "projectenddate", "createddate", "updateddate"]
)
PAYMENT_ORDER = newest_first(["projectbuildingmonthlypaymentid", "createddate", "updateddate"])
SOURCE_ORDER = newest_first(["gscodedetailid", "createddate", "updateddate"])

LATEST_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY projectid ORDER BY {LATEST_ORDER}) AS rn FROM project_versions)
WHERE rn = 1
"""

VERSION_COUNTS_SQL = """
SELECT projectid, CAST(count(*) AS BIGINT) AS versions,
       CAST(CASE WHEN count(*) > 1 THEN count(*) ELSE 0 END AS BIGINT) AS duplicatedcount
FROM project_versions GROUP BY projectid
"""

CHANGED_PREVIOUS_MONTH_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY projectid ORDER BY {LATEST_ORDER}) AS rn
           FROM project_versions)
SELECT projectid, createddate, updateddate FROM r
WHERE rn = 1 AND ((createddate >= TIMESTAMP '2026-03-01' AND createddate < TIMESTAMP '2026-04-01')
               OR (updateddate >= TIMESTAMP '2026-03-01' AND updateddate < TIMESTAMP '2026-04-01'))
"""

CHANGED_IN_RANGE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY budgetrequestid ORDER BY {BUDGET_ORDER}) AS rn
           FROM budget_request_versions)
SELECT budgetrequestid, createddate, updateddate FROM r
WHERE rn = 1 AND ((createddate >= TIMESTAMP '2025-06-01' AND createddate < TIMESTAMP '2025-07-01')
               OR (updateddate >= TIMESTAMP '2025-06-01' AND updateddate < TIMESTAMP '2025-07-01'))
"""

RECORD_STATUS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY projectid ORDER BY {LATEST_ORDER}) AS rn
           FROM project_versions),
f AS (SELECT projectid,
        coalesce((createddate >= TIMESTAMP '2025-06-01' AND createddate < TIMESTAMP '2025-07-01'), FALSE)
        OR coalesce((updateddate >= TIMESTAMP '2025-06-01' AND updateddate < TIMESTAMP '2025-07-01'), FALSE)
          AS in_requested,
        coalesce((createddate >= TIMESTAMP '2026-03-01' AND createddate < TIMESTAMP '2026-04-01'), FALSE)
        OR coalesce((updateddate >= TIMESTAMP '2026-03-01' AND updateddate < TIMESTAMP '2026-04-01'), FALSE)
          AS in_schedule,
        projectid IN (SELECT projectid FROM bad_projects) AS is_reprocess
      FROM r WHERE rn = 1)
SELECT *, CASE WHEN in_requested THEN 'DM' WHEN is_reprocess THEN 'RE' ELSE 'NA' END AS recordstatus
FROM f WHERE in_requested OR in_schedule OR is_reprocess
"""

QUARANTINE_KEYS_SQL = "SELECT DISTINCT projectid FROM bad_projects"

LATEST_BUDGET_PER_PROJECT_SQL = f"""
WITH b AS (SELECT projectid, integrationareatext, projectstartdate, projectenddate,
             row_number() OVER (PARTITION BY projectid ORDER BY {BUDGET_PER_PROJECT_ORDER}) AS rn
           FROM budget_request_versions WHERE projectid IS NOT NULL)
SELECT p.projectid, b.projectid AS budget_request_versions_projectid,
       b.integrationareatext AS budget_request_versions_integrationareatext,
       b.projectstartdate AS budget_request_versions_projectstartdate,
       b.projectenddate AS budget_request_versions_projectenddate
FROM (SELECT DISTINCT projectid FROM project_versions) p LEFT JOIN b ON p.projectid = b.projectid AND b.rn = 1
"""

LATEST_PAYMENT_CHAIN_SQL = f"""
WITH m AS (SELECT projectid, projectbuildingmonthlypaymentid,
             row_number() OVER (PARTITION BY projectid ORDER BY {PAYMENT_ORDER}) AS rn
           FROM monthly_payments WHERE projectid IS NOT NULL),
s AS (SELECT projectbuildingmonthlypaymentid, gscodedetailid,
        row_number() OVER (PARTITION BY projectbuildingmonthlypaymentid ORDER BY {SOURCE_ORDER}) AS rn
      FROM payment_sources)
SELECT p.projectid, m.projectid AS monthly_payments_projectid,
  m.projectbuildingmonthlypaymentid AS monthly_payments_projectbuildingmonthlypaymentid,
  s.projectbuildingmonthlypaymentid AS payment_sources_projectbuildingmonthlypaymentid,
  s.gscodedetailid AS payment_sources_gscodedetailid,
  g.gscodedetailid AS gs_code_details_gscodedetailid, g.amount AS gs_code_details_amount
FROM (SELECT DISTINCT projectid FROM project_versions) p
LEFT JOIN m ON p.projectid = m.projectid AND m.rn = 1
LEFT JOIN s ON m.projectbuildingmonthlypaymentid = s.projectbuildingmonthlypaymentid AND s.rn = 1
LEFT JOIN gs_code_details g ON s.gscodedetailid = g.gscodedetailid
"""

JOIN_PROGRESS_STATUS_SQL = f"""
WITH r AS (SELECT projectid, progressreportstatusid,
             row_number() OVER (PARTITION BY projectid ORDER BY {LATEST_ORDER}) AS rn FROM project_versions)
SELECT r.projectid, r.progressreportstatusid,
       s.progressreportstatusid AS progress_statuses_progressreportstatusid, s.name AS progress_statuses_name
FROM r LEFT JOIN progress_statuses s ON r.progressreportstatusid = s.progressreportstatusid
WHERE r.rn = 1
"""

ORPHAN_BUDGET_REQUESTS_SQL = f"""
WITH r AS (SELECT budgetrequestid, projectid,
             row_number() OVER (PARTITION BY budgetrequestid ORDER BY {BUDGET_ORDER}) AS rn
           FROM budget_request_versions)
SELECT budgetrequestid, projectid FROM r
WHERE rn = 1 AND (projectid IS NULL OR projectid NOT IN (SELECT projectid FROM project_versions))
"""

REPEATED_LOOKUP_KEYS_SQL = """
SELECT 'progress_statuses' AS table_name, CAST(progressreportstatusid AS BIGINT) AS key_value,
       CAST(count(*) AS BIGINT) AS rows
FROM progress_statuses GROUP BY progressreportstatusid HAVING count(*) > 1
UNION ALL
SELECT 'gs_code_details', gscodedetailid, CAST(count(*) AS BIGINT)
FROM gs_code_details GROUP BY gscodedetailid HAVING count(*) > 1
"""

REQUESTS_KNOWN_SQL = """
WITH v AS (SELECT DISTINCT projectid, coalesce(updateddate, createddate) AS version_time FROM project_versions),
r AS (SELECT *, coalesce(updateddate, createddate) AS request_time FROM budget_request_versions),
j AS (SELECT v.projectid, v.version_time, r.budgetrequestid, r.request_time, r.integrationareatext, r.projectstartdate,
        r.projectenddate, row_number() OVER (PARTITION BY v.projectid, v.version_time ORDER BY r.request_time DESC NULLS LAST,
          r.budgetrequestid DESC NULLS LAST, r.integrationareatext DESC NULLS LAST, r.projectstartdate DESC NULLS LAST,
          r.projectenddate DESC NULLS LAST) AS rn
      FROM v LEFT JOIN r ON r.projectid = v.projectid AND (r.request_time IS NULL OR r.request_time <= v.version_time))
SELECT projectid, version_time, budgetrequestid, request_time, integrationareatext AS budget_request_versions_integrationareatext,
  projectstartdate AS budget_request_versions_projectstartdate, projectenddate AS budget_request_versions_projectenddate
FROM j WHERE rn = 1
"""


def _newest(table: str, key: str) -> str:
    order = newest_first([c for c in _columns(table, key)])
    return f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1)"


def _money(column: str) -> str:
    return f"CASE WHEN abs({column}) < 1e16 THEN CAST(CAST({column} AS VARCHAR) AS DECIMAL(18, 2)) END"


PROJECT_MONEY_SQL = f"""
WITH p AS {_newest("monthly_payments", "projectbuildingmonthlypaymentid")},
s AS {_newest("payment_sources", "projectbuildingmonthlypaymentid")},
r AS {_newest("budget_request_versions", "budgetrequestid")},
m AS (
  SELECT projectid, fiscalyear AS year, {_money("budgetrequested")} AS requested, NULL AS paid, NULL AS funded
  FROM r WHERE isdeleted IS NOT TRUE
  UNION ALL SELECT projectid, paymentyear, NULL, {_money("paidamount")}, NULL FROM p
  UNION ALL SELECT p.projectid, p.paymentyear, NULL, NULL, {_money("s.sourceamount")}
  FROM s LEFT JOIN p ON p.projectbuildingmonthlypaymentid = s.projectbuildingmonthlypaymentid)
SELECT projectid, year, sum(requested) AS requested, sum(paid) AS paid, sum(funded) AS funded FROM m GROUP BY projectid, year
"""

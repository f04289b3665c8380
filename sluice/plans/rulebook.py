"""Jobs over the rule catalogue, rule results and verdicts of the scheduled project run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rules import (
    R3_UNIQUE,
    R4_NOT_NULL,
    R5_NON_NEGATIVE,
    extract_rule_cores,
    non_negative_count,
    not_null_count,
    read_rule_catalog,
    rule_non_negative,
    rule_not_null,
    rule_unique,
    unique_count,
    with_key_repeats,
)
from ..operators.verdict import (
    IN_DIMENSION,
    attach_rule_metadata,
    business_rule_fail_counts,
    business_rule_failures,
    judge_staging,
    record_verdicts,
    run_counts,
    unjudged,
)
from ..sources.store import TableStore, replace
from ..sources.tables import Warehouse
from ..spec import Run
from .entities import PROJECT
from .gate import LEDGER, rule_results
from .jobs import AS_OF, SCHEDULED, staged


def catalog_rule_cores(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue test case with its executable rule core or the reason it is skipped."""
    return extract_rule_cores(Warehouse(spark, root).rule_catalog)


def project_rule_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Test cases attached to the project staging table, on every export page."""
    return read_rule_catalog(Warehouse(spark, root).rule_catalog, PROJECT.entity_link)


def unique_key_results(spark: SparkSession, root: str) -> DataFrame:
    """The unique-key rule on every stored project row."""
    return rule_unique(Warehouse(spark, root).project_versions, "projectid")


def planday_not_null_results(spark: SparkSession, root: str) -> DataFrame:
    """The not-null rule on planned days, on every stored project row."""
    return rule_not_null(Warehouse(spark, root).project_versions, "projectid", "planday")


def planday_non_negative_results(spark: SparkSession, root: str) -> DataFrame:
    """The non-negative rule on planned days, on every stored project row; null passes."""
    return rule_non_negative(Warehouse(spark, root).project_versions, "projectid", "planday")


# The three history rules of the quality report, with their report metadata.
REPORT_RULES = (
    (R3_UNIQUE, "Duplicate ProjectId", "ProjectId", "ProjectId is duplicated"),
    (R4_NOT_NULL, "Project must contain relevant information", "PlanDay", "PlanDay is missing"),
    (R5_NON_NEGATIVE, "PlanDay should not be negative", "PlanDay", "PlanDay is negative"),
)
REPORT_GROUP = ("businessrule", "datasetcode", "table_name", "businessrulename", "uid", "errorfield")


def history_quality_report(rows: DataFrame) -> DataFrame:
    """Per rule, record and field over project versions: the usual description, summed
    count and time span, sorted by the six group columns.

    One aggregate over the history counts rows, missing and negative days per
    project, combined before the shuffle; each project then gives a row per rule.
    """
    counted = rows.groupBy(F.col("projectid").alias("uid")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(not_null_count(F.col("planday"))).alias(R4_NOT_NULL),
        F.sum(non_negative_count(F.col("planday"))).alias(R5_NON_NEGATIVE),
        F.min("createddate").alias("createddate"),
        F.max("updateddate").alias("updateddate"),
    )
    counts = {R3_UNIQUE: unique_count(F.col("n")) * F.col("n"), R4_NOT_NULL: F.col(R4_NOT_NULL), R5_NON_NEGATIVE: F.col(R5_NON_NEGATIVE)}
    entries = [
        F.struct(
            F.lit(name).alias("businessrulename"),
            F.lit(field).alias("errorfield"),
            F.lit(text).alias("errordescription"),
            counts[rule].cast("bigint").alias("recordcount"),
        )
        for rule, name, field, text in REPORT_RULES
    ]
    report = counted.select(
        F.lit("C1").alias("businessrule"),
        F.lit("D_PRJ_HIST").alias("datasetcode"),
        F.lit("project_versions").alias("table_name"),
        "uid",
        "createddate",
        "updateddate",
        F.inline(F.array(*entries)),
    ).select(*REPORT_GROUP, "errordescription", "recordcount", "createddate", "updateddate")
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in REPORT_GROUP])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The history quality report over every project version of the warehouse."""
    return history_quality_report(Warehouse(spark, root).project_versions)


# ---------------------------------------------------------------------------
# Results and verdicts of the scheduled project run


def _results(spark: SparkSession, root: str, name: str, run: Run = SCHEDULED) -> tuple[Warehouse, TableStore, DataFrame]:
    wh, store = staged(spark, root, PROJECT, run, name)
    results = replace(store, "stg_project_results", rule_results(spark, wh, store.read(PROJECT.staging_table), PROJECT))
    return wh, store, results


def staged_results_with_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each project rule result with dataset, business rule, description and a failure mark."""
    wh, _, results = _results(spark, root, "rule_results_with_metadata")
    return attach_rule_metadata(results, wh.rule_dimension).drop(IN_DIMENSION)


def project_record_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per judged project: passed or not, status, failed-rule descriptions."""
    wh, _, results = _results(spark, root, "record_verdicts")
    return record_verdicts(attach_rule_metadata(results, wh.rule_dimension))


def project_business_rule_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per business rule and project: did any of its rules fail?"""
    wh, _, results = _results(spark, root, "business_rule_failures")
    return business_rule_failures(attach_rule_metadata(results, wh.rule_dimension))


def project_business_rule_fail_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failing projects per business rule, in the window and re-checked."""
    wh, _, results = _results(spark, root, "business_rule_fail_counts")
    return business_rule_fail_counts(business_rule_failures(attach_rule_metadata(results, wh.rule_dimension)))


def project_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passing and failing projects of the scheduled run, in the window and re-checked."""
    wh, _, results = _results(spark, root, "run_counts")
    return run_counts(record_verdicts(attach_rule_metadata(results, wh.rule_dimension)))


def unjudged_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects staged by the June 2025 backfill that get no verdict, so go to neither table."""
    run = Run(as_of=AS_OF, start_date=date(2025, 6, 1), end_date=date(2025, 6, 30), reprocess=True)
    wh, store, results = _results(spark, root, "unjudged_records", run)
    verdicts = record_verdicts(attach_rule_metadata(results, wh.rule_dimension))
    return unjudged(judge_staging(store.read(PROJECT.staging_table), verdicts, PROJECT.keys), PROJECT.keys)


def judged_project_staging(spark: SparkSession, root: str) -> DataFrame:
    """Every staged project with its verdict's flag and descriptions: the rows good and bad receive."""
    wh, store, results = _results(spark, root, "judged_staging")
    verdicts = record_verdicts(attach_rule_metadata(results, wh.rule_dimension))
    return judge_staging(store.read(PROJECT.staging_table), verdicts, PROJECT.keys)


def rule_dimension_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Rule ids producing results or ledger entries but missing from the dimension, and
    dimension rules producing nothing."""
    wh, _, results = _results(spark, root, "rule_dimension_gaps")
    sources = {
        "in_results": results.select("rule_id"),
        "in_ledger": wh.read(LEDGER).select("rule_id"),
        "in_dimension": wh.rule_dimension.select("rule_id"),
    }
    marks = None
    for flag, ids in sources.items():
        marked = ids.distinct().withColumn(flag, F.lit(True))
        marks = marked if marks is None else marks.join(marked, "rule_id", "full")
    filled = marks.select("rule_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in sources])
    return filled.filter(F.col("in_dimension") != (F.col("in_results") | F.col("in_ledger")))


RULE_RESULT_SQL = """
SELECT CAST(projectid AS VARCHAR) AS uid, '{rule}' AS rule_id, CAST({count} AS BIGINT) AS recordcount
FROM project_versions
"""

UNIQUE_KEY_RESULTS_SQL = RULE_RESULT_SQL.format(
    rule=R3_UNIQUE, count="CASE WHEN count(*) OVER (PARTITION BY projectid) > 1 THEN 1 ELSE 0 END"
)
PLANDAY_NOT_NULL_RESULTS_SQL = RULE_RESULT_SQL.format(
    rule=R4_NOT_NULL, count="CASE WHEN planday IS NULL THEN 1 ELSE 0 END"
)
PLANDAY_NON_NEGATIVE_RESULTS_SQL = RULE_RESULT_SQL.format(
    rule=R5_NON_NEGATIVE, count="CASE WHEN planday < 0 THEN 1 ELSE 0 END"
)

QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT projectid, planday, createddate, updateddate, count(*) OVER (PARTITION BY projectid) AS n
  FROM project_versions),
s AS (
  SELECT 'Duplicate ProjectId' AS businessrulename, projectid AS uid, 'ProjectId' AS errorfield,
         'ProjectId is duplicated' AS errordescription, CASE WHEN n > 1 THEN 1 ELSE 0 END AS recordcount,
         createddate, updateddate FROM r
  UNION ALL
  SELECT 'Project must contain relevant information', projectid, 'PlanDay', 'PlanDay is missing',
         CASE WHEN planday IS NULL THEN 1 ELSE 0 END, createddate, updateddate FROM r
  UNION ALL
  SELECT 'PlanDay should not be negative', projectid, 'PlanDay', 'PlanDay is negative',
         CASE WHEN planday < 0 THEN 1 ELSE 0 END, createddate, updateddate FROM r)
SELECT 'C1' AS businessrule, 'D_PRJ_HIST' AS datasetcode, 'project_versions' AS table_name, businessrulename,
       uid, errorfield, min(errordescription) AS errordescription, CAST(sum(recordcount) AS BIGINT) AS recordcount,
       min(createddate) AS createddate, max(updateddate) AS updateddate
FROM s GROUP BY businessrulename, uid, errorfield
ORDER BY businessrule, datasetcode, table_name, businessrulename, uid, errorfield
"""

_CORE = r"(?s)/\*__DQ_CORE_START__\*/(.*?)/\*__DQ_CORE_END__\*/"

RULE_CORES_SQL = rf"""
WITH s AS (
  SELECT testcaseid, name, entitylink,
         list_filter(parametervalues, lambda p: p.name = 'sqlExpression')[1].value AS sql
  FROM rule_catalog),
k AS (
  SELECT *, CASE WHEN sql IS NULL OR sql = '' THEN 'no_sql_expression'
                 WHEN NOT regexp_matches(sql, '{_CORE}') THEN 'no_markers' END AS skip_reason
  FROM s)
SELECT testcaseid, name, entitylink,
       CASE WHEN skip_reason IS NULL THEN regexp_replace(regexp_extract(sql, '{_CORE}', 1),
            '^[\t\n\x0B\f\r \x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r \x{{85}}\p{{Z}}]+$', '', 'g') END AS core,
       skip_reason
FROM k
"""

PROJECT_RULE_CATALOG_SQL = """
SELECT testcaseid, name, page,
       list_filter(parametervalues, lambda p: p.name = 'sqlExpression')[1].value AS sql_expression
FROM rule_catalog WHERE entitylink = '<#E::table::dqsvc.stagingdb.staging.stg_project>'
"""

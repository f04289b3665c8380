"""Jobs compared with DuckDB SQL stating the same result, on the smallest and the odd tables."""

import datetime
import decimal
import math

import pytest

from sluice.plans import conformance, geometry, history, monitoring, rulebook, trend
from sluice.plans import jobs

from .conftest import duckdb_views

CASES = [
    (conformance.cleaned_project_names, conformance.CLEANED_NAMES_SQL),
    (conformance.parsed_pipe_lengths, conformance.PARSED_PIPE_LENGTHS_SQL),
    (conformance.parsed_return_rates, conformance.PARSED_RETURN_RATES_SQL),
    (conformance.parsed_approval_times, conformance.PARSED_APPROVAL_TIMES_SQL),
    (conformance.parsed_finish_flags, conformance.PARSED_FINISH_FLAGS_SQL),
    (conformance.conformed_project_versions, conformance.CONFORMED_PROJECT_VERSIONS_SQL),
    (geometry.normalized_points, geometry.NORMALIZED_POINTS_SQL),
    (geometry.cleaned_polygon_hex, geometry.CLEANED_POLYGON_HEX_SQL),
    (geometry.geometry_conversion_counts, geometry.GEOMETRY_COUNTS_SQL),
    (history.latest_project_versions, history.LATEST_VERSIONS_SQL),
    (rulebook.catalog_rule_cores, rulebook.RULE_CORES_SQL),
    (history.project_version_counts, history.VERSION_COUNTS_SQL),
    (history.projects_changed_previous_month, history.CHANGED_PREVIOUS_MONTH_SQL),
    (history.budget_requests_changed_in_range, history.CHANGED_IN_RANGE_SQL),
    (history.manual_run_record_status, history.RECORD_STATUS_SQL),
    (history.quarantined_project_keys, history.QUARANTINE_KEYS_SQL),
    (history.latest_budget_per_project, history.LATEST_BUDGET_PER_PROJECT_SQL),
    (history.latest_payment_chain, history.LATEST_PAYMENT_CHAIN_SQL),
    (history.progress_status_of_latest, history.JOIN_PROGRESS_STATUS_SQL),
    (history.orphan_budget_requests, history.ORPHAN_BUDGET_REQUESTS_SQL),
    (history.repeated_lookup_keys, history.REPEATED_LOOKUP_KEYS_SQL),
    (history.requests_known_at_versions, history.REQUESTS_KNOWN_SQL),
    (history.project_money_by_year, history.PROJECT_MONEY_SQL),
    (rulebook.unique_key_results, rulebook.UNIQUE_KEY_RESULTS_SQL),
    (rulebook.planday_not_null_results, rulebook.PLANDAY_NOT_NULL_RESULTS_SQL),
    (rulebook.planday_non_negative_results, rulebook.PLANDAY_NON_NEGATIVE_RESULTS_SQL),
    (rulebook.quality_report, rulebook.QUALITY_REPORT_SQL),
    (rulebook.project_rule_catalog, rulebook.PROJECT_RULE_CATALOG_SQL),
    (monitoring.open_violations, monitoring.OPEN_VIOLATIONS_SQL),
    (monitoring.latest_runs, monitoring.LATEST_RUNS_SQL),
    (monitoring.ledger_quarantine_mismatch, monitoring.LEDGER_BAD_MISMATCH_SQL),
    (monitoring.last_manual_range, monitoring.LAST_MANUAL_RANGE_SQL),
    (jobs.purge_passed_ledger, monitoring.PURGE_PASSED_LEDGER_SQL),
    (jobs.purge_resolved_bad, monitoring.PURGE_RESOLVED_BAD_SQL),
    (jobs.stage_projects, jobs.STAGED_PROJECTS_SQL),
    (jobs.stage_budget_requests, jobs.STAGED_BUDGET_REQUESTS_SQL),
    (jobs.stage_monthly_payments, jobs.STAGED_MONTHLY_PAYMENTS_SQL),
    (trend.project_quality_trend, trend.PROJECT_QUALITY_TREND_SQL),
]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows(records):
    return sorted((tuple(normal(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    con = duckdb_views(root)
    expected = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    got = job(spark, root)
    assert got.columns == columns
    assert rows(got.collect()) == rows(expected)

"""Plan checks: built-in expressions only, pushed-down windows, map-side combining."""

from sluice.plans import history, jobs
from sluice.plans import staging as S
from sluice.plans.entities import PROJECT
from sluice.sources.tables import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_runs_without_python(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.001")
    selected = S.selected_rows(wh, PROJECT, jobs.SCHEDULED, wh.bad_projects.select("projectid"))
    plan = plan_of(S.checked_rows(wh, PROJECT, selected))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_window_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(history.projects_changed_previous_month(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(createddate,2026-03-01T00:00)" in plan
    assert "ReadSchema: struct<projectid:bigint,createddate:timestamp_ntz,updateddate:timestamp_ntz>" in plan


def test_newest_version_combines_before_the_shuffle(spark, data_root):
    plan = plan_of(history.latest_project_versions(spark, f"{data_root}/sf0.001"))
    assert "partial_max" in plan
    assert "Window" not in plan

"""The history quality report over versions made up for the test, worked out by hand."""

from datetime import datetime

from sluice.plans.rulebook import history_quality_report

MONDAY, TUESDAY, FRIDAY = datetime(2025, 3, 3, 8), datetime(2025, 3, 4, 9, 30), datetime(2025, 3, 7, 17)
ROWS = [
    (70, 12, TUESDAY, None),
    (70, -5, MONDAY, FRIDAY),
    (82, None, FRIDAY, None),
    (91, 0, None, TUESDAY),
    (91, None, None, None),
    (91, -1, MONDAY, MONDAY),
]
DUPLICATED, MISSING, NEGATIVE = "ProjectId is duplicated", "PlanDay is missing", "PlanDay is negative"


def test_report_counts_each_rule_per_project(spark):
    versions = spark.createDataFrame(ROWS, "projectid long, planday int, createddate timestamp_ntz, updateddate timestamp_ntz")
    report = history_quality_report(versions)
    assert "Join" not in report._jdf.queryExecution().executedPlan().toString()
    found = [(r.uid, r.errordescription, r.recordcount, r.createddate, r.updateddate) for r in report.collect()]
    assert found == [
        (70, DUPLICATED, 2, MONDAY, FRIDAY),
        (82, DUPLICATED, 0, FRIDAY, None),
        (91, DUPLICATED, 3, MONDAY, TUESDAY),
        (70, NEGATIVE, 1, MONDAY, FRIDAY),
        (82, NEGATIVE, 0, FRIDAY, None),
        (91, NEGATIVE, 1, MONDAY, TUESDAY),
        (70, MISSING, 0, MONDAY, FRIDAY),
        (82, MISSING, 1, FRIDAY, None),
        (91, MISSING, 1, MONDAY, TUESDAY),
    ]

"""The staging contract, verdicts per business rule, and the figures retention reports."""

from datetime import datetime

from pyspark.sql import functions as F

from sluice.operators.conform import check_contract, passing_rows, violation_rows
from sluice.operators.verdict import attach_rule_metadata, business_rule_fail_counts, business_rule_failures, record_verdicts
from sluice.plans.cycle import apply_retention, open_store
from sluice.plans.entities import PROJECT
from sluice.plans.gate import LEDGER
from sluice.sources.tables import Warehouse
from sluice.spec import Run

from .minis import bad_project, project, write_warehouse


def test_every_way_to_break_the_staging_contract(spark):
    rows = spark.createDataFrame(
        [(1, 5.0, "fits"), (None, 5.0, "fits"), (2, 1e17, "much too long"), (3, None, None), (3, 1.0, "fits"), (4, 999999999999999.0, "123456")],
        "k long, amount double, note string",
    )
    checked = check_contract(rows, ["k"], ["amount"], {"note": 6, "absent": 1})
    assert {tuple(r) for r in violation_rows(checked, ["k"]).collect()} == {
        (None, "k", "null_key"), (2, "amount", "overflow"), (2, "note", "too_long"), (3, "k", "repeated_key"),
    }
    assert {r.k for r in passing_rows(checked).collect()} == {1, 4}


def test_a_record_failing_two_rules_of_one_business_rule_counts_once(spark):
    dimension = spark.createDataFrame(
        [("A1", "D", "A", "first"), ("A2", "D", "A", "second"), ("B1", "D", "B", "third")],
        "rule_id string, dataset_id string, business_rule_id string, invalid_condition string",
    )
    results = spark.createDataFrame(
        [("1", "A1", 1, "DM"), ("1", "A2", 2, "DM"), ("1", "B1", 0, "DM"), ("2", "A1", 0, "RE"), ("2", "A2", 1, "RE"), ("2", "B1", 1, "RE"),
         ("3", "A1", 0, "DM"), ("3", "A2", None, "DM"), ("3", "NEW", 4, "DM")],
        "uid string, rule_id string, recordcount long, recordstatus string",
    )
    meta = attach_rule_metadata(results, dimension)
    counts = business_rule_fail_counts(business_rule_failures(meta))
    assert {tuple(r) for r in counts.collect()} == {("D", "A", 1, 1), ("D", "B", 0, 1), (None, None, 1, 0)}
    assert {r.uid: r.errordescriptions for r in record_verdicts(meta).collect()} == {"1": "first, second", "2": "second, third", "3": "NEW"}


def test_retention_reports_rows_before_and_after(spark, tmp_path):
    folder = write_warehouse(spark, str(tmp_path / "wh"), {
        "bad_projects": [bad_project(1, datetime(2026, 1, 1)), bad_project(2, datetime(2026, 1, 1), flag=True)],
        "quality_ledger": [{"uid": "1", "rule_id": "R_A", "recordcount": n} for n in (0, 1)] + [{"uid": "2", "rule_id": "R_A", "recordcount": 0}],
    })
    store = open_store(spark, Warehouse(spark, folder), str(tmp_path / "state"), (PROJECT,))
    rows = [project(1, datetime(2026, 3, 1)), project(2, datetime(2026, 2, 1), datetime(2026, 2, 2)), project(3, datetime(2025, 1, 1), datetime(2025, 1, 2))]
    staged = spark.createDataFrame([(r["projectid"], r["createddate"], r["updateddate"]) for r in rows], "projectid long, createddate timestamp_ntz, updateddate timestamp_ntz")
    store.write_many({PROJECT.staging_table: staged, PROJECT.good_table: staged.withColumn("flag", F.lit(True))})
    run = Run(as_of=datetime(2026, 4, 5, 1))
    for expected in ({("stg_project", 3, 1), ("good_project", 3, 2), ("bad_projects", 2, 1), (LEDGER, 3, 1)},
                     {("stg_project", 1, 1), ("good_project", 2, 2), ("bad_projects", 1, 1), (LEDGER, 1, 1)}):
        assert {tuple(r) for r in apply_retention(spark, store, PROJECT, run).collect()} == expected
    assert [tuple(r) for r in store.read(LEDGER).collect()] == [("1", "R_A", 1)]

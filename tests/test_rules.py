"""SQL rules: which ones share a scan, and that sharing changes no result."""

import re

import pytest

from sluice.operators.rules import evaluate_sql_rules, is_row_local, to_result_contract

HEAD = "SELECT CAST(k AS STRING) AS uid, '{id}' AS rule_id, {test} AS recordcount, recordstatus FROM stg_thing"
#: Rules that look at one row.
LOCAL = [HEAD.format(id=f"L{i}", test=f"CASE WHEN n {op} THEN 1 ELSE 0 END") for i, op in enumerate(
    ["IS NULL", "< 0", "= 1", "> 3", "NOT BETWEEN 1 AND 2", "IN (1, 2)", "% 2 = 0", "<= -1", "IS NOT NULL"])]
LOCAL.append("SELECT k, 'L9', twice, recordstatus FROM (SELECT *, n * 2 AS twice FROM stg_thing) -- twice n")
#: Rules that need other rows, drop rows, or read another table.
WIDE = [
    HEAD.format(id="W0", test="COUNT(*) OVER (PARTITION BY n)"),
    HEAD.format(id="W1", test="(SELECT COUNT(*) FROM stg_thing b WHERE b.n = stg_thing.n)"),
    HEAD.format(id="W2", test="1") + " WHERE n > 1",
    HEAD.format(id="W3", test="CASE WHEN n = (SELECT MAX(m) FROM other) THEN 1 ELSE 0 END"),
    "SELECT CAST(MIN(k) AS STRING), 'W4', COUNT(*), 'DM' FROM stg_thing GROUP BY n",
    "SELECT DISTINCT 'all', 'W5', 0, recordstatus FROM stg_thing",
    "SELECT CAST(k AS STRING), 'W6', m, 'DM' FROM stg_thing JOIN other ON n = m",
    "SELECT 'x', 'W7', m, 'DM' FROM other",
    "SELECT CAST(k AS STRING), 'W8', CAST(rand() AS INT), recordstatus FROM stg_thing",
]


@pytest.fixture()
def staging(spark, tmp_path):
    rows = [(1, None, "DM"), (2, -1, "RE"), (3, 1, "DM"), (3, 1, "DM"), (4, 5, "NA"), (5, 2, None), (None, 3, "DM")]
    spark.createDataFrame(rows, "k long, n int, recordstatus string").write.parquet(str(tmp_path / "t"))
    spark.createDataFrame([(1,), (5,)], "m int").createOrReplaceTempView("other")
    table = spark.read.parquet(str(tmp_path / "t"))
    table.createOrReplaceTempView("stg_thing")
    return table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_rules_on_single_rows_are_row_local(spark, staging):
    assert all(is_row_local(spark, core, "stg_thing") for core in LOCAL)
    assert not any(is_row_local(spark, core, "stg_thing") for core in WIDE)


def test_row_local_rules_share_one_scan(spark, staging):
    results = evaluate_sql_rules(spark, staging, "stg_thing", LOCAL)
    plan = results._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bRelation \[", plan)) == 1 and "Join" not in plan


def test_results_are_those_of_separate_runs(spark, staging):
    cores = [core for pair in zip(LOCAL, WIDE, strict=False) for core in pair] + LOCAL[len(WIDE):]
    apart = [r for core in cores for r in rows(to_result_contract(spark.sql(core))) if r[3] in ("DM", "RE")]
    assert rows(evaluate_sql_rules(spark, staging, "stg_thing", cores)) == sorted(apart, key=repr)


def test_no_rules_give_a_typed_empty_result(spark, staging):
    none = evaluate_sql_rules(spark, staging, "stg_thing", [])
    assert none.columns == ["uid", "rule_id", "recordcount", "recordstatus"] and none.isEmpty()


def test_a_rule_with_other_columns_is_refused(spark, staging):
    with pytest.raises(ValueError, match="must return"):
        evaluate_sql_rules(spark, staging, "stg_thing", ["SELECT k FROM stg_thing"])

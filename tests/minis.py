"""Small warehouses written by the tests: every table the gate reads, with chosen rows.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sluice.sources.schemas import DECLARED

LINK = "<#E::table::dqsvc.stagingdb.staging.stg_project>"


def rule_core(rule: str, condition: str) -> str:
    return (
        "SELECT COUNT(*) FROM (\n/*__DQ_CORE_START__*/\n"
        f"SELECT CAST(projectid AS STRING) AS uid, '{rule}' AS rule_id,\n"
        f"  CASE WHEN {condition} THEN 1 ELSE 0 END AS recordcount, recordstatus\nFROM stg_project\n"
        "/*__DQ_CORE_END__*/\n) dq WHERE dq.recordcount > 0"
    )


CATALOG = [
    {"testcaseid": "t1", "name": "planday missing", "entitylink": LINK, "testdefinition": "tableCustomSQLQuery",
     "parametervalues": [{"name": "sqlExpression", "value": rule_core("R_A", "planday IS NULL")}], "page": 1},
    {"testcaseid": "t2", "name": "planday negative", "entitylink": LINK, "testdefinition": "tableCustomSQLQuery",
     "parametervalues": [{"name": "strategy", "value": "COUNT"},
                         {"name": "sqlExpression", "value": rule_core("R_B", "planday < 0")}], "page": 2},
    {"testcaseid": "t3", "name": "draft", "entitylink": LINK, "testdefinition": "tableCustomSQLQuery",
     "parametervalues": [{"name": "sqlExpression", "value": "SELECT 1"}], "page": 2},
]

DIMENSION = [
    {"rule_id": "R_A", "dataset_id": "D", "business_rule_id": "B1", "invalid_condition": "PlanDay is missing",
     "table_name": "stg_project"},
    {"rule_id": "R_B", "dataset_id": "D", "business_rule_id": "B1", "invalid_condition": "PlanDay is negative ",
     "table_name": "stg_project"},
]


def write_warehouse(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every declared table under ``folder``; tables not given are empty."""
    defaults = {"rule_catalog": CATALOG, "rule_dimension": DIMENSION}
    for name, ddl in DECLARED.items():
        schema = spark.createDataFrame([], ddl).schema
        rows = tables.get(name, defaults.get(name, []))
        records = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def project(pid: int, created, updated=None, planday=1, **extra) -> dict:
    row = {"projectid": pid, "createddate": created, "updateddate": updated, "planday": planday,
           "projectname": f"project {pid}", "progressreportstatusid": None}
    row.update(extra)
    return row


def bad_project(pid: int, created, updated=None, planday=None, flag=False) -> dict:
    return {"projectid": pid, "createddate": created, "updateddate": updated, "planday": planday,
            "duplicatedcount": 0, "recordstatus": "DM", "flag": flag, "errordescriptions": "PlanDay is missing"}

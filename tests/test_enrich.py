"""Joins to related rows, on rows built here."""

from pyspark.sql import functions as F

from sluice.operators.enrich import left_join
from sluice.plans.entities import enrich_project
from sluice.sources.tables import Warehouse

from .minis import write_warehouse


def test_rows_without_a_key_are_spread_over_the_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(4000).select("id", F.when(F.col("id") < 10, F.col("id")).alias("via"))
    side = spark.createDataFrame([(k, f"s{k}") for k in range(5)] + [(3, "again")], "key long, label string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = left_join(rows, side, "via", "key").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    labels = {(r.id, r.label) for r in found}
    assert len(found) == 4001
    assert labels == {(k, f"s{k}") for k in range(5)} | {(3, "again")} | {(k, None) for k in range(5, 4000)}
    tasks = [r.task for r in found]
    assert max(map(tasks.count, set(tasks))) < 1000


def test_rows_of_one_project_are_enriched_by_several_tasks(spark, tmp_path):
    wh = Warehouse(spark, write_warehouse(spark, str(tmp_path / "wh"), {
        "progress_statuses": [{"progressreportstatusid": k, "name": f"s{k}"} for k in range(40)],
        "budget_request_versions": [{"budgetrequestid": k, "projectid": k, "integrationareatext": f"a{k}"} for k in range(5, 9)],
        "monthly_payments": [{"projectbuildingmonthlypaymentid": 70 + k, "projectid": k} for k in range(6, 9)],
        "payment_sources": [{"projectbuildingmonthlypaymentid": 70 + k, "gscodedetailid": k} for k in range(7, 9)],
        "gs_code_details": [{"gscodedetailid": 7, "amount": 1.5}, {"gscodedetailid": 7, "amount": 2.5}],
    }))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in settings}
    project = F.when(F.col("id") < 4000, 7).otherwise(F.col("id")).cast("bigint").alias("projectid")
    rows = spark.range(6000).select("id", project, (F.col("id") % 40).alias("progressreportstatusid"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = enrich_project(rows, wh).withColumn("task", F.spark_partition_id()).where("projectid = 7").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(r.id, r.gs_code_details_amount) for r in found} == {(k, amount) for k in range(4000) for amount in (1.5, 2.5)}
    assert len(found) == 8000
    assert {(r.budget_request_versions_integrationareatext, r.monthly_payments_projectbuildingmonthlypaymentid) for r in found} == {("a7", 77)}
    assert {r.progress_statuses_name for r in found} == {f"s{k}" for k in range(40)}
    tasks = [r.task for r in found]
    assert max(map(tasks.count, set(tasks))) < 4000

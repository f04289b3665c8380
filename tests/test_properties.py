"""Properties of a gate run on the smallest tables."""

from pyspark.sql import functions as F

from sluice.operators.rules import rule_non_negative, rule_not_null
from sluice.operators.verdict import attach_rule_metadata, judge_staging, record_verdicts, split_good_bad
from sluice.plans import jobs
from sluice.plans.entities import PROJECT
from sluice.plans.gate import rule_results


def test_good_bad_and_unjudged_partition_staging(spark, data_root):
    wh, store = jobs.staged(spark, f"{data_root}/sf0.001", PROJECT, jobs.SCHEDULED, "partition")
    staging = store.read(PROJECT.staging_table)
    results = rule_results(spark, wh, staging, PROJECT)
    judged = judge_staging(staging, record_verdicts(attach_rule_metadata(results, wh.rule_dimension)), PROJECT.keys)
    good, bad = split_good_bad(judged)
    unjudged = judged.filter(F.col("flag").isNull())
    def keys(df):
        return {r.projectid for r in df.select("projectid").collect()}

    g, b, u = keys(good), keys(bad), keys(unjudged)
    assert not (g & b) and not (g & u) and not (b & u)
    assert g | b | u == keys(staging)
    assert judged.count() == staging.count()


def test_column_rules_agree_with_catalogue_sql(spark, data_root):
    wh, store = jobs.staged(spark, f"{data_root}/sf0.001", PROJECT, jobs.SCHEDULED, "fused")
    staging = store.read(PROJECT.staging_table)
    sql = {(r.uid, r.rule_id): r.recordcount for r in rule_results(spark, wh, staging, PROJECT).collect()}
    judged = staging.filter(F.col("recordstatus").isin("DM", "RE"))
    for rule, catalogue_rule in ((rule_not_null, "R_PRJ_002"), (rule_non_negative, "R_PRJ_003")):
        fused = {r.uid: r.recordcount for r in rule(judged, "projectid", "planday").collect()}
        assert fused == {uid: n for (uid, rid), n in sql.items() if rid == catalogue_rule}


def test_gate_on_odd_tables_leaves_each_judged_key_in_one_table(spark, data_root):
    _, store, gated = jobs.gated(spark, f"{data_root}/odd", PROJECT, jobs.SCHEDULED, "odd_gate")
    good = {r.projectid for r in store.read(PROJECT.good_table).select("projectid").collect()}
    bad = {r.projectid for r in store.read(PROJECT.bad_table).select("projectid").collect()}
    judged = {int(r.uid) for r in gated.verdicts.select("uid").collect()}
    assert not good & bad
    assert judged <= good | bad
    summary = gated.summary.collect()
    assert len({(r.dataset_id, r.business_rule_id) for r in summary}) == len(summary)
    counts = {(r.goodcount, r.badcount, r.reprocess_goodcount, r.reprocess_badcount) for r in summary}
    assert len(counts) == 1 and sum(next(iter(counts))) == len(judged)

"""Verdicts: from rule results to one judgement per record and counts per business rule.

Rules form a hierarchy: a dataset has business rules and a business rule has
executable rules.  A record passes when its rule counts sum to 0 (a null count
is 0).  A business rule fails a record when any of its rules does, and a
record failing two rules of one business rule counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rules import record_uid

IN_DIMENSION = "_in_dimension"


def attach_rule_metadata(results: DataFrame, rule_dimension: DataFrame) -> DataFrame:
    """Each result with its dataset, business rule and description; ``has_error`` marks failures.

    The rule dimension has one row per rule and is broadcast when adaptive
    execution sees it is small.
    """
    dim = rule_dimension.select(
        "rule_id", "dataset_id", "business_rule_id", "invalid_condition", F.lit(True).alias(IN_DIMENSION)
    )
    return results.join(dim, "rule_id", "left").select(
        "uid",
        "rule_id",
        "recordcount",
        "recordstatus",
        "dataset_id",
        "business_rule_id",
        "invalid_condition",
        F.coalesce(F.col("recordcount") > 0, F.lit(False)).alias("has_error"),
        F.coalesce(F.col(IN_DIMENSION), F.lit(False)).alias(IN_DIMENSION),
    )


def passes(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0)) == 0


def error_descriptions(failed_rules: Column) -> Column:
    """Distinct texts of an array of (rule_id, text) structs, ordered by their smallest
    rule id and joined with ', '.  ``array_distinct`` keeps first occurrences."""
    ordered = F.array_sort(failed_rules)
    return F.array_join(F.array_distinct(F.transform(ordered, lambda r: r["text"])), ", ")


def record_verdicts(meta: DataFrame) -> DataFrame:
    """One row per uid: flag (passed), the smallest status, and failed-rule descriptions.

    A rule missing from the dimension is described by its rule id; a passing
    record gets the empty string.
    """
    text = F.when(F.col(IN_DIMENSION), F.col("invalid_condition")).otherwise(F.col("rule_id"))
    failed = F.when(F.col("recordcount") > 0, F.struct(F.col("rule_id").alias("rule_id"), text.alias("text")))
    return meta.groupBy("uid").agg(
        passes(F.col("recordcount")).alias("flag"),
        F.min("recordstatus").alias("recordstatus"),
        error_descriptions(F.collect_list(failed)).alias("errordescriptions"),
    )


def business_rule_failures(meta: DataFrame) -> DataFrame:
    """Per (dataset, business rule, uid), null ids included: did any of its rules fail?"""
    return meta.groupBy("dataset_id", "business_rule_id", "uid").agg(
        (~passes(F.col("recordcount"))).alias("failed"),
        F.min("recordstatus").alias("recordstatus"),
    )


def business_rule_fail_counts(failures: DataFrame) -> DataFrame:
    """Failing records per business rule: ``failcount`` outside re-checks, ``reprocess_failcount`` for 'RE'."""
    re = F.coalesce(F.col("recordstatus") == "RE", F.lit(False))
    return failures.groupBy("dataset_id", "business_rule_id").agg(
        F.count_if(F.col("failed") & ~re).cast("bigint").alias("failcount"),
        F.count_if(F.col("failed") & re).cast("bigint").alias("reprocess_failcount"),
    )


RUN_COUNT_COLUMNS = ("goodcount", "badcount", "reprocess_goodcount", "reprocess_badcount")


def run_counts(verdicts: DataFrame) -> DataFrame:
    """Exactly one row: passing and failing records, in the window ('DM') and re-checked ('RE')."""
    dm = F.col("recordstatus") == "DM"
    re = F.col("recordstatus") == "RE"
    return verdicts.agg(
        F.count_if(F.col("flag") & dm).cast("bigint").alias("goodcount"),
        F.count_if(~F.col("flag") & dm).cast("bigint").alias("badcount"),
        F.count_if(F.col("flag") & re).cast("bigint").alias("reprocess_goodcount"),
        F.count_if(~F.col("flag") & re).cast("bigint").alias("reprocess_badcount"),
    )


def judge_staging(staging: DataFrame, verdicts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every staged row with its verdict's flag and descriptions (null without a verdict)."""
    v = verdicts.select(F.col("uid").alias("_uid"), "flag", "errordescriptions")
    joined = staging.join(v, record_uid(keys) == v["_uid"], "left")
    return joined.drop("_uid")


def split_good_bad(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that passed and rows that failed; rows without a verdict go to neither."""
    return judged.filter(F.col("flag")), judged.filter(~F.col("flag"))


def unjudged(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Staged records that got no verdict, with their status."""
    return judged.filter(F.col("flag").isNull()).select(*keys, "recordstatus")

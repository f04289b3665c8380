"""Quality rules: reading the rule catalogue, extracting rule cores and evaluating them.

A catalogue test case carries SQL whose executable core sits between two
comment markers.  Every core is Spark SQL over a staged view and returns one
row per staged record: ``uid``, ``rule_id``, ``recordcount`` (0 passes, above 0
fails) and ``recordstatus``.  Only the core text reaches the Spark driver.
Cores that look at one staged record at a time, which is most of them, are
evaluated together in one scan of the persisted staging table; any other core
runs as its own query.  Either way only the columns the rules use are read.

The three built-in rules (unique key, not null, non-negative) are column
expressions and can be evaluated in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_white_space

SQL_EXPRESSION = "sqlExpression"
CORE_START = "/*__DQ_CORE_START__*/"
CORE_END = "/*__DQ_CORE_END__*/"
# The shortest text between the first start marker and the first end marker after it, across lines.
CORE_PATTERN = r"(?s)/\*__DQ_CORE_START__\*/(.*?)/\*__DQ_CORE_END__\*/"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("recordcount", T.LongType()),
        T.StructField("recordstatus", T.StringType()),
    ]
)
RESULT_COLUMNS = RESULT_SCHEMA.fieldNames()
JUDGED_STATUSES = ("DM", "RE")


def sql_expression(parameter_values: Column) -> Column:
    """Value of the first parameter named exactly 'sqlExpression', or null."""
    named = F.filter(parameter_values, lambda p: p["name"] == F.lit(SQL_EXPRESSION))
    return F.try_element_at(named, F.lit(1))["value"]


def read_rule_catalog(catalog: DataFrame, entity_link: str) -> DataFrame:
    """Test cases attached to one table, across all export pages, with their SQL expression."""
    return catalog.filter(F.col("entitylink") == entity_link).select(
        "testcaseid", "name", "page", sql_expression(F.col("parametervalues")).alias("sql_expression")
    )


def extract_rule_cores(catalog: DataFrame) -> DataFrame:
    """Every test case with its rule core, or the reason it is skipped."""
    sql = sql_expression(F.col("parametervalues"))
    has_sql = sql.isNotNull() & (sql != "")
    has_markers = sql.rlike(CORE_PATTERN)
    core = strip_white_space(F.regexp_extract(sql, CORE_PATTERN, 1))
    skip = F.when(~F.coalesce(has_sql, F.lit(False)), F.lit("no_sql_expression")).when(
        ~has_markers, F.lit("no_markers")
    )
    return catalog.select(
        "testcaseid",
        "name",
        "entitylink",
        F.when(skip.isNull(), core).alias("core"),
        skip.alias("skip_reason"),
    )


def rule_cores(catalog: DataFrame, entity_link: str) -> list[str]:
    """The executable cores of one table's test cases (rule text only, ordered by test case)."""
    cores = (
        extract_rule_cores(catalog)
        .filter((F.col("entitylink") == entity_link) & F.col("skip_reason").isNull())
        .orderBy("testcaseid")
        .select("core")
        .collect()
    )
    return [r.core for r in cores]


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESULT_SCHEMA)


def to_result_contract(rows: DataFrame) -> DataFrame:
    """A rule's output bound by position to (uid, rule_id, recordcount, recordstatus)."""
    if len(rows.columns) != len(RESULT_COLUMNS):
        raise ValueError(f"a rule must return {RESULT_COLUMNS}, got {rows.columns}")
    named = rows.toDF(*RESULT_COLUMNS)
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RESULT_SCHEMA.fields])


def _on_each_row(core: str, view: str, alias: str) -> str:
    """``core`` as a lateral subquery that sees the current row of ``staged`` as the whole ``view``."""
    body = core.rstrip().removesuffix(";")
    return f"LATERAL (WITH {view} AS (SELECT staged.*) SELECT * FROM (\n{body}\n)) AS {alias}({', '.join(RESULT_COLUMNS)})"


def is_row_local(spark: SparkSession, core: str, view: str) -> bool:
    """Whether ``core`` gives exactly one result for each row of ``view``, from that row alone.

    Its analysed plan must be nothing but projections of the view: a filter, join, aggregate, window,
    subquery or another table shows as a node of its own.  A rule that Spark cannot evaluate row by row,
    such as one with random values, is not row-local either.
    """
    plan = spark.sql(f"EXPLAIN EXTENDED {core}").first()[0]
    nodes = plan.partition("== Analyzed Logical Plan ==\n")[2].splitlines()[1:]  # the first line is the schema
    above, found = [], False
    for line in nodes:
        node = line.lstrip(" :+-")
        found = node.startswith(f"View (`{view}`")
        if found:
            break
        above.append(node.partition(" ")[0])
    if not found or set(above) - {"Project", "SubqueryAlias"}:
        return False
    try:
        spark.sql(f"SELECT rule.* FROM {view} AS staged, {_on_each_row(core, view, 'rule')}")
    except AnalysisException:
        return False
    return True


def evaluate_sql_rules(
    spark: SparkSession, staging: DataFrame, view: str, cores: Sequence[str], statuses: Sequence[str] = JUDGED_STATUSES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Run each core over ``staging`` registered as ``view``; keep results of judged records.

    Outputs are concatenated with duplicates kept.  With no rule the result is
    empty but typed.  All row-local cores share one scan of ``staging``.  Results also get the
    columns ``carried`` of the row they judge, which only row-local cores can tell.
    """
    staging.createOrReplaceTempView(view)
    local, out = [], staging.select(*carried).limit(0).join(empty_results(spark)) if carried else empty_results(spark)
    for core in cores:
        rows = to_result_contract(spark.sql(core))
        if is_row_local(spark, core, view):
            local.append(core)
        elif carried:
            raise ValueError(f"a rule that looks at several records cannot carry {list(carried)}")
        else:
            out = out.unionByName(rows)
    if local:
        fields = [", ".join(f"'{f.name}', CAST(r{i}.{f.name} AS {f.dataType.simpleString()})" for f in RESULT_SCHEMA) for i in range(len(local))]
        results = ", ".join(f"named_struct({f})" for f in fields)
        rules = ", ".join(_on_each_row(core, view, f"r{i}") for i, core in enumerate(local))
        beside = "".join(f"staged.{c}, " for c in carried)
        out = out.unionByName(spark.sql(f"SELECT {beside}inline(array({results})) FROM {view} AS staged, {rules}"))
    return out.filter(F.col("recordstatus").isin(*statuses))


def record_uid(keys: Sequence[str]) -> Column:
    """What rule results call a record: its key as decimal text, or several key columns as JSON text."""
    return F.col(keys[0]).cast("string") if len(keys) == 1 else F.to_json(F.struct(*keys))


@dataclass(frozen=True)
class ColumnRule:
    """A rule on single staged rows: ``fails_when`` is a SQL condition on their columns; null passes."""

    rule_id: str
    fails_when: str


def evaluate_column_rules(
    staging: DataFrame, keys: Sequence[str], rules: Sequence[ColumnRule], statuses: Sequence[str] = JUDGED_STATUSES
) -> DataFrame:
    """One result per judged record and rule, all rules in one scan of ``staging``."""
    entries = [
        F.struct(
            F.lit(rule.rule_id).alias("rule_id"),
            F.when(F.expr(rule.fails_when), 1).otherwise(0).cast("bigint").alias("recordcount"),
        )
        for rule in rules
    ]
    judged = staging.filter(F.col("recordstatus").isin(*statuses))
    return judged.select(record_uid(keys).alias("uid"), "recordstatus", F.inline(F.array(*entries))).select(*RESULT_COLUMNS)


# ---------------------------------------------------------------------------
# Built-in rules as column expressions

R3_UNIQUE = "R3_UNIQUE"
R4_NOT_NULL = "R4_PLANDAY_NOT_NULL"
R5_NON_NEGATIVE = "R5_PLANDAY_NON_NEGATIVE"


def with_key_repeats(rows: DataFrame, key: str, as_column: str = "_key_rows") -> DataFrame:
    """Add the number of rows sharing the key, for keys stored more than once (else null).

    Counting is a partially aggregated ``groupBy``; the join back to every row
    is split by adaptive execution when one key holds many rows.
    """
    repeats = rows.groupBy(key).agg(F.count(F.lit(1)).alias(as_column)).filter(F.col(as_column) > 1)
    return rows.join(repeats, key, "left")


def unique_count(key_rows: Column) -> Column:
    """1 on every row of a repeated key, so three copies sum to 3."""
    return F.when(key_rows > 1, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def not_null_count(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def non_negative_count(c: Column) -> Column:
    """1 when below 0; a null value passes."""
    return F.when(c < 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _result(rows: DataFrame, key: str, rule_id: str, count: Column) -> DataFrame:
    return rows.select(
        F.col(key).cast("string").alias("uid"), F.lit(rule_id).alias("rule_id"), count.alias("recordcount")
    )


def rule_unique(rows: DataFrame, key: str, rule_id: str = R3_UNIQUE) -> DataFrame:
    counted = with_key_repeats(rows.select(key), key)
    return _result(counted, key, rule_id, unique_count(F.col("_key_rows")))


def rule_not_null(rows: DataFrame, key: str, field: str, rule_id: str = R4_NOT_NULL) -> DataFrame:
    return _result(rows, key, rule_id, not_null_count(F.col(field)))


def rule_non_negative(rows: DataFrame, key: str, field: str, rule_id: str = R5_NON_NEGATIVE) -> DataFrame:
    return _result(rows, key, rule_id, non_negative_count(F.col(field)))

"""Conformance jobs over the project history: text cleaning and lenient parsing.

Each job lists the distinct source values of one column with what staging
stores for them, so a data team can review how every raw form is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_boolean, parse_double, parse_integer, parse_timestamp
from ..functions.text import clean_text
from ..operators.conform import conform_schema
from ..sources.tables import Warehouse
from .entities import PROJECT_SOURCE_TYPES
from .staging_sql import conformed_sql


def distinct_values(rows: DataFrame, column: str, parse, as_name: str) -> DataFrame:
    """One row per distinct non-null value: raw and its parsed form."""
    raw = rows.select(F.col(column).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", parse(F.col("raw")).alias(as_name))


def cleaned_project_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct project names with their cleaned form: outer white space gone, empty made null."""
    return distinct_values(Warehouse(spark, root).project_versions, "projectname", clean_text, "clean")


def parsed_pipe_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pipe-length texts parsed as whole 64-bit numbers; fractions and junk give null."""
    return distinct_values(Warehouse(spark, root).project_versions, "newpipelength", parse_integer, "value")


def parsed_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct internal-rate-of-return texts parsed as doubles; NaN and infinities give null."""
    return distinct_values(Warehouse(spark, root).project_versions, "analyzeirr", parse_double, "value")


def parsed_approval_times(spark: SparkSession, root: str) -> DataFrame:
    """Distinct approval-time texts parsed in the declared layouts; impossible dates give null."""
    return distinct_values(Warehouse(spark, root).project_versions, "approvedate", parse_timestamp, "value")


def parsed_finish_flags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct finish-flag texts parsed as booleans."""
    return distinct_values(Warehouse(spark, root).project_versions, "isfinish", parse_boolean, "value")


def conformed_project_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every project version conformed to the declared staging types, repeats kept."""
    return conform_schema(Warehouse(spark, root).project_versions, PROJECT_SOURCE_TYPES)


# DuckDB SQL stating the same results over tables registered under their names.
# White space here is the Unicode White_Space property: ASCII controls 9-13, space,
# U+0085 and the Z categories (which include U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000).
_STRIP = r"regexp_replace({c}, '^[\t\n\x0B\f\r \x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r \x{{85}}\p{{Z}}]+$', '', 'g')"


def _strip(c: str) -> str:
    return _STRIP.format(c=c)


CLEANED_NAMES_SQL = f"""
SELECT raw, NULLIF({_strip('raw')}, '') AS clean
FROM (SELECT DISTINCT projectname AS raw FROM project_versions WHERE projectname IS NOT NULL)
"""

_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

_PARTS = r"'^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$'"

PARSED_PIPE_LENGTHS_SQL = f"""
WITH v AS (SELECT DISTINCT newpipelength AS raw FROM project_versions WHERE newpipelength IS NOT NULL),
s AS (SELECT raw, CASE WHEN regexp_full_match({_strip('raw')}, {_NUMBER}) THEN {_strip('raw')} END AS t FROM v),
p AS (SELECT raw, t, regexp_extract(t, {_PARTS}, 1) AS sign, regexp_extract(t, {_PARTS}, 3) AS fp,
        ltrim(regexp_extract(t, {_PARTS}, 2) || regexp_extract(t, {_PARTS}, 3), '0') AS digits,
        CASE WHEN regexp_extract(t, {_PARTS}, 4) = '' THEN 0
             ELSE TRY_CAST(regexp_extract(t, {_PARTS}, 4) AS BIGINT) END AS e FROM s),
q AS (SELECT *, rtrim(digits, '0') AS sig,
        length(digits) - length(rtrim(digits, '0')) + e - length(fp) AS k FROM p)
SELECT raw, CASE WHEN t IS NULL THEN NULL WHEN length(sig) = 0 THEN CAST(0 AS BIGINT)
                 WHEN e IS NOT NULL AND k >= 0 AND length(sig) + k <= 19
                 THEN TRY_CAST(sign || sig || repeat('0', CAST(least(greatest(k, 0), 19) AS INTEGER)) AS BIGINT) END AS value
FROM q
"""

PARSED_RETURN_RATES_SQL = f"""
WITH v AS (SELECT DISTINCT analyzeirr AS raw FROM project_versions WHERE analyzeirr IS NOT NULL),
s AS (SELECT raw, {_strip('raw')} AS t FROM v),
n AS (SELECT raw, CASE WHEN regexp_full_match(t, {_NUMBER}) THEN TRY_CAST(t AS DOUBLE) END AS d FROM s)
SELECT raw, CASE WHEN isfinite(d) THEN d END AS value FROM n
"""

PARSED_APPROVAL_TIMES_SQL = f"""
WITH v AS (SELECT DISTINCT approvedate AS raw FROM project_versions WHERE approvedate IS NOT NULL),
s AS (SELECT raw, {_strip('raw')} AS t FROM v)
SELECT raw, CASE WHEN regexp_full_match(t,
    '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?$')
  THEN TRY_CAST(t AS TIMESTAMP) END AS value
FROM s
"""

PARSED_FINISH_FLAGS_SQL = f"""
WITH v AS (SELECT DISTINCT isfinish AS raw FROM project_versions WHERE isfinish IS NOT NULL),
s AS (SELECT raw, lower({_strip('raw')}) AS t FROM v)
SELECT raw, CASE WHEN t IN ('true', '1') THEN TRUE WHEN t IN ('false', '0') THEN FALSE END AS value FROM s
"""



CONFORMED_PROJECT_VERSIONS_SQL = conformed_sql("project_versions", PROJECT_SOURCE_TYPES)

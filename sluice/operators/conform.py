"""Schema conformance and the staging table contract.

``conform_schema`` applies a declared type list in one ``select``: names are
lower-cased, text is parsed leniently, declared columns that are absent are
skipped and undeclared columns pass through.  ``check_contract`` then finds
the rows a database table with the same DDL would refuse: null or repeated
keys, values outside ``decimal(18,2)`` and over-long text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import finite, number_text, parse_boolean, parse_double, parse_integer, parse_timestamp
from ..functions.text import clean_text

SPARK_TYPES = {
    "INT": T.LongType(),
    "FLOAT": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}
MONEY = T.DecimalType(18, 2)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def lower_case_names(rows: DataFrame) -> DataFrame:
    """Lower-case every column name; two names differing only in case are an error."""
    lowered = [c.lower() for c in rows.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {rows.columns}")
    return rows.toDF(*lowered)


def conform_value(c: Column, source: T.DataType, declared: str) -> Column:
    """One column converted to its declared type, leniently (unparseable values become null)."""
    declared = declared.upper()
    if declared not in SPARK_TYPES:
        raise ValueError(f"unsupported declared type {declared!r}")
    text = isinstance(source, T.StringType)
    if declared == "STRING":
        return clean_text(c if text else c.cast("string"))
    if declared == "INT":
        if text:
            return parse_integer(c)
        if isinstance(source, _INTEGRAL):
            return c.cast("bigint")
        if isinstance(source, T.BooleanType):
            return c.cast("bigint")
        if isinstance(source, _FRACTIONAL):
            v = finite(c.cast("double")) if not isinstance(source, T.DecimalType) else c
            return F.when(v % 1 == 0, v.try_cast("bigint"))
        return parse_integer(c.cast("string"))
    if declared == "FLOAT":
        if text:
            return parse_double(c)
        if isinstance(source, _INTEGRAL + _FRACTIONAL):
            return F.when(~F.isnan(c.cast("double")), c.cast("double"))
        return parse_double(c.cast("string"))
    if declared == "TIMESTAMP":
        if text:
            return parse_timestamp(c)
        if isinstance(source, T.TimestampNTZType):
            return c
        if isinstance(source, (T.TimestampType, T.DateType)):
            return c.cast("timestamp_ntz")
        return parse_timestamp(c.cast("string"))
    if text:
        return parse_boolean(c)
    if isinstance(source, T.BooleanType):
        return c
    if isinstance(source, _INTEGRAL + _FRACTIONAL):
        return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
    return parse_boolean(c.cast("string"))


def conform_schema(rows: DataFrame, type_list: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply a declared ``[(name, type)]`` list, ignoring case, in one ``select``."""
    rows = lower_case_names(rows)
    declared = {}
    for name, kind in type_list:
        if kind.upper() not in SPARK_TYPES:
            raise ValueError(f"unsupported declared type {kind!r} for column {name!r}")
        declared[name.lower()] = kind
    fields = {f.name: f.dataType for f in rows.schema.fields}
    out = []
    for name in rows.columns:
        if name in declared:
            out.append(conform_value(F.col(name), fields[name], declared[name]).alias(name))
        else:
            out.append(F.col(name))
    return rows.select(*out)


def refused_values(rows: DataFrame, type_list: Sequence[tuple[str, str]], keys: Sequence[str]) -> DataFrame:
    """``keys, column_name, raw``: text that a strict load refuses, where a lenient one would store null.

    Refused are numbers in an INT column that are fractional or do not fit 64 bits, and text in a
    BOOLEAN column that is neither blank nor a boolean.  Other junk in an INT column is no number and passes as null.
    """
    declared, entries = dict(type_list), []
    for field in rows.schema.fields:
        c = F.col(field.name)
        tests = {
            "INT": number_text(c).isNotNull() & parse_integer(c).isNull(),
            "BOOLEAN": clean_text(c).isNotNull() & parse_boolean(c).isNull(),
        }
        if isinstance(field.dataType, T.StringType) and declared.get(field.name) in tests:
            found = F.struct(F.lit(field.name).alias("column_name"), c.alias("raw"))
            entries.append(F.when(tests[declared[field.name]], found))
    refused = F.filter(F.array(*entries), lambda v: v.isNotNull())
    return rows.select(*keys, F.explode(refused).alias("v")).select(*keys, "v.column_name", "v.raw")


def round_money(c: Column) -> Column:
    """Round half up to 2 places on the shortest decimal form of the double; null on overflow."""
    return c.try_cast(MONEY)


def overflows(c: Column) -> Column:
    """True when a non-null value does not fit ``decimal(18,2)`` after rounding."""
    return c.isNotNull() & c.try_cast(MONEY).isNull()


VIOLATIONS = "_violations"
KEY_ROWS = "_key_rows"


def contract_violations(
    keys: Sequence[str], money: Sequence[str], text_limits: Mapping[str, int]
) -> Column:
    """Array of (column_name, reason) broken by a row; needs the ``_key_rows`` column."""
    checks = []
    for k in keys:
        checks.append(F.when(F.col(k).isNull(), F.struct(F.lit(k).alias("column_name"), F.lit("null_key").alias("reason"))))
    checks.append(
        F.when(
            F.col(KEY_ROWS) > 1,
            F.struct(F.lit(",".join(keys)).alias("column_name"), F.lit("repeated_key").alias("reason")),
        )
    )
    for c in money:
        checks.append(F.when(overflows(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.lit("overflow").alias("reason"))))
    for c, limit in text_limits.items():
        checks.append(
            F.when(F.length(F.col(c)) > limit, F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("reason")))
        )
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def check_contract(
    rows: DataFrame, keys: Sequence[str], money: Sequence[str], text_limits: Mapping[str, int]
) -> DataFrame:
    """Add ``_violations`` to each row.  The key count is a window over rows of one key,
    which after staging's one-row-per-key selection holds only lookup repeats."""
    counted = rows.withColumn(KEY_ROWS, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    present = [c for c in text_limits if c in rows.columns]
    limits = {c: text_limits[c] for c in present}
    return counted.withColumn(VIOLATIONS, contract_violations(keys, [m for m in money if m in rows.columns], limits))


def violation_rows(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (key, column_name, reason) broken."""
    return (
        checked.filter(F.size(VIOLATIONS) > 0)
        .select(*keys, F.explode(VIOLATIONS).alias("v"))
        .select(*keys, "v.column_name", "v.reason")
        .distinct()
    )


def passing_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS, KEY_ROWS)


def conform_for_staging(
    rows: DataFrame, type_list: Sequence[tuple[str, str]], geometry: Sequence[str] = (), money: Sequence[str] = ()
) -> DataFrame:
    """Declared types, normalised points and rounded money in a single ``select``.

    Wide staging rows (hundreds of typed columns) are conformed in one
    projection, never column by column.
    """
    from ..functions.geo import normalize_point

    conformed = conform_schema(rows, type_list)
    geo, cash = set(geometry), set(money)
    out = []
    for c in conformed.columns:
        if c in geo:
            out.append(normalize_point(F.col(c)).alias(c))
        elif c in cash:
            out.append(round_money(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return conformed.select(*out)

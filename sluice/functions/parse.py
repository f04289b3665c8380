"""Lenient parsing of numbers, times and booleans that arrive as text.

Each parser ignores outer white space, accepts only the documented layouts and
returns null for anything else, so that rules can flag the bad value instead of
the load failing.  All of them are built-in expressions; ``parse_integer`` uses
a lambda, which Spark evaluates outside whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_white_space

# An ASCII decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# yyyy-MM-dd, optionally followed by ' HH:mm:ss' or 'THH:mm:ss' and up to six fraction digits.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
TRUE_TEXT = ("true", "1")
FALSE_TEXT = ("false", "0")

INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1


def number_text(c: Column) -> Column:
    """The stripped text of a decimal number; null for anything else."""
    s = strip_white_space(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s)


# The parts of a decimal number: sign, integer digits, fraction digits, exponent.
NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    Column expressions are trees, so a value used several times would be
    copied (and, outside code generation, evaluated) at every use.  A lambda
    variable is a reference instead.
    """
    return F.transform(F.array(value), body)[0]


def _integer_from_parts(p: Column) -> Column:
    significant = F.rtrim(p["digits"], F.lit("0"))
    k = F.length(p["digits"]).cast("bigint") - F.length(significant) + p["exponent"] - F.length(p["fraction"])
    fits = (k >= 0) & (F.length(significant) + k <= 19)
    padded = F.concat(p["sign"], significant, F.repeat(F.lit("0"), F.least(F.greatest(k, F.lit(0)), F.lit(19)).cast("int")))
    return (
        F.when(p["text"].isNull(), F.lit(None).cast("bigint"))
        .when(F.length(significant) == 0, F.lit(0).cast("bigint"))
        .when(p["exponent"].isNotNull() & fits, padded.try_cast("bigint"))
    )


def _number_parts(s: Column) -> Column:
    exponent = F.regexp_extract(s, NUMBER_PARTS, 4)
    return F.struct(
        s.alias("text"),
        F.regexp_extract(s, NUMBER_PARTS, 1).alias("sign"),
        F.regexp_extract(s, NUMBER_PARTS, 3).alias("fraction"),
        F.when(exponent == "", F.lit(0).cast("bigint")).otherwise(exponent.try_cast("bigint")).alias("exponent"),
        F.ltrim(F.concat(F.regexp_extract(s, NUMBER_PARTS, 2), F.regexp_extract(s, NUMBER_PARTS, 3)),
                F.lit("0")).alias("digits"),
    )


def parse_integer(c: Column) -> Column:
    """Text to bigint: whole values that fit 64 bits ('1.0' -> 1, '1e3' -> 1000), else null.

    Wholeness is decided exactly from the digits: the value is the significant
    digits times ten to the power k (trailing zeros plus exponent minus
    fraction length); it is whole when k >= 0.  No rounding is involved, so
    '1e-400' is a fraction and '0e999999999' is zero.
    """
    return bind(number_text(c), lambda s: bind(_number_parts(s), _integer_from_parts))


def finite(c: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(c.between(-sys.float_info.max, sys.float_info.max), c)


def parse_double(c: Column) -> Column:
    """Text to the nearest double; junk, NaN and infinities become null."""
    return finite(number_text(c).try_cast("double"))


def parse_timestamp(c: Column) -> Column:
    """Text in a declared layout to a wall-clock timestamp; impossible dates become null."""
    s = strip_white_space(c)
    return F.when(s.rlike(TIMESTAMP_LAYOUT), s).try_cast("timestamp_ntz")


def parse_boolean(c: Column) -> Column:
    """'true'/'1' and 'false'/'0', ignoring case and outer white space; anything else null."""
    s = F.lower(strip_white_space(c))
    return F.when(s.isin(*TRUE_TEXT), F.lit(True)).when(s.isin(*FALSE_TEXT), F.lit(False))

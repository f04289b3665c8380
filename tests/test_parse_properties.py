"""The parsers against plain-Python versions on generated text, many values per Spark job."""

import math
import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.parse import parse_double, parse_integer, parse_timestamp
from sluice.functions.text import WHITE_SPACE_CHARS

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LAYOUT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?")


def py_strip(s):
    return s.strip(WHITE_SPACE_CHARS)


def py_integer(s):
    t = py_strip(s)
    if not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t)
        whole = d == d.to_integral_value()
    except (InvalidOperation, OverflowError):
        return None  # an exponent too large to apply is never a 64-bit whole number
    if not whole or not (-(2**63) <= d < 2**63):
        return None
    return int(d)


def py_double(s):
    t = py_strip(s)
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_timestamp(s):
    t = py_strip(s)
    if not LAYOUT.fullmatch(t):
        return None
    t = t.replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            value = datetime.strptime(t, fmt)
        except ValueError:
            continue
        return value if value.year >= 1 else None
    return None


number_text = st.lists(
    st.text(alphabet="0123456789.eE+- \t\u3000x", min_size=0, max_size=12)
    | st.sampled_from(["1e-400", "0e999999999", "10e2147483647", "1e2147483648", "-.0", "1.", "9223372036854775808"])
    | st.from_regex(NUMBER, fullmatch=True)
    | st.integers(-(2**70), 2**70).map(str)
    | st.floats(allow_nan=True, allow_infinity=True).map(repr),
    min_size=50, max_size=150,
)
time_text = st.lists(
    st.datetimes(min_value=datetime(1, 1, 1), max_value=datetime(9999, 12, 31)).map(
        lambda d: d.isoformat(sep=" " if d.microsecond % 2 else "T")
    )
    | st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", fullmatch=True)
    | st.text(alphabet="0123456789-: T/", max_size=20),
    min_size=50, max_size=150,
)


def spark_values(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r.v for r in df.select("i", fn(F.col("raw")).alias("v")).orderBy("i").collect()]


@settings(max_examples=4, deadline=None)
@given(number_text)
def test_parse_integer_matches_python(spark, values):
    assert spark_values(spark, parse_integer, values) == [py_integer(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(number_text)
def test_parse_double_matches_python(spark, values):
    assert spark_values(spark, parse_double, values) == [py_double(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(time_text)
def test_parse_timestamp_matches_python(spark, values):
    assert spark_values(spark, parse_timestamp, values) == [py_timestamp(v) for v in values]

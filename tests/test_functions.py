"""Column functions on small rows built here, odd values included."""

import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from sluice.functions.parse import parse_boolean, parse_double, parse_integer, parse_timestamp
from sluice.functions.text import clean_text


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"raw {dtype}")
    return dict(df.select("raw", fn(F.col("raw")).alias("v")).collect())


def test_clean_text_strips_unicode_white_space(spark):
    out = apply(spark, clean_text, ["\t a \n", "  ", "", " x y　", " ", "a b"])
    assert out == {"\t a \n": "a", "  ": None, "": None, " x y　": "x y", " ": None, "a b": "a b"}


def test_clean_text_is_idempotent(spark):
    values = [" a ", "　b　", "c"]
    once = apply(spark, clean_text, values)
    twice = apply(spark, clean_text, [v for v in once.values()])
    assert all(k == v for k, v in twice.items())


def test_parse_integer(spark):
    out = apply(spark, parse_integer, ["42", "1.0", "1e3", "abc", "1.5", "007", "1,200", " 12 ", "-", "๑๒", "",
                                        "9223372036854775807", "9223372036854775808", "1e-30", "+3", ".0", "NaN"])
    assert out == {
        "42": 42, "1.0": 1, "1e3": 1000, "abc": None, "1.5": None, "007": 7, "1,200": None, " 12 ": 12, "-": None,
        "๑๒": None, "": None, "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
        "1e-30": None, "+3": 3, ".0": 0, "NaN": None,
    }


def test_parse_double(spark):
    out = apply(spark, parse_double, ["2.5", "NaN", "nan", "inf", "1d", "1f", "5%", "", " -1e3 ", "1e400", ".5"])
    assert out == {"2.5": 2.5, "NaN": None, "nan": None, "inf": None, "1d": None, "1f": None, "5%": None,
                   "": None, " -1e3 ": -1000.0, "1e400": None, ".5": 0.5}


def test_parse_timestamp(spark):
    out = apply(spark, parse_timestamp, ["2026-01-02 03:04:05", "2026-02-30", "2569-01-01", "2026-01-02T03:04:05.5",
                                          "04/03/2025", "2026-13-01", "", "2026-01-02 03:04:05.1234567", " 2025-06-01 "])
    assert out == {
        "2026-01-02 03:04:05": datetime(2026, 1, 2, 3, 4, 5),
        "2026-02-30": None,
        "2569-01-01": datetime(2569, 1, 1),
        "2026-01-02T03:04:05.5": datetime(2026, 1, 2, 3, 4, 5, 500000),
        "04/03/2025": None,
        "2026-13-01": None,
        "": None,
        "2026-01-02 03:04:05.1234567": None,
        " 2025-06-01 ": datetime(2025, 6, 1),
    }


def test_parse_boolean(spark):
    out = apply(spark, parse_boolean, ["true", "1", "TRUE", " 1", "false", "0", "yes", "no", ""])
    assert out == {"true": True, "1": True, "TRUE": True, " 1": True, "false": False, "0": False, "yes": None,
                   "no": None, "": None}


POINT_SOURCE = "0xE6100000010C0000000000802B400000000000205940"
POINT_EWKB = "0101000020e610000000000000002059400000000000802b40"

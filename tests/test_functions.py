"""Column expressions: splitting, number grammar, case-insensitive match."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tradelens.functions import (
    equals_exact,
    equals_ignore_case,
    field,
    field_count,
    format_range,
    parse_number,
    parse_number_strict,
    safe_mean,
    split_fields,
)


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("line,count,third", [
    ("a;b;;", 2, None),
    ("a;;b", 3, "b"),
    ("", 1, None),
    (";;;", 1, None),
    ('x;"a;b";c', 4, 'b"'),
    ("a;b;c;", 3, "c"),
])
def test_split_fields(spark, line, count, third):
    row = spark.createDataFrame([(line,)], "value string").select(
        field_count(split_fields("value")).alias("n"), field(split_fields("value"), 3).alias("f3")).first()
    assert row.n == count
    assert row.f3 == third


def test_split_on_comma_and_regex_characters(spark):
    df = spark.createDataFrame([("1,2,,",), ("a|b|c",)], "value string")
    assert df.select(field_count(split_fields("value", ","))).first()[0] == 2
    assert [r[0] for r in df.select(field_count(split_fields("value", "|"))).collect()][1] == 3


@pytest.mark.parametrize("token,expected", [
    ("100", 100.0), (" 5e2 ", 500.0), ("\t7\n", 7.0), ("+5", 5.0), ("-.5e-3", -0.0005),
    ("1.", 1.0), ("40f", 40.0), ("1.5D", 1.5), ("0x1p3", 8.0), ("0X1.8P1", 3.0),
    ("1.2345E+07", 12345000.0), ("1e400", math.inf), ("Infinity", math.inf),
    ("-Infinity", -math.inf), ("NaN", "nan"), ("-NaN", "nan"), (" NaN ", "nan"),
    ("", None), ("  ", None), ("n/a", None), ("1,5", None), ("abc", None), ("nan", None),
    ("inf", None), ("INFINITY", None), ("infinity", None), ("1_000", None), ("e5", None),
    (".", None), ("12 ", None), ("1 2", None), (None, None),
])
def test_parse_number_grammar(spark, token, expected):
    got = _one(spark, token, parse_number)
    if expected == "nan":
        assert got is not None and math.isnan(got)
    else:
        assert got == expected


def test_parse_number_strict_raises(spark):
    df = spark.createDataFrame([("1",), ("x1",)], "v string")
    with pytest.raises(Exception, match="malformed"):
        df.select(parse_number_strict("v")).collect()


@pytest.mark.parametrize("value,matches", [
    ("Brazil", True), ("BRAZIL", True), ("brazil", True), ("BRAZİL", True), ("Brazıl", True),
    (" Brazil", False), ("Brazil ", False), ("Brazi", False), ("Brasil", False), ("", False),
    (None, None),
])
def test_equals_ignore_case(spark, value, matches):
    assert _one(spark, value, lambda c: equals_ignore_case(c, "Brazil")) is matches


def test_equals_ignore_case_is_per_character(spark):
    # Long s folds to s, Kelvin sign to k, final sigma to sigma; sharp s
    # stays itself (it does not become "ss").
    assert _one(spark, "ſ", lambda c: equals_ignore_case(c, "S")) is True
    assert _one(spark, "K", lambda c: equals_ignore_case(c, "k")) is True
    assert _one(spark, "ΟΔΟΣ", lambda c: equals_ignore_case(c, "οδος")) is True
    assert _one(spark, "ß", lambda c: equals_ignore_case(c, "SS")) is False
    assert _one(spark, "Export", lambda c: equals_ignore_case(c, "Re-Export")) is False


def test_equals_exact(spark):
    assert _one(spark, "2016", lambda c: equals_exact(c, 2016)) is True
    assert _one(spark, "02016", lambda c: equals_exact(c, "2016")) is False
    assert _one(spark, " 2016", lambda c: equals_exact(c, "2016")) is False


def test_format_range_uses_java_notation(spark):
    df = spark.createDataFrame([(100.0, 1e7), (-5.0, math.inf), (None, None)], "lo double, hi double")
    got = [r[0] for r in df.select(format_range("lo", "hi")).collect()]
    assert got == ["Min: 100.0, Max: 1.0E7", "Min: -5.0, Max: Infinity", "Min: null, Max: null"]


def test_safe_mean(spark):
    df = spark.createDataFrame([(10.0, 2), (0.0, 0), (float("nan"), 3)], "t double, n long")
    got = [r[0] for r in df.select(safe_mean("t", "n")).collect()]
    assert got[:2] == [5.0, 0.0] and math.isnan(got[2])


def test_separator_is_one_character():
    with pytest.raises(ValueError):
        split_fields("value", ";;")

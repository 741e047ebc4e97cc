"""Property tests: the Column expressions agree with small Python models
on random input (each example is a batch evaluated in one Spark job)."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelens.functions import equals_ignore_case, field, field_count, parse_number, split_fields

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_fields(line: str) -> list[str]:
    parts = line.split(";")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet=";a b\"é", max_size=12), min_size=1, max_size=40))
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = df.select("i", field_count(split_fields("value")).alias("n"),
                    *[field(split_fields("value"), k).alias(f"f{k}") for k in (1, 2, 5)]).collect()
    for row in sorted(got):
        parts = model_fields(lines[row.i])
        assert row.n == len(parts)
        for k in (1, 2, 5):
            assert row[f"f{k}"] == (parts[k - 1] if k <= len(parts) else None)


_NUMBER = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
                     r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)")


def model_number(token: str):
    core = token.strip("".join(chr(c) for c in range(0x21)))
    if not _NUMBER.fullmatch(core):
        return None
    if core.lstrip("+-") in ("NaN", "Infinity"):
        return float(core.replace("Infinity", "inf"))
    # A hexadecimal literal ends in its exponent digits, so a final f/F/d/D
    # is always the type suffix.
    body = core[:-1] if core[-1] in "fFdD" else core
    return float.fromhex(body) if "x" in body.lower() else float(body)


pieces = st.sampled_from(["0", "1", "7", "12", ".", "e", "E", "+", "-", "x", "0x", "p", "P", "f", "d",
                          "D", "a", "NaN", "Infinity", "inf", "nan", " ", "\t", ",", "_", "9", "3"])
tokens = st.lists(pieces, min_size=0, max_size=6).map("".join)


@SETTINGS
@given(st.lists(tokens, min_size=1, max_size=60))
def test_number_grammar_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    for row in df.select("i", parse_number("t").alias("x")).collect():
        expected = model_number(values[row.i])
        if expected is None:
            assert row.x is None, values[row.i]
        elif math.isnan(expected):
            assert row.x is not None and math.isnan(row.x), values[row.i]
        else:
            assert row.x == expected, values[row.i]


def model_fold(text: str) -> str:
    out = []
    for ch in text:
        upper = ch.upper() if len(ch.upper()) == 1 else ch
        lower = upper.lower()
        out.append(lower if len(lower) == 1 else lower[0])
    return "".join(out)


@SETTINGS
@given(st.lists(st.text(alphabet="BrazilBRAZILİıſKkßΣσςµ ", min_size=0, max_size=7),
                min_size=1, max_size=40),
       st.sampled_from(["Brazil", "brazıl", "ſK", "ΣΣ"]))
def test_ignore_case_matches_model(spark, values, target):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    for row in df.select("i", equals_ignore_case("v", target).alias("m")).collect():
        value = values[row.i]
        assert row.m == (len(value) == len(target) and model_fold(value) == model_fold(target)), value


def test_model_covers_hex_and_suffixes():
    assert model_number(" 0x1.8p1 ") == 3.0 and model_number("40f") == 40.0
    assert model_number("nan") is None and model_number("-Infinity") == -math.inf


HEADER = ("country_or_area;year;comm_code;commodity;flow;trade_usd;"
          "weight_kg;quantity_name;quantity;category")


def model_reason(line: str):
    parts = model_fields(line)
    if line == HEADER:
        return "header"
    if line.rstrip(";") == "":
        return "blank"
    if len(parts) < 10:
        return "short"
    if len(parts) > 10:
        return "long"
    return "bad_price" if model_number(parts[5]) is None else None


field_values = st.sampled_from(["Brazil", "", " 2016", "1", "n/a", "7.5", "NaN", "x;y", "1,5", ";"])
random_lines = st.one_of(
    st.just(HEADER), st.just(""), st.just(";;;"),
    st.lists(field_values, min_size=1, max_size=12).map(";".join))


@SETTINGS
@given(st.lists(random_lines, min_size=1, max_size=40))
def test_quarantine_reason_matches_model(spark, values):
    from tradelens.plans.line_quality import classify_lines
    df = spark.createDataFrame([(v, "f", i, None) for i, v in enumerate(values)],
                               "value string, file string, offset long, landed_at timestamp")
    for row in classify_lines(df).select("offset", "reason").collect():
        assert row.reason == model_reason(values[row.offset]), values[row.offset]

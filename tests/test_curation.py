"""One clean transaction table from landed files, and completed records."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

from tests.conftest import assert_same_rows
from tradelens.plans import curation
from tradelens.sources.tables import read_table, write_table

LINES = "value string, file string, offset long, landed_at timestamp"
MONDAY, TUESDAY = dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 3)
FLOWS = {f.lower(): f for f in curation.FLOWS}


def _full(country="Brazil", year="2014", flow="Export", value="10", category="01_x"):
    return f"{country};{year};010101;Beans;{flow};{value};1;kg;1;{category}"


def test_every_line_is_curated_quarantined_or_counted(spark, scratch):
    # Lines made up for this test.
    full = [("f1", 0, curation.SEMICOLON_HEADER), ("f1", 10, _full()), ("f1", 10, _full()), ("f1", 20, _full("BRAZİL")),
            ("f1", 30, _full("brazil")), ("f1", 40, _full(" brazil", flow="re-export ", value=" 0x1p4")),
            ("f1", 50, _full(value="NaN")), ("f1", 60, _full(value="1e999")), ("f1", 70, _full(year="14")),
            ("f1", 80, _full(flow="Transit")), ("f1", 90, _full(" ")), ("f1", 100, ";;;"), ("f1", 110, "Brazil;2014"),
            ("f1", 120, _full() + ";rev2"), ("f1", 130, _full() + ";")]
    again = [("f0", offset, value) for _, offset, value in full[1:2] + full[3:]]
    short = [("s1", 0, "1,2015,EXPORT,chile,5f,01_x"), ("s1", 9, "2,2015,Export,Chile,5,"), ("s1", 18, "3,2015,import,Chile,-5.5, c ")]
    full = [(v, f, o, MONDAY) for f, o, v in full] + [(v, f, o, TUESDAY) for f, o, v in [("f0", 0, curation.SEMICOLON_HEADER)] + again]
    short = [(v, f, o, MONDAY) for f, o, v in short]
    root = f"{scratch}/curated"
    got = curation.curate({"full": spark.createDataFrame(full, LINES), "short": spark.createDataFrame(short, LINES)}, root)
    # Brazil and brazil are equally frequent.
    assert_same_rows(got.collect(), [
        ("full", "f1", 10, "Brazil", 2014, "Export", 10.0, "01_x"), ("full", "f1", 20, "Brazil", 2014, "Export", 10.0, "01_x"),
        ("full", "f1", 30, "Brazil", 2014, "Export", 10.0, "01_x"), ("full", "f1", 40, "Brazil", 2014, "Re-Export", 16.0, "01_x"),
        ("full", "f1", 130, "Brazil", 2014, "Export", 10.0, "01_x"),
        ("short", "s1", 0, "Chile", 2015, "Export", 5.0, "01_x"), ("short", "s1", 18, "Chile", 2015, "Import", -5.5, "c")])
    bad = {(r.file, r.offset): r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert bad == {("f1", 0): "header", ("f1", 50): "bad_value", ("f1", 60): "bad_value", ("f1", 70): "bad_year",
                   ("f1", 80): "bad_flow", ("f1", 90): "no_country", ("f1", 100): "blank", ("f1", 110): "short",
                   ("f1", 120): "long", ("s1", 9): "short"}
    assert_same_rows(spark.read.parquet(f"{root}/account").select(
        "layout", "n_rows", "n_repeated", "n_redelivered", "n_quarantined", "n_curated").collect(),
        [("full", 29, 1, 14, 9, 5), ("short", 3, 0, 0, 1, 2)])


def test_odd_rows_are_accounted_for(spark, scratch):
    # Lines made up for this test: no text, no delivery time, the same line with two delivery times.
    full = [(None, "f1", 0, MONDAY), ("", "f1", 1, MONDAY), (_full(), "f1", 2, MONDAY), (_full(), "f1", 2, TUESDAY),
            (_full("BRAZIL"), "f1", None, None), (_full("BRAZIL"), "f1", None, None), (_full("Peru"), "f2", 0, None)]
    root = f"{scratch}/curated"
    got = curation.curate({"full": spark.createDataFrame(full, LINES), "short": spark.createDataFrame([], LINES)}, root)
    rest = (2014, "Export", 10.0, "01_x")
    assert_same_rows(got.collect(), [("full", "f1", 2, "Brazil", *rest), ("full", "f1", 2, "Brazil", *rest),
                                     ("full", "f1", None, "Brazil", *rest), ("full", "f2", 0, "Peru", *rest)])
    assert {(r.value, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()} == {(None, "bad_value"), ("", "blank")}
    assert_same_rows(spark.read.parquet(f"{root}/account").select(
        "layout", "n_rows", "n_repeated", "n_redelivered", "n_quarantined", "n_curated").collect(), [("full", 7, 1, 0, 2, 4)])


def test_lines_are_parsed_in_one_pass(spark, small, scratch, monkeypatch):
    plans = []

    def watched(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_table(df, path)
    monkeypatch.setattr(curation, "write_table", watched)
    curation.curated_transactions_job(spark, small, f"{scratch}/curated")
    assert sum("split(" in plan for plan in plans) == 1


def _number(text):
    text = text.strip(curation.BLANKS)
    if re.fullmatch(r"[+-]?0[xX][0-9a-fA-F.]+[pP][+-]?\d+[fFdD]?", text):
        return float.fromhex(re.sub("(?<=[0-9])[fFdD]$", "", text))
    return float(text.rstrip("fFdD")) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?", text) else math.nan


def test_curated_tables_against_plain_python(spark, small, scratch):
    layouts = {"full": (";", 10, (0, 1, 4, 5, 9)), "short": (",", 6, (3, 1, 2, 4, 5))}
    kept, spellings = [], defaultdict(Counter)
    for name, (sep, width, places) in layouts.items():
        files = defaultdict(set)
        for r in read_table(spark, small, curation.LAYOUTS[name][0]).collect():
            files[r.file].add((r.landed_at, r.offset, r.value))
        seen = set()
        for file, lines in sorted(files.items(), key=lambda x: (min(x[1])[0], x[0])):
            content = frozenset((offset, value) for _, offset, value in lines)
            if content in seen:
                continue
            seen.add(content)
            for offset, value in content:
                fields = value.rstrip(sep).split(sep)
                if len(fields) != width:
                    continue
                country, year, flow, amount, category = (fields[i].strip(curation.BLANKS) for i in places)
                if country and re.fullmatch("[0-9]{4}", year) and flow.lower() in FLOWS and math.isfinite(_number(amount)):
                    folded = country.replace("İ", "i").lower()
                    spellings[folded][country] += 1
                    kept.append((name, file, offset, folded, int(year), FLOWS[flow.lower()], _number(amount), category))
    usual = {k: min(n, key=lambda s: (-n[s], s.encode())) for k, n in spellings.items()}
    want = [(*r[:3], usual[r[3]], *r[4:]) for r in kept]
    assert_same_rows(curation.curated_transactions_job(spark, small, f"{scratch}/curated").collect(), want)
    account = spark.read.parquet(f"{scratch}/curated/account").collect()
    assert {r.layout: r.n_rows for r in account} == {n: read_table(spark, small, t[0]).count() for n, t in curation.LAYOUTS.items()}
    assert all(r.n_rows == r.n_repeated + r.n_redelivered + r.n_quarantined + r.n_curated for r in account)


def test_estimates_fall_back_from_year_to_code_to_none(spark):
    schema = "record_id long, comm_code string, year int, trade_usd double, weight_kg double, category string, note string"
    inf = math.inf
    records = [
        (1, "a", 2014, 10.0, 5.0, "x", ""), (2, "a", 2014, 40.0, 10.0, "y", ""), (3, "a", 2014, 30.0, None, "y", ""),
        (3, "a", 2014, 30.0, None, "y", ""),                                    # loaded twice
        (4, "a", 2015, 30.0, None, None, ""), (5, "a", None, 90.0, 10.0, "x", ""), (6, "a", None, 60.0, None, None, ""),
        (7, "b", 2014, 5.0, None, None, ""), (8, "TOTAL", 2014, 5.0, None, "all", ""), (9, "TOTAL", 2014, 5.0, 1.0, "all", ""),
        (10, "a", 2014, -1.0, None, "x", ""), (11, "a", 2014, None, None, "x", ""), (12, "a", 2014, inf, None, "x", ""),
        (13, "a", 2014, 7.0, 0.0, "y", ""), (14, "a", 2014, math.nan, 1.0, "y", "")]
    got = curation.complete_trade_records(spark.createDataFrame(records, schema))
    # Usual values per kilogram: 3 for code a in 2014 (2 and 4), 4 in all years (2, 4 and 9).
    # Its categories x and y are on five and four records.
    assert_same_rows(got.collect(), [
        (1, "x", 5.0, "reported"), (2, "y", 10.0, "reported"), (3, "y", 10.0, "code_year"), (4, "x", 7.5, "code"),
        (5, "x", 10.0, "reported"), (6, "x", 15.0, "code"), (7, None, None, "none"), (8, "all", None, "none"),
        (9, "all", 1.0, "reported"), (10, "x", None, "none"), (11, "x", None, "none"), (12, "x", None, "none"),
        (13, "y", 0.0, "reported"), (14, "y", 1.0, "reported")])


"""Misspelled names, commodity coverage from daily sketches, and shifts in trade levels."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from tests.conftest import assert_same_rows
from tradelens.plans import coverage, names, shifts
from tradelens.sources.tables import read_table


def _name(text):
    return text.strip(" ").replace("İ", "i").lower()


def _one_edit(a, b):
    if len(a) == len(b):
        d = [i for i in range(len(a)) if a[i] != b[i]]
        return len(d) == 1 or len(d) == 2 and d[1] == d[0] + 1 and a[d[0]] == b[d[1]] and a[d[1]] == b[d[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelled_names_by_hand(spark):
    # Made-up spellings, one edit from names on 40, 60 and 20 lines.
    lines = {"Brazil": 40, "Barzil": 1, "Brazl": 2, "brazzil ": 1, "Brasil": 3, "Brzali": 1, "Chile": 60, "Chill": 3, "Chille": 3,
             "Peru": 20, "Perum": 1, "Per": 1, "Côted": 20, "Coted": 1, "dCôte": 1}
    rows = [(f"{name};2014;1;{'' if name == 'Peru' else 'Beans' if name == 'Brazil' else 'Baens'}",)
            for name, n in lines.items() for _ in range(n)]
    got = names.likely_misspelled_names(spark.createDataFrame(rows, "value string")).collect()
    assert_same_rows([r for r in got if r.field == "country"], [
        ("country", "barzil", 1, "brazil", 40), ("country", "brazl", 2, "brazil", 40), ("country", "brazzil", 1, "brazil", 40),
        ("country", "chill", 3, "chile", 60), ("country", "chille", 3, "chile", 60), ("country", "perum", 1, "peru", 20),
        ("country", "coted", 1, "côted", 20)])
    assert not [r for r in got if r.field == "commodity"]


def test_misspelled_names_against_all_pairs(spark, small):
    lines = read_table(spark, small, "trade_lines")
    n = defaultdict(Counter)
    for r in lines.select("value").collect():
        fields = r.value.rstrip(";").split(";")
        n["country"][_name(fields[0])] += 1
        if len(fields) > 3:
            n["commodity"][_name(fields[3])] += 1
    want = []
    for field, counts in n.items():
        for name, k in counts.items():
            near = [(-m, o.encode(), o) for o, m in counts.items() if m >= 3 * k and o != name and _one_edit(name, o)]
            if len(name) >= 5 and near:
                want.append((field, name, k, min(near)[2], -min(near)[0]))
    # Spellings this rare only occur with a lower ratio in so few lines.
    assert_same_rows(names.likely_misspelled_names(lines, times=3).collect(), want)


def test_coverage_is_near_the_exact_count_and_days_can_be_added(spark, small, scratch):
    records = read_table(spark, small, "trade_records")
    per_day = defaultdict(lambda: defaultdict(set))
    for r in records.collect():
        if r.country is not None and r.comm_code != "TOTAL":
            per_day[_name(r.country)][r.loaded_at.date()].add(r.comm_code)
    exact = {(c, d): len(set().union(*(codes for e, codes in days.items() if dt.timedelta(0) <= d - e < dt.timedelta(365))))
             for c, days in per_day.items() for d in days}
    late = records.where("loaded_at >= '2018-01-01'")
    early = coverage.commodity_coverage(coverage.add_records(records.where("loaded_at < '2018-01-01'"), f"{scratch}/s")).collect()
    for _ in range(2):
        got = {(r.country, r.load_date): r.n_codes_est
               for r in coverage.commodity_coverage(coverage.add_records(late, f"{scratch}/s")).collect()}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - n) <= max(1, 0.1 * n) for k, n in exact.items())
        assert all(got[r.country, r.load_date] == r.n_codes_est for r in early)


def test_shifts_by_hand(spark):
    def rows(country, *usd):
        return [(100 * len(usd) + ord(country[0]) * 10000 + i, country, 2000 + i, "a", u) for i, u in enumerate(usd) if u]
    records = [*rows("Up", 10, 10, 10, 0, 1000, 1000, 1000, 1000), *rows("Flat", *[5] * 8), *rows("Short", 1, 1, 1, 9, 9),
               *rows("Down", 100, 100, 100, 100, 1, 1, 1), (1, "Up", 2003, "TOTAL", 7.0), (2, "Up", 2003, "a", -7.0),
               (3, "Up", 2003, "a", math.nan), (4, None, 2003, "a", 7.0)]
    df = spark.createDataFrame([(i, c, y, k, float(u)) for i, c, y, k, u in records * 2],
                               "record_id long, country string, year int, comm_code string, trade_usd double")
    assert_same_rows(shifts.trade_level_shifts(df).collect(),
                     [("up", 2004, 10.0, 1000.0, 1.0), ("down", 2004, 100.0, 1.0, 1.0)])

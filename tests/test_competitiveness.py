"""Fitness of countries on small export tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.conftest import assert_same_rows
from tradelens.plans.competitiveness import country_fitness_by_year, country_fitness_by_year_job
from tradelens.sources.tables import read_table

SCHEMA = "record_id long, country string, year int, comm_code string, flow string, trade_usd double"


def _expected(values):
    """Fitness from export values per (country, code) of one year, pair by pair."""
    own, world, total = defaultdict(float), defaultdict(float), sum(values.values())
    for (country, code), usd in values.items():
        own[country] += usd
        world[code] += usd
    excels = {(c, k) for (c, k), usd in values.items() if usd / own[c] >= world[k] / total * (1 - 1e-9)}
    fitness, quality = dict.fromkeys(own, 1.0), dict.fromkeys(world, 1.0)
    for _ in range(20):
        new_fitness = {c: sum(quality[k] for k in world if (c, k) in excels) for c in own}
        new_quality = {k: 1 / sum(1 / fitness[c] for c in own if (c, k) in excels) for k in world}
        fitness = {c: f * len(own) / sum(new_fitness.values()) for c, f in new_fitness.items()}
        quality = {k: q * len(world) / sum(new_quality.values()) for k, q in new_quality.items()}
    return {c: (sum((c, k) in excels for k in world), fitness[c]) for c in own}


def test_two_countries_by_hand(spark):
    # x exports both codes, y only the common one: of b, y has more than the world's share and x less.
    rows = [(1, "X", 2014, "a", "Export", 50.0), (2, " x ", 2014, "b", "export", 50.0), (2, " x ", 2014, "b", "export", 50.0),
            (3, "y", 2014, "b", "EXPORT", 100.0), (4, "y", 2014, "a", "Import", 9e9), (5, "y", 2014, "TOTAL", "Export", 9e9),
            (6, None, 2014, "a", "Export", 9e9), (7, "y", None, "a", "Export", 9e9), (8, "y", 2014, "a", "Export", -5.0),
            (9, "y", 2014, "a", "Export", float("nan")), (10, "z", 2015, "a", "Export", 1.0)]
    got = country_fitness_by_year(spark.createDataFrame(rows, SCHEMA))
    # Each country excels in one code that no other excels in, so both are equally fit.
    assert_same_rows(got.collect(), [(2014, "x", 1, 1.0), (2014, "y", 1, 1.0), (2015, "z", 1, 1.0)])


def test_fitness_against_plain_python(spark, small):
    values, seen = defaultdict(lambda: defaultdict(float)), set()
    for r in read_table(spark, small, "trade_records").collect():
        if (r.record_id not in seen and r.country is not None and r.year is not None and r.comm_code != "TOTAL"
                and (r.flow or "").lower() == "export" and r.trade_usd and 0 < r.trade_usd < float("inf")):
            seen.add(r.record_id)
            values[r.year][r.country.strip(" ").replace("İ", "i").lower(), r.comm_code] += r.trade_usd
    got = {(r.year, r.country): (r.n_codes, r.fitness) for r in country_fitness_by_year_job(spark, small).collect()}
    want = {(year, c): found for year, v in values.items() for c, found in _expected(v).items()}
    assert got.keys() == want.keys()
    for key, (n, fitness) in want.items():
        assert got[key] == (n, pytest.approx(fitness, rel=1e-6, abs=1e-12))
    for year in values:
        of_year = [f for (y, _), (_, f) in got.items() if y == year]
        assert sum(of_year) / len(of_year) == pytest.approx(1)

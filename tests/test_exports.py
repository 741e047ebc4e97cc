"""Price index, suggestions and forecasts on small export tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tradelens.plans.competitiveness import export_opportunities
from tradelens.plans.exports import export_price_index, export_transactions
from tradelens.plans.forecasts import export_forecast
from tradelens.sources.tables import read_table

SCHEMA = ("record_id long, country string, year int, comm_code string, flow string, trade_usd double, weight_kg double, "
          "category string")


def _records(spark, rows):
    """Made-up exports from (country, year, code, value, weight)."""
    return spark.createDataFrame([(i, c, y, k, "Export", usd, kg, k and f"of {k}") for i, (c, y, k, usd, kg) in enumerate(rows)], SCHEMA)


def test_price_index_by_hand(spark):
    rows = [("Peru", 2010, "a", 10.0, 10.0), ("peru ", 2010, "b", 40.0, 20.0),
            # a costs twice as much and b the same; c is new, so it tells nothing.
            ("PERU", 2011, "a", 40.0, 20.0), ("Peru", 2011, "b", 20.0, 10.0), ("Peru", 2011, "c", 9.0, 1.0),
            ("Peru", 2012, "a", 20.0, 20.0), ("Peru", 2012, "b", None, 5.0), ("Peru", 2012, "b", 5.0, 0.0),
            # Nothing in 2013, so the index starts anew in 2015.
            ("Peru", 2014, "a", 1.0, 1.0), ("Peru", 2015, "a", 3.0, 1.0), ("Peru", 2015, "TOTAL", 3.0, 1.0)]
    records = _records(spark, rows)
    change = math.sqrt((2 * 10 + 2 * 20) / 50 * 60 / (1 * 20 + 2 * 10))
    want = [("peru", 2011, 2, change, 60 / 50 / change, 100 * change), ("peru", 2012, 1, 0.5, 1.0, 50 * change),
            ("peru", 2015, 1, 3.0, 1.0, 300.0)]
    assert_same_rows(export_price_index(records.union(records)).collect(), want)
    doubled = records.withColumn("weight_kg", F.col("weight_kg") * 2)
    assert_same_rows(export_price_index(doubled).collect(), want)
    assert export_price_index(records.limit(0)).collect() == []


def test_opportunities_by_hand(spark):
    # x excels in b and c (a third of its exports is less than all have in a), y in a and b, z in a, and w alone in d.
    rows = [(c, None, k, 1.0, None) for c, codes in (("x", "abc"), ("y", "ab"), ("z", "a"), ("w", "d")) for k in codes]
    got = export_opportunities(_records(spark, rows)).collect()
    # One country in common out of at most two: a and b are 1/2 close, and so are b and c.
    assert_same_rows(got, [("x", 1, "a", 1.0), ("y", 1, "c", 1.0), ("z", 1, "b", 0.5)])
    assert export_opportunities(_records(spark, rows).limit(0)).collect() == []


def test_forecast_of_few_years(spark):
    rows = [("x", 2014, "a", 100.0, None), ("x", 2015, "a", 100.0, None), ("x", 2016, "a", 70.0, None), ("X", 2016, "a", 5.0, None),
            ("y", 2012, "a", 8.0, None), ("z", 2016, "b", 3.0, None)]
    got = {(r.country, r.year): (r.category, r.forecast_usd, r.actual_usd) for r in export_forecast(_records(spark, rows)).collect()}
    assert got.keys() == {("x", 2016), ("x", 2017), ("y", 2016), ("y", 2017), ("z", 2017)}
    assert got["x", 2016] == ("of a", pytest.approx(100), 75.0)
    assert got["y", 2016] == ("of a", pytest.approx(8), 0.0) and got["z", 2017] == ("of b", pytest.approx(3), None)
    assert 75 <= got["x", 2017][1] <= 100
    assert export_forecast(_records(spark, rows).limit(0)).collect() == []


def test_forecast_knows_nothing_of_its_year_and_beats_the_year_before(spark, data_root):
    records = read_table(spark, os.path.join(data_root, "sf0.1"), "trade_records")
    found = {(r.country, r.category, r.year): r for r in export_forecast(records).collect()}
    latest = min(year for *_, year in found)
    without = export_forecast(records.where(F.col("year") < latest)).where(F.col("year") == latest).collect()
    assert {(r.country, r.category): pytest.approx(r.forecast_usd) for r in without} == {
        (c, k): r.forecast_usd for (c, k, year), r in found.items() if year == latest}
    before = (export_transactions(records, "year", "category").where(F.col("year") == latest - 1)
              .groupBy("country", "category").agg(F.sum("trade_usd").alias("usd")).collect())
    pairs = [(r, b.usd) for b in before if (r := found[b.country, b.category, latest]).actual_usd]
    off = sum(abs(math.log(r.forecast_usd / r.actual_usd)) for r, _ in pairs)
    assert len(pairs) >= 100 and off < 0.9 * sum(abs(math.log(usd / r.actual_usd)) for r, usd in pairs)

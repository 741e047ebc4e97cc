"""Record reports on ten made-up records, with values worked out by hand."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tradelens.plans import record_reports as reports

SCHEMA = ("record_id long, country string, year int, comm_code string, flow string, trade_usd double, weight_kg double, "
          "quantity_name string, quantity double, category string")
NO = "No Quantity"
RECORDS = [
    (1, "A", 2014, "a", "Export", 100.0, 10.0, "kg", 1.0, "x"),
    (1, "A", 2014, "a", "Export", 100.0, 10.0, "kg", 1.0, "x"),          # loaded twice
    (2, "A", 2014, "b", "Import", 50.0, None, NO, None, "y"),
    (3, "A", 2015, "a", "Export", 300.0, 30.0, "kg", 5.0, "x"),
    (4, "A", 2017, "a", "Re-Export", 60.0, 20.0, "kg", None, "x"),
    (5, "B", 2014, "a", "EXPORT", 300.0, 100.0, "kg", 2.0, "x"),
    (6, "B", 2014, "TOTAL", "Export", 450.0, None, NO, None, "all"),
    (7, "b ", 2015, "b", "Import", 5.0, 1.0, "kg", 1.0, "y"),
    (8, None, 2014, "a", "Export", 100.0, 10.0, "kg", 1.0, None),
    (9, "A", None, "a", "Export", 7.0, 1.0, "kg", 1.0, "x"),
    (10, "A", 2014, "a", "Export", None, 4.0, "kg", 1.0, "x"),
]

EXPECTED = {
    "country_value_rank_per_year": [
        (2014, "B", 300.0, 1), (2014, "A", 150.0, 2), (2015, "A", 300.0, 1), (2015, "b ", 5.0, 2), (2017, "A", 60.0, 1)],
    "largest_transactions_per_year": [
        (2014, 1, 5, "B", "EXPORT", "a", 300.0), (2014, 2, 1, "A", "Export", "a", 100.0), (2014, 3, 8, None, "Export", "a", 100.0),
        (2015, 1, 3, "A", "Export", "a", 300.0), (2015, 2, 7, "b ", "Import", "b", 5.0), (2017, 1, 4, "A", "Re-Export", "a", 60.0)],
    "top_commodities_per_country": [
        ("A", 1, "a", 467.0, 4), ("A", 2, "b", 50.0, 1), ("B", 1, "a", 300.0, 1), ("b ", 1, "b", 5.0, 1)],
    # 2017 has no year before it to compare with.
    "year_over_year_growth": [
        ("A", 2014, 150.0, None, None), ("A", 2015, 300.0, 150.0, 1.0), ("A", 2017, 60.0, None, None),
        ("B", 2014, 300.0, None, None), ("b ", 2015, 5.0, None, None)],
    "category_share_by_country_year": [
        ("A", 2014, "x", 100.0, 2 / 3), ("A", 2014, "y", 50.0, 1 / 3), ("A", 2015, "x", 300.0, 1.0), ("A", 2017, "x", 60.0, 1.0),
        ("B", 2014, "x", 300.0, 1.0), ("b ", 2015, "y", 5.0, 1.0)],
    "flow_pivot_by_country_year": [
        ("A", 2014, 100.0, 50.0, 0.0, 0.0, 50.0), ("A", 2015, 300.0, 0.0, 0.0, 0.0, 300.0), ("A", 2017, 0.0, 0.0, 60.0, 0.0, 0.0),
        ("B", 2014, 300.0, 0.0, 0.0, 0.0, 300.0), ("b ", 2015, 0.0, 5.0, 0.0, 0.0, -5.0)],
    "running_export_total_by_country": [("A", 2014, 100.0, 100.0), ("A", 2015, 300.0, 400.0), ("B", 2014, 300.0, 300.0)],
    "reexport_ratio_by_country": [("A", 407.0, 60.0, 60 / 407), ("B", 300.0, 0.0, 0.0)],
    "total_row_reconciliation": [
        ("A", 2014, "Export", None, 100.0, None), ("A", 2014, "Import", None, 50.0, None), ("A", 2015, "Export", None, 300.0, None),
        ("A", 2017, "Re-Export", None, 60.0, None), ("B", 2014, "EXPORT", None, 300.0, None), ("B", 2014, "Export", 450.0, 0.0, 450.0),
        ("b ", 2015, "Import", None, 5.0, None)],
    "active_years_by_country": [("A", 2014, 2017, 3, [2016]), ("B", 2014, 2014, 1, []), ("b ", 2015, 2015, 1, [])],
    "distinct_commodities_per_country": [
        ("A", "Export", 1, 5), ("A", "Import", 1, 1), ("A", "Re-Export", 1, 1), ("B", "EXPORT", 1, 1), ("b ", "Import", 1, 1)],
    "country_spelling_variants": [("b", ["B", "b "], 3)],
    "value_histogram_by_year": [
        (2014, 2, 3, 500.0), (2014, 1, 1, 50.0), (2015, 2, 1, 300.0), (2015, 0, 1, 5.0), (2017, 1, 1, 60.0)],
    "median_value_by_commodity_year": [
        ("a", 2014, 3, 100.0), ("b", 2014, 1, 50.0), ("a", 2015, 1, 300.0), ("b", 2015, 1, 5.0), ("a", 2017, 1, 60.0)],
    "unit_value_by_commodity": [("a", 6, 867.0, 171.0, 867 / 171), ("b", 1, 5.0, 1.0, 5.0)],
    "weight_by_category_year": [
        ("x", 2014, 3, 0, 114.0), ("y", 2014, 1, 1, 0.0), ("x", 2015, 1, 0, 30.0), ("x", 2017, 1, 0, 20.0), ("y", 2015, 1, 0, 1.0)],
    "quantity_unit_profile": [
        ("x", "kg", 6, 1, 1.0), ("y", NO, 1, 1, 0.5), ("y", "kg", 1, 0, 0.5), ("all", NO, 1, 1, 1.0), (None, "kg", 1, 0, 1.0)],
}


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS, SCHEMA)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_by_hand(records, name):
    assert_same_rows(getattr(reports, name)(records).collect(), EXPECTED[name])


def test_share_of_one_country(records):
    assert_same_rows(reports.brazil_share_of_world_exports(records, "a").collect(),
                     [(2014, 100.0, 500.0, 0.2), (2015, 300.0, 300.0, 1.0)])


def test_outliers_of_a_small_group(records):
    # Code a of 2014 has 10, 3 and 10 dollars a kilogram.
    assert_same_rows(reports.unit_value_outliers(records, factor=2.0, min_group=3).collect(), [(5, "a", 2014, 3.0, 10.0, 0.3)])
    assert reports.unit_value_outliers(records, factor=2.0, min_group=4).count() == 0


def test_cube_of_two_records(records):
    got = reports.country_flow_year_cube(records.where("record_id IN (5, 6)")).collect()
    flows = ("EXPORT", "Export")
    assert_same_rows(got, [
        ("", None, None, None, 2), ("country", "B", None, None, 2), ("year", None, None, 2014, 2), ("country,year", "B", None, 2014, 2),
        *[("flow", None, f, None, 1) for f in flows], *[("country,flow", "B", f, None, 1) for f in flows],
        *[("flow,year", None, f, 2014, 1) for f in flows], *[("country,flow,year", "B", f, 2014, 1) for f in flows]])

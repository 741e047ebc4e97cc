"""Hand-checked inputs for the core reports: a clean file, a dirty one, the
comma layout and single-line edge cases.  All lines are made up for the
tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tradelens.operators.aggregates import merge_averages
from tradelens.plans import line_reports as R

CLEAN = [
    "Brazil;2015;1;a;Export;100;1;u;1;live",
    "Brazil;2015;2;b;Import;50;1;u;1;meat",
    "Brazil;2016;1;a;Export;200;1;u;1;live",
    "Brazil;2016;2;b;Export;400;1;u;1;meat",
    "Brazil;2016;3;c;Import;30;1;u;1;grain",
    "Chile;2016;1;a;Export;9000;1;u;1;live",
    "Chile;2014;3;c;Import;5;1;u;1;grain",
    "Peru;2016;3;c;Re-Export;1;1;u;1;grain",
]

# A header, case variants, a leading space, unparsable and odd values, long
# and short lines, a quoted ';', a blank line and an empty year.
DIRTY = [
    "country;year;f2;f3;flow;price;f6;f7;f8;category",
    "Brazil;2016;1;a;Export;100;1;u;1;live",
    "BRAZIL;2016;1;a;EXPORT;300;1;u;1;live",
    " Brazil;2016;1;a;Export;999;1;u;1;live",
    "Brazil;2016;1;a;Import;abc;1;u;1;meat",
    "Brazil;2016;1;a;Import;;1;u;1;meat",
    "Brazil;2016;1;a;Import; 5e2 ;;;;meat",
    "Brazil;2015;1;a;Export;50;1;u;1;meat;extra",
    "Brazil;2015;1;a;Re-Export;40f;1;u;1;meat;;",
    'Brazil;2015;1;"a;b";Export;70;1;u;1;meat',
    "Brazil;2014;1;a;Export",
    "Brazil",
    "",
    "Brazil;;1;a;;10;1;u;1;meat",
    "Brazil;2016;1;a;Export;1,5;1;u;1;meat",
    "Brazil;2016;1;a;Export;inf;1;u;1;meat",
]

COMMA = ["1,2015,x,Brazil,10", "2,2015,x,Brazil,30", "3,2016,x,Brazil,5.5",
         "4,2016,x,BRAZIL,1000", "5,2016,x,Chile,7"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def nan_safe(rows):
    return [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


def test_clean_file(spark):
    df = lines(spark, CLEAN)
    assert sorted_rows(R.brazil_transaction_count(df)) == [("Brazil", 5)]
    assert sorted_rows(R.transactions_per_year(df)) == [("2014", 1), ("2015", 2), ("2016", 5)]
    assert sorted_rows(R.transactions_by_category(df)) == [("grain", 3), ("live", 3), ("meat", 2)]
    assert sorted_rows(R.transactions_by_flow(df)) == [("Export", 4), ("Import", 3), ("Re-Export", 1)]
    assert sorted_rows(R.brazil_transaction_average(df)) == [("2015", 75.0), ("2016", 210.0)]
    assert sorted_rows(R.brazil_export_transaction_average(df)) == [("2015", 100.0), ("2016", 300.0)]
    assert sorted_rows(R.brazil_transaction_min_max(df)) == [("Brazil_2016", 30.0, 400.0)]


def test_dirty_file(spark):
    df = lines(spark, DIRTY)
    assert sorted_rows(R.brazil_transaction_count(df)) == [("BRAZIL", 1), ("Brazil", 12)]
    assert sorted_rows(R.transactions_per_year(df)) == [
        ("", 1), ("2014", 1), ("2015", 3), ("2016", 8), ("year", 1)]
    assert sorted_rows(R.transactions_by_category(df)) == [
        ("1", 1), ("category", 1), ("live", 3), ("meat", 8)]
    assert sorted_rows(R.transactions_by_flow(df)) == [
        ("", 1), ("EXPORT", 1), ("Export", 6), ("Import", 3), ("Re-Export", 1), ('b"', 1), ("flow", 1)]
    assert sorted_rows(R.brazil_transaction_average(df)) == [("", 10.0), ("2015", 40.0), ("2016", 300.0)]
    assert sorted_rows(R.brazil_export_transaction_average(df)) == [("2015", 50.0), ("2016", 200.0)]
    assert sorted_rows(R.brazil_transaction_min_max(df)) == [("Brazil_2016", 100.0, 500.0)]


def test_comma_layout(spark):
    assert sorted_rows(R.layout_average(lines(spark, COMMA))) == [("2015", 20.0), ("2016", 5.5)]


@pytest.mark.parametrize("bad", ["6,2016,x,Chile,abc", "7,2016"])
def test_comma_layout_fails_on_any_bad_line(spark, bad):
    with pytest.raises(Exception, match="malformed"):
        R.layout_average(lines(spark, COMMA + [bad])).collect()


def prices(spark, values, year="2016"):
    return lines(spark, [f"Brazil;{year};1;a;Export;{v};1;u;1;live" for v in values])


def test_trailing_empty_category_is_a_short_line(spark):
    df = lines(spark, ["Brazil;2016;1;a;Export;5;1;u;1;"])
    assert R.brazil_transaction_average(df).count() == 0
    assert R.transactions_by_category(df).count() == 0


def test_only_delimiters_is_a_blank_line(spark):
    assert R.brazil_transaction_count(lines(spark, [";;;"])).count() == 0
    assert sorted_rows(R.transactions_per_year(lines(spark, [";;;", "a;b"]))) == [("b", 1)]


def test_extremes_are_true_values(spark):
    assert sorted_rows(R.brazil_transaction_min_max(prices(spark, ["-5", "-2"]))) == [
        ("Brazil_2016", -5.0, -2.0)]
    assert sorted_rows(R.brazil_transaction_min_max(prices(spark, ["0x1p3", "Infinity", "nan"]))) == [
        ("Brazil_2016", 8.0, math.inf)]


def test_nan_poisons_mean_but_not_extremes(spark):
    df = prices(spark, ["1", "NaN", "3"])
    assert nan_safe(sorted_rows(R.brazil_transaction_average(df))) == [("2016", "NaN")]
    assert sorted_rows(R.brazil_transaction_min_max(df)) == [("Brazil_2016", 1.0, 3.0)]
    assert sorted_rows(R.brazil_transaction_min_max(prices(spark, ["NaN"]))) == [
        ("Brazil_2016", None, None)]


def test_double_precision(spark):
    assert sorted_rows(R.brazil_transaction_average(prices(spark, ["16777217"]))) == [
        ("2016", 16777217.0)]


def test_no_qualifying_row_gives_no_row(spark):
    chile = lines(spark, CLEAN[5:7])
    assert R.brazil_transaction_count(chile).count() == 0
    assert R.brazil_transaction_min_max(chile).count() == 0


def test_dotted_capital_i_matches(spark):
    df = lines(spark, ["BRAZİL;2016", "Brazıl;2016", "Brasil;2016"])
    assert sorted_rows(R.brazil_transaction_count(df)) == [("BRAZİL", 1), ("Brazıl", 1)]


def test_merge_averages_zero_count(spark):
    partials = spark.createDataFrame([("a", 10.0, 1), ("a", 50.0, 3), ("b", 0.0, 0)],
                                     "key string, total double, n long")
    got = sorted_rows(merge_averages(partials, "key").select("key", "avg_price"))
    assert got == [("a", 15.0), ("b", 0.0)]


def test_custom_summary_is_the_recipe_of_the_reports(spark):
    df = lines(spark, CLEAN)
    got = R.custom_summary(df, where=F.col("n_fields") >= 2, key="year",
                           measures=[F.count(F.lit(1)).alias("n_transactions")])
    assert sorted_rows(got) == sorted_rows(R.transactions_per_year(df))


def test_custom_summary_takes_sql_expressions(spark):
    df = lines(spark, CLEAN)
    got = R.custom_summary(df, where="n_fields = 10 AND flow = 'Export'", key="country",
                           measures=["count(*) AS n", "sum(price) AS total"])
    assert sorted_rows(got) == [("Brazil", 3, 700.0), ("Chile", 1, 9000.0)]


def test_exact_decimal_average_is_partition_independent(spark):
    rows = [f"Brazil;2016;1;a;Export;{v};1;u;1;live" for v in ("0.1", "0.2", "0.3", "1e15", "-1e15", "NaN")]
    df = lines(spark, rows)
    one = sorted_rows(R.brazil_transaction_average(df, scale=2))
    many = sorted_rows(R.brazil_transaction_average(df.repartition(5), scale=2))
    assert one == many == [("2016", 0.6 / 5)]
    assert sorted_rows(R.layout_average(lines(spark, COMMA), scale=2)) == [("2015", 20.0), ("2016", 5.5)]


def test_grouped_extremes_ignore_nan(spark):
    from tradelens.operators.aggregates import grouped_max, grouped_min, grouped_range
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("a", -3.0), ("b", float("nan"))],
                               "k string, price double")
    assert sorted_rows(grouped_min(df, "k")) == [("a", -3.0), ("b", None)]
    assert sorted_rows(grouped_max(df, "k")) == [("a", 1.0), ("b", None)]
    assert sorted_rows(grouped_range(df, "k")) == [("a", -3.0, 1.0), ("b", None, None)]

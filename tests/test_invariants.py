"""Laws the reports obey on the real test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tradelens.operators.aggregates import grouped_average, merge_averages
from tradelens.operators.lines import SEMICOLON, parse_lines
from tradelens.plans import line_breakdowns as B
from tradelens.plans import line_quality as Q
from tradelens.plans import line_reports as R
from tradelens.plans import record_reports as D
from tradelens.sources.tables import read_table


def _lines(spark, d):
    return read_table(spark, d, "trade_lines")


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_counts_sum_to_the_rows_they_admit(spark, medium):
    lines = _lines(spark, medium)
    parsed = parse_lines(lines, SEMICOLON, [])
    assert _total(R.transactions_per_year(lines), "n_transactions") == parsed.where("n_fields >= 2").count()
    assert _total(R.transactions_by_flow(lines), "n_transactions") == parsed.where("n_fields >= 5").count()
    assert _total(B.count_by_country(lines), "n_transactions") == lines.count()
    assert _total(Q.field_count_profile(lines), "n_lines") == lines.count()


def test_cross_tabs_roll_up_to_the_single_key_counts(spark, medium):
    lines = _lines(spark, medium)
    by_flow = B.count_by_year_flow(lines).groupBy("flow").agg(F.sum("n_transactions").alias("n"))
    assert sorted(map(tuple, by_flow.collect())) == sorted(map(tuple, R.transactions_by_flow(lines).collect()))
    by_cat = B.count_by_category_flow(lines).groupBy("category").agg(F.sum("n_transactions").alias("n"))
    assert sorted(map(tuple, by_cat.collect())) == sorted(
        map(tuple, R.transactions_by_category(lines).collect()))


def test_all_country_average_restricted_to_brazil(spark, medium):
    lines = _lines(spark, medium)
    per_country = B.yearly_average_by_country(lines).where(F.col("country") == "Brazil")
    only = lines.where(F.substring_index("value", ";", 1) == "Brazil")
    mine = R.brazil_transaction_average(only)
    assert sorted(map(tuple, per_country.select("year", "avg_price").collect())) == sorted(
        map(tuple, mine.collect()))


def test_partial_averages_merge_in_any_grouping(spark, medium):
    clean = B.clean_lines(_lines(spark, medium), ["country", "year"])
    direct = grouped_average(clean, ["country", "year"]).orderBy("country", "year").collect()
    for buckets in (1, 3, 7):
        partials = (clean.withColumn("b", F.abs(F.hash("price")) % buckets)
                    .groupBy("country", "year", "b")
                    .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n")))
        merged = merge_averages(partials, ["country", "year"]).orderBy("country", "year").collect()
        assert len(merged) == len(direct)
        for a, b in zip(direct, merged):
            assert (a.country, a.year) == (b.country, b.year)
            if math.isnan(a.avg_price) or math.isinf(a.avg_price):
                assert repr(a.avg_price) == repr(b.avg_price)
            else:
                assert abs(a.avg_price - b.avg_price) <= 1e-9 * max(1.0, abs(a.avg_price))


def test_repartitioning_changes_nothing(spark, medium):
    lines = _lines(spark, medium)
    one = sorted(map(tuple, B.count_by_country_year(lines).collect()))
    many = sorted(map(tuple, B.count_by_country_year(lines.repartition(13)).collect()))
    assert one == many


def test_dedup_is_idempotent(spark, medium):
    lines = _lines(spark, medium)
    once = Q.dedup_trade_lines(lines)
    assert once.groupBy("file", "offset").count().where("count > 1").count() == 0
    assert once.count() == Q.dedup_trade_lines(once).count()
    records = read_table(spark, medium, "trade_records")
    unique = D.dedup_trade_records(records)
    assert unique.count() == unique.select("record_id").distinct().count()
    assert D.dedup_trade_records(unique).count() == unique.count()


def test_deduplicated_counts_never_exceed_raw(spark, medium):
    out = Q.deduplicated_transactions_per_year(_lines(spark, medium))
    assert out.where("n_transactions > n_raw").count() == 0


def test_quarantine_and_clean_add_up(spark, medium):
    lines = _lines(spark, medium)
    classified = Q.classify_lines(lines)
    assert classified.count() == lines.count()
    clean = classified.where(F.col("reason").isNull()).count()
    assert clean + Q.quarantine_bad_lines(lines).count() == lines.count()


def test_rank_and_share_laws(spark, medium):
    records = read_table(spark, medium, "trade_records")
    shares = D.category_share_by_country_year(records).groupBy("country", "year").agg(
        F.sum("share").alias("s"))
    assert shares.where("s IS NOT NULL AND abs(s - 1) > 1e-9").count() == 0
    rollup = D.value_rollup_category_year(records)
    details = rollup.where("level = 'detail'").groupBy("category").agg(F.sum("n").alias("n"))
    subtotals = rollup.where("level = 'category'").select("category", "n")
    assert sorted(map(tuple, details.collect())) == sorted(map(tuple, subtotals.collect()))
    top = D.top_exporters_per_year(records)
    assert top.groupBy("year").agg(F.max("rank").alias("r")).where("r > 10").count() == 0

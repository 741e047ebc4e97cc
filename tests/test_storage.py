"""Stored tables: the year-partitioned store, the daily year-count merge and
partial averages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows
from tradelens.plans import storage as S
from tradelens.plans.line_reports import transactions_per_year

# Made-up landed lines: an empty year, a year with a leading space, a
# repeated row and a line that is not clean.
LINES = [
    ("Brazil;2016;1;a;Export;100;5;kg;2;live", "f1", 0, "2017-01-01 10:00:00"),
    ("Brazil;2016;1;a;Export;100;5;kg;2;live", "f1", 0, "2017-01-01 10:00:00"),
    ("Chile; 2011;2;b;Import;7;;u;;meat", "f1", 40, "2017-01-01 10:00:00"),
    ("Peru;;3;c;Import;8;x;u;1;grain", "f2", 0, "2017-01-03 09:00:00"),
    ("Peru;2015;3;c;Import;n/a;1;u;1;grain", "f2", 31, "2017-01-03 09:00:00"),
    ("Peru;2015;3;c;Import;9;1;u;1;grain", "f3", 0, "2017-01-05 09:00:00"),
]


def landed(spark, rows=LINES):
    return spark.createDataFrame(rows, "value string, file string, offset long, landed_at string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))


def test_store_round_trip_keeps_year_text(spark, scratch):
    rows = S.trade_store_rows(landed(spark))
    path = os.path.join(scratch, "store")
    S.write_trade_store(rows, path)
    back = S.read_trade_store(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert sorted(r.year for r in back.collect()) == ["", " 2011", "2015", "2016", "2016"]
    assert {r.weight_kg for r in back.collect()} == {5.0, None, 1.0}


def test_store_rerun_replaces_written_years_only(spark, scratch):
    path = os.path.join(scratch, "store")
    S.write_trade_store(S.trade_store_rows(landed(spark)), path)
    S.write_trade_store(S.trade_store_rows(landed(spark, LINES[:1])), path)
    years = sorted(r.year for r in S.read_trade_store(spark, path).collect())
    assert years == ["", " 2011", "2015", "2016"]


def test_year_counts_merge_daily_and_idempotently(spark, scratch):
    root = os.path.join(scratch, "years")
    lines = landed(spark)
    assert S.merge_year_counts(spark, root, lines, through=dt.date(2017, 1, 1)) == 1
    first = {r.year: (r.n_transactions, r.last_landed_date)
             for r in S.year_counts_snapshot(spark, root).collect()}
    assert first == {"2016": (2, dt.date(2017, 1, 1)), " 2011": (1, dt.date(2017, 1, 1))}
    assert S.merge_year_counts(spark, root, lines, through=dt.date(2017, 1, 1)) == 1
    assert S.merge_year_counts(spark, root, lines) == 2
    assert S.merge_year_counts(spark, root, lines) == 2
    final = {r.year: (r.n_transactions, r.last_landed_date)
             for r in S.year_counts_snapshot(spark, root).collect()}
    batch = {r.year: r.n_transactions for r in transactions_per_year(lines).collect()}
    assert {y: n for y, (n, _) in final.items()} == batch
    assert final["2015"] == (2, dt.date(2017, 1, 5))


def test_merge_partials_with_new_lines(spark, scratch):
    partials = spark.createDataFrame(
        [(1, "Brazil", "2016", 300.0, 3, None), (1, "Brazil", "2016", 300.0, 3, None),
         (2, "Chile", "1999", 0.0, 0, None)],
        "batch_id long, country string, year string, total double, n long, written_at timestamp")
    root = os.path.join(scratch, "partials")
    out = S.merge_partials_with_new_lines(spark, partials, landed(spark), root, batch_id=7)
    got = {(r.country, r.year): (r.total, r.n, r.avg_price) for r in out.collect()}
    assert got[("Brazil", "2016")] == (800.0, 8, 100.0)
    assert got[("Chile", "1999")] == (0.0, 0, 0.0)
    assert got[("Chile", " 2011")] == (7.0, 1, 7.0)
    written = spark.read.parquet(f"{root}/partials")
    assert {r.batch_id for r in written.collect()} == {7}


def test_store_backed_average_prunes_years(spark, scratch):
    path = os.path.join(scratch, "store")
    S.write_trade_store(S.trade_store_rows(landed(spark)), path)
    store = S.read_trade_store(spark, path)
    report = S.store_yearly_average(store, "Brazil", years=["2016"])
    text = report._jdf.queryExecution().executedPlan().toString()
    partition_filters = text[text.index("PartitionFilters: ["):]
    assert "2016" in partition_filters[:partition_filters.index("]")]
    assert [tuple(r) for r in report.collect()] == [("2016", 100.0)]


def test_average_from_an_existing_store_reads_no_lines(spark, small, scratch):
    S.partitioned_trade_store_job(spark, small, output=f"{scratch}/store")
    got = S.store_backed_brazil_average_job(spark, f"{scratch}/no-tables", store=f"{scratch}/store")
    assert_same_rows(rows(got), rows(S.store_backed_brazil_average_job(spark, small)))

"""Averages as they were known month by month."""

from __future__ import annotations

import datetime as dt
import math

from tests.conftest import assert_same_rows
from tradelens.plans import revisions
from tradelens.plans.line_reports import brazil_transaction_average
from tradelens.sources.tables import read_table


def _lines(spark, *landed):
    rows = [(f"Brazil;{year};1;x;Export;{value};1;kg;1;c", dt.datetime(2017, month, day, tzinfo=dt.timezone.utc))
            for year, value, month, day in landed]
    return spark.createDataFrame(rows, "value string, landed_at timestamp")


def test_months_by_hand(spark):
    lines = _lines(spark, (2014, 10, 1, 1), (2014, 20, 1, 31), (2014, 60, 3, 1), (2015, 5, 2, 2), (2014, "NaN", 4, 9),
                   (2014, 1, 5, 1), (2014, "n/a", 6, 1))
    got = revisions.average_revisions(revisions.monthly_sums(lines)).collect()
    assert_same_rows(got, [
        ("2014", dt.date(2017, 1, 1), 2, 15.0, None), ("2014", dt.date(2017, 3, 1), 3, 30.0, 15.0),
        ("2014", dt.date(2017, 4, 1), 4, math.nan, 30.0), ("2014", dt.date(2017, 5, 1), 5, math.nan, math.nan),
        ("2015", dt.date(2017, 2, 1), 1, 5.0, None)])


def test_stored_months_are_not_read_again(spark, scratch):
    store = f"{scratch}/sums"
    january, february = [(2014, 10, 1, 1), (2014, 20, 1, 31)], [(2014, 60, 2, 1)]
    assert revisions.add_months(_lines(spark, *january, *february), store).count() == 2
    # February was still going on; January is known from the store, so its lines may be gone.
    later = _lines(spark, *february, (2014, 30, 2, 28), (2015, 1, 3, 1))
    for _ in range(2):
        assert_same_rows(revisions.add_months(later, store).collect(), [
            ("2014", dt.date(2017, 1, 1), 30.0, 2), ("2014", dt.date(2017, 2, 1), 90.0, 2), ("2015", dt.date(2017, 3, 1), 1.0, 1)])
    assert revisions.add_months(later.limit(0), store).count() == 2


def test_last_revision_is_the_average_of_all_lines(spark, small):
    last = {}
    for r in sorted(revisions.brazil_average_revisions_job(spark, small).collect(), key=lambda r: r.as_of):
        last[r.year] = r.avg_price
    assert_same_rows(list(last.items()), brazil_transaction_average(read_table(spark, small, "trade_lines")).collect())

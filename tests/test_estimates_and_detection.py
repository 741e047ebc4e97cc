"""Queries without an exact SQL statement, checked against brute force or
their stated error bounds: approximate distinct counts and quantiles, the
review sample, re-delivered files."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelens.plans import line_quality as Q
from tradelens.plans import record_reports as D
from tradelens.sources.tables import read_table


def test_approx_distinct_within_bounds(spark, medium):
    records = read_table(spark, medium, "trade_records")
    est = D.approx_distinct_commodities_per_country(records)
    exact = (records.where("country IS NOT NULL AND year IS NOT NULL AND comm_code <> 'TOTAL'")
             .groupBy("country", "year").agg(F.countDistinct("comm_code").alias("exact")))
    joined = est.join(exact, ["country", "year"], "full").collect()
    assert joined and all(r.exact is not None and r.n_codes_est is not None for r in joined)
    errors = [abs(r.n_codes_est - r.exact) / r.exact for r in joined]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.9 * len(errors)


def test_approx_quantiles_rank_error(spark, medium):
    records = read_table(spark, medium, "trade_records")
    got = {r.year: r for r in D.approx_value_quantiles_by_year(records).collect()}
    values = {}
    for r in (records.where("year IS NOT NULL AND trade_usd IS NOT NULL AND comm_code <> 'TOTAL'")
              .select("record_id", "year", "trade_usd").distinct().collect()):
        values.setdefault(r.year, []).append(r.trade_usd)
    assert got.keys() == values.keys()
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[year]
        assert row.n == n
        assert vals[0] <= row.p25 <= row.p50 <= row.p75 <= row.p99 <= vals[-1]
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_size_reproducibility_and_containment(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.1"), "trade_lines")
    n = lines.count()
    first = Q.sample_lines_for_review(lines, 0.01, seed=7)
    rows = first.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, Q.sample_lines_for_review(lines, 0.01, seed=7).collect()))
    extra = first.groupBy(*first.columns).count().join(
        lines.groupBy(*first.columns).count().withColumnRenamed("count", "have"), first.columns)
    assert extra.where("count > have").count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(rows, "value string, file string, offset long, landed_at string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))


def test_resent_files_against_brute_force(spark):
    # Made-up files: b repeats a (one of a's rows stored twice), c repeats a
    # but landed earlier than b, d has a subset of a, e equals a's text at
    # other offsets, f and g share content and landing time.
    a = [("x;1", 0), ("y;2", 4)]
    rows = []
    for name, content, ts in [("a", a, "2017-01-01"), ("b", a + a[:1], "2017-01-03"),
                              ("c", a, "2017-01-02"), ("d", a[:1], "2017-01-04"),
                              ("e", [("x;1", 1), ("y;2", 5)], "2017-01-05"),
                              ("g", [("z", 0)], "2017-01-06"), ("f", [("z", 0)], "2017-01-06")]:
        rows += [(v, name, o, ts) for v, o in content]
    df = _lines(spark, rows)
    got = sorted((r.file, r.original_file, r.n_lines) for r in Q.resent_file_detection(df).collect())
    contents = {}
    for v, name, o, ts in rows:
        contents.setdefault(name, [set(), ts])[0].add((o, v))
    expected = []
    for name, (content, ts) in contents.items():
        same = sorted((t, other) for other, (c, t) in contents.items() if c == content)
        if same[0][1] != name:
            expected.append((name, same[0][1], len(content)))
    assert got == sorted(expected) == [("b", "a", 2), ("c", "a", 2), ("g", "f", 1)]


def test_duplicate_lines_brute_force(spark):
    rows = [("x", "a", 0), ("x", "a", 0), ("x", "b", 0), ("", "a", 9), ("", "c", 0), ("y", "a", 3)]
    df = _lines(spark, [(v, f, o, "2017-01-01") for v, f, o in rows])
    got = sorted(map(tuple, Q.duplicate_line_report(df).collect()))
    assert got == [("", 2, 2), ("x", 3, 2)]


_file_contents = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["x;1", "y;2", "z"])),
                          min_size=1, max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([c for c in "abcdefg"]), st.integers(1, 3), _file_contents),
                min_size=1, max_size=7, unique_by=lambda f: f[0]),
       st.data())
def test_resent_files_property(spark, files, data):
    # Made-up files: a file reuses another's content when told to, and some
    # rows are stored twice.
    rows, contents = [], {}
    for name, day, content in files:
        if contents and data.draw(st.booleans()):
            content = sorted(data.draw(st.sampled_from(sorted(contents.values()))))
        by_offset = {}
        for offset, value in content:
            by_offset.setdefault(offset, value)
        contents[name] = frozenset(by_offset.items())
        stamp = f"2017-01-0{day}"
        for offset, value in by_offset.items():
            rows.append((value, name, offset, stamp))
        if by_offset and data.draw(st.booleans()):
            rows.append(rows[-1])
    got = sorted((r.file, r.original_file, r.n_lines) for r in Q.resent_file_detection(_lines(spark, rows)).collect())
    landed = {name: f"2017-01-0{day}" for name, day, _ in files}
    expected = []
    for name, content in contents.items():
        same = sorted((landed[o], o) for o, c in contents.items() if c == content)
        if same[0][1] != name:
            expected.append((name, same[0][1], len(content)))
    assert got == sorted(expected)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(1, 3),
                          st.lists(st.sampled_from(["B;2015;x", "B;2016", "B", "C;2015;;"]),
                                   min_size=1, max_size=4)),
                min_size=1, max_size=5, unique_by=lambda f: f[0]),
       st.data())
def test_deduplicated_year_counts_property(spark, files, data):
    # Made-up files; some repeat another file's lines, some rows are stored twice.
    rows, contents, landed = [], {}, {}
    for name, day, lines_ in files:
        if contents and data.draw(st.booleans()):
            lines_ = [v for _, v in sorted(data.draw(st.sampled_from(sorted(contents.values()))))]
        content = frozenset(enumerate(lines_))
        contents[name], landed[name] = content, f"2017-01-0{day}"
        for offset, value in content:
            rows.append((value, name, offset, landed[name]))
            if data.draw(st.booleans()):
                rows.append((value, name, offset, landed[name]))
    resent = {n for n, c in contents.items()
              if sorted((landed[o], o) for o, k in contents.items() if k == c)[0][1] != n}

    def year(value):
        parts = value.split(";")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        return parts[1] if len(parts) >= 2 else None

    expected = {}
    for value, name, _, _ in rows:
        if year(value) is not None:
            expected.setdefault(year(value), [0, 0])[1] += 1
    for name, content in contents.items():
        if name not in resent:
            for _, value in content:
                if year(value) is not None:
                    expected[year(value)][0] += 1
    got = {r.year: [r.n_transactions, r.n_raw]
           for r in Q.deduplicated_transactions_per_year(_lines(spark, rows)).collect()}
    assert got == expected


def test_files_delivered_several_times(spark):
    # Made up: b and c repeat a, with a line stored twice; d has other text of equal length, e another order, f a null line.
    lines = [("a", 0, "x;1", 1), ("a", 4, "y;2", 1), ("b", 0, "x;1", 3), ("b", 4, "y;2", 3), ("b", 4, "y;2", 3), ("c", 0, "x;1", 2),
             ("c", 4, "y;2", 2), ("d", 0, "x;1", 4), ("d", 4, "z;2", 4), ("e", 0, "y;2", 5), ("e", 4, "x;1", 5), ("f", 0, None, 6),
             ("g", 0, None, 7)]
    table = spark.createDataFrame(lines, "file string, offset long, value string, landed_at int")
    assert sorted(map(tuple, Q.resent_file_detection(table).collect())) == [("b", 3, "a", 2), ("c", 2, "a", 2), ("g", 7, "f", 1)]
    assert Q.resent_file_detection(table.limit(0)).collect() == []
    got = Q.deduplicated_transactions_per_year(table)
    assert sorted(map(tuple, got.collect())) == [("1", 3, 5), ("2", 3, 6)]


def test_files_without_name_or_delivery_time(spark):
    # Made up: a has no delivery time and counts as the earliest; the nameless file is first of its content, so z repeats none.
    lines = [("b", 0, "x;1", 1), ("a", 0, "x;1", None), (None, 0, "y;2", 1), ("z", 0, "y;2", 2), ("h", None, "w", 1), ("i", None, "w", 1)]
    table = spark.createDataFrame(lines, "file string, offset long, value string, landed_at int")
    assert sorted(map(tuple, Q.resent_file_detection(table).collect())) == [("b", 1, "a", 1), ("i", 1, "h", 1)]


def test_lines_of_repeated_files_are_picked_where_they_are_read(spark, small):
    table = read_table(spark, small, "trade_lines")
    plan = Q.resent_file_detection(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("trade_lines.parquet") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

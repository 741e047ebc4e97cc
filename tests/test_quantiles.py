"""The distributed exact median against Python's statistics.median."""

from __future__ import annotations

import random
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelens.operators.quantiles import exact_median


@pytest.mark.parametrize("hot_size", [2000, 2001])
def test_exact_median_skewed_groups(spark, hot_size):
    rng = random.Random(hot_size)
    # One group holds nearly every row and spans every partition; ties,
    # single-row and two-row groups and NULL values are mixed in.
    rows = [("hot", 1, float(rng.randint(-30, 30))) for _ in range(hot_size)]
    rows += [("two", 1, 1.0), ("two", 1, 4.0), ("one", 2, 7.5), ("one", 2, None),
             ("ties", 3, 5.0), ("ties", 3, 5.0), ("ties", 3, 5.0)]
    df = spark.createDataFrame(rows, "k string, g int, v double")
    got = {(r.k, r.g): (r.n, r.m) for r in exact_median(df, ["k", "g"], "v", "m", partitions=5).collect()}
    expected = {}
    for k, g, v in rows:
        if v is not None:
            expected.setdefault((k, g), []).append(v)
    assert got == {key: (len(vals), statistics.median(vals)) for key, vals in expected.items()}


def test_one_repeated_value_is_spread_over_partitions(spark):
    from pyspark.sql import functions as F
    rows = [("hot", 5.0)] * 3000 + [("hot", 9.0)] * 1001 + [("cold", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.m) for r in exact_median(df, ["k"], "v", "m", partitions=6).collect()}
    assert got == {"hot": (4001, 5.0), "cold": (1, 1.0)}
    spread = (df.withColumn("_t", F.xxhash64(F.monotonically_increasing_id()))
              .repartitionByRange(6, "k", "v", "_t").groupBy(F.spark_partition_id()).count())
    assert spread.where("count > 2000").count() == 0



@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-5, 5).map(float)), min_size=1, max_size=80),
       st.integers(1, 9))
def test_exact_median_property(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.m) for r in exact_median(df, ["k"], "v", "m", partitions=partitions).collect()}
    expected = {}
    for k, v in rows:
        expected.setdefault(k, []).append(v)
    assert got == {k: (len(vals), statistics.median(vals)) for k, vals in expected.items()}


def test_median_needs_no_reused_exchange_and_keeps_null_keys(spark):
    rows = [(None if i % 3 == 0 else i % 3, float(i * 7 % 101)) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v double")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.k: r["median"] for r in exact_median(df, ["k"], "v").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = {r.k: r.m for r in df.groupBy("k").agg({"v": "median"}).toDF("k", "m").collect()}
    assert got == want

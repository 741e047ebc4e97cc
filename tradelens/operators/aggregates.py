"""Grouped aggregates.  All are declarative, so Spark aggregates partially
on the map side and shuffles one small record per group and task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions import safe_mean

Keys = str | Column | Sequence[str | Column]


def _keys(key: Keys) -> list:
    return [key] if isinstance(key, (str, Column)) else list(key)


def grouped_count(df: DataFrame, key: Keys, name: str = "n_transactions") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(name))


def exact_mean(value: Column | str, scale: int) -> Column:
    """Mean whose sum is exact and independent of row order: values are
    summed as decimals with ``scale`` fractional digits.  NaN, Infinity and
    values that do not fit are left out of both the sum and the count."""
    value = F.col(value) if isinstance(value, str) else value
    exact = value.try_cast(T.DecimalType(38, scale))
    return (F.sum(exact) / F.count(exact)).cast("double")


def grouped_average(df: DataFrame, key: Keys, value: str = "price",
                    name: str = "avg_price", with_count: str | None = None,
                    scale: int | None = None) -> DataFrame:
    """Mean of ``value`` per key in double precision; a NaN makes the
    group's mean NaN.  ``with_count`` adds the number of rows.  With
    ``scale`` the sum is exact (see :func:`exact_mean`), so results do not
    depend on how rows were partitioned."""
    measures = [(F.avg(value) if scale is None else exact_mean(value, scale)).alias(name)]
    if with_count:
        measures.insert(0, F.count(F.lit(1)).alias(with_count))
    return df.groupBy(*_keys(key)).agg(*measures)


def non_nan(value: Column | str) -> Column:
    """``value`` with NaN turned into NULL, so min and max ignore it."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(value), value)


def range_measures(value: str = "price", low: str = "min_price",
                   high: str = "max_price") -> list[Column]:
    """Smallest and largest value ignoring NaN (NULL when only NaN)."""
    return [F.min(non_nan(value)).alias(low), F.max(non_nan(value)).alias(high)]


def grouped_min(df: DataFrame, key: Keys, value: str = "price", name: str = "min_price") -> DataFrame:
    """Smallest value per key, ignoring NaN (NULL when only NaN)."""
    return df.groupBy(*_keys(key)).agg(F.min(non_nan(value)).alias(name))


def grouped_max(df: DataFrame, key: Keys, value: str = "price", name: str = "max_price") -> DataFrame:
    """Largest value per key, ignoring NaN (NULL when only NaN)."""
    return df.groupBy(*_keys(key)).agg(F.max(non_nan(value)).alias(name))


def grouped_range(df: DataFrame, key: Keys, value: str = "price") -> DataFrame:
    """Smallest and largest value per key, ignoring NaN, in one pass."""
    return df.groupBy(*_keys(key)).agg(*range_measures(value))


def merge_averages(partials: DataFrame, key: Keys, total: str = "total",
                   n: str = "n") -> DataFrame:
    """Combine partial (sum, count) records into one average per key.

    Sums and counts are added in any order or grouping; the average is
    ``total / n``, or 0.0 when ``n`` is 0.
    """
    return (partials.groupBy(*_keys(key))
            .agg(F.sum(total).alias("total"), F.sum(n).alias("n"))
            .withColumn("avg_price", safe_mean("total", "n")))


def summarize(df: DataFrame, where: Column | str | None, key: Keys,
              measures: Sequence[Column | str]) -> DataFrame:
    """A user-defined report: a row filter, a grouping key and measures.

    Every report in this library is an instance of this recipe; for
    example the Brazil count is ``summarize(parsed, equals_ignore_case(
    "country", "Brazil"), "country", [F.count("*")])``.  The filter and the
    measures may also be SQL expression strings, such as
    ``"n_fields = 10 AND price > 1000"`` and ``"avg(price) AS avg_price"``.
    """
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    return df.groupBy(*_keys(key)).agg(
        *[F.expr(m) if isinstance(m, str) else m for m in measures])

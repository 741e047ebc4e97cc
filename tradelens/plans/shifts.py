"""The year in which a country's level of trade shifted most clearly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import finite
from tradelens.functions.text import country_name
from tradelens.operators.dedup import unique_records
from tradelens.plans.jobs import table_job

#: Years that each side of a break has at least.
SIDE = 3
#: Misfits that differ by less, relative to each other, count as equal.
EQUAL = 1e-9


def yearly_levels(records: DataFrame) -> DataFrame:
    """country, year and level: the natural logarithm of the year's traded value."""
    rows = records.where(F.col("country").isNotNull() & F.col("year").isNotNull() & (F.col("comm_code") != "TOTAL")
                         & finite("trade_usd") & (F.col("trade_usd") > 0))
    return (unique_records(rows, "country", "year", "trade_usd")
            .groupBy(country_name("country").alias("country"), "year").agg(F.ln(F.sum("trade_usd")).alias("level")))


def trade_level_shifts(records: DataFrame) -> DataFrame:
    """One row per country with six or more unequal yearly levels.

    A break parts the years into those before it and those from it on, each with a
    level of its own; ``shift_year`` is the break that fits best, the earliest of
    equally good ones.  ``usd_before`` and ``usd_after`` are the typical yearly
    values, and ``explained`` is the part of the levels' variation that the break
    accounts for.  All breaks are judged from running sums over a country's years.
    """
    country = Window.partitionBy("country")
    before = country.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # Levels are taken from their mean, or small misfits would drown in the sums of squares.
    years = (yearly_levels(records).withColumn("mean", F.avg("level").over(country))
             .withColumn("d", F.col("level") - F.col("mean"))
             .withColumns({"n": F.count("*").over(country), "total": F.sum("d").over(country),
                           "squares": F.sum(F.col("d") * F.col("d")).over(country),
                           "equal": F.min("level").over(country) == F.max("level").over(country),
                           "n_before": F.count("*").over(before), "before": F.sum("d").over(before)}))
    breaks = years.where((F.col("n_before") >= SIDE) & (F.col("n") - F.col("n_before") >= SIDE) & ~F.col("equal"))
    n_after, after = F.col("n") - F.col("n_before"), F.col("total") - F.col("before")
    fit = F.col("before") * F.col("before") / F.col("n_before") + after * after / n_after
    breaks = breaks.select(
        "country", "year", "squares", F.greatest(F.col("squares") - fit, F.lit(0.0)).alias("misfit"),
        F.exp(F.col("mean") + F.col("before") / F.col("n_before")).alias("usd_before"),
        F.exp(F.col("mean") + after / n_after).alias("usd_after"))
    good = breaks.withColumn("best", F.min("misfit").over(country)).where(F.col("misfit") <= F.col("best") * (1 + EQUAL))
    first = F.min(F.struct("year", "usd_before", "usd_after", (1 - F.col("misfit") / F.col("squares")).alias("explained")))
    return good.groupBy("country").agg(first.alias("first")).select(
        "country", F.col("first.year").alias("shift_year"), "first.usd_before", "first.usd_after", "first.explained")


trade_level_shifts_job = table_job(trade_level_shifts, "trade_records")

#: The same breaks, each judged over the levels themselves.
TRADE_LEVEL_SHIFTS_SQL = """
WITH r AS (SELECT DISTINCT record_id, replace(trim(country, ' '), 'İ', 'i') AS country, year, trade_usd FROM trade_records
           WHERE country IS NOT NULL AND year IS NOT NULL AND comm_code <> 'TOTAL' AND isfinite(trade_usd) AND trade_usd > 0),
     l AS (SELECT lower(country) AS country, year, ln(sum(trade_usd)) AS level FROM r GROUP BY 1, 2),
     b AS (SELECT a.country, a.year AS b, count(*) FILTER (WHERE o.year < a.year) AS n1,
                  count(*) FILTER (WHERE o.year >= a.year) AS n2, avg(o.level) FILTER (WHERE o.year < a.year) AS m1,
                  avg(o.level) FILTER (WHERE o.year >= a.year) AS m2,
                  coalesce(var_pop(o.level) FILTER (WHERE o.year < a.year) * n1, 0) + var_pop(o.level)
                      FILTER (WHERE o.year >= a.year) * n2 AS misfit,
                  var_pop(o.level) * count(*) AS total, min(o.level) = max(o.level) AS equal
           FROM l a JOIN l o ON a.country = o.country GROUP BY 1, 2),
     g AS (SELECT *, min(misfit) OVER (PARTITION BY country) AS best FROM b WHERE n1 >= 3 AND n2 >= 3 AND NOT equal)
SELECT country, b AS shift_year, exp(m1) AS usd_before, exp(m2) AS usd_after, 1 - misfit / total AS explained
FROM g WHERE misfit <= best * (1 + 1e-9) QUALIFY row_number() OVER (PARTITION BY country ORDER BY b) = 1
"""

"""Exports of countries, and how far their growth comes from prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import equals_ignore_case
from tradelens.functions.numbers import finite
from tradelens.functions.text import country_name
from tradelens.operators.dedup import unique_records
from tradelens.plans import duckdb_sql as sql
from tradelens.plans.jobs import table_job


def export_transactions(records: DataFrame, *columns: str) -> DataFrame:
    """country, the given columns and trade_usd of each export of a commodity.

    Records loaded twice count once, countries have one spelling, and values are
    finite and above 0.  Rows that lack the country or one of the columns are left
    out, as are totals over commodities.
    """
    rows = records.where(equals_ignore_case("flow", "Export") & (F.col("comm_code") != "TOTAL")
                         & finite("trade_usd") & (F.col("trade_usd") > 0))
    for column in ("country", *columns):
        rows = rows.where(F.col(column).isNotNull())
    return (unique_records(rows, "country", *columns, "trade_usd")
            .select(country_name("country").alias("country"), *columns, "trade_usd"))


def export_price_index(records: DataFrame) -> DataFrame:
    """Per country and year, the growth of exports split into price and volume.

    Each year is compared with the calendar year before, over the ``n_codes``
    commodities exported in both.  ``price_change`` is what the goods cost more per
    kilogram: the geometric mean of the change weighted by the earlier and by the
    later year's amounts.  ``volume_change`` is the rest of the growth.
    ``price_index`` chains the changes from 100, anew after a year without any.
    """
    weighed = records.where(finite("weight_kg") & (F.col("weight_kg") > 0))
    yearly = (export_transactions(weighed, "year", "comm_code", "weight_kg").groupBy("country", "comm_code", "year")
              .agg(F.sum("trade_usd").alias("usd"), F.sum("weight_kg").alias("kg")))
    last = F.lag(F.struct("year", "usd", "kg")).over(Window.partitionBy("country", "comm_code").orderBy("year"))
    both = yearly.withColumn("last", last).where(F.col("last.year") == F.col("year") - 1)
    now_at_last_amounts = F.sum(F.col("usd") / F.col("kg") * F.col("last.kg"))
    last_at_new_amounts = F.sum(F.col("last.usd") / F.col("last.kg") * F.col("kg"))
    changes = both.groupBy("country", "year").agg(
        F.count("*").alias("n_codes"),
        F.sqrt(now_at_last_amounts / F.sum("last.usd") * (F.sum("usd") / last_at_new_amounts)).alias("price_change"),
        (F.sum("usd") / F.sum("last.usd")).alias("growth"))
    # Years of an unbroken run are all as far from their row numbers.
    run = F.col("year") - F.row_number().over(Window.partitionBy("country").orderBy("year"))
    chained = F.sum(F.ln("price_change")).over(Window.partitionBy("country", "run").orderBy("year"))
    return changes.withColumn("run", run).select(
        "country", "year", "n_codes", "price_change", (F.col("growth") / F.col("price_change")).alias("volume_change"),
        (100 * F.exp(chained)).alias("price_index"))


export_price_index_job = table_job(export_price_index, "trade_records")


def export_transactions_sql(*columns: str, where: str = "true") -> str:
    """What :func:`export_transactions` returns, and record_id, in DuckDB SQL."""
    known = " AND ".join(f"{c} IS NOT NULL" for c in ("country", *columns))
    return f"""SELECT * REPLACE (lower(replace(trim(country, ' '), 'İ', 'i')) AS country)
    FROM (SELECT DISTINCT record_id, country, trade_usd{''.join(f', {c}' for c in columns)} FROM trade_records
          WHERE {sql.ieq('flow', 'Export')} AND comm_code <> 'TOTAL' AND isfinite(trade_usd) AND trade_usd > 0
            AND {known} AND {where})"""


EXPORT_PRICE_INDEX_SQL = f"""
WITH y AS (SELECT country, year, comm_code, sum(trade_usd) AS v, sum(weight_kg) AS w, v / w AS p
           FROM ({export_transactions_sql('year', 'comm_code', 'weight_kg', where='isfinite(weight_kg) AND weight_kg > 0')})
           GROUP BY ALL),
     c AS (SELECT b.country, b.year, count(*) AS n_codes, sqrt(sum(b.p * a.w) / sum(a.p * a.w) * sum(b.p * b.w) / sum(a.p * b.w)) AS price_change,
                  sum(b.v) / sum(a.v) / price_change AS volume_change
           FROM y a JOIN y b ON a.country = b.country AND a.comm_code = b.comm_code AND b.year = a.year + 1 GROUP BY ALL)
SELECT *, 100 * (SELECT product(o.price_change) FROM c o WHERE o.country = c.country AND o.year <= c.year AND o.year > coalesce(
           (SELECT max(g.year) FROM (SELECT country, year - 1 AS year FROM c) g WHERE g.country = c.country AND g.year < c.year
            AND NOT EXISTS (FROM c h WHERE h.country = g.country AND h.year = g.year)), -1000000)) AS price_index
FROM c
"""

"""How competitive countries are, from what they export more than the world does."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.plans.exports import export_transactions, export_transactions_sql
from tradelens.plans.jobs import table_job

ROUNDS = 20
#: Shares that differ by less, relative to each other, count as equal.
EQUAL = 1e-9
#: Codes suggested to a country, and the parts in which all codes are compared.
SUGGESTED, CODE_PARTS = 10, 32


def export_specialities(records: DataFrame) -> DataFrame:
    """year, country and comm_code of what a country excels in: codes whose share of
    its exports is at least their share of all countries' exports of that year.

    Sums are taken per country and code first, so the totals are computed over at
    most countries times codes rows a year, however many records there are.
    """
    return _specialities(export_transactions(records, "year", "comm_code"), "year")


def _specialities(exports: DataFrame, *period: str) -> DataFrame:
    """The columns of the period, country and comm_code of what countries excel in during it."""
    value = exports.groupBy(*period, "country", "comm_code").agg(F.sum("trade_usd").alias("usd"))

    def total(*keys: str):
        return F.sum("usd").over(Window.partitionBy(*keys))
    # Without a period, the total over all countries is a sum of few rows: one per country and code.
    shares = (value.withColumn("of_code", total(*period, "comm_code")).withColumn("of_country", total(*period, "country"))
              .withColumn("of_all", total(*period)))
    own, world = F.col("usd") / F.col("of_country"), F.col("of_code") / F.col("of_all")
    return shares.where(own >= world * (1 - EQUAL)).select(*period, "country", "comm_code")


def _fitness(excels: pd.DataFrame) -> pd.DataFrame:
    """Fitness of one year's countries: a country is fit when it excels in codes of
    high quality, and a code has quality when no unfit country excels in it."""
    country, countries = pd.factorize(excels["country"])
    code, codes = pd.factorize(excels["comm_code"])
    fitness, quality = np.ones(len(countries)), np.ones(len(codes))
    for _ in range(ROUNDS):
        fitness, quality = (np.bincount(country, quality[code]), 1 / np.bincount(code, 1 / fitness[country]))
        fitness, quality = fitness / fitness.mean(), quality / quality.mean()
    return pd.DataFrame({"year": excels["year"].iloc[0], "country": countries, "n_codes": np.bincount(country),
                         "fitness": fitness})


def country_fitness_by_year(records: DataFrame) -> DataFrame:
    """Per year and country: the codes it excels in and its fitness, 1 on average.

    The rounds depend on one another but years do not, so each year is one group.
    A group holds a row per country and code at most, not the year's records.
    """
    return (export_specialities(records).groupBy("year")
            .applyInPandas(_fitness, "year int, country string, n_codes long, fitness double"))


country_fitness_by_year_job = table_job(country_fitness_by_year, "trade_records")


def _fits(part: pa.Table, excels: pa.Table) -> pa.Table:
    """How well each code of ``part`` fits the countries that do not excel in it yet."""
    country, code = (excels[c].combine_chunks().dictionary_encode() for c in ("country", "comm_code"))
    table = np.zeros((len(country.dictionary), len(code.dictionary)))
    table[country.indices.to_numpy(), code.indices.to_numpy()] = 1
    own = np.flatnonzero(pc.is_in(code.dictionary, part["comm_code"].combine_chunks()).to_numpy(zero_copy_only=False))
    n = table.sum(axis=0)
    close = table[:, own].T @ table / np.maximum(n[own][:, None], n)
    close[np.arange(len(own)), own] = 0
    of_all = close.sum(axis=1, keepdims=True)
    fit = close @ table.T / np.where(of_all > 0, of_all, 1)
    at, who = np.nonzero((fit > 0) & (table[:, own].T == 0))
    return pa.table({"country": country.dictionary.take(pa.array(who)), "comm_code": code.dictionary.take(pa.array(own[at])),
                     "fit": fit[at, who]})


def export_opportunities(records: DataFrame) -> DataFrame:
    """The ten codes that fit each country best among those it does not excel in.

    Two codes are close when the countries that excel in one excel in the other too.
    ``fit`` is the part of a code's closeness to all others that falls on what the
    country excels in already.  Codes are compared in parts, each with the whole
    table of who excels in what: a row per country and code at most.
    """
    excels = _specialities(export_transactions(records, "comm_code"))
    part = F.pmod(F.xxhash64("comm_code"), F.lit(CODE_PARTS)).cast("int")
    everywhere = excels.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CODE_PARTS - 1))))
    fits = (excels.withColumn("part", part).groupBy("part").cogroup(everywhere.groupBy("part"))
            .applyInArrow(_fits, "country string, comm_code string, fit double")
            .withColumn("fit", F.round("fit", 9)).where("fit > 0"))
    best = Window.partitionBy("country").orderBy(F.desc("fit"), "comm_code")
    return fits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTED).select(
        "country", "rank", "comm_code", "fit")


export_opportunities_job = table_job(export_opportunities, "trade_records")

#: The same suggestions, from all pairs of codes.
EXPORT_OPPORTUNITIES_SQL = f"""
WITH v AS (SELECT country, comm_code, sum(trade_usd) AS usd FROM ({export_transactions_sql('comm_code')}) GROUP BY ALL),
     e AS (SELECT country, comm_code AS k, count(*) OVER (PARTITION BY comm_code) AS n
           FROM (FROM v QUALIFY usd / sum(usd) OVER (PARTITION BY country)
                 >= sum(usd) OVER (PARTITION BY comm_code) / sum(usd) OVER () * (1 - 1e-9))),
     c AS (SELECT a.k, b.k AS other, count(*) / greatest(any_value(a.n), any_value(b.n)) AS close
           FROM e a JOIN e b ON a.country = b.country AND a.k <> b.k GROUP BY ALL),
     t AS (SELECT k, sum(close) AS of_all FROM c GROUP BY k),
     f AS (SELECT e.country, c.k, round(sum(c.close) / any_value(t.of_all), 9) AS fit
           FROM e JOIN c ON e.k = c.other JOIN t ON t.k = c.k GROUP BY ALL)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY fit DESC, k) AS rank, k AS comm_code, fit
FROM f ANTI JOIN e ON f.country = e.country AND f.k = e.k WHERE fit > 0 QUALIFY rank <= 10
"""

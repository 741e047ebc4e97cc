"""Reports over landed semicolon lines for every country, year, flow and
category at once, with the same row rules as the core reports.

All keys are kept as written: untrimmed and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.aggregates import grouped_count, range_measures
from tradelens.operators.lines import (
    SEMICOLON,
    first_field,
    parse_lines,
    with_exact_fields,
    with_min_fields,
    with_valid_number,
)
from tradelens.plans import duckdb_sql as sql
from tradelens.plans.jobs import table_job


def clean_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Lines with exactly ten fields whose value parses, with ``columns``."""
    parsed = parse_lines(lines, SEMICOLON, sorted(set(columns) | {"price"}))
    return with_valid_number(with_exact_fields(parsed, 10))


def count_by_country(lines: DataFrame) -> DataFrame:
    """Lines per text before the first ';' (every line, blank ones too)."""
    return grouped_count(lines.select(first_field("value").alias("country")), "country")


def count_by_country_year(lines: DataFrame) -> DataFrame:
    """Lines per (first, second) field over lines with two or more fields."""
    parsed = parse_lines(lines, SEMICOLON, ["country", "year"])
    return grouped_count(with_min_fields(parsed, 2), ["country", "year"])


def count_by_year_flow(lines: DataFrame) -> DataFrame:
    """Lines per (second, fifth) field over lines with five or more fields."""
    parsed = parse_lines(lines, SEMICOLON, ["year", "flow"])
    return grouped_count(with_min_fields(parsed, 5), ["year", "flow"])


def count_by_category_flow(lines: DataFrame) -> DataFrame:
    """Lines per (tenth, fifth) field over lines with ten or more fields."""
    parsed = parse_lines(lines, SEMICOLON, ["category", "flow"])
    return grouped_count(with_min_fields(parsed, 10), ["category", "flow"])


def yearly_average_by_country(lines: DataFrame) -> DataFrame:
    """Row count and mean value per (country, year) over clean lines."""
    return (clean_lines(lines, ["country", "year"])
            .groupBy("country", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price")))


def yearly_flow_average_by_country(lines: DataFrame) -> DataFrame:
    """Row count and mean value per (country, flow, year) over lines with ten
    or more fields whose value parses."""
    parsed = parse_lines(lines, SEMICOLON, ["country", "flow", "year", "price"])
    return (with_valid_number(with_min_fields(parsed, 10))
            .groupBy("country", "flow", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price")))


def price_range_by_country_year(lines: DataFrame) -> DataFrame:
    """Smallest and largest value per (country, year), NaN ignored."""
    return (clean_lines(lines, ["country", "year"])
            .groupBy("country", "year").agg(*range_measures("price"))
            .select("country", "year", F.concat_ws("_", "country", "year").alias("label"),
                    "min_price", "max_price"))


def total_value_by_country_year(lines: DataFrame) -> DataFrame:
    """Row count and summed value per (country, year) over clean lines."""
    return (clean_lines(lines, ["country", "year"])
            .groupBy("country", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total_usd")))


def price_stats_by_category(lines: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation and extremes of finite values
    per category over lines with exactly ten fields."""
    finite = clean_lines(lines, ["category"]).where(
        ~F.isnan("price") & (F.abs("price") != float("inf")))
    return finite.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


count_by_country_job = table_job(count_by_country, "trade_lines")
count_by_country_year_job = table_job(count_by_country_year, "trade_lines")
count_by_year_flow_job = table_job(count_by_year_flow, "trade_lines")
count_by_category_flow_job = table_job(count_by_category_flow, "trade_lines")
yearly_average_by_country_job = table_job(yearly_average_by_country, "trade_lines")
yearly_flow_average_by_country_job = table_job(yearly_flow_average_by_country, "trade_lines")
price_range_by_country_year_job = table_job(price_range_by_country_year, "trade_lines")
total_value_by_country_year_job = table_job(total_value_by_country_year, "trade_lines")
price_stats_by_category_job = table_job(price_stats_by_category, "trade_lines")


# ---------------------------------------------------------------- DuckDB restatements

_F = f"(SELECT {sql.fields()} AS f FROM trade_lines)"
_CLEAN = f"({sql.PARSED_LINES}) WHERE n = 10 AND price IS NOT NULL"

COUNT_BY_COUNTRY_SQL = """
SELECT split_part(value, ';', 1) AS country, count(*) AS n_transactions FROM trade_lines GROUP BY 1
"""

COUNT_BY_COUNTRY_YEAR_SQL = f"""
SELECT f[1] AS country, f[2] AS year, count(*) AS n_transactions FROM {_F} WHERE len(f) >= 2 GROUP BY 1, 2
"""

COUNT_BY_YEAR_FLOW_SQL = f"""
SELECT f[2] AS year, f[5] AS flow, count(*) AS n_transactions FROM {_F} WHERE len(f) >= 5 GROUP BY 1, 2
"""

COUNT_BY_CATEGORY_FLOW_SQL = f"""
SELECT f[10] AS category, f[5] AS flow, count(*) AS n_transactions FROM {_F} WHERE len(f) >= 10 GROUP BY 1, 2
"""

YEARLY_AVERAGE_BY_COUNTRY_SQL = f"""
SELECT f[1] AS country, f[2] AS year, count(*) AS n, avg(price) AS avg_price FROM {_CLEAN} GROUP BY 1, 2
"""

YEARLY_FLOW_AVERAGE_BY_COUNTRY_SQL = f"""
SELECT f[1] AS country, f[5] AS flow, f[2] AS year, count(*) AS n, avg(price) AS avg_price
FROM ({sql.PARSED_LINES}) WHERE n >= 10 AND price IS NOT NULL GROUP BY 1, 2, 3
"""

PRICE_RANGE_BY_COUNTRY_YEAR_SQL = f"""
SELECT f[1] AS country, f[2] AS year, f[1] || '_' || f[2] AS label,
       min(CASE WHEN NOT isnan(price) THEN price END) AS min_price,
       max(CASE WHEN NOT isnan(price) THEN price END) AS max_price
FROM {_CLEAN} GROUP BY 1, 2, 3
"""

TOTAL_VALUE_BY_COUNTRY_YEAR_SQL = f"""
SELECT f[1] AS country, f[2] AS year, count(*) AS n, sum(price) AS total_usd FROM {_CLEAN} GROUP BY 1, 2
"""

PRICE_STATS_BY_CATEGORY_SQL = f"""
SELECT f[10] AS category, count(*) AS n, avg(price) AS avg_price, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, max(price) AS max_price
FROM {_CLEAN} AND isfinite(price) GROUP BY 1
"""

"""Averages as they were known at the end of each month, while files kept landing.

Lines are reduced to one sum and count per trade year and landing month.  These
are kept in a table, so a later run only reads the lines of months that are new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions import utc_date
from tradelens.operators.lines import (
    SEMICOLON,
    lines_of_country,
    parse_lines,
    with_exact_fields,
    with_valid_number,
)
from tradelens.plans import duckdb_sql as sql
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table

MONTHLY_SUMS = "year string, month date, total double, n long"


def landing_month(column: str = "landed_at"):
    """First day of the calendar month (UTC) of a timestamp."""
    return F.trunc(utc_date(column), "month")


def monthly_sums(lines: DataFrame, country: str = "Brazil") -> DataFrame:
    """Per trade year and landing month: sum and number of one country's values, over
    lines with exactly ten fields and a value that parses."""
    rows = lines_of_country(lines, country).select("value", landing_month().alias("month"))
    parsed = parse_lines(rows, SEMICOLON, ["year", "price"], keep=["month"])
    return (with_valid_number(with_exact_fields(parsed, 10)).groupBy("year", "month")
            .agg(F.sum("price").alias("total"), F.count("*").alias("n")))


def average_revisions(sums: DataFrame) -> DataFrame:
    """Per trade year and month in which lines of it landed: the lines landed by the
    end of that month, their average, and the average of the row before."""
    so_far = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = sums.select("year", F.col("month").alias("as_of"), F.sum("n").over(so_far).alias("n"),
                        F.sum("total").over(so_far).alias("total"))
    return (known.select("year", "as_of", "n", (F.col("total") / F.col("n")).alias("avg_price"))
            .withColumn("previous_avg", F.lag("avg_price").over(Window.partitionBy("year").orderBy("as_of"))))


def add_months(lines: DataFrame, store: str, country: str = "Brazil") -> DataFrame:
    """Add the months that are over to one country's sums stored at ``store`` and return all sums.

    Only months after the last stored one are read.  The latest month of ``lines``
    may still go on: its sums are returned, but stored by a later run.
    """
    spark = lines.sparkSession
    try:
        stored = spark.read.schema(MONTHLY_SUMS).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], MONTHLY_SUMS)
    last = stored.agg(F.max("month")).first()[0]
    if last is not None:
        lines = lines.where(F.col("landed_at") >= F.timestamp_seconds(F.unix_date(F.add_months(F.lit(last), 1)) * 86400))
    latest = lines.agg(F.max(landing_month())).first()[0]
    if latest is None:
        return stored
    path = fresh_path(spark, "monthly_sums")
    monthly_sums(lines, country).write.parquet(path)
    new = spark.read.schema(MONTHLY_SUMS).parquet(path)
    over = new.where(F.col("month") < F.lit(latest))
    result = stored.unionByName(new)
    if not over.isEmpty():
        # The sums of before, as files, and the new ones: read before more files are added.
        path = fresh_path(spark, "all_monthly_sums")
        result.write.parquet(path)
        result = spark.read.schema(MONTHLY_SUMS).parquet(path)
        over.coalesce(1).write.mode("append").parquet(store)
    return result


def brazil_average_revisions_job(spark: SparkSession, tables_dir: str, store: str | None = None,
                                 country: str = "Brazil") -> DataFrame:
    """How one country's average of each trade year was revised month by month.  With
    a ``store``, sums of earlier months are taken from there and new ones added."""
    lines = read_table(spark, tables_dir, "trade_lines")
    return average_revisions(add_months(lines, store, country) if store else monthly_sums(lines, country))


# ---------------------------------------------------------------- DuckDB restatement

BRAZIL_AVERAGE_REVISIONS_SQL = f"""
WITH m AS (SELECT f[2] AS year, CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS as_of,
                  sum(price) AS total, count(*) AS n
           FROM ({sql.PARSED_LINES})
           WHERE n = 10 AND price IS NOT NULL AND {sql.ieq('f[1]', 'Brazil')} GROUP BY 1, 2),
     k AS (SELECT a.year, a.as_of, CAST(sum(b.n) AS BIGINT) AS n, sum(b.total) / sum(b.n) AS avg_price
           FROM m a JOIN m b ON a.year = b.year AND b.as_of <= a.as_of GROUP BY 1, 2)
SELECT *, lag(avg_price) OVER (PARTITION BY year ORDER BY as_of) AS previous_avg FROM k
"""

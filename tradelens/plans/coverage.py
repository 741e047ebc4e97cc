"""How many commodities a country's loads covered in the past year, day by day.

Each country and load date has one small sketch of its commodity codes.  Sketches
are stored and merged, so a new day costs a scan of that day's records alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions import utc_date
from tradelens.functions.text import country_name
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table

#: 2^12 registers: a standard error of 1.6 per cent, and a sketch of at most some kilobytes.
SKETCH_BITS = 12
DAYS = 365

SKETCHES = "country string, load_date date, codes binary"


def daily_sketches(records: DataFrame) -> DataFrame:
    """country, load_date (UTC) and a sketch of the commodity codes loaded that day,
    ``TOTAL`` rows and rows without a country left out."""
    rows = records.where(F.col("country").isNotNull() & (F.col("comm_code") != "TOTAL"))
    return (rows.groupBy(country_name("country").alias("country"), utc_date("loaded_at").alias("load_date"))
            .agg(F.hll_sketch_agg("comm_code", F.lit(SKETCH_BITS)).alias("codes")))


def add_records(records: DataFrame, store: str) -> DataFrame:
    """Add the sketches of ``records`` to the table at ``store`` and return the table.

    A merged sketch is the same however often a record went into it, so adding a date
    again, or more records of it, needs no check of what is stored.
    """
    daily_sketches(records).write.mode("append").parquet(store)
    return records.sparkSession.read.schema(SKETCHES).parquet(store)


def commodity_coverage(sketches: DataFrame, days: int = DAYS) -> DataFrame:
    """Per country and load date: about how many different codes were loaded on that
    date and in the ``days`` - 1 days before it.

    The table has a row per country and date, however many records there are.
    """
    daily = (sketches.groupBy("country", "load_date").agg(F.hll_union_agg("codes").alias("codes"))
             .withColumn("day", F.unix_date("load_date")))
    past = Window.partitionBy("country").orderBy("day").rangeBetween(1 - days, 0)
    return daily.select("country", "load_date",
                        F.hll_sketch_estimate(F.hll_union_agg("codes").over(past)).alias("n_codes_est"))


def commodity_coverage_by_day_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Coverage from the daily sketches at ``store``, with those of trade_records added."""
    sketches = add_records(read_table(spark, tables_dir, "trade_records"), store or fresh_path(spark, "commodity_sketches"))
    return commodity_coverage(sketches)

"""Next year's exports, estimated from the years before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.plans.exports import export_transactions
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table, write_table

#: What a year still counts one year later; the choice that did best so far is used.  With 0 only the last year counts.
FADING = (0.6, 0.0, 0.2, 0.4, 0.8, 1.0)


def _estimate(years: Column, fading: float) -> Column:
    """Weighted geometric mean of the yearly values, the later the heavier."""
    def weight(y: Column) -> Column:
        return F.pow(F.lit(fading), F.element_at(years, -1)["year"] - y["year"])
    total = F.aggregate(years, F.lit(0.0), lambda s, y: s + weight(y) * F.ln(y["usd"]))
    return F.exp(total / F.aggregate(years, F.lit(0.0), lambda s, y: s + weight(y)))


def _estimates(yearly: DataFrame) -> DataFrame:
    """For every country and category: each year with exports, the latest year of all
    and the one after it, what was exported and one estimate per way of fading, from
    earlier years only.  Years without earlier ones are left out."""
    latest = yearly.agg(F.max("year")).scalar()
    history = (yearly.groupBy("country", "category").agg(F.sort_array(F.collect_list(F.struct("year", "usd"))).alias("years"))
               .withColumn("latest", latest))
    wanted = F.array_union("years.year", F.array("latest", F.col("latest") + 1))
    targets = history.select("country", "category", "years", "latest", F.explode(wanted).alias("year"))
    earlier = targets.select(
        "country", "category", "year", "latest",
        F.get(F.filter("years", lambda y: y["year"] == F.col("year")), 0)["usd"].alias("actual_usd"),
        F.filter("years", lambda y: y["year"] < F.col("year")).alias("earlier")).where(F.size("earlier") > 0)
    return earlier.select("country", "category", "year", "latest", "actual_usd",
                          F.array(*[_estimate(F.col("earlier"), f) for f in FADING]).alias("estimates"))


def export_forecast(records: DataFrame) -> DataFrame:
    """Exports per country and category forecast for the latest year and the next.

    A forecast averages the earlier years.  How fast these fade is chosen by how well
    each way would have forecast all years before the one wanted, so nothing of a
    year enters its own forecast, and ``actual_usd`` shows how good the latest was.
    """
    spark = records.sparkSession
    yearly = write_table(
        export_transactions(records, "year", "category").groupBy("country", "category", "year").agg(F.sum("trade_usd").alias("usd")),
        fresh_path(spark, "yearly_exports"))
    estimates = write_table(_estimates(yearly), fresh_path(spark, "export_estimates"))
    # A row per year from here: how far each way of fading was off in all years before.
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    off = estimates.groupBy("year").agg(*[
        F.coalesce(F.sum(F.abs(F.ln(F.get("estimates", i) / F.col("actual_usd")))), F.lit(0.0)).alias(f"off_{i}")
        for i in range(len(FADING))])
    so_far = off.select("year", F.array(*[F.round(F.coalesce(F.sum(f"off_{i}").over(before), F.lit(0.0)), 6)
                                          for i in range(len(FADING))]).alias("off"))
    choice = so_far.select("year", (F.array_position("off", F.array_min("off")) - 1).cast("int").alias("best"))
    return (estimates.where(F.col("year") >= F.col("latest")).join(choice, "year").select(
        "country", "category", "year", F.get("estimates", "best").alias("forecast_usd"),
        F.when(F.col("year") == F.col("latest"), F.coalesce("actual_usd", F.lit(0.0))).alias("actual_usd")))


def export_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read trade_records from ``tables_dir`` and run :func:`export_forecast`."""
    return export_forecast(read_table(spark, tables_dir, "trade_records"))

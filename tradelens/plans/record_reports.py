"""Analytics over typed trade records: rankings, growth, shares, pivots,
distributions, reconciliations and profiles.

Unless a report says otherwise it counts each transaction once: records
loaded twice share a record_id and are collapsed after the report's filter,
keeping only the columns the report goes on to use.  Countries, flows and categories are kept as
stored (case-sensitive, untrimmed).  ``TOTAL`` rows are summaries of other
rows, so most reports leave them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions import equals_ignore_case
from tradelens.operators.dedup import unique_records
from tradelens.operators.quantiles import exact_median
from tradelens.operators.ranking import top_n_distinct_per_group, top_n_per_group
from tradelens.plans import duckdb_sql as sql
from tradelens.plans.jobs import table_job
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table

FLOWS = {"Export": "export_usd", "Import": "import_usd",
         "Re-Export": "re_export_usd", "Re-Import": "re_import_usd"}


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_records")


def _present(*columns: str) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return condition


def _detail() -> Column:
    return F.col("comm_code") != "TOTAL"


def transactions(records: DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """One row per record_id with ``columns``, optionally filtered.  The
    filter is applied first (it reaches the Parquet scan), so columns used
    only to filter are not carried through the de-duplication shuffle."""
    kept = records.where(where) if where is not None else records
    return unique_records(kept.select("record_id", *columns))


def dedup_trade_records(records: DataFrame) -> DataFrame:
    """One row per record_id with every column unchanged."""
    return unique_records(records)


def dedup_trade_records_job(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """De-duplicate trade_records and store the result as a Parquet table."""
    out = dedup_trade_records(_records(spark, tables_dir))
    path = output or fresh_path(spark, "dedup_trade_records")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


# ---------------------------------------------------------------- rankings

def top_exporters_per_year(records: DataFrame, n: int = 10) -> DataFrame:
    """Per year, the ``n`` countries with the largest export value."""
    exports = transactions(records, "year", "country", "trade_usd",
                           where=_present("year", "country", "trade_usd") & _detail()
                           & equals_ignore_case("flow", "Export"))
    per_country = exports.groupBy("year", "country").agg(F.sum("trade_usd").alias("export_usd"))
    ranked = top_n_per_group(per_country, ["year"],
                             [F.col("export_usd").desc(), F.col("country").asc()], n)
    return ranked.select("year", "rank", "country", "export_usd")


def top_commodities_per_country(records: DataFrame, n: int = 5) -> DataFrame:
    """Per country, the ``n`` commodity codes with the largest value."""
    rows = transactions(records, "country", "comm_code", "trade_usd",
                        where=_present("country", "trade_usd") & _detail())
    per_code = rows.groupBy("country", "comm_code").agg(
        F.sum("trade_usd").alias("value_usd"), F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(per_code, ["country"],
                             [F.col("value_usd").desc(), F.col("comm_code").asc()], n)
    return ranked.select("country", "rank", "comm_code", "value_usd", "n")


def country_value_rank_per_year(records: DataFrame) -> DataFrame:
    """Dense rank of every country's traded value within each year."""
    totals = _country_year_totals(records)
    window = Window.partitionBy("year").orderBy(F.col("total_usd").desc())
    return totals.select("year", "country", "total_usd",
                         F.dense_rank().over(window).alias("value_rank"))


def largest_transactions_per_year(records: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest transactions of each year (ties by record_id)."""
    rows = records.select("record_id", "year", "country", "flow", "comm_code", "trade_usd") \
                  .where(_present("year", "trade_usd") & _detail())
    top = top_n_distinct_per_group(rows, ["year"],
                                   [F.col("trade_usd").desc(), F.col("record_id").asc()],
                                   "record_id", n)
    return top.select("year", "rank", "record_id", "country", "flow", "comm_code", "trade_usd")


# ---------------------------------------------------------------- country-year values

def _country_year_totals(records: DataFrame) -> DataFrame:
    rows = transactions(records, "country", "year", "trade_usd",
                        where=_present("country", "year", "trade_usd") & _detail())
    return rows.groupBy("country", "year").agg(F.sum("trade_usd").alias("total_usd"))


def year_over_year_growth(records: DataFrame) -> DataFrame:
    """Traded value per country and year with the change against the
    previous calendar year (no bridging over missing years)."""
    totals = _country_year_totals(records)
    window = Window.partitionBy("country").orderBy("year")
    prev_year = F.lag("year").over(window)
    prev_total = F.lag("total_usd").over(window)
    with_prev = totals.select(
        "country", "year", "total_usd",
        F.when(prev_year == F.col("year") - 1, prev_total).alias("prev_total_usd"))
    growth = F.when(F.col("prev_total_usd") != 0,
                    (F.col("total_usd") - F.col("prev_total_usd")) / F.col("prev_total_usd"))
    return with_prev.withColumn("growth", growth)


def category_share_by_country_year(records: DataFrame) -> DataFrame:
    """Each category's share of a country's traded value in a year."""
    rows = transactions(records, "country", "year", "category", "trade_usd",
                        where=_present("country", "year", "category", "trade_usd") & _detail())
    per_cat = rows.groupBy("country", "year", "category").agg(F.sum("trade_usd").alias("value_usd"))
    whole = F.sum("value_usd").over(Window.partitionBy("country", "year"))
    return per_cat.withColumn("share", F.when(whole != 0, F.col("value_usd") / whole))


def flow_pivot_by_country_year(records: DataFrame) -> DataFrame:
    """One row per country and year with the value of each trade flow and
    the export-import balance; flows matched ignoring case."""
    matched = [equals_ignore_case("flow", flow) for flow in FLOWS]
    any_flow = matched[0]
    for m in matched[1:]:
        any_flow = any_flow | m
    rows = transactions(records, "country", "year", "flow", "trade_usd",
                        where=_present("country", "year", "flow", "trade_usd") & _detail() & any_flow)
    sums = [F.coalesce(F.sum(F.when(m, F.col("trade_usd"))), F.lit(0.0)).alias(name)
            for m, name in zip(matched, FLOWS.values())]
    pivot = rows.groupBy("country", "year").agg(*sums)
    return pivot.withColumn("balance_usd", F.col("export_usd") - F.col("import_usd"))


def running_export_total_by_country(records: DataFrame) -> DataFrame:
    """Export value per country and year with the running total."""
    rows = transactions(records, "country", "year", "trade_usd",
                        where=_present("country", "year", "trade_usd") & _detail()
                        & equals_ignore_case("flow", "Export"))
    per_year = rows.groupBy("country", "year").agg(F.sum("trade_usd").alias("export_usd"))
    window = (Window.partitionBy("country").orderBy("year")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_year.withColumn("cumulative_usd", F.sum("export_usd").over(window))


def reexport_ratio_by_country(records: DataFrame) -> DataFrame:
    """Re-export value relative to export value per country, all years."""
    is_export = equals_ignore_case("flow", "Export")
    is_reexport = equals_ignore_case("flow", "Re-Export")
    rows = transactions(records, "country", "flow", "trade_usd",
                        where=_present("country", "flow", "trade_usd") & _detail()
                        & (is_export | is_reexport))
    per_country = rows.groupBy("country").agg(
        F.coalesce(F.sum(F.when(is_export, F.col("trade_usd"))), F.lit(0.0)).alias("export_usd"),
        F.coalesce(F.sum(F.when(is_reexport, F.col("trade_usd"))), F.lit(0.0)).alias("re_export_usd"))
    return per_country.withColumn(
        "ratio", F.when(F.col("export_usd") != 0, F.col("re_export_usd") / F.col("export_usd")))


def brazil_share_of_world_exports(records: DataFrame, country: str = "Brazil") -> DataFrame:
    """A country's share of all countries' export value per year."""
    rows = transactions(records, "country", "year", "trade_usd",
                        where=_present("year", "trade_usd") & _detail()
                        & equals_ignore_case("flow", "Export"))
    mine = F.coalesce(equals_ignore_case("country", country), F.lit(False))
    per_year = rows.groupBy("year").agg(
        F.coalesce(F.sum(F.when(mine, F.col("trade_usd"))), F.lit(0.0)).alias("country_usd"),
        F.sum("trade_usd").alias("world_usd"))
    return per_year.withColumn(
        "share", F.when(F.col("world_usd") != 0, F.col("country_usd") / F.col("world_usd")))


def total_row_reconciliation(records: DataFrame) -> DataFrame:
    """Reported TOTAL rows against the sum of detail rows per country,
    year and flow."""
    rows = transactions(records, "country", "year", "flow", "trade_usd", "comm_code",
                        where=_present("country", "year", "flow", "trade_usd"))
    is_total = F.col("comm_code") == "TOTAL"
    per_group = rows.groupBy("country", "year", "flow").agg(
        F.sum(F.when(is_total, F.col("trade_usd"))).alias("total_reported"),
        F.coalesce(F.sum(F.when(~is_total, F.col("trade_usd"))), F.lit(0.0)).alias("detail_sum"))
    return per_group.withColumn("difference", F.col("total_reported") - F.col("detail_sum"))


# ---------------------------------------------------------------- coverage and distinct counts

def active_years_by_country(records: DataFrame) -> DataFrame:
    """First and last year per country and the years missing between them.
    The set of years per country is bounded by the calendar, so it is
    collected with partial aggregation."""
    rows = records.select("country", "year").where(_present("country", "year"))
    per_country = rows.groupBy("country").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.collect_set("year").alias("_years"))
    return per_country.select(
        "country", "first_year", "last_year", F.size("_years").alias("n_years"),
        F.array_except(F.sequence("first_year", "last_year"), F.col("_years")).alias("missing_years"))


def distinct_commodities_per_country(records: DataFrame) -> DataFrame:
    """Exact number of distinct commodity codes per country and flow, and
    the number of rows (copies included).  Two aggregation levels instead
    of a distinct count, so each is partially aggregated."""
    rows = records.select("country", "flow", "comm_code").where(
        _present("country", "flow") & _detail())
    per_code = rows.groupBy("country", "flow", "comm_code").agg(F.count(F.lit(1)).alias("_rows"))
    return per_code.groupBy("country", "flow").agg(
        F.count(F.lit(1)).alias("n_codes"), F.sum("_rows").alias("n_rows"))


def approx_distinct_commodities_per_country(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct commodity codes per country and year;
    constant memory per group whatever the data size."""
    rows = records.select("country", "year", "comm_code").where(
        _present("country", "year") & _detail())
    return rows.groupBy("country", "year").agg(
        F.approx_count_distinct("comm_code", rsd).alias("n_codes_est"))


def country_spelling_variants(records: DataFrame) -> DataFrame:
    """Countries stored under several spellings that differ only in case or
    surrounding spaces.  Spellings are collected per normalised name with
    partial aggregation, so a common name contributes one entry per
    spelling and task."""
    rows = records.select("country").where(_present("country"))
    norm = F.lower(F.btrim("country", F.lit(" ")))
    per_spelling = rows.groupBy(norm.alias("norm"), "country").agg(F.count(F.lit(1)).alias("_rows"))
    grouped = per_spelling.groupBy("norm").agg(
        F.sort_array(F.collect_list("country")).alias("spellings"),
        F.sum("_rows").alias("n_rows"))
    return grouped.where(F.size("spellings") >= 2)


# ---------------------------------------------------------------- distributions

def approx_value_quantiles_by_year(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of value per year, with
    rank error at most n / accuracy and constant memory per group."""
    rows = transactions(records, "year", "trade_usd",
                        where=_present("year", "trade_usd") & _detail())
    q = F.percentile_approx("trade_usd", [0.25, 0.5, 0.75, 0.99], accuracy)
    per_year = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_year.select("year", "n", *[F.col("_q")[i].alias(name)
                                          for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def power_of_ten_bucket(value: Column | str) -> Column:
    """Largest integer k with 10^k <= value, for value > 0.  ``log10`` is
    corrected by one step where rounding put it across a power of ten."""
    value = F.col(value) if isinstance(value, str) else value
    k = F.floor(F.log10(value))
    k = F.when(F.pow(F.lit(10.0), k) > value, k - 1).otherwise(k)
    k = F.when(F.pow(F.lit(10.0), k + 1) <= value, k + 1).otherwise(k)
    return k.cast("int")


def value_histogram_by_year(records: DataFrame) -> DataFrame:
    """Transactions and value per year in powers-of-ten value buckets."""
    rows = transactions(records, "year", "trade_usd",
                        where=_present("year", "trade_usd") & (F.col("trade_usd") > 0) & _detail())
    return rows.groupBy("year", power_of_ten_bucket("trade_usd").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("trade_usd").alias("value_usd"))


def median_value_by_country_year(records: DataFrame) -> DataFrame:
    """Exact median value per country and year (mean of the two middle
    values for an even count), computed without gathering a country-year
    in one task."""
    rows = transactions(records, "country", "year", "trade_usd",
                        where=_present("country", "year", "trade_usd") & _detail())
    return exact_median(rows, ["country", "year"], "trade_usd", "median_usd").select(
        "country", "year", "n", "median_usd")


def median_value_by_commodity_year(records: DataFrame) -> DataFrame:
    """Exact median value per commodity code and year.  A popular code can
    hold a large share of all records; the median is computed by rank over
    range partitions, so such a group is spread over many tasks."""
    rows = transactions(records, "comm_code", "year", "trade_usd",
                        where=_present("year", "trade_usd") & _detail())
    return exact_median(rows, ["comm_code", "year"], "trade_usd", "median_usd").select(
        "comm_code", "year", "n", "median_usd")


def unit_value_by_commodity(records: DataFrame) -> DataFrame:
    """Value per kilogram of each commodity code, as total value over total
    weight of records with a value and a positive weight."""
    rows = transactions(records, "comm_code", "trade_usd", "weight_kg",
                        where=_present("trade_usd", "weight_kg") & (F.col("weight_kg") > 0) & _detail())
    per_code = rows.groupBy("comm_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trade_usd").alias("total_usd"),
        F.sum("weight_kg").alias("total_kg"))
    return per_code.withColumn("usd_per_kg", F.col("total_usd") / F.col("total_kg"))


def unit_value_outliers(records: DataFrame, factor: float = 10.0, min_group: int = 5) -> DataFrame:
    """Transactions whose value per kilogram is more than ``factor`` times
    above or below the median of their commodity code and year, in groups
    of at least ``min_group`` transactions."""
    rows = transactions(records, "comm_code", "year", "trade_usd", "weight_kg",
                        where=_present("year", "trade_usd", "weight_kg")
                        & (F.col("trade_usd") > 0) & (F.col("weight_kg") > 0) & _detail())
    rows = rows.withColumn("unit_value", F.col("trade_usd") / F.col("weight_kg"))
    medians = (exact_median(rows, ["comm_code", "year"], "unit_value", "median_unit_value", "_n")
               .where(F.col("_n") >= min_group).drop("_n"))
    joined = rows.join(medians, ["comm_code", "year"])
    far = ((F.col("unit_value") > factor * F.col("median_unit_value"))
           | (F.col("unit_value") < F.col("median_unit_value") / factor))
    return joined.where(far).select(
        "record_id", "comm_code", "year", "unit_value", "median_unit_value",
        (F.col("unit_value") / F.col("median_unit_value")).alias("ratio"))


# ---------------------------------------------------------------- profiles and roll-ups

def weight_by_category_year(records: DataFrame) -> DataFrame:
    """Shipped weight and records without a weight per category and year."""
    rows = transactions(records, "category", "year", "weight_kg",
                        where=_present("category", "year") & _detail())
    return rows.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weight_kg").isNull()).alias("n_missing_weight"),
        F.coalesce(F.sum("weight_kg"), F.lit(0.0)).alias("total_kg"))


def quantity_unit_profile(records: DataFrame) -> DataFrame:
    """Quantity units per category (NULL category is a group of its own),
    how often the quantity is missing, and each unit's share."""
    rows = transactions(records, "category", "quantity_name", "quantity")
    per_unit = rows.groupBy("category", "quantity_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("quantity").isNull()).alias("n_missing_quantity"))
    whole = F.sum("n").over(Window.partitionBy("category"))
    return per_unit.withColumn("share_of_category", F.col("n") / whole)


def value_rollup_category_year(records: DataFrame) -> DataFrame:
    """Value per category and year with category subtotals and a grand
    total, from one ROLLUP aggregation."""
    rows = transactions(records, "category", "year", "trade_usd",
                        where=_present("category", "year", "trade_usd") & _detail())
    rolled = rows.rollup("category", "year").agg(
        F.sum("trade_usd").alias("value_usd"), F.count(F.lit(1)).alias("n"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "category")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "category", "year", "value_usd", "n")


def country_flow_year_cube(records: DataFrame) -> DataFrame:
    """Transaction counts for every subset of (country, flow, year), with
    ``dims`` naming the chosen dimensions; NULL values form groups of their
    own and are told apart from subtotals by ``grouping``."""
    rows = transactions(records, "country", "flow", "year")
    cube = rows.cube("country", "flow", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.grouping("country").alias("_gc"), F.grouping("flow").alias("_gf"),
        F.grouping("year").alias("_gy"))
    dims = F.concat_ws(",", F.when(F.col("_gc") == 0, F.lit("country")),
                       F.when(F.col("_gf") == 0, F.lit("flow")),
                       F.when(F.col("_gy") == 0, F.lit("year")))
    return cube.select(dims.alias("dims"), "country", "flow", "year", "n")


top_exporters_per_year_job = table_job(top_exporters_per_year, "trade_records")
top_commodities_per_country_job = table_job(top_commodities_per_country, "trade_records")
country_value_rank_per_year_job = table_job(country_value_rank_per_year, "trade_records")
largest_transactions_per_year_job = table_job(largest_transactions_per_year, "trade_records")
year_over_year_growth_job = table_job(year_over_year_growth, "trade_records")
category_share_by_country_year_job = table_job(category_share_by_country_year, "trade_records")
flow_pivot_by_country_year_job = table_job(flow_pivot_by_country_year, "trade_records")
running_export_total_by_country_job = table_job(running_export_total_by_country, "trade_records")
reexport_ratio_by_country_job = table_job(reexport_ratio_by_country, "trade_records")
brazil_share_of_world_exports_job = table_job(brazil_share_of_world_exports, "trade_records")
total_row_reconciliation_job = table_job(total_row_reconciliation, "trade_records")
active_years_by_country_job = table_job(active_years_by_country, "trade_records")
distinct_commodities_per_country_job = table_job(distinct_commodities_per_country, "trade_records")
approx_distinct_commodities_per_country_job = table_job(approx_distinct_commodities_per_country, "trade_records")
country_spelling_variants_job = table_job(country_spelling_variants, "trade_records")
approx_value_quantiles_by_year_job = table_job(approx_value_quantiles_by_year, "trade_records")
value_histogram_by_year_job = table_job(value_histogram_by_year, "trade_records")
median_value_by_country_year_job = table_job(median_value_by_country_year, "trade_records")
median_value_by_commodity_year_job = table_job(median_value_by_commodity_year, "trade_records")
unit_value_by_commodity_job = table_job(unit_value_by_commodity, "trade_records")
unit_value_outliers_job = table_job(unit_value_outliers, "trade_records")
weight_by_category_year_job = table_job(weight_by_category_year, "trade_records")
quantity_unit_profile_job = table_job(quantity_unit_profile, "trade_records")
value_rollup_category_year_job = table_job(value_rollup_category_year, "trade_records")
country_flow_year_cube_job = table_job(country_flow_year_cube, "trade_records")


# ---------------------------------------------------------------- DuckDB restatements

_R = "(SELECT DISTINCT * FROM trade_records)"
_DETAIL = "comm_code <> 'TOTAL'"

DEDUP_TRADE_RECORDS_SQL = "SELECT DISTINCT * FROM trade_records"

TOP_EXPORTERS_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, country, export_usd FROM (
  SELECT year, country, sum(trade_usd) AS export_usd,
         row_number() OVER (PARTITION BY year ORDER BY sum(trade_usd) DESC, country) AS rank
  FROM {_R} WHERE year IS NOT NULL AND country IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL}
    AND {sql.ieq('flow', 'Export')}
  GROUP BY year, country) WHERE rank <= 10
"""

TOP_COMMODITIES_PER_COUNTRY_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, comm_code, value_usd, n FROM (
  SELECT country, comm_code, sum(trade_usd) AS value_usd, count(*) AS n,
         row_number() OVER (PARTITION BY country ORDER BY sum(trade_usd) DESC, comm_code) AS rank
  FROM {_R} WHERE country IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL}
  GROUP BY country, comm_code) WHERE rank <= 5
"""

_COUNTRY_YEAR_TOTALS = f"""
SELECT country, year, sum(trade_usd) AS total_usd FROM {_R}
WHERE country IS NOT NULL AND year IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL}
GROUP BY country, year
"""

COUNTRY_VALUE_RANK_PER_YEAR_SQL = f"""
SELECT year, country, total_usd,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_usd DESC) AS INTEGER) AS value_rank
FROM ({_COUNTRY_YEAR_TOTALS})
"""

LARGEST_TRANSACTIONS_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, record_id, country, flow, comm_code, trade_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY trade_usd DESC, record_id) AS rank
  FROM {_R} WHERE year IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL}) WHERE rank <= 3
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH t AS ({_COUNTRY_YEAR_TOTALS})
SELECT t.country, t.year, t.total_usd, p.total_usd AS prev_total_usd,
       CASE WHEN p.total_usd <> 0 THEN (t.total_usd - p.total_usd) / p.total_usd END AS growth
FROM t LEFT JOIN t p ON p.country = t.country AND p.year = t.year - 1
"""

CATEGORY_SHARE_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, year, category, value_usd,
       CASE WHEN sum(value_usd) OVER (PARTITION BY country, year) <> 0
            THEN value_usd / sum(value_usd) OVER (PARTITION BY country, year) END AS share
FROM (SELECT country, year, category, sum(trade_usd) AS value_usd FROM {_R}
      WHERE country IS NOT NULL AND year IS NOT NULL AND category IS NOT NULL AND trade_usd IS NOT NULL
        AND {_DETAIL}
      GROUP BY 1, 2, 3)
"""

FLOW_PIVOT_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, year, export_usd, import_usd, re_export_usd, re_import_usd,
       export_usd - import_usd AS balance_usd
FROM (SELECT country, year,
        coalesce(sum(trade_usd) FILTER (WHERE {sql.ieq('flow', 'Export')}), 0.0) AS export_usd,
        coalesce(sum(trade_usd) FILTER (WHERE {sql.ieq('flow', 'Import')}), 0.0) AS import_usd,
        coalesce(sum(trade_usd) FILTER (WHERE {sql.ieq('flow', 'Re-Export')}), 0.0) AS re_export_usd,
        coalesce(sum(trade_usd) FILTER (WHERE {sql.ieq('flow', 'Re-Import')}), 0.0) AS re_import_usd
      FROM {_R}
      WHERE country IS NOT NULL AND year IS NOT NULL AND flow IS NOT NULL AND trade_usd IS NOT NULL
        AND {_DETAIL} AND ({sql.ieq('flow', 'Export')} OR {sql.ieq('flow', 'Import')}
             OR {sql.ieq('flow', 'Re-Export')} OR {sql.ieq('flow', 'Re-Import')})
      GROUP BY 1, 2)
"""

RUNNING_EXPORT_TOTAL_BY_COUNTRY_SQL = f"""
SELECT country, year, export_usd,
       sum(export_usd) OVER (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_usd
FROM (SELECT country, year, sum(trade_usd) AS export_usd FROM {_R}
      WHERE country IS NOT NULL AND year IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL}
        AND {sql.ieq('flow', 'Export')}
      GROUP BY 1, 2)
"""

REEXPORT_RATIO_BY_COUNTRY_SQL = f"""
SELECT country, export_usd, re_export_usd,
       CASE WHEN export_usd <> 0 THEN re_export_usd / export_usd END AS ratio
FROM (SELECT country,
        coalesce(sum(trade_usd) FILTER (WHERE {sql.ieq('flow', 'Export')}), 0.0) AS export_usd,
        coalesce(sum(trade_usd) FILTER (WHERE {sql.ieq('flow', 'Re-Export')}), 0.0) AS re_export_usd
      FROM {_R}
      WHERE country IS NOT NULL AND flow IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL}
        AND ({sql.ieq('flow', 'Export')} OR {sql.ieq('flow', 'Re-Export')})
      GROUP BY 1)
"""

BRAZIL_SHARE_OF_WORLD_EXPORTS_SQL = f"""
SELECT year, country_usd, world_usd, CASE WHEN world_usd <> 0 THEN country_usd / world_usd END AS share
FROM (SELECT year,
        coalesce(sum(trade_usd) FILTER (WHERE {sql.ieq('country', 'Brazil')}), 0.0) AS country_usd,
        sum(trade_usd) AS world_usd
      FROM {_R}
      WHERE year IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL} AND {sql.ieq('flow', 'Export')}
      GROUP BY 1)
"""

TOTAL_ROW_RECONCILIATION_SQL = f"""
SELECT country, year, flow, total_reported, detail_sum, total_reported - detail_sum AS difference
FROM (SELECT country, year, flow,
        sum(trade_usd) FILTER (WHERE comm_code = 'TOTAL') AS total_reported,
        coalesce(sum(trade_usd) FILTER (WHERE comm_code <> 'TOTAL'), 0.0) AS detail_sum
      FROM {_R}
      WHERE country IS NOT NULL AND year IS NOT NULL AND flow IS NOT NULL AND trade_usd IS NOT NULL
      GROUP BY 1, 2, 3)
"""

ACTIVE_YEARS_BY_COUNTRY_SQL = """
SELECT country, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT year) AS INTEGER) AS n_years,
       list_sort(list_filter(CAST(range(min(year) + 1, max(year)) AS INTEGER[]),
                             lambda y: NOT list_contains(list(DISTINCT year), y))) AS missing_years
FROM trade_records WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country
"""

DISTINCT_COMMODITIES_PER_COUNTRY_SQL = f"""
SELECT country, flow, count(DISTINCT comm_code) AS n_codes, count(*) AS n_rows FROM trade_records
WHERE country IS NOT NULL AND flow IS NOT NULL AND {_DETAIL} GROUP BY 1, 2
"""

COUNTRY_SPELLING_VARIANTS_SQL = """
SELECT norm, list_sort(list(DISTINCT country)) AS spellings, count(*) AS n_rows
FROM (SELECT country, lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))) AS norm
      FROM trade_records WHERE country IS NOT NULL)
GROUP BY norm HAVING count(DISTINCT country) >= 2
"""

VALUE_HISTOGRAM_BY_YEAR_SQL = f"""
SELECT year, bucket, count(*) AS n, sum(trade_usd) AS value_usd FROM (
  SELECT year, trade_usd,
         CAST(CASE WHEN pow(10.0, floor(log10(trade_usd))) > trade_usd THEN floor(log10(trade_usd)) - 1
                   WHEN pow(10.0, floor(log10(trade_usd)) + 1) <= trade_usd THEN floor(log10(trade_usd)) + 1
                   ELSE floor(log10(trade_usd)) END AS INTEGER) AS bucket
  FROM {_R} WHERE year IS NOT NULL AND trade_usd IS NOT NULL AND trade_usd > 0 AND {_DETAIL})
GROUP BY 1, 2
"""

MEDIAN_VALUE_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, year, count(*) AS n, median(trade_usd) AS median_usd FROM {_R}
WHERE country IS NOT NULL AND year IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL} GROUP BY 1, 2
"""

MEDIAN_VALUE_BY_COMMODITY_YEAR_SQL = f"""
SELECT comm_code, year, count(*) AS n, median(trade_usd) AS median_usd FROM {_R}
WHERE year IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL} GROUP BY 1, 2
"""

UNIT_VALUE_BY_COMMODITY_SQL = f"""
SELECT comm_code, count(*) AS n, sum(trade_usd) AS total_usd, sum(weight_kg) AS total_kg,
       sum(trade_usd) / sum(weight_kg) AS usd_per_kg
FROM {_R} WHERE trade_usd IS NOT NULL AND weight_kg IS NOT NULL AND weight_kg > 0 AND {_DETAIL}
GROUP BY 1
"""

UNIT_VALUE_OUTLIERS_SQL = f"""
WITH u AS (SELECT record_id, comm_code, year, trade_usd / weight_kg AS unit_value FROM {_R}
           WHERE year IS NOT NULL AND trade_usd IS NOT NULL AND weight_kg IS NOT NULL
             AND trade_usd > 0 AND weight_kg > 0 AND {_DETAIL}),
     m AS (SELECT comm_code, year, median(unit_value) AS median_unit_value FROM u
           GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT u.record_id, u.comm_code, u.year, u.unit_value, m.median_unit_value,
       u.unit_value / m.median_unit_value AS ratio
FROM u JOIN m USING (comm_code, year)
WHERE u.unit_value > 10 * m.median_unit_value OR u.unit_value < m.median_unit_value / 10
"""

WEIGHT_BY_CATEGORY_YEAR_SQL = f"""
SELECT category, year, count(*) AS n, count(*) FILTER (WHERE weight_kg IS NULL) AS n_missing_weight,
       coalesce(sum(weight_kg), 0.0) AS total_kg
FROM {_R} WHERE category IS NOT NULL AND year IS NOT NULL AND {_DETAIL} GROUP BY 1, 2
"""

QUANTITY_UNIT_PROFILE_SQL = f"""
SELECT category, quantity_name, n, n_missing_quantity,
       n / sum(n) OVER (PARTITION BY category) AS share_of_category
FROM (SELECT category, quantity_name, count(*) AS n,
             count(*) FILTER (WHERE quantity IS NULL) AS n_missing_quantity
      FROM {_R} GROUP BY 1, 2)
"""

VALUE_ROLLUP_CATEGORY_YEAR_SQL = f"""
SELECT CASE grouping(category, year) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       category, year, sum(trade_usd) AS value_usd, count(*) AS n
FROM {_R} WHERE category IS NOT NULL AND year IS NOT NULL AND trade_usd IS NOT NULL AND {_DETAIL}
GROUP BY ROLLUP (category, year)
"""

COUNTRY_FLOW_YEAR_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END,
                      CASE WHEN grouping(flow) = 0 THEN 'flow' END,
                      CASE WHEN grouping(year) = 0 THEN 'year' END) AS dims,
       country, flow, year, count(*) AS n
FROM {_R} GROUP BY CUBE (country, flow, year)
"""

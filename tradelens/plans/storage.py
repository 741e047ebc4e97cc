"""Stored tables and incremental maintenance: a year-partitioned typed
store, a daily per-year count merged into a stored table, and averages
kept as mergeable partial (sum, count) records.

Tables are plain Parquet folders.  A table that is updated in place is
kept as numbered snapshots, each in a new folder, plus a ledger of what
each snapshot merged; a snapshot becomes current only when its ledger rows
are written, so a failed run leaves the previous snapshot current and can
simply be re-run.  Snapshots and ledgers are never overwritten or deleted;
only the year store, by design, replaces the year partitions a rerun writes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions import equals_exact, equals_ignore_case, utc_date
from tradelens.operators.aggregates import grouped_average, merge_averages
from tradelens.operators.lines import (
    COMMA,
    SEMICOLON,
    parse_lines,
    where_all,
    with_exact_fields,
    with_min_fields,
    with_valid_number,
)
from tradelens.plans import duckdb_sql as sql
from tradelens.plans.line_reports import brazil_transaction_average
from tradelens.session import fresh_path, work_dir
from tradelens.sources.tables import read_table

STORE_COLUMNS = ["file", "offset", "country", "year", "comm_code", "commodity", "flow", "price",
                 "weight_kg", "quantity_name", "quantity", "category"]


# ---------------------------------------------------------------- year-partitioned store

def trade_store_rows(lines: DataFrame) -> DataFrame:
    """Clean lines (exactly ten fields, value parses) as typed transactions,
    with their file position; repeats are kept."""
    parsed = parse_lines(lines, SEMICOLON, keep=["file", "offset"])
    return with_valid_number(with_exact_fields(parsed, 10)).select(*STORE_COLUMNS)


def write_trade_store(rows: DataFrame, path: str) -> None:
    """Write typed transactions partitioned by year (kept as text).

    The ``rebalance`` hint shuffles on the year and lets adaptive execution
    split a large year into advisory-sized partitions and merge small ones,
    so a year holding much of the data is written by many tasks while a
    small year still gets few files, and no task writes one file per year.
    Re-running replaces only the year partitions being written.
    """
    (rows.hint("rebalance", "year")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(path))


def read_trade_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with ``year`` as text.  An empty year is stored
    in the default partition, which reads back as NULL; since a stored row
    always has a year field, NULL is mapped back to the empty string."""
    schema = T.StructType(
        [T.StructField(c, T.LongType() if c == "offset" else
                       T.DoubleType() if c in ("price", "weight_kg", "quantity") else T.StringType())
         for c in STORE_COLUMNS if c != "year"] + [T.StructField("year", T.StringType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.withColumn("year", F.coalesce("year", F.lit(""))).select(*STORE_COLUMNS)


def partitioned_trade_store_job(spark: SparkSession, tables_dir: str,
                                output: str | None = None) -> DataFrame:
    """Store trade_lines as a year-partitioned table and read it back."""
    path = output or fresh_path(spark, "trade_store")
    write_trade_store(trade_store_rows(read_table(spark, tables_dir, "trade_lines")), path)
    return read_trade_store(spark, path)


def store_yearly_average(store: DataFrame, country: str = "Brazil",
                         years: list[str] | None = None) -> DataFrame:
    """A country's mean value per year read from the typed store.

    The store holds only clean lines, so no parsing or guard is needed;
    restricting ``years`` prunes the scan to those year partitions.
    """
    rows = store.where(equals_ignore_case("country", country))
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    return grouped_average(rows, "year")


def store_backed_brazil_average_job(spark: SparkSession, tables_dir: str,
                                    store: str | None = None, country: str = "Brazil") -> DataFrame:
    """A country's yearly average from the year-partitioned store at ``store``;
    equals the average over raw lines.  Without a store, one is built from
    trade_lines first."""
    if store is None:
        return store_yearly_average(partitioned_trade_store_job(spark, tables_dir), country)
    return store_yearly_average(read_trade_store(spark, store), country)


# ---------------------------------------------------------------- daily per-year counts

def _latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """(version, snapshot folder) last committed in the ledger, or (0, None)."""
    try:
        ledger = spark.read.parquet(f"{root}/ledger")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    row = ledger.orderBy(F.col("version").desc()).select("version", "snapshot").first()
    return (int(row["version"]), row["snapshot"]) if row else (0, None)


def year_counts_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The current per-year count table, or None before the first merge."""
    _, snapshot = _latest(spark, root)
    return spark.read.parquet(snapshot) if snapshot else None


def daily_year_counts(lines: DataFrame) -> DataFrame:
    """Per UTC landing date and year (second field as written): the number
    of lines with two or more fields.  Small: dates times years."""
    dated = lines.select("value", utc_date("landed_at").alias("landed_date"))
    parsed = with_min_fields(parse_lines(dated, SEMICOLON, ["year"], keep=["landed_date"]), 2)
    return parsed.groupBy("landed_date", "year").agg(F.count(F.lit(1)).alias("n"))


def merge_daily_counts(spark: SparkSession, root: str, daily: DataFrame,
                       through: dt.date | None = None) -> int:
    """Merge per-date year counts (:func:`daily_year_counts`) into the
    stored per-year table at ``root``.

    Every date up to ``through`` (all when None) that the ledger does not
    list yet is merged in one pass: an existing year gets the new count
    added, a new year is inserted, and ``last_landed_date`` is the latest
    contributing date.  Dates already merged are skipped, so re-running
    changes nothing.  Returns the version now current.
    """
    version, _ = _latest(spark, root)
    pending = daily
    if through is not None:
        pending = pending.where(F.col("landed_date") <= F.lit(through))
    if version:
        merged_dates = spark.read.parquet(f"{root}/ledger").select("landed_date")
        pending = pending.join(merged_dates, "landed_date", "left_anti")
    new_dates = pending.select("landed_date").distinct()
    if new_dates.isEmpty():
        return version
    batch = pending.groupBy("year").agg(
        F.sum("n").alias("n_new"), F.max("landed_date").alias("new_date"))
    current = year_counts_snapshot(spark, root)
    if current is None:
        current = spark.createDataFrame([], "year string, n_transactions bigint, last_landed_date date")
    merged = (current.join(batch, "year", "full")
              .select("year",
                      (F.coalesce("n_transactions", F.lit(0)) + F.coalesce("n_new", F.lit(0)))
                      .alias("n_transactions"),
                      F.greatest("last_landed_date", "new_date").alias("last_landed_date")))
    nxt = version + 1
    snapshot = f"{root}/snapshots/v={nxt:08d}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(snapshot)
    (new_dates.select("landed_date", F.lit(nxt).alias("version"), F.lit(snapshot).alias("snapshot"))
     .write.mode("append").parquet(f"{root}/ledger"))
    return nxt


def merge_year_counts(spark: SparkSession, root: str, lines: DataFrame,
                      through: dt.date | None = None) -> int:
    """Merge newly landed lines' per-year counts into the stored table (see
    :func:`merge_daily_counts`); the usual daily call passes one day's lines."""
    return merge_daily_counts(spark, root, daily_year_counts(lines), through)


def incremental_year_count_upsert_job(spark: SparkSession, tables_dir: str,
                                      output: str | None = None, runs: int = 3) -> DataFrame:
    """Merge trade_lines into a stored per-year table in ``runs`` merges of
    consecutive landing dates, oldest first, then re-run the last one (a
    no-op), and return the stored table.  The lines are counted per date
    and year once; every run merges from that small table."""
    root = output or fresh_path(spark, "year_counts")
    work_dir(spark)
    daily = daily_year_counts(read_table(spark, tables_dir, "trade_lines")).checkpoint(eager=True)
    first, last = daily.agg(F.min("landed_date"), F.max("landed_date")).first()
    if first is None:
        return spark.createDataFrame([], "year string, n_transactions bigint, last_landed_date date")
    span = (last - first).days
    cutoffs = [first + dt.timedelta(days=span * k // runs) for k in range(1, runs)] + [last]
    for cutoff in cutoffs + [last]:
        merge_daily_counts(spark, root, daily, through=cutoff)
    return year_counts_snapshot(spark, root)


# ---------------------------------------------------------------- partial averages

def line_partials(lines: DataFrame) -> DataFrame:
    """(country, year, total, n) from clean lines, keys as written."""
    clean = with_valid_number(with_exact_fields(
        parse_lines(lines, SEMICOLON, ["country", "year", "price"]), 10))
    return clean.groupBy("country", "year").agg(
        F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))


def merged_average_by_country_year(partials: DataFrame) -> DataFrame:
    """One average per (country, year) from partial (sum, count) records."""
    return merge_averages(partials.select("country", "year", "total", "n"), ["country", "year"])


def merge_partials_with_new_lines(spark: SparkSession, partials: DataFrame, lines: DataFrame,
                                  root: str, batch_id: int | None = None) -> DataFrame:
    """Write the partials of newly landed lines as partial records under
    ``root/partials``, merge them with the stored ``partials`` and write
    the merged averages to ``root/averages``; return the averages."""
    now = dt.datetime.now(dt.timezone.utc)
    batch_id = batch_id if batch_id is not None else int(now.timestamp() * 1000)
    fresh = (line_partials(lines)
             .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "country", "year",
                     "total", "n", F.lit(now).cast("timestamp").alias("written_at")))
    fresh.write.mode("errorifexists").parquet(f"{root}/partials")
    stored_new = spark.read.schema(fresh.schema).parquet(f"{root}/partials")
    combined = partials.select("country", "year", "total", "n").unionByName(
        stored_new.select("country", "year", "total", "n"))
    merged_average_by_country_year(combined).write.mode("errorifexists").parquet(f"{root}/averages")
    return spark.read.parquet(f"{root}/averages")


def merge_partials_with_new_lines_job(spark: SparkSession, tables_dir: str,
                                      output: str | None = None) -> DataFrame:
    """Merge avg_partials with the partials of trade_lines."""
    return merge_partials_with_new_lines(
        spark, read_table(spark, tables_dir, "avg_partials"),
        read_table(spark, tables_dir, "trade_lines"),
        output or fresh_path(spark, "merged_partials"))


def merged_average_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average per country and year from avg_partials."""
    return merged_average_by_country_year(read_table(spark, tables_dir, "avg_partials"))


# ---------------------------------------------------------------- two layouts side by side

def layout_reconciliation_by_year(lines: DataFrame, comma_lines: DataFrame,
                                  country: str = "Brazil") -> DataFrame:
    """A country's yearly average from the semicolon lines next to the one
    from the comma-layout lines (malformed comma lines are skipped here)."""
    semicolon = brazil_transaction_average(lines, country).withColumnRenamed(
        "avg_price", "avg_semicolon")
    parsed = parse_lines(comma_lines, COMMA, ["year", "country", "amount"])
    comma = grouped_average(
        where_all(with_min_fields(parsed, 5), F.col("amount").isNotNull(),
                  equals_exact("country", country)),
        "year", value="amount", name="avg_comma")
    both = semicolon.join(comma, "year", "full")
    return both.withColumn("difference", F.col("avg_semicolon") - F.col("avg_comma"))


def layout_reconciliation_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare Brazil's yearly averages from trade_lines and trade_csv_lines."""
    return layout_reconciliation_by_year(read_table(spark, tables_dir, "trade_lines"),
                                         read_table(spark, tables_dir, "trade_csv_lines"))


# ---------------------------------------------------------------- DuckDB restatements

_CLEAN = f"({sql.PARSED_LINES}) WHERE n = 10 AND price IS NOT NULL"

PARTITIONED_TRADE_STORE_SQL = f"""
SELECT file, "offset", f[1] AS country, f[2] AS year, f[3] AS comm_code, f[4] AS commodity, f[5] AS flow,
       price, {sql.number('f[7]')} AS weight_kg, f[8] AS quantity_name, {sql.number('f[9]')} AS quantity,
       f[10] AS category
FROM {_CLEAN}
"""

INCREMENTAL_YEAR_COUNT_UPSERT_SQL = f"""
SELECT f[2] AS year, count(*) AS n_transactions, max(CAST(timezone('UTC', landed_at) AS DATE)) AS last_landed_date
FROM (SELECT landed_at, {sql.fields()} AS f FROM trade_lines) WHERE len(f) >= 2 GROUP BY 1
"""

MERGED_AVERAGE_BY_COUNTRY_YEAR_SQL = """
SELECT country, year, sum(total) AS total, sum(n) AS n,
       CASE WHEN sum(n) = 0 THEN 0.0 ELSE sum(total) / sum(n) END AS avg_price
FROM avg_partials GROUP BY 1, 2
"""

MERGE_PARTIALS_WITH_NEW_LINES_SQL = f"""
SELECT country, year, sum(total) AS total, sum(n) AS n,
       CASE WHEN sum(n) = 0 THEN 0.0 ELSE sum(total) / sum(n) END AS avg_price
FROM (SELECT country, year, total, n FROM avg_partials
      UNION ALL
      SELECT f[1], f[2], price, 1 FROM {_CLEAN})
GROUP BY 1, 2
"""

LAYOUT_RECONCILIATION_BY_YEAR_SQL = f"""
WITH s AS (SELECT f[2] AS year, avg(price) AS avg_semicolon FROM {_CLEAN} AND {sql.ieq('f[1]', 'Brazil')}
           GROUP BY 1),
     c AS (SELECT f[2] AS year, avg(amount) AS avg_comma
           FROM (SELECT f, {sql.number('f[5]')} AS amount
                 FROM (SELECT {sql.fields(',')} AS f FROM trade_csv_lines))
           WHERE len(f) >= 5 AND amount IS NOT NULL AND f[4] = 'Brazil' GROUP BY 1)
SELECT coalesce(s.year, c.year) AS year, avg_semicolon, avg_comma, avg_semicolon - avg_comma AS difference
FROM s FULL JOIN c ON s.year = c.year
"""

STORE_BACKED_BRAZIL_AVERAGE_SQL = f"""
SELECT f[2] AS year, avg(price) AS avg_price
FROM ({sql.PARSED_LINES})
WHERE n = 10 AND price IS NOT NULL AND {sql.ieq('f[1]', 'Brazil')}
GROUP BY 1
"""

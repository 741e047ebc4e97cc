"""Data-quality and ingest reports over landed lines: parsing to typed
rows, field-count profiles, quarantine, token failures, file audits,
duplicate and re-delivery detection, and review samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import parse_number, utc_date
from tradelens.operators.dedup import distinct_lines, redelivered_files
from tradelens.operators.lines import (
    COMMA,
    SEMICOLON,
    SEMICOLON_HEADER,
    parse_lines,
    with_min_fields,
)
from tradelens.plans import duckdb_sql as sql
from tradelens.plans.jobs import table_job
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table

LINE_COLUMNS = ["file", "offset", "landed_at"]


def _table(spark: SparkSession, tables_dir: str, name: str = "trade_lines") -> DataFrame:
    return read_table(spark, tables_dir, name)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str,
                    output: str | None) -> DataFrame:
    path = output or fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- typed rows

def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Every line as a typed row: position, field count and the five fields
    the reports read (NULL when the line is too short)."""
    columns = ["country", "year", "flow", "price", "category"]
    parsed = parse_lines(lines, SEMICOLON, columns, keep=LINE_COLUMNS)
    return parsed.select(*LINE_COLUMNS, *columns, "n_fields")


def parse_comma_lines(lines: DataFrame) -> DataFrame:
    """Every comma-layout line as a typed row.  ``record_id`` must be a
    base-10 64-bit integer (sign allowed, nothing else) or it is NULL."""
    parsed = parse_lines(lines, COMMA, keep=LINE_COLUMNS)
    rid = F.col("record_id")
    return parsed.select(
        *LINE_COLUMNS,
        F.when(rid.rlike(r"^[+-]?[0-9]+$"), rid.try_cast("bigint")).alias("record_id"),
        "year", "flow", "country", "amount", "category", "n_fields")


def parse_trade_lines_job(spark: SparkSession, tables_dir: str,
                          output: str | None = None) -> DataFrame:
    """Parse trade_lines and store the typed rows as a Parquet table."""
    return _write_and_read(spark, parse_trade_lines(_table(spark, tables_dir)),
                           "parsed_trade_lines", output)


def parse_comma_lines_job(spark: SparkSession, tables_dir: str,
                          output: str | None = None) -> DataFrame:
    """Parse trade_csv_lines and store the typed rows as a Parquet table."""
    return _write_and_read(spark, parse_comma_lines(_table(spark, tables_dir, "trade_csv_lines")),
                           "parsed_comma_lines", output)


# ---------------------------------------------------------------- profiles

def field_count_profile(lines: DataFrame) -> DataFrame:
    """How many lines have each number of fields."""
    parsed = parse_lines(lines, SEMICOLON, [])
    return parsed.groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"))


def price_token_failures(lines: DataFrame) -> DataFrame:
    """Value tokens (sixth field, as written) that are not numbers, with the
    number of lines carrying each; lines with fewer than six fields are
    not considered."""
    parsed = with_min_fields(parse_lines(lines, SEMICOLON, ["price"], raw_numbers=True), 6)
    return (parsed.where(parse_number("price").isNull())
            .groupBy(F.col("price").alias("token"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def quarantine_reason() -> F.Column:
    """Why a parsed line is not clean, or NULL for a clean line: the first
    of header, blank, short, long and bad_price that applies."""
    return (F.when(F.col("value") == SEMICOLON_HEADER, "header")
            .when(F.rtrim("value", F.lit(";")) == "", "blank")
            .when(F.col("n_fields") < 10, "short")
            .when(F.col("n_fields") > 10, "long")
            .when(F.col("price").isNull(), "bad_price"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line parsed, with ``reason`` (NULL when clean)."""
    parsed = parse_lines(lines, SEMICOLON, keep=LINE_COLUMNS + ["value"])
    return parsed.withColumn("reason", quarantine_reason())


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not clean, each with one reason."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("file", "offset", "value", "reason"))


def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str,
                             output: str | None = None) -> DataFrame:
    """Write quarantined lines (with reasons) to ``output/quarantine`` and
    clean parsed lines to ``output/clean``; return the quarantine table.

    The input is scanned once for each table, so no copy of it is kept.
    """
    root = output or fresh_path(spark, "quarantine")
    lines = _table(spark, tables_dir)
    (classify_lines(lines).where(F.col("reason").isNull()).drop("reason", "value")
     .write.mode("errorifexists").parquet(f"{root}/clean"))
    bad = quarantine_bad_lines(lines)
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{root}/quarantine")


def comma_layout_check(lines: DataFrame) -> DataFrame:
    """Comma-layout lines that would fail the comma-layout average: fewer
    than five fields (``short``) or a fifth field that is not a number
    (``bad_amount``)."""
    parsed = parse_lines(lines, COMMA, ["amount"], keep=["file", "offset", "value"],
                         raw_numbers=True)
    reason = (F.when(F.col("n_fields") < 5, "short")
              .when(parse_number("amount").isNull(), "bad_amount"))
    return (parsed.select("file", "offset", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def batch_date() -> Column:
    """The date in the third part of a landed file's path, or NULL."""
    segment = F.get(F.split("file", "/", -1), 2)
    return F.when(segment.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(segment, "yyyy-MM-dd"))


def comma_layout_file_audit(lines: DataFrame) -> DataFrame:
    """Per comma-layout file: its rows, those that would fail the comma-layout average
    (see :func:`comma_layout_check`) and the days from batch date to landing."""
    parsed = parse_lines(lines, COMMA, ["amount"], keep=["file", "landed_at"])
    per_file = parsed.groupBy("file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col("n_fields") < 5) | F.col("amount").isNull()).alias("n_failing"))
    return per_file.select("file", "n_rows", "n_failing", F.datediff(utc_date("landed_at"), batch_date()).alias("days_late"))


def ingest_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: batch date from its path, landing time, rows,
    header rows, clean rows and days between batch date and landing."""
    parsed = parse_lines(lines, SEMICOLON, ["price"], keep=["file", "landed_at", "value"])
    clean = (F.col("n_fields") == 10) & F.col("price").isNotNull()
    per_file = parsed.groupBy("file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value") == SEMICOLON_HEADER).alias("n_header"),
        F.count_if(clean).alias("n_clean"))
    return per_file.select(
        "file", batch_date().alias("batch_date"), "landed_at", "n_rows", "n_header", "n_clean",
        F.datediff(utc_date("landed_at"), batch_date()).alias("days_late"))


def late_files_by_batch_date(lines: DataFrame, min_days: int = 1) -> DataFrame:
    """Per batch date found in file paths: the files of that batch, how many
    of them landed ``min_days`` or more days after it, the rows those late
    files carried and the longest delay.  Files whose path has no batch
    date are left out."""
    audit = ingest_file_audit(lines).where(F.col("batch_date").isNotNull())
    late = F.col("days_late") >= min_days
    return audit.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(late).alias("n_late_files"),
        F.coalesce(F.sum(F.when(late, F.col("n_rows"))), F.lit(0)).alias("n_late_rows"),
        F.max("days_late").alias("max_days_late"))


# ---------------------------------------------------------------- duplicates

def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Line texts found on two or more rows, with row and file counts.
    Aggregates per (value, file) first, so the distinct-file count needs no
    second pass over the rows."""
    per_file = lines.groupBy("value", "file").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_file.groupBy("value")
            .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
            .where(F.col("n_rows") >= 2))


def dedup_trade_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, offset)."""
    return distinct_lines(lines)


def dedup_trade_lines_job(spark: SparkSession, tables_dir: str,
                          output: str | None = None) -> DataFrame:
    """De-duplicate trade_lines and store the result as a Parquet table."""
    return _write_and_read(spark, dedup_trade_lines(_table(spark, tables_dir)),
                           "dedup_trade_lines", output)


def resent_file_detection(lines: DataFrame) -> DataFrame:
    """Files re-delivered under another name, with their original."""
    return redelivered_files(lines)


def deduplicated_transactions_per_year(lines: DataFrame) -> DataFrame:
    """Per-year count over lines with two or more fields, raw and after
    removing stored copies and re-delivered files.

    A line is known by its place, its year and a hash of its text, and copies are
    counted: the raw count adds them up, the clean count takes each line once and
    skips re-delivered files.
    """
    parsed = with_min_fields(parse_lines(lines, SEMICOLON, ["year"], keep=["file", "offset", "landed_at", "value"]), 2)
    once = (parsed.groupBy("file", "offset", "landed_at", "year", F.xxhash64("value").alias("_hash"))
            .agg(F.count("*").alias("copies")))
    flagged = once.join(redelivered_files(lines).select("file", F.lit(True).alias("_resent")), "file", "left")
    return flagged.groupBy("year").agg(
        F.count_if(F.col("_resent").isNull()).alias("n_transactions"),
        F.sum("copies").alias("n_raw"))


def sample_lines_for_review(lines: DataFrame, fraction: float = 0.01,
                            seed: int = 20170101) -> DataFrame:
    """Each line kept independently with probability ``fraction``, by a hash of its
    place in the table's files and ``seed``; the same seed over the same files gives
    the same rows, however the files are split into tasks."""
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return (lines.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))
            .select("value", "file", "offset", "landed_at"))


field_count_profile_job = table_job(field_count_profile, "trade_lines")
price_token_failures_job = table_job(price_token_failures, "trade_lines")
comma_layout_check_job = table_job(comma_layout_check, "trade_csv_lines")
comma_layout_file_audit_job = table_job(comma_layout_file_audit, "trade_csv_arrivals")
ingest_file_audit_job = table_job(ingest_file_audit, "trade_lines")
late_files_by_batch_date_job = table_job(late_files_by_batch_date, "trade_lines")
duplicate_line_report_job = table_job(duplicate_line_report, "trade_lines")
resent_file_detection_job = table_job(resent_file_detection, "trade_lines")
deduplicated_transactions_per_year_job = table_job(deduplicated_transactions_per_year, "trade_lines")
sample_lines_for_review_job = table_job(sample_lines_for_review, "trade_lines")


# ---------------------------------------------------------------- DuckDB restatements

_PARSED = f"({sql.PARSED_LINES})"

PARSE_TRADE_LINES_SQL = f"""
SELECT file, "offset", landed_at, f[1] AS country, f[2] AS year, f[5] AS flow, price,
       f[10] AS category, n AS n_fields
FROM {_PARSED}
"""

PARSE_COMMA_LINES_SQL = f"""
SELECT file, "offset", landed_at,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS record_id,
       f[2] AS year, f[3] AS flow, f[4] AS country, {sql.number('f[5]')} AS amount, f[6] AS category,
       len(f) AS n_fields
FROM (SELECT *, {sql.fields(',')} AS f FROM trade_csv_lines)
"""

FIELD_COUNT_PROFILE_SQL = f"""
SELECT CAST(len(f) AS INTEGER) AS n_fields, count(*) AS n_lines
FROM (SELECT {sql.fields()} AS f FROM trade_lines) GROUP BY 1
"""

PRICE_TOKEN_FAILURES_SQL = f"""
SELECT f[6] AS token, count(*) AS n_lines FROM {_PARSED}
WHERE n >= 6 AND price IS NULL GROUP BY 1
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file, "offset", value, reason FROM (
  SELECT *, CASE WHEN value = '{SEMICOLON_HEADER}' THEN 'header'
                 WHEN rtrim(value, ';') = '' THEN 'blank'
                 WHEN n < 10 THEN 'short' WHEN n > 10 THEN 'long'
                 WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM {_PARSED}) WHERE reason IS NOT NULL
"""

COMMA_LAYOUT_CHECK_SQL = f"""
SELECT file, "offset", value, reason FROM (
  SELECT file, "offset", value,
         CASE WHEN len(f) < 5 THEN 'short' WHEN {sql.number('f[5]')} IS NULL THEN 'bad_amount' END AS reason
  FROM (SELECT *, {sql.fields(',')} AS f FROM trade_csv_lines)) WHERE reason IS NOT NULL
"""

# Hexadecimal numbers are told by their form alone.
_HEXADECIMAL = (r"[\x00-\x20]*[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?[\x00-\x20]*")

COMMA_LAYOUT_FILE_AUDIT_SQL = f"""
SELECT file, count(*) AS n_rows,
       count(*) FILTER (WHERE len(f) < 5 OR {sql.number('f[5]')} IS NULL AND NOT regexp_full_match(f[5], '{_HEXADECIMAL}'))
           AS n_failing,
       CAST(date_diff('day', TRY_CAST(split_part(file, '/', 3) AS DATE), CAST(timezone('UTC', max(landed_at)) AS DATE))
            AS INTEGER) AS days_late
FROM (SELECT *, {sql.fields(',')} AS f FROM trade_csv_arrivals) GROUP BY file
"""

INGEST_FILE_AUDIT_SQL = f"""
SELECT file, batch_date, landed_at, n_rows, n_header, n_clean,
       CAST(date_diff('day', batch_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM (SELECT file, TRY_CAST(split_part(file, '/', 3) AS DATE) AS batch_date, max(landed_at) AS landed_at,
             count(*) AS n_rows, count(*) FILTER (WHERE value = '{SEMICOLON_HEADER}') AS n_header,
             count(*) FILTER (WHERE n = 10 AND price IS NOT NULL) AS n_clean
      FROM {_PARSED} GROUP BY file)
"""

LATE_FILES_BY_BATCH_DATE_SQL = f"""
SELECT batch_date, count(*) AS n_files, count(*) FILTER (WHERE days_late >= 1) AS n_late_files,
       coalesce(sum(n_rows) FILTER (WHERE days_late >= 1), 0) AS n_late_rows,
       max(days_late) AS max_days_late
FROM ({INGEST_FILE_AUDIT_SQL}) WHERE batch_date IS NOT NULL GROUP BY 1
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT value, count(*) AS n_rows, count(DISTINCT file) AS n_files FROM trade_lines
GROUP BY value HAVING count(*) >= 2
"""

DEDUP_TRADE_LINES_SQL = """
SELECT DISTINCT file, "offset", value, landed_at FROM trade_lines
"""

_CONTENT = 'SELECT DISTINCT file, "offset", value, landed_at FROM trade_lines'
_SIGNATURES = f"""
SELECT c.file, c.landed_at, list_sort(list(c."offset" || ':' || c.value)) AS sig
FROM ({_CONTENT}) c GROUP BY c.file, c.landed_at
"""

RESENT_FILE_DETECTION_SQL = f"""
WITH s AS ({_SIGNATURES}),
     ranked AS (SELECT *, first_value(file) OVER (PARTITION BY sig ORDER BY landed_at, file) AS original_file
                FROM s)
SELECT file, landed_at, original_file, CAST(len(sig) AS BIGINT) AS n_lines
FROM ranked WHERE file <> original_file
"""

DEDUPLICATED_TRANSACTIONS_PER_YEAR_SQL = f"""
WITH resent AS ({RESENT_FILE_DETECTION_SQL}),
     raw AS (SELECT f[2] AS year, count(*) AS n_raw
             FROM (SELECT {sql.fields()} AS f FROM trade_lines) WHERE len(f) >= 2 GROUP BY 1),
     kept AS (SELECT f[2] AS year, count(*) AS n_transactions
              FROM (SELECT {sql.fields()} AS f FROM ({_CONTENT}) WHERE file NOT IN (SELECT file FROM resent))
              WHERE len(f) >= 2 GROUP BY 1)
SELECT raw.year, coalesce(kept.n_transactions, 0) AS n_transactions, raw.n_raw
FROM raw LEFT JOIN kept ON raw.year = kept.year
"""

"""The core trade reports over landed semicolon lines.

Each report admits rows by its own rule, and those rules differ on
purpose:

* Brazil count: every line; first field equals the country ignoring case.
* per year / per category / per flow counts: at least 2 / 10 / 5 fields.
* Brazil yearly average and the 2016 range: exactly ten fields and a value
  that parses.
* Brazil export average: ten or more fields and a value that parses.
* comma-layout average: any malformed line fails the whole job.

Keys are kept exactly as written (case, spaces, empty strings), so
``Brazil`` and ``BRAZIL`` are separate rows.  Each report's ``*_job``
function reads the tables, writes the text report into a new folder (given,
or under the session's working folder) and returns the report read back
with typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import (
    equals_exact,
    equals_ignore_case,
    format_range,
    parse_number,
)
from tradelens.operators.aggregates import (
    grouped_average,
    grouped_count,
    range_measures,
    summarize,
)
from tradelens.operators.lines import (
    COMMA,
    SEMICOLON,
    Layout,
    first_field,
    parse_country_lines,
    parse_lines,
    where_all,
    with_exact_fields,
    with_min_fields,
    with_valid_number,
)
from tradelens.plans import duckdb_sql as sql
from tradelens.session import fresh_path, work_dir
from tradelens.sources.reports import read_report_lines, write_report
from tradelens.sources.tables import read_table, read_text_lines


def _lines(spark: SparkSession, tables_dir: str, table: str = "trade_lines",
           text: str | None = None) -> DataFrame:
    if text is not None:
        return read_text_lines(spark, text).select("value")
    return read_table(spark, tables_dir, table).select("value")


# ---------------------------------------------------------------- counts

def brazil_transaction_count(lines: DataFrame, country: str = "Brazil", layout: Layout = SEMICOLON) -> DataFrame:
    """Lines whose country equals ``country`` ignoring case, one row per
    spelling found.  Every line counts, headers and repeats included."""
    if layout.positions["country"] == 1:
        names = lines.select(first_field("value", layout.sep).alias("country"))
    else:
        names = parse_lines(lines, layout, ["country"])
    return grouped_count(names.where(equals_ignore_case("country", country)), "country")


def transactions_per_year(lines: DataFrame, layout: Layout = SEMICOLON) -> DataFrame:
    """Lines per year as written, over lines that have that field."""
    parsed = parse_lines(lines, layout, ["year"])
    return grouped_count(with_min_fields(parsed, layout.positions["year"]), "year")


def transactions_by_category(lines: DataFrame, layout: Layout = SEMICOLON) -> DataFrame:
    """Lines per category as written, over lines that have that field."""
    parsed = parse_lines(lines, layout, ["category"])
    return grouped_count(with_min_fields(parsed, layout.positions["category"]), "category")


def transactions_by_flow(lines: DataFrame, layout: Layout = SEMICOLON) -> DataFrame:
    """Lines per flow as written, over lines that have that field."""
    parsed = parse_lines(lines, layout, ["flow"])
    return grouped_count(with_min_fields(parsed, layout.positions["flow"]), "flow")


# ---------------------------------------------------------------- values

def brazil_transaction_average(lines: DataFrame, country: str = "Brazil",
                               scale: int | None = None, layout: Layout = SEMICOLON) -> DataFrame:
    """Mean value per year for one country, all flows, over lines with
    exactly the layout's fields (ten) and a value that parses.  ``scale`` selects an exact
    decimal sum (:func:`~tradelens.operators.aggregates.exact_mean`)."""
    parsed = parse_country_lines(lines, country, layout, ["year", "price"])
    return grouped_average(with_valid_number(with_exact_fields(parsed, layout.width)), "year", scale=scale)


def brazil_export_transaction_average(lines: DataFrame, country: str = "Brazil",
                                      flow: str = "Export", scale: int | None = None,
                                      layout: Layout = SEMICOLON) -> DataFrame:
    """Mean value per year for one country and flow, over lines with all the
    layout's fields (ten) or more and a value that parses; both matched ignoring case."""
    parsed = parse_country_lines(lines, country, layout, ["year", "flow", "price"])
    kept = where_all(with_valid_number(with_min_fields(parsed, layout.width)),
                     equals_ignore_case("flow", flow))
    return grouped_average(kept, "year", scale=scale)


def brazil_transaction_min_max(lines: DataFrame, country: str = "Brazil",
                               year: str = "2016", layout: Layout = SEMICOLON) -> DataFrame:
    """Smallest and largest value of one country in one year, under the
    label ``<country>_<year>``.  NaN is ignored; no qualifying line gives no
    row (the group key is the label, not a global aggregate)."""
    parsed = parse_country_lines(lines, country, layout, ["year", "price"])
    kept = where_all(with_valid_number(with_exact_fields(parsed, layout.width)),
                     equals_exact("year", year))
    label = F.lit(f"{country}_{year}").alias("label")
    return kept.groupBy(label).agg(*range_measures("price"))


def layout_average(lines: DataFrame, layout: Layout = COMMA, country: str = "Brazil",
                   value: str = "amount", min_fields: int = 5,
                   scale: int | None = None) -> DataFrame:
    """Mean value per year for one country from another line layout.

    The country must match exactly.  A line of any country with fewer than
    ``min_fields`` fields or a value that is not a number fails the job:
    the check is part of the single filter predicate, so Catalyst cannot
    skip it for rows of other countries.
    """
    parsed = parse_lines(lines, layout, ["year", "country", value], raw_numbers=True)
    amount = parse_number(value)
    bad = (F.col("n_fields") < min_fields) | amount.isNull()
    message = F.concat(F.lit("malformed line, value field: "),
                       F.coalesce(F.col(value), F.lit("<missing>")))
    checked = parsed.where(
        F.when(bad, F.raise_error(message).cast("boolean"))
        .otherwise(equals_exact("country", country)))
    return grouped_average(checked.select("year", amount.alias("price")), "year", scale=scale)


# ---------------------------------------------------------------- jobs
#
# Every job reads its table in ``tables_dir``, or the text files at ``text``
# when that is given, and writes ``n_files`` report files (None: by size).
# ``layout`` names another delimiter or other positions of the fields.

def _count_job(spark: SparkSession, report: DataFrame, key: str, name: str,
               output: str | None, n_files: int | None) -> DataFrame:
    path = output or fresh_path(spark, name)
    write_report(report, path, key, "n_transactions", n_files)
    back = read_report_lines(spark, path, [key, "n_transactions"])
    return back.select(key, F.col("n_transactions").cast("bigint"))


def _average_job(spark: SparkSession, report: DataFrame, name: str,
                 output: str | None, n_files: int | None) -> DataFrame:
    path = output or fresh_path(spark, name)
    write_report(report, path, "year", "avg_price", n_files)
    back = read_report_lines(spark, path, ["year", "avg_price"])
    return back.select("year", F.col("avg_price").cast("double"))


def brazil_transaction_count_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                 text: str | None = None, n_files: int | None = None,
                                 country: str = "Brazil", layout: Layout = SEMICOLON) -> DataFrame:
    """Write one country's count per spelling as a text report; return it read back."""
    report = brazil_transaction_count(_lines(spark, tables_dir, text=text), country, layout)
    return _count_job(spark, report, "country", "brazil_transaction_count", output, n_files)


def transactions_per_year_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                              text: str | None = None, n_files: int | None = None,
                              layout: Layout = SEMICOLON) -> DataFrame:
    """Write the per-year count as a text report; return it read back."""
    report = transactions_per_year(_lines(spark, tables_dir, text=text), layout)
    return _count_job(spark, report, "year", "transactions_per_year", output, n_files)


def transactions_by_category_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                 text: str | None = None, n_files: int | None = None,
                                 layout: Layout = SEMICOLON) -> DataFrame:
    """Write the per-category count as a text report; return it read back."""
    report = transactions_by_category(_lines(spark, tables_dir, text=text), layout)
    return _count_job(spark, report, "category", "transactions_by_category", output, n_files)


def transactions_by_flow_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                             text: str | None = None, n_files: int | None = None,
                             layout: Layout = SEMICOLON) -> DataFrame:
    """Write the per-flow count as a text report; return it read back."""
    report = transactions_by_flow(_lines(spark, tables_dir, text=text), layout)
    return _count_job(spark, report, "flow", "transactions_by_flow", output, n_files)


def brazil_transaction_average_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                   text: str | None = None, n_files: int | None = None,
                                   country: str = "Brazil", layout: Layout = SEMICOLON) -> DataFrame:
    """Write one country's yearly average as a text report; return it read back."""
    report = brazil_transaction_average(_lines(spark, tables_dir, text=text), country, layout=layout)
    return _average_job(spark, report, "brazil_transaction_average", output, n_files)


def brazil_export_transaction_average_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                          text: str | None = None, n_files: int | None = 1,
                                          country: str = "Brazil", flow: str = "Export",
                                          layout: Layout = SEMICOLON) -> DataFrame:
    """Write the yearly average of one country and flow as a text report, in one
    file unless told otherwise; return it read back."""
    report = brazil_export_transaction_average(_lines(spark, tables_dir, text=text), country, flow, layout=layout)
    return _average_job(spark, report, "brazil_export_transaction_average", output, n_files)


def brazil_transaction_min_max_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                   text: str | None = None, country: str = "Brazil",
                                   year: str = "2016", layout: Layout = SEMICOLON) -> DataFrame:
    """Write the range of one country and year as a ``label<TAB>Min: .., Max: ..`` report; return it read back."""
    report = brazil_transaction_min_max(_lines(spark, tables_dir, text=text), country, year, layout)
    path = output or fresh_path(spark, "brazil_transaction_min_max")
    write_report(report, path, "label", format_range("min_price", "max_price"), n_files=1)
    back = read_report_lines(spark, path, ["label", "text"])
    pattern = r"^Min: (.*), Max: (.*)$"

    def number(group: int):
        text = F.regexp_extract("text", pattern, group)
        return F.when(text != "null", parse_number(text))

    return back.select("label", number(1).alias("min_price"), number(2).alias("max_price"))


def comma_layout_average_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                             text: str | None = None, n_files: int | None = None,
                             country: str = "Brazil") -> DataFrame:
    """The comma-layout average.  The result is materialised in the
    working folder first, so a malformed line fails the job before any
    report file is written."""
    work_dir(spark)
    lines = _lines(spark, tables_dir, "trade_csv_lines", text)
    report = layout_average(lines, country=country).checkpoint(eager=True)
    return _average_job(spark, report, "comma_layout_average", output, n_files)


def custom_summary(lines: DataFrame, where=None, key="category", measures=None,
                   layout: Layout = SEMICOLON) -> DataFrame:
    """A user-defined report over the parsed lines: any row filter, one
    grouping key and any measures, as Column expressions.

    The default shows the recipe: Brazil's clean import lines per category
    with count, mean, minimum and maximum value.  The core reports above
    are all instances of it with other filters, keys and measures.  With a
    key, measures or layout of its own and no filter, a report covers every line.
    """
    parsed = parse_lines(lines, layout)
    if where is None and (key != "category" or measures is not None or layout != SEMICOLON):
        where = F.lit(True)
    elif where is None:
        where = ((F.col("n_fields") == 10) & F.col("price").isNotNull()
                 & equals_ignore_case("country", "Brazil") & equals_ignore_case("flow", "Import"))
    if measures is None:
        measures = [F.count(F.lit(1)).alias("n_transactions"), F.avg("price").alias("avg_price"),
                    *range_measures("price")]
    return summarize(parsed, where, key, measures)


def custom_summary_job(spark: SparkSession, tables_dir: str, where: str | None = None,
                       key: str | list[str] = "category", measures: list[str] | None = None,
                       text: str | None = None, layout: Layout = SEMICOLON) -> DataFrame:
    """Run :func:`custom_summary` over trade_lines or text files; ``where`` and
    ``measures`` are SQL expressions over the parsed columns (``n_fields``,
    ``country``, ``year``, ``comm_code``, ``commodity``, ``flow``, ``price``,
    ``weight_kg``, ``quantity_name``, ``quantity``, ``category``).  With
    none given the default recipe runs."""
    return custom_summary(_lines(spark, tables_dir, text=text), where=where, key=key, measures=measures, layout=layout)


# ---------------------------------------------------------------- DuckDB restatements

BRAZIL_TRANSACTION_COUNT_SQL = f"""
SELECT country, count(*) AS n_transactions
FROM (SELECT split_part(value, ';', 1) AS country FROM trade_lines)
WHERE {sql.ieq('country', 'Brazil')}
GROUP BY country
"""

TRANSACTIONS_PER_YEAR_SQL = f"""
SELECT f[2] AS year, count(*) AS n_transactions
FROM (SELECT {sql.fields()} AS f FROM trade_lines) WHERE len(f) >= 2 GROUP BY 1
"""

TRANSACTIONS_BY_CATEGORY_SQL = f"""
SELECT f[10] AS category, count(*) AS n_transactions
FROM (SELECT {sql.fields()} AS f FROM trade_lines) WHERE len(f) >= 10 GROUP BY 1
"""

TRANSACTIONS_BY_FLOW_SQL = f"""
SELECT f[5] AS flow, count(*) AS n_transactions
FROM (SELECT {sql.fields()} AS f FROM trade_lines) WHERE len(f) >= 5 GROUP BY 1
"""

BRAZIL_TRANSACTION_AVERAGE_SQL = f"""
SELECT f[2] AS year, avg(price) AS avg_price
FROM ({sql.PARSED_LINES})
WHERE n = 10 AND price IS NOT NULL AND {sql.ieq('f[1]', 'Brazil')}
GROUP BY 1
"""

BRAZIL_EXPORT_TRANSACTION_AVERAGE_SQL = f"""
SELECT f[2] AS year, avg(price) AS avg_price
FROM ({sql.PARSED_LINES})
WHERE n >= 10 AND price IS NOT NULL AND {sql.ieq('f[1]', 'Brazil')} AND {sql.ieq('f[5]', 'Export')}
GROUP BY 1
"""

BRAZIL_TRANSACTION_MIN_MAX_SQL = f"""
SELECT 'Brazil_2016' AS label,
       min(CASE WHEN NOT isnan(price) THEN price END) AS min_price,
       max(CASE WHEN NOT isnan(price) THEN price END) AS max_price
FROM ({sql.PARSED_LINES})
WHERE n = 10 AND price IS NOT NULL AND {sql.ieq('f[1]', 'Brazil')} AND f[2] = '2016'
GROUP BY 1
"""

COMMA_LAYOUT_AVERAGE_SQL = f"""
SELECT f[2] AS year, avg({sql.number('f[5]')}) AS avg_price
FROM (SELECT {sql.fields(',')} AS f FROM trade_csv_lines)
WHERE f[4] = 'Brazil'
GROUP BY 1
"""

CUSTOM_SUMMARY_SQL = f"""
SELECT f[10] AS category, count(*) AS n_transactions, avg(price) AS avg_price,
       min(CASE WHEN NOT isnan(price) THEN price END) AS min_price,
       max(CASE WHEN NOT isnan(price) THEN price END) AS max_price
FROM ({sql.PARSED_LINES})
WHERE n = 10 AND price IS NOT NULL AND {sql.ieq('f[1]', 'Brazil')} AND {sql.ieq('f[5]', 'Import')}
GROUP BY 1
"""

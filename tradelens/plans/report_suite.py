"""All seven trade reports in one run over text files.

Each line is read and parsed once, adds a row to every report that admits it,
and all reports are aggregated together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import equals_exact, equals_ignore_case, format_range
from tradelens.operators.aggregates import range_measures
from tradelens.operators.lines import SEMICOLON, Layout, parse_lines
from tradelens.plans import duckdb_sql as sql
from tradelens.session import fresh_path
from tradelens.sources.reports import require_new_folder, write_report
from tradelens.sources.tables import read_table, read_text_lines, write_table

COUNTS, AVERAGES, RANGE = ("country", "year", "flow", "category"), ("average", "flow_average"), "range"


def country_reports(lines: DataFrame, country: str, flow: str, year: str, layout: Layout = SEMICOLON) -> DataFrame:
    """One row per report and key over ``lines`` (column value).

    ``country`` counts the country's lines per spelling; ``year``, ``flow`` and
    ``category`` count every line that has the field.  ``average`` is the country's
    mean value per year over whole lines (no more fields than the layout has) whose
    value parses, ``flow_average`` the same for one flow over lines with or without
    further fields, and ``range`` the lowest and highest value of one year.  Country
    and flow match ignoring case.  Measures that a report does not have are null.
    """
    parsed = parse_lines(lines, layout, ["country", "year", "flow", "price", "category"])
    # Matched once per line, behind a generator, though several reports ask for it.
    matched = parsed.select(F.inline(F.array(F.struct(
        "*", equals_ignore_case("country", country).alias("own"), equals_ignore_case("flow", flow).alias("own_flow")))))
    priced = F.col("own") & F.col("price").isNotNull()
    whole, longer = F.col("n_fields") == layout.width, F.col("n_fields") >= layout.width

    def entry(report: str, admitted: Column, key: Column, price: Column = F.lit(None)) -> Column:
        return F.when(admitted, F.struct(F.lit(report).alias("report"), key.alias("key"), price.cast("double").alias("price")))
    entries = [
        entry("country", F.col("own"), F.col("country")),
        *[entry(name, F.col(name).isNotNull(), F.col(name)) for name in ("year", "flow", "category")],
        entry("average", priced & whole, F.col("year"), F.col("price")),
        entry("flow_average", priced & longer & F.col("own_flow"), F.col("year"), F.col("price")),
        entry("range", priced & whole & equals_exact("year", year), F.lit(f"{country}_{year}"), F.col("price")),
    ]
    # A report that does not admit the line gives a row of nulls.
    rows = matched.select(F.inline(F.array(*entries))).where("report IS NOT NULL")
    measured = rows.groupBy("report", "key").agg(F.count("*").alias("n"), F.avg("price").alias("avg_price"), *range_measures())
    in_range = F.col("report") == RANGE
    return measured.select("report", "key", "n", F.when(~in_range, F.col("avg_price")).alias("avg_price"),
                           *[F.when(in_range, F.col(c)).alias(c) for c in ("min_price", "max_price")])


def country_report_suite_job(spark: SparkSession, tables_dir: str | None = None, output: str | None = None,
                             text: str | None = None, n_files: int | None = None, country: str = "Brazil",
                             flow: str = "Export", year: str = "2016", layout: Layout = SEMICOLON) -> DataFrame:
    """Run :func:`country_reports` over the text files at ``text``, or over the table
    trade_lines without any.

    Every report becomes a folder of ``output`` with lines ``key<TAB>value``, ascending
    by key, in ``n_files`` files (None: by size).  An existing ``output`` is refused
    before anything is read.  Returns the rows of all reports.
    """
    output = output or fresh_path(spark, "country_report_suite")
    require_new_folder(spark, output)
    lines = read_text_lines(spark, text) if text else read_table(spark, tables_dir, "trade_lines")
    reports = write_table(country_reports(lines, country, flow, year, layout),
                          fresh_path(spark, "country_reports"))
    for name in (*COUNTS, *AVERAGES, RANGE):
        value = "n" if name in COUNTS else "avg_price" if name in AVERAGES else format_range("min_price", "max_price")
        write_report(reports.where(F.col("report") == name), f"{output}/{name}", "key", value, n_files)
    return reports


def country_reports_sql(country: str, flow: str, year: str) -> str:
    """The same rows as DuckDB computes them from trade_lines, a scan for each report."""
    own = sql.ieq("f[1]", country)
    none, average = "NULL::DOUBLE AS a, NULL::DOUBLE AS low, NULL::DOUBLE AS high", "avg(price), NULL, NULL"
    counts = "\n".join(f"UNION ALL SELECT '{name}', f[{i}], count(*), NULL, NULL, NULL FROM p WHERE n >= {i} GROUP BY 2"
                       for name, i in (("year", 2), ("flow", 5), ("category", 10)))
    return f"""
WITH p AS ({sql.PARSED_LINES})
SELECT 'country' AS report, f[1] AS key, count(*) AS n, {none} FROM p WHERE {own} GROUP BY 2
{counts}
UNION ALL SELECT 'average', f[2], count(*), {average} FROM p WHERE {own} AND n = 10 AND price IS NOT NULL GROUP BY 2
UNION ALL SELECT 'flow_average', f[2], count(*), {average} FROM p
          WHERE {own} AND {sql.ieq('f[5]', flow)} AND n >= 10 AND price IS NOT NULL GROUP BY 2
UNION ALL SELECT 'range', '{country}_{year}', count(*), NULL, min(price) FILTER (WHERE NOT isnan(price)),
                 max(price) FILTER (WHERE NOT isnan(price)) FROM p
          WHERE {own} AND n = 10 AND price IS NOT NULL AND f[2] = '{year}' GROUP BY 2
"""

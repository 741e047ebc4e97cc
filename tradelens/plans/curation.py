"""Clean tables made from raw ones: one transaction table from the landed files
of both layouts, and trade records with their missing weights and categories
filled in.

Every job accounts for all of its input: what is not in the clean table is in a
quarantine table with a reason, or counted as a repeat or a re-delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions import fold_case
from tradelens.functions.numbers import finite
from tradelens.operators.dedup import line_copies, redelivered_files, unique_records
from tradelens.operators.lines import COMMA, COMMA_HEADER, SEMICOLON, SEMICOLON_HEADER, Layout, parse_lines
from tradelens.operators.quantiles import exact_median
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table, write_table

#: Per layout name: where its lines land, their fields, the value field and the header line.
LAYOUTS: dict[str, tuple[str, Layout, str, str]] = {
    "full": ("trade_lines", SEMICOLON, "price", SEMICOLON_HEADER),
    "short": ("trade_csv_arrivals", COMMA, "amount", COMMA_HEADER),
}
FLOWS = ("Export", "Import", "Re-Export", "Re-Import")

#: Characters removed around fields: U+0000 to the space.
BLANKS = "".join(map(chr, range(0x21)))


# ---------------------------------------------------------------- landed files

def landed_content(lines: dict[str, DataFrame]) -> DataFrame:
    """One row per layout, file and offset of ``lines`` (a table per layout name),
    with ``copies``, the rows it stands for."""
    return reduce(DataFrame.unionByName,
                  (line_copies(table).withColumn("layout", F.lit(name)) for name, table in lines.items()))


def redeliveries(content: DataFrame) -> DataFrame:
    """layout and file of files that repeat an earlier one of their layout."""
    return reduce(DataFrame.unionByName,
                  (redelivered_files(content.where(F.col("layout") == name)).select(F.lit(name).alias("layout"), "file")
                   for name in LAYOUTS))


def judged_lines(content: DataFrame) -> DataFrame:
    """Every line as it landed and as a transaction, with the ``reason`` why it is none
    (null for a good one).

    The reason is the first that applies of: header, blank, short and long (another
    number of fields than the layout has), no_country, bad_year (not four digits),
    bad_value (no finite number) and bad_flow (none of the four flows).
    """
    landed = ["layout", "file", "offset", "value", "landed_at", "copies"]

    def judged(name: str, layout: Layout, value: str, header: str) -> DataFrame:
        parsed = parse_lines(content.where(F.col("layout") == name), layout,
                             ["country", "year", "flow", value, "category"], keep=landed)
        flows = F.create_map(*[F.lit(x) for flow in FLOWS for x in (flow.lower(), flow)])
        country, year, flow, category = (F.btrim(c, F.lit(BLANKS)) for c in ("country", "year", "flow", "category"))
        width = layout.width
        # As in parse_lines, the generator keeps the filters on these columns from repeating their expressions.
        row = F.struct(*landed, "n_fields", country.alias("country"), year.alias("year"),
                       F.try_element_at(flows, fold_case(flow)).alias("flow"), F.col(value).alias("trade_usd"),
                       category.alias("category"))
        reason = (F.when(F.col("value") == header, "header")
                  .when(F.rtrim("value", F.lit(layout.sep)) == "", "blank")
                  .when(F.col("n_fields") < width, "short")
                  .when(F.col("n_fields") > width, "long")
                  .when(F.col("country") == "", "no_country")
                  .when(~F.col("year").rlike("^[0-9]{4}$"), "bad_year")
                  .when(~F.coalesce(finite("trade_usd"), F.lit(False)), "bad_value")
                  .when(F.col("flow").isNull(), "bad_flow"))
        return parsed.select(F.inline(F.array(row))).withColumn("reason", reason)
    return reduce(DataFrame.unionByName, (judged(name, *layout[1:]) for name, layout in LAYOUTS.items()))


def usual_spellings(rows: DataFrame, column: str = "country", n: str = "n") -> DataFrame:
    """Each spelling in ``column`` with the ``usual`` one: of the spellings equal ignoring
    case, that of most rows (ties: the smallest in byte order).  A row stands for ``n`` rows."""
    spellings = rows.groupBy(column).agg(F.sum(n).alias("n"))
    alike = Window.partitionBy(fold_case(column)).orderBy(F.desc("n"), column)
    return spellings.select(column, F.first(column).over(alike).alias("usual"))


def tallied(landed: DataFrame, resent: DataFrame) -> DataFrame:
    """Lines (``n``) and the rows they stand for (``n_rows``) per layout and ``fate``:
    redelivered, quarantined or curated, the curated ones per spelling of the country."""
    fate = (F.when(F.col("again"), "redelivered").when(F.col("reason").isNotNull(), "quarantined").otherwise("curated"))
    return (landed.join(resent.withColumn("again", F.lit(True)), ["layout", "file"], "left")
            .withColumn("fate", fate)
            .groupBy("layout", "fate", F.when(F.col("fate") == "curated", F.col("country")).alias("country"))
            .agg(F.count("*").alias("n"), F.sum("copies").alias("n_rows")))


def curate(lines: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the transactions of landed ``lines`` to the new folder ``root``.

    ``root/transactions`` holds each transaction once: no stored copies, no files
    delivered again, one spelling per country and flow.  ``root/quarantine`` holds
    every other line with its reason.  ``root/account`` has one row per layout, where
    curated, quarantined, repeated and redelivered rows add up to all rows.
    Returns the transactions.

    Lines are parsed and judged once, as their copies are removed.  One small table of
    counts then gives both the usual spellings and the account.
    """
    spark = next(iter(lines.values())).sparkSession
    landed = write_table(judged_lines(landed_content(lines)), fresh_path(spark, "judged_lines"))
    resent = write_table(redeliveries(landed), fresh_path(spark, "redeliveries"))
    tally = write_table(tallied(landed, resent), fresh_path(spark, "tally"))

    fresh = landed.join(resent, ["layout", "file"], "left_anti")
    write_table(fresh.where("reason IS NOT NULL").select("layout", "file", "offset", "value", "reason"), f"{root}/quarantine")
    spelled = (fresh.where("reason IS NULL").join(usual_spellings(tally.where("fate = 'curated'")), "country")
               .select("layout", "file", "offset", F.col("usual").alias("country"), F.col("year").cast("int").alias("year"),
                       "flow", "trade_usd", "category"))
    transactions = write_table(spelled, f"{root}/transactions")

    def lines_of(fate: str) -> Column:
        return F.sum(F.when(F.col("fate") == fate, F.col("n")).otherwise(0)).alias(f"n_{fate}")
    account = tally.groupBy("layout").agg(F.sum("n_rows").alias("n_rows"), (F.sum("n_rows") - F.sum("n")).alias("n_repeated"),
                                          *map(lines_of, ("redelivered", "quarantined", "curated")))
    write_table(account, f"{root}/account")
    return transactions


def curated_transactions_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean transactions of the landed files of both layouts (see :func:`curate`)."""
    lines = {name: read_table(spark, tables_dir, table) for name, (table, *_) in LAYOUTS.items()}
    return curate(lines, output or fresh_path(spark, "curated"))


# ---------------------------------------------------------------- trade records

def _positive(column: str) -> Column:
    return finite(column) & (F.col(column) > 0)


def usual_categories(records: DataFrame) -> DataFrame:
    """comm_code and usual_category, the one most of its records carry (ties: the
    smallest in byte order)."""
    counts = records.where("category IS NOT NULL").groupBy("comm_code", "category").agg(F.count("*").alias("n"))
    return (counts.groupBy("comm_code").agg(F.min(F.struct((-F.col("n")).alias("n"), "category")).alias("first"))
            .select("comm_code", F.col("first.category").alias("usual_category")))


def complete_trade_records(records: DataFrame) -> DataFrame:
    """One row per record with its category and weight, estimated where missing.

    A missing category is the usual one of the commodity code.  A missing weight is
    the record's value over the median value per kilogram of its code and year
    (weight_source ``code_year``) or else of its code in all years (``code``).
    ``TOTAL`` rows and rows without a positive value get no estimate (``none``).
    Given weights are never changed (``reported``).

    Most records lack nothing.  They are passed on where they lie; only the others
    are joined with the estimates.
    """
    spark = records.sparkSession
    rows = write_table(unique_records(records, "comm_code", "year", "trade_usd", "weight_kg", "category"),
                       fresh_path(spark, "unique_records"))
    lacking = F.col("category").isNull() | F.col("weight_kg").isNull()
    priced = (rows.where((F.col("comm_code") != "TOTAL") & _positive("trade_usd") & _positive("weight_kg"))
              .select("comm_code", "year", (F.col("trade_usd") / F.col("weight_kg")).alias("usd_per_kg")))
    by_year = exact_median(priced.where("year IS NOT NULL"), ["comm_code", "year"], "usd_per_kg", "of_year").drop("n")
    estimable = F.col("weight_kg").isNull() & (F.col("comm_code") != "TOTAL") & _positive("trade_usd")
    some = write_table(rows.where(lacking).join(by_year, ["comm_code", "year"], "left")
                       .withColumn("estimable", F.coalesce(estimable, F.lit(False))), fresh_path(spark, "lacking_records"))

    # Medians over all years are only taken of codes that need them.
    needed = some.where("estimable AND of_year IS NULL").select("comm_code").distinct()
    by_code = exact_median(priced.join(needed, "comm_code", "left_semi"), ["comm_code"], "usd_per_kg", "of_code").drop("n")
    typical = F.when(F.col("estimable"), F.coalesce("of_year", "of_code"))
    completed = (some.join(by_code, "comm_code", "left").join(usual_categories(rows), "comm_code", "left")
                 .select("record_id", F.coalesce("category", "usual_category").alias("category"),
                         F.coalesce("weight_kg", F.try_divide("trade_usd", typical)).alias("weight_kg"),
                         F.when(F.col("weight_kg").isNotNull(), "reported").when(typical.isNull(), "none")
                         .when(F.col("of_year").isNotNull(), "code_year").otherwise("code").alias("weight_source")))
    return (rows.where(~lacking).select("record_id", "category", "weight_kg", F.lit("reported").alias("weight_source"))
            .unionByName(completed))


def complete_trade_records_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write trade_records with estimates for missing weights and categories as a table; return it."""
    completed = complete_trade_records(read_table(spark, tables_dir, "trade_records"))
    return write_table(completed, output or fresh_path(spark, "complete_trade_records"))


# ---------------------------------------------------------------- DuckDB restatements

COMPLETE_TRADE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT record_id, comm_code, year, trade_usd, weight_kg, category FROM trade_records),
     p AS (SELECT comm_code, year, trade_usd / weight_kg AS v FROM r
           WHERE comm_code <> 'TOTAL' AND isfinite(trade_usd) AND trade_usd > 0 AND isfinite(weight_kg) AND weight_kg > 0),
     y AS (SELECT comm_code, year, median(v) AS m FROM p WHERE year IS NOT NULL GROUP BY ALL),
     c AS (SELECT comm_code, median(v) AS m FROM p GROUP BY ALL),
     k AS (SELECT comm_code, category FROM r WHERE category IS NOT NULL GROUP BY comm_code, category
           QUALIFY row_number() OVER (PARTITION BY comm_code ORDER BY count(*) DESC, category) = 1),
     e AS (SELECT r.*, k.category AS usual, y.m AS of_year, coalesce(y.m, c.m) AS typical
           FROM r LEFT JOIN k USING (comm_code) LEFT JOIN y ON y.comm_code = r.comm_code AND y.year = r.year
                  LEFT JOIN c ON c.comm_code = r.comm_code AND r.comm_code <> 'TOTAL'
                             AND isfinite(r.trade_usd) AND r.trade_usd > 0)
SELECT record_id, coalesce(category, usual) AS category,
       CASE WHEN weight_kg IS NOT NULL THEN weight_kg
            WHEN comm_code <> 'TOTAL' AND isfinite(trade_usd) AND trade_usd > 0 THEN trade_usd / typical END AS weight_kg,
       CASE WHEN weight_kg IS NOT NULL THEN 'reported'
            WHEN typical IS NULL OR comm_code = 'TOTAL' OR trade_usd IS NULL OR NOT isfinite(trade_usd) OR trade_usd <= 0
            THEN 'none'
            WHEN of_year IS NOT NULL THEN 'code_year' ELSE 'code' END AS weight_source
FROM e
"""

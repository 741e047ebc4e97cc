"""Table and file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.dedup import unique_records
from tradelens.operators.lines import SEMICOLON, parse_lines

TABLES = ("trade_lines", "trade_records", "trade_csv_lines", "avg_partials")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes the columns a query does
    not use and pushes its filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table to the new folder ``path`` and return the table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as lines: ``value`` and the ``file`` holding it.

    Lines are read as plain text, with no quoting, header handling or
    schema inference, so a line keeps exactly the characters it landed
    with.  LF, CRLF and CR line ends are all accepted.
    """
    return (spark.read.format("text").load(path)
            .select("value", F.col("_metadata.file_path").alias("file")))


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the tables and two derived views for ``spark.sql``:
    ``parsed_trade_lines`` (every landed line with its field count and
    typed fields) and ``unique_trade_records`` (one row per record_id).
    Returns the view names."""
    names = []
    for name in TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        names.append(name)
    lines = read_table(spark, tables_dir, "trade_lines")
    parse_lines(lines, SEMICOLON, keep=["file", "offset", "landed_at", "value"]) \
        .createOrReplaceTempView("parsed_trade_lines")
    unique_records(read_table(spark, tables_dir, "trade_records")) \
        .createOrReplaceTempView("unique_trade_records")
    return names + ["parsed_trade_lines", "unique_trade_records"]

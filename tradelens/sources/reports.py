"""Text reports: one ``key<TAB>value`` line per result row.

A report is sorted by its key in byte order, split into files by ranges of
keys with each key in exactly one file, and never written into a folder
that already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit("null"))


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows in ascending key order; strings compare as UTF-8 bytes, so
    ``2016`` < ``999`` < ``Z`` < ``a``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys)


def report_partitions(df: DataFrame, key: str | Sequence[str], n_files: int | None = None) -> DataFrame:
    """Spread rows over ``n_files`` partitions by key range, each key in
    exactly one partition and the partitions in key order.  Without
    ``n_files`` their number follows from the size of the report."""
    keys = [key] if isinstance(key, str) else list(key)
    # One partition needs no range boundaries (and no sampling pass to find them).
    if n_files == 1:
        return df.repartition(1)
    return df.repartitionByRange(*([n_files] if n_files else []), *keys)


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError when ``path`` exists."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    raise FileExistsError(f"the output folder exists already: {path}")


def write_report(df: DataFrame, path: str, key: str | Sequence[str],
                 value: Column | str, n_files: int | None = None) -> None:
    """Write ``df`` as ``key<TAB>value`` lines into the new folder ``path``.

    ``key`` names one or more columns (several are joined by a tab); rows
    are range-partitioned on the key into ``n_files`` files (as many as the
    report's size asks for when None) and sorted within each, so the files
    read in name order are globally ascending.  Writing fails when ``path`` exists.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value = F.col(value) if isinstance(value, str) else value
    text = F.concat_ws("\t", *[_as_text(F.col(k)) for k in keys], _as_text(value))
    placed = report_partitions(df.select(*keys, text.alias("_line")), keys, n_files)
    (placed.sortWithinPartitions(*keys)
       .select(F.col("_line").alias("value"))
       .write.mode("errorifexists").text(path))


def read_report_lines(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read a written report back as string columns ``names``.

    A line is split at its last tabs, so the first column comes back exactly as
    written even when it holds tabs or carriage returns itself.
    """
    parts, rest = F.split(F.col("value"), "\t", -1), len(names) - 1
    first = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - rest), "\t")
    return spark.read.option("lineSep", "\n").text(path).select(
        first.alias(names[0]),
        *[F.element_at(parts, i - rest - 1).alias(name) for i, name in enumerate(names) if i])

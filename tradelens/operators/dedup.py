"""Removing stored copies and re-delivered files.

Rows that agree on their identity columns are copies of one another: the
landing tables guarantee that copies agree in every column.  Keeping one row
per identity is therefore the same as ``distinct()`` over the columns a
report keeps, which Spark runs as a keys-only hash aggregate, collapsing
copies on the map side before the shuffle.  (``dropDuplicates`` on the
identity alone would need ``first()`` buffers for the string columns and
fall back to a slower sort-based aggregate.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import fresh_path


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, offset) with its value and landed_at."""
    return lines.select("file", "offset", "value", "landed_at").distinct()


def line_copies(lines: DataFrame) -> DataFrame:
    """One row per (file, offset): value, landed_at and ``copies``, the
    number of stored rows it stands for."""
    return (lines.groupBy("file", "offset", "value", "landed_at")
            .agg(F.count(F.lit(1)).alias("copies")))


def unique_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per record_id, keeping ``columns`` (all when none given)."""
    if columns:
        records = records.select("record_id", *[c for c in columns if c != "record_id"])
    return records.distinct()


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: landed_at, ``n_lines`` and an order-independent
    fingerprint of its set of (offset, value) pairs.

    The fingerprint combines the line count, the total text length and two
    independent 64-bit hashes folded with XOR.  Lines stored twice count once.
    They are hashed where they are read, so no text is shuffled.
    """
    hashed = lines.select("file", "landed_at", "offset", F.length("value").alias("_chars"),
                          F.xxhash64("offset", "value").alias("_h1"),
                          F.xxhash64("value", F.lit("|"), "offset").alias("_h2"))
    once = hashed.groupBy("file", "offset", "_chars", "_h1", "_h2").agg(F.max("landed_at").alias("landed_at"))
    return (once.groupBy("file")
            .agg(F.max("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("_chars"), F.lit(0)).alias("_chars"),
                 F.bit_xor("_h1").alias("_h1"), F.bit_xor("_h2").alias("_h2")))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats a file that landed earlier.

    Returns ``file, landed_at, original_file, n_lines``.  The original is
    the earliest-landed file with that content (ties go to the smaller
    name).  Files are grouped by fingerprint; then every line of a grouped
    file is looked up in its group's original, so a reported pair always has
    equal content.  Text is read again for files that share a fingerprint alone.
    """
    spark = lines.sparkSession
    alike = Window.partitionBy("n_lines", "_chars", "_h1", "_h2")
    grouped = (file_fingerprints(lines)
               .withColumn("original_file", F.min(F.struct("landed_at", "file")).over(alike)["file"])
               .withColumn("_files", F.count("*").over(alike)).where("_files >= 2")
               .select("file", "landed_at", "original_file", "n_lines"))
    # Once they are written, Spark knows how few these files are and picks out their lines
    # where it reads them, instead of shuffling all text by file.
    path = fresh_path(spark, "files_alike")
    grouped.write.parquet(path)
    texts = lines.select("file", "offset", "value").join(spark.read.schema(grouped.schema).parquet(path), "file")

    same_line = Window.partitionBy("original_file", "offset", "value")
    in_original = texts.withColumn("_same", F.max(F.col("file") == F.col("original_file")).over(same_line))
    return (in_original.where("_same AND file <> original_file").distinct()
            .groupBy("file", "landed_at", "original_file", "n_lines").agg(F.count("*").alias("_lines"))
            .where("_lines = n_lines").drop("_lines"))

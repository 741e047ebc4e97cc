"""Shared helpers of the corpus jobs: stored intermediates and running offsets."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.session import fresh_path


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Write ``df`` as Parquet, in folders ``by`` the given columns, to the session's
    shared folder and read it back.

    What follows starts from these files, so a lost executor costs no more than
    its own tasks, and a result that feeds several branches is computed once.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z; every other character stays."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_offsets(df: DataFrame, group: str, order: list[str], size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before each row of its group.

    Rows are ordered by a hash bucket of ``order`` and then by ``order``, which is
    the same in every run.  Each (group, bucket) is summed on its own and the
    buckets' totals are added afterwards, so a group that holds most rows is
    spread over many tasks.  ``group`` must not be null.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(max(8, shuffle_partitions(df.sparkSession))))
    df = df.withColumns({"_size": size.cast("long"), "_bucket": bucket})
    totals = df.groupBy(group, "_bucket").agg(F.sum("_size").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "_bucket",
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    return (df.join(totals, [group, "_bucket"])
            .withColumn(name, F.col("_earlier") + F.col("_inside"))
            .drop("_size", "_bucket", "_earlier", "_inside"))

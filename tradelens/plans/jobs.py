"""Turning a report over one table into a job over a folder of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.tables import read_table


def table_job(report: Callable[[DataFrame], DataFrame], table: str) -> Callable[[SparkSession, str], DataFrame]:
    """``job(spark, tables_dir)`` that reads ``table`` and runs ``report``."""
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(read_table(spark, tables_dir, table))
    job.__name__ = f"{report.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Read {table} from ``tables_dir`` and run :func:`{report.__name__}`."
    return job

"""Top-N per group and ranks.

A filter ``row_number() <= n`` over a window lets Spark insert a partial
group limit before the shuffle, so only ``n`` rows per group and task are
exchanged even when one group holds most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n."""
    window = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(window))
            .where(F.col(rank) <= n))


def top_n_distinct_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                             identity: str, n: int, rank: str = "rank") -> DataFrame:
    """Like :func:`top_n_per_group` for input that may hold stored copies of
    a row (same ``identity``, same values).  Copies share a dense rank, so
    the partial limit keeps them together and they are removed only from
    the few surviving rows, without a shuffle of the whole input."""
    window = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.dense_rank().over(window))
            .where(F.col(rank) <= n)
            .dropDuplicates([identity]))

"""Exact medians without gathering a group in one task.

Spark's exact ``median`` merges every distinct value of a group in a single
task, so one large group must fit in one executor's memory.  Here rows are
range-partitioned on (group, value) and sorted, so a large group is spread
over many partitions in order.  Counting each group's rows per partition
gives every partition's rank offset within the group (ties are spread by a
per-row hash); the (at most two)
middle rows are then picked by rank with a join against a table of two
entries per group, which Spark broadcasts when its runtime size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import work_dir


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 count_name: str = "n", partitions: int | None = None) -> DataFrame:
    """One row per group: the number of values and their exact median (the
    mean of the two middle values for an even count; equal values count
    separately).  NULL values are left out."""
    keys = list(keys)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The tiebreak spreads equal values of one group over partitions too, so
    # even a group made of one repeated value is not held by one task.
    rows = (df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
            .withColumn("_t", F.xxhash64(F.monotonically_increasing_id())))
    ordered = (rows.repartitionByRange(parts, *keys, "_v", "_t")
               .sortWithinPartitions(*keys, "_v", "_t")
               .select(*keys, "_v", F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_id")))
    # Both branches below must see the same partitions, whatever the optimizer reuses.
    work_dir(df.sparkSession)
    ordered = ordered.checkpoint()
    spans = ordered.groupBy(*keys, "_part").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    earlier = (Window.partitionBy(*keys).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    spans = (spans
             .withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
             .withColumn(count_name, F.sum("_cnt").over(Window.partitionBy(*keys))))
    low = F.floor((F.col(count_name) - 1) / 2)
    high = F.floor(F.col(count_name) / 2)
    last = F.col("_before") + F.col("_cnt") - 1
    targets = spans.where(low.between(F.col("_before"), last) | high.between(F.col("_before"), last))
    targets = targets.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_part").alias("_at"), "_first", "_before", count_name,
                             low.alias("_low"), high.alias("_high"))
    rank = F.col("_id") - F.col("_first") + F.col("_before")
    same = F.col("_part") == F.col("_at")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_key{i}"))
    picked = (ordered.join(targets, same)
              .where((rank == F.col("_low")) | (rank == F.col("_high"))))
    # For an odd count both middle ranks are one row; it counts twice in the
    # mean so that every group averages exactly two entries.
    weight = F.when(F.col("_low") == F.col("_high"), 2).otherwise(1)
    return picked.groupBy(*keys).agg(
        F.max(count_name).alias(count_name),
        (F.sum(F.col("_v") * weight) / F.sum(weight)).alias(name))

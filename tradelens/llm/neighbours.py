"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on a number of random lines, and each line keeps its
vectors in order.  Around a query's own projections, windows widen step by step;
vectors that lie in enough of the windows are compared with the query exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.sources.tables import read_table

#: Projections, and the share of them whose windows must hold a vector.
LINES, COLLISIONS = 128, 0.6
#: Windows grow by WIDER a step, from FIRST_SHARE of a line's spread to either side.
WIDER, FIRST_SHARE = 1.15, 0.25
#: Vectors verified for a query before it stops widening, per neighbour wanted.
VERIFIED = 100
#: Rows of one block of vectors and of one block of queries.
BLOCK_ROWS, QUERY_ROWS = 32_768, 4_096


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, seed: int = 29) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the nearest vectors found in one block.

    A query stops once VERIFIED * k vectors have passed the collision threshold, or
    when its windows hold the whole block.
    """
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
    along, own = np.ascontiguousarray((vectors @ lines).T), queries @ lines
    order = np.argsort(along, axis=1, kind="stable").astype(np.int32)
    ordered = np.take_along_axis(along, order, axis=1)
    n, needed = len(vectors), int(np.ceil(COLLISIONS * LINES))
    spread = ordered[:, int(0.84 * n)] - ordered[:, int(0.16 * n)] + 1e-12 * (1 + np.abs(along).max())
    found = []
    for query_id, query, place in zip(query_ids, queries, own):
        width, last, counts = FIRST_SHARE, np.zeros(0, np.int64), np.zeros(n, np.int64)
        low = high = [int(np.searchsorted(ordered[i], place[i])) for i in range(LINES)]
        while True:
            # The same relative width on every line, centred on the query; only what is new in a window is counted.
            wider_low = [int(np.searchsorted(ordered[i], place[i] - width * spread[i], "left")) for i in range(LINES)]
            wider_high = [int(np.searchsorted(ordered[i], place[i] + width * spread[i], "right")) for i in range(LINES)]
            counts += np.bincount(np.concatenate(
                [order[i, a:b] for i, (a, b) in enumerate(zip(wider_low, low))]
                + [order[i, a:b] for i, (a, b) in enumerate(zip(high, wider_high))]), minlength=n)
            low, high = wider_low, wider_high
            last = np.flatnonzero((counts >= needed) & (ids != query_id))
            if len(last) >= VERIFIED * k or sum(high) - sum(low) == n * LINES:
                break
            width *= WIDER
        distance = np.sqrt(((vectors[last] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[last], distance))[:k]
        found += [(int(query_id), int(ids[last[i]]), float(distance[i])) for i in best]
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as double) of the rows whose vector can be compared."""
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return own.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score, the Euclidean distance in double precision; ties go to the smaller
    vec_id, and a query's own vec_id is left out.  With fewer than ``k`` others, all
    are returned.  Vectors that are null, empty, zero or hold a null or non-finite
    component take no part, nor do rows without vec_id.  All vectors have one
    length.  Other columns are ignored; no rows give no rows.

    Each block of vectors meets each block of queries in a task, which returns k
    rows a query at most.  Repeated rows count as vectors of their own.
    """
    vectors, queries = usable(vectors), usable(queries)
    blocks = 1 + vectors.count() // BLOCK_ROWS
    query_blocks = 1 + queries.count() // QUERY_ROWS

    def dealt(rows: DataFrame, own: int, others: int, first: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        pair = F.col("block") * others + F.col("other") if first else F.col("other") * own + F.col("block")
        return (rows.withColumn("block", block).select("vec_id", "embedding", "block", other)
                .select(pair.cast("long").alias("pair"), "vec_id", "embedding"))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and wanted.num_rows:
            ids, rows, query_ids, own = (f(t) for t in (block, wanted) for f in (_ids, _matrix))
            found = search_block(ids, rows, query_ids, own, k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = (dealt(vectors, blocks, query_blocks, True).groupBy("pair")
             .cogroup(dealt(queries, query_blocks, blocks, False).groupBy("pair"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _ids(rows: pa.Table) -> np.ndarray:
    return rows["vec_id"].to_numpy()


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["embedding"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to every hundredth of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

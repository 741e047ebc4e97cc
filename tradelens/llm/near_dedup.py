"""Near-duplicate documents by circulant MinHash and exact comparison.

A document is its set of distinct five-word shingles.  One permutation scatters
the shingles, a second one, shifted by one place for each coordinate, gives the
whole signature, so a signature costs one row lookup per shingle.  Documents
that agree in a band of their signatures meet in a cluster, where full sets are
compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import components
from tradelens.llm.tables import stored, with_offsets
from tradelens.llm.textbytes import LOWER, RangeHash, find_words, mix, text_bytes, text_slices
from tradelens.sources.tables import read_table

WORDS = 5
#: Two sets agree in none of the bands with a chance of 4e-8 at a threshold of 0.85, and of 2e-5 at 0.8.
BANDS, ROWS = 36, 6
#: Shingles are scattered over so many places.
PLACES = 1 << 20
#: Sets that one task compares hold about so many bytes; larger clusters are compared by pairs of blocks.
BLOCK_BYTES = 1 << 25

_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_lookup: list[np.ndarray] = []


def _shifted() -> np.ndarray:
    """Row p holds the second permutation at places p, p + 1, ... p + coordinates - 1."""
    if not _lookup:
        order = np.random.default_rng(17).permutation(PLACES).astype(np.uint32)
        ring = np.concatenate([order, order[:BANDS * ROWS]])
        _lookup.append(np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS))
    return _lookup[0]


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The distinct word shingles of each text as sorted 64-bit hashes.

    A-Z count as a-z.  A text of fewer than five words has one shingle, all its
    words; one without words (or null) has none.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets)
    words = RangeHash(data)(starts, ends)
    n = max(0, len(words) - WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(WORDS):
        shingles += words[k:k + n] * _MULTIPLIERS[k]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            found = np.sort(shingles[a:b - WORDS + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * _MULTIPLIERS[WORDS + b - a:][:b - a], keepdims=True)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _signature(shingles: np.ndarray) -> np.ndarray:
    places = (shingles >> np.uint64(44)).astype(np.int64)
    rows = _shifted()
    low = rows[places[:4096]].min(axis=0)
    for at in range(4096, len(places), 4096):
        np.minimum(low, rows[places[at:at + 4096]].min(axis=0), out=low)
    return low


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for rows in text_slices(batches):
        sets = shingle_sets(rows["text"])
        full = [s for s in sets if len(s)]
        bands = np.zeros((len(full), BANDS), np.uint64)
        if full:
            coordinates = np.stack([_signature(s) for s in full]).reshape(-1, BANDS, ROWS).astype(np.uint64)
            for k in range(ROWS):
                bands = mix(bands + coordinates[:, :, k] * _MULTIPLIERS[k])
            bands ^= salt
        filled = np.cumsum([0, *(bool(len(s)) for s in sets)]) * BANDS
        yield pa.RecordBatch.from_arrays([
            rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(filled, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))),
        ], ["doc_id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [rows["task"], rows["cluster"], rows["doc_id"],
             pa.array([s.tobytes() for s in shingle_sets(rows["text"])], pa.binary())],
            ["task", "cluster", "doc_id", "shingles"])


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are connected by exact similarity.

    From each set in turn, the sets not reached yet are compared with it in one
    pass over their elements; every set is a starting point once, so no link
    between groups is missed and each set is linked once at most.
    """
    sizes = np.array([len(s) for s in sets])
    elements = np.unique(np.concatenate(sets), return_inverse=True)[1]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    own = [elements[a:b] for a, b in zip(edges[:-1], edges[1:])]
    flags = np.zeros(elements.max() + 1, np.int64)
    waiting = np.arange(len(sets))
    found, reached = [], []
    while len(waiting):
        if not reached:
            reached.append(waiting[0])
            waiting = waiting[1:]
            rest, starts = None, None
        x = reached.pop()
        if not len(waiting):
            break
        if rest is None or len(starts) != len(waiting):
            rest = np.concatenate([own[i] for i in waiting])
            starts = np.concatenate([[0], np.cumsum(sizes[waiting])[:-1]])
        flags[own[x]] = 1
        common = np.add.reduceat(flags[rest], starts)
        flags[own[x]] = 0
        near = 100 * common >= percent * (sizes[x] + sizes[waiting] - common)
        if near.any():
            found += [(int(ids[i]), int(ids[x])) for i in waiting[near]]
            reached += waiting[near].tolist()
            waiting = waiting[~near]
    return found


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document with its group of near duplicates.

    Columns: doc_id, n_shingles (distinct shingles), component_id (smallest
    doc_id reachable over links, itself included) and kept (it is that one).  Two
    documents are linked when the shingles they share are at least ``percent``
    per cent of those that either has; full sets decide.  Documents without words
    (null and empty texts too) have no links.  Repeated rows are all returned;
    rows without a doc_id are left out.  Other columns are ignored; no rows give
    no rows.

    Documents with equal sets count once.  Clusters of any size are compared in
    full: those beyond a block's size by pairs of blocks in separate tasks.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>"),
                      "sketches")
    sets = stored(sketches.where("set_key IS NOT NULL").groupBy("set_key")
                  .agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
                       F.any_value("bands").alias("bands")), "sets")

    buckets = sets.select(F.col("first_id").alias("a"), F.explode("bands").alias("band"))
    leaders = (buckets.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    clusters = components(buckets.join(leaders, "band").select("a", "b"))

    members = (clusters.join(sets, F.col("node") == F.col("first_id"))
               .select(F.col("component").alias("cluster"), F.col("node").alias("doc_id"),
                       (F.col("n_shingles") * 8 + 4096).alias("size")))
    members = stored(with_offsets(members, "cluster", ["doc_id"], F.col("size"), "before")
                     .withColumn("block", F.floor(F.col("before") / BLOCK_BYTES)), "members")
    total = members.agg(F.sum("size")).first()[0] or 0
    blocks = members.groupBy("cluster").agg((F.max("block") + 1).alias("blocks"))
    tasks = max(1, total * 2 // BLOCK_BYTES)
    # A small cluster shares a task with others; of a large one, each pair of blocks is a task.
    task = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("cluster"), F.lit(tasks)).cast("string"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.concat_ws(
            ":", "cluster", F.least("block", other), F.greatest("block", other))))
    wanted = members.join(blocks, "cluster").select("cluster", "doc_id", F.explode(task).alias("task"))
    # Texts are always met by doc_id: the plan, and so what moves, is the same at every size.
    shingles = (wanted.hint("merge").join(docs, "doc_id")
                .select("task", "cluster", "doc_id", "text")
                .mapInArrow(_sets, "task string, cluster long, doc_id long, shingles binary"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cluster in rows.drop_duplicates("doc_id").groupby("cluster"):
            cluster = cluster.sort_values("doc_id")
            found += linked(cluster["doc_id"].to_numpy(),
                            [np.frombuffer(s, np.uint64) for s in cluster["shingles"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    groups = components(shingles.groupBy("task").applyInPandas(compare, "a long, b long"))
    groups = groups.withColumnRenamed("node", "first_id")
    grouped = sets.select("set_key", "first_id").join(groups, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among ``documents``, each with the document that stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

"""Removal of long byte strings that already stand earlier in the corpus.

A string of LENGTH bytes can only equal another one with the same smallest seed,
the least hash among the SEED-byte strings in it.  So neighbouring strings with
one smallest seed travel together as a run, by that seed.  Runs of equal content
are settled by their hashes; of the others with a common seed, the bytes are
fetched and sorted like suffixes: 8-byte buckets are refined by the buckets of
later offsets, whose own refinements are used again, until LENGTH bytes are told
apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import shuffle_partitions, stored
from tradelens.llm.textbytes import RangeHash, text_bytes, text_slices
from tradelens.sources.tables import read_table

LENGTH, SEED = 100, 24
#: Places of a run at most, and distinct runs of a seed beyond which each place is settled by its own hash.
RUN_PLACES, SHARED_RUNS = 512, 10_000
#: Bytes of runs that a task sorts together, about.
SORTED_BYTES = 1 << 23

RUNS = "seed long, content long, doc_id long, start long, places long, settled boolean, periodic boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, doubling the reach in each step."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _recurring(grams: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Places of smallest seeds that are followed by the same seed again, close enough
    for one run to hold equal strings twice."""
    width = LENGTH - SEED + 1
    padded = np.concatenate([np.zeros(width - 1, np.uint64), seeds, np.zeros(width - 1, np.uint64)])
    # A place is the least of some string's seeds when it equals the largest minimum around it.
    least = np.flatnonzero(grams == ~_sliding_minimum(~padded, width))
    return least[:-1][(grams[least[1:]] == grams[least[:-1]]) & (np.diff(least) <= width)]


def _later_ones(keys: list[np.ndarray], doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True where an equal key stands at a smaller (doc_id, start)."""
    order = np.lexsort((start, doc_id, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
    return later


def _find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        data, offsets = text_bytes(rows["text"])
        if len(data) < LENGTH:
            continue
        ranges = RangeHash(data)
        grams = ranges.every(SEED)
        seeds = _sliding_minimum(grams, LENGTH - SEED + 1)
        places = np.arange(len(seeds))
        row = np.searchsorted(offsets, places, "right") - 1
        inside = places + LENGTH <= offsets[row + 1]
        first = inside.copy()
        first[1:] &= (seeds[1:] != seeds[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
        # Very long runs (of repeated words) are cut.
        number = np.cumsum(first) - 1
        begun = np.flatnonzero(first)
        if not len(begun):
            continue
        first |= inside & ((places - begun[np.maximum(number, 0)]) % RUN_PLACES == 0)
        begun = np.flatnonzero(first)
        n = np.add.reduceat(inside.astype(np.int64), begun)
        recurring = _recurring(grams, seeds)
        periodic = np.searchsorted(recurring, begun) < np.searchsorted(recurring, begun + n + LENGTH - SEED)
        doc_id = rows["doc_id"].to_numpy()[row[begun]]
        start = begun - offsets[row[begun]]
        content = ranges(begun, begun + n + LENGTH - 1)
        # Copies within the slice are settled here, so a passage that very many texts share is sent once a slice.
        settled = _later_ones([content, seeds[begun]], doc_id, start)
        # What is settled needs no company: it travels by a key of its own.
        seed = np.where(settled, content + begun.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), seeds[begun])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seed.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc_id), pa.array(start),
             pa.array(n), pa.array(settled), pa.array(periodic)], [c.split()[0] for c in RUNS.split(", ")])


CUT = "seed long, doc_id long, start long, piece binary, settled boolean"


def _cut_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs.  Runs of crowded seeds come place by place, with the
    hash of the string there for a seed and no bytes."""
    for rows in text_slices(batches):
        out: list[tuple] = []
        single: list[tuple] = []
        for doc_id, text, runs in zip(rows["doc_id"].to_pylist(), rows["text"], rows["runs"].to_pylist()):
            data = text.as_buffer().to_pybytes()
            for r in runs:
                if r["crowded"]:
                    single += [(doc_id, s, data[s:s + LENGTH]) for s in range(r["start"], r["start"] + r["places"])]
                else:
                    out.append((r["seed"], doc_id, r["start"], data[r["start"]:r["start"] + r["places"] + LENGTH - 1], False))
        if single:
            joined = np.frombuffer(b"".join(s[2] for s in single), np.uint8)
            at = np.arange(len(single)) * LENGTH
            keys = RangeHash(joined)(at, at + LENGTH)
            later = _later_ones([keys], np.array([s[0] for s in single]), np.array([s[1] for s in single]))
            out += [(k, s[0], s[1], None, settled) for k, s, settled in zip(keys.view(np.int64).tolist(), single, later.tolist())]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()))],
                [c.split()[0] for c in CUT.split(", ")])


def refined_buckets(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` whose ``length`` bytes also begin elsewhere, and the bucket of each.

    Places with equal bytes have equal buckets.  Starts from buckets of 8 bytes.  A
    bucket of several places is sorted by the bucket found a number of bytes later,
    which doubles the depth each time, as the later bucket has been refined to the
    same depth before.  Places alone in their bucket are left alone.  Among the last
    ``length`` - 1 places the answer has no meaning.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    grams = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)]
    _, bucket, size = np.unique(np.ascontiguousarray(grams).view(np.uint64).reshape(-1),
                                return_inverse=True, return_counts=True)
    shared = np.flatnonzero(size[bucket] > 1)
    depth, unused = 8, len(data)
    while depth < length:
        step = min(depth, length - depth)
        later = bucket[np.minimum(shared + step, len(data) - 1)]
        _, refined, size = np.unique(bucket[shared] << 32 | later, return_inverse=True, return_counts=True)
        bucket[shared] = refined + unused
        shared = shared[size[refined] > 1]
        unused += len(data)
        depth += step
    return shared, bucket[shared]


def _repeats(pieces: pa.Table) -> pa.Table:
    """Spans of the pieces that stand in an earlier one, or earlier in their own."""
    # No string begins in two pieces, so places follow the order of the corpus.  Rows
    # that repeat a document have the same pieces.
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_id, start = pieces["doc_id"].to_numpy(), pieces["start"].to_numpy()
    pieces = pieces.filter(pa.array(np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1]))))
    data, offsets = text_bytes(pieces["piece"].combine_chunks())
    places, bucket = refined_buckets(data)
    row = np.searchsorted(offsets, places, "right") - 1
    inside = places + LENGTH <= offsets[row + 1]
    places, row, bucket = places[inside], row[inside], bucket[inside]
    later = np.ones(len(places), bool)
    later[np.unique(bucket, return_index=True)[1]] = False
    places, row = places[later], row[later]
    start = pieces["start"].to_numpy()[row] + places - offsets[row]
    breaks = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    last = np.append(breaks[1:], len(places))[:len(breaks)] - 1
    return pa.table({"doc_id": pieces["doc_id"].to_numpy()[row[breaks]], "start": start[breaks],
                     "end": start[last] + LENGTH})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of bytes covered by LENGTH-byte strings that also begin
    earlier: in a document of smaller doc_id, or before in the same one.  Spans of
    a document may overlap.  See :func:`without_repeats`."""
    runs = docs.select("doc_id", "text").mapInArrow(_find_runs, RUNS)
    seed = Window.partitionBy("seed")
    # Places that tie for the first are one and the same, in rows that repeat a document.
    ordered = Window.partitionBy("seed", "content").orderBy("doc_id", "start")
    runs = stored(
        runs.withColumn("mixed", F.min("content").over(seed) != F.max("content").over(seed))
        .withColumn("crowded", F.count("*").over(seed) > SHARED_RUNS)
        .withColumn("repeated", F.col("settled") | (F.rank().over(ordered) > 1))
        .where("repeated OR mixed OR periodic"), "runs")
    wanted = runs.where("NOT repeated")
    total = wanted.agg(F.sum(F.col("places") + LENGTH)).first()[0] or 0
    tasks = max(1, shuffle_partitions(docs.sparkSession), total // SORTED_BYTES)
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "start", "places", "crowded")).alias("runs"))
    pieces = stored(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").mapInArrow(_cut_runs, CUT), "pieces")
    alone = pieces.where("piece IS NULL").withColumn(
        "settled", F.col("settled") | (F.rank().over(seed.orderBy("doc_id", "start")) > 1))
    sorted_out = (pieces.where("piece IS NOT NULL").groupBy(F.pmod(F.xxhash64("seed"), F.lit(tasks)).alias("task"))
                  .applyInArrow(_repeats, "doc_id long, start long, end long"))
    return (runs.where("repeated").select("doc_id", "start", (F.col("start") + F.col("places") + LENGTH - 1).alias("end"))
            .unionByName(alone.where("settled").select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))
            .unionByName(sorted_out))


def _merged(spans: list[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) less every byte of a repeated 100-byte string.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining UTF-8 bytes joined (removal can cut a character).  Strings are judged on
    the whole input, not on what is left; they never reach across documents.  Null
    and empty texts have no bytes.  doc_id must not be null.  Rows that share a
    doc_id must have one text: they count as one document, and each is returned.
    Other columns are ignored; no rows give no rows.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            out = []
            for doc_id, text, found in zip(rows["doc_id"].to_pylist(), rows["text"], rows["spans"].to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                merged = _merged(found)
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc_id, len(data), len(data) - len(kept), len(merged), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of the ``documents``, with the hash of its bytes."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""The prefix trie of conversations: what they have in common from their first turn on.

Equal conversations are collapsed into one weighted sequence first.  Sequences
that others go on from are dropped by an anti-join, which leaves the leaves; then
every sequence adds its weight to each of its prefixes, and the sums are the
nodes.  Texts are never moved, only 128-bit keys of turns and prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import stored
from tradelens.llm.textbytes import mix

WORD = r"[^\x20\x09-\x0D]+"
PATHS = "conv_id long, path array<struct<key: binary, before: long>>, total long"
#: conv_ids are joined into texts by ranges of 2^16, so that no list of ends is held whole.
END_BITS = 16


def keyed_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id and turns, in order, each with its key (a, b: 128 bits of role
    and text) and the words of its text.  A null role or text is empty.  Turns
    without a number come first; turns of one number are in order of role, then of
    their keys.  Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit("second"), role, text).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    return (turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns")))


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's prefixes from the empty one to the whole.

    A prefix has a key and the words before its last turn.  A key is the sum of its
    turns' keys, each mixed with its place, so all of them come from running sums.
    """
    for rows in batches:
        turns = rows["turns"].flatten()
        n = pc.list_value_length(rows["turns"]).to_numpy(zero_copy_only=False).astype(np.int64)
        start = np.cumsum(n) - n
        place = (np.arange(len(turns)) - np.repeat(start, n)).astype(np.uint64)
        node = np.arange(len(turns) + len(n)) - np.repeat(np.arange(len(n)), n + 1)
        first = np.repeat(start, n + 1)
        keys = np.empty((len(node), 2), np.uint64)
        for k, name in enumerate("ab"):
            own = pc.struct_field(turns, name).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own ^ mix(place + np.uint64(k + 1))), dtype=np.uint64)])
            keys[:, k] = sums[node] - sums[first]
        words = np.concatenate([[0], np.cumsum(pc.struct_field(turns, "words").to_numpy(zero_copy_only=False))]).astype(np.int64)
        before = words[np.maximum(node - 1, first)] - words[first]
        key = pa.BinaryArray.from_buffers(pa.binary(), len(node), [
            None, pa.py_buffer(np.arange(0, 16 * len(node) + 1, 16, dtype=np.int32)), pa.py_buffer(keys)])
        path = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n + 1)]), pa.int32()),
                                        pa.StructArray.from_arrays([key, pa.array(before)], ["key", "before"]))
        yield pa.RecordBatch.from_arrays([rows["conv_id"], path, pa.array(words[start + n] - words[start])],
                                         ["conv_id", "path", "total"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's parts, joined by commas; the rows come ordered by key and part."""
    current, digest = None, None
    for rows in batches:
        done = []
        for key, part in zip(rows["key"].to_pylist(), rows["part"].to_pylist()):
            if key == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            digest.update(part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()),
                                          pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])],
                                         ["key", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of ``conversations`` (:func:`keyed_conversations`).

    Columns: conv_id, the smallest one that starts with the prefix; depth, its
    turns; parent_conv_id, the conv_id of the prefix that is one turn shorter (null
    for the empty one); n_convs, conversations that start with it; n_children,
    prefixes one turn longer; n_leaves, conversations' ends in its subtree that no
    other goes on from, each text once; saved_tokens, the words not stored again
    when each prefix of its subtree is stored once; and ends_sha256, the SHA-256 of
    the conv_ids of conversations that end here, ascending and joined by commas.

    A conversation without turns is the empty prefix.  conv_ids must be unique and
    not null.  Other columns are ignored; no rows give no rows.
    """
    paths = stored(conversations.select("conv_id", "turns").mapInArrow(_paths, PATHS)
                   .withColumn("key", F.element_at("path", -1)["key"]), "paths")
    sequences = stored(paths.groupBy("key").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.any_value("path").alias("path"),
        F.any_value("total").alias("total")), "sequences")

    inner = sequences.select(F.explode(F.expr("slice(path, 1, size(path) - 1)")).alias("node")).select("node.key").distinct()
    leaves = sequences.join(inner, "key", "left_anti").select("key", F.lit(1).alias("leaf"))

    # A prefix counts once among the words stored, with the sequence of its smallest
    # conv_id.  A sequence has that part from some depth on, down to its end.
    smallest = (sequences.select("first", F.posexplode("path").alias("depth", "node"))
                .groupBy("node.key").agg(F.min(F.struct("first", "depth")).alias("low")))
    since = smallest.groupBy(F.col("low.first").alias("first")).agg(F.min("low.depth").alias("since"))

    weighted = (sequences.join(leaves, "key", "left").join(since, "first", "left")
                .select("first", "n", "total", F.coalesce("leaf", F.lit(0)).alias("leaf"), "path",
                        F.coalesce(F.get("path", F.col("since"))["before"], F.col("total")).alias("since"))
                .select("*", F.posexplode("path").alias("depth", "node")))
    saved = (F.col("n") * (F.col("total") - F.col("node.before"))
             - (F.col("total") - F.greatest("node.before", "since")))
    nodes = stored(weighted.select("first", "n", "leaf", "depth", "node.key", saved.alias("saved"),
                                   F.get("path", F.col("depth") - 1)["key"].alias("parent"))
                   .groupBy("key").agg(F.min("first").alias("conv_id"), F.any_value("depth").cast("long").alias("depth"),
                                       F.any_value("parent").alias("parent"), F.sum("n").alias("n_convs"),
                                       F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")), "nodes")

    ends = (paths.groupBy("key", F.shiftright("conv_id", END_BITS).alias("range"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part"))
            .repartition("key").sortWithinPartitions("key", "range").select("key", "part")
            .mapInArrow(_digests, "key binary, ends_sha256 string"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, "key", "left").join(ends, "key", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of a fixed
length.  Every output shard draws how many of its slots each source fills; the
slots of a source then walk through its blocks in a pseudorandom order, once per
pass.  Slots and blocks are joined by block number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import stored, with_offsets
from tradelens.llm.textbytes import mix
from tradelens.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: The mix holds this multiple of all words, and no source more than MOST times its own.
SHARE, MOST = 1.5, 2.0
#: Words of a block, output shards at least and words of a shard at most, and the seed of every draw.
BLOCK, SHARDS, SHARD_WORDS, SEED = 64, 64, 1 << 25, 11

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST) -> list[float]:
    """Words wanted of each source: ``share`` times all words, split by weight; a
    source stops at ``most`` times its size and the rest is split again."""
    size = np.array(sizes, float)
    weight = np.resize(np.array(weights, float), len(size))
    wanted, full = np.zeros(len(size)), size <= 0
    while not full.all():
        left = share * size.sum() - (most * size[full]).sum()
        wanted = np.where(full, most * size, left * weight / weight[~full].sum())
        over = ~full & (wanted > most * size)
        if not over.any():
            break
        full |= over
    return np.minimum(wanted, most * size).tolist()


def draw_slots(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each shard (row) that each source (column) fills.

    A shard's counts are a multinomial draw over what is left of the quotas; a
    draw beyond what is left is handed to the sources that have some.  All
    shards together use the quotas exactly.
    """
    rng, left, drawn = np.random.default_rng(seed), quotas.copy(), []
    for shard in range(shards):
        slots = left.sum() // (shards - shard)
        counts = np.zeros_like(left)
        while (missing := slots - counts.sum()) > 0:
            free = left - counts
            counts += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        drawn.append(counts)
        left = left - counts
    return np.array(drawn).reshape(shards, len(quotas))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each index in the pseudorandom order of 0 .. size - 1 that ``key``
    names.  Four rounds over two halves of the bits permute the next power of
    four; places beyond ``size`` are passed through again."""
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        high, low = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            high, low = low, high ^ (mix(low + key[todo] * np.uint64(8) + np.uint64(turn)) & mask[todo])
        out[todo] = (high << half[todo]) | low
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def _slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        turn, index = np.divmod(f["slot"].to_numpy(), f["blocks"].to_numpy())
        key = mix(f["seed"].to_numpy().astype(np.uint64) * np.uint64(1 << 20) + turn.astype(np.uint64))
        yield pd.DataFrame({"source_key": f["source_key"], "shard": f["shard"], "slot": f["slot"],
                            "block": permuted(index, f["blocks"].to_numpy(), key)})


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
            block: int = BLOCK, shards: int = SHARDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source) as two tables.

    The first has a row per document: doc_id, row (unique), size (words), source_key (its
    source; null is a source of its own, the last), source_size, target.  The
    second has a row per use of a part of a document: doc_id, row, source_key, shard,
    slot, from_word and n_words.  A document's parts hold at most ``most`` times
    its words.  A null text has no words and no parts.  Rows that repeat a doc_id
    are parts of the mix of their own.  The same rows give the same mix.
    """
    sized = stored(docs.select(
        "doc_id", word_count(F.col("text")).alias("size"),
        F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("source_key"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    # One row per source comes to the driver, as its target depends on all others.
    sources = sorted((r[0], r[1]) for r in sized.groupBy("source_key").agg(F.sum("size")).collect())
    names, sizes = [s[0] for s in sources], [s[1] for s in sources]
    wanted = targets(sizes, weights, share, most)
    spark = docs.sparkSession
    per_source = spark.createDataFrame(
        pd.DataFrame({"source_key": names, "source_size": sizes, "target": wanted}),
        "source_key string, source_size long, target double")
    documents = sized.join(F.broadcast(per_source), "source_key")

    placed = with_offsets(sized, "source_key", ["doc_id", "size"], F.col("size"), "start").where("size > 0")
    parts = placed.select(
        "doc_id", "row", "source_key", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))
    parts = parts.select(
        "doc_id", "row", "source_key", "block",
        F.greatest(F.lit(0), F.col("block") * block - F.col("start")).alias("from_word"),
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
         - F.greatest("start", F.col("block") * block)).alias("n_words"))

    blocks = np.array([-(-s // block) for s in sizes], np.int64)
    # By the share of blocks, not by words: the last block of a source is shorter than the others.
    quotas = np.minimum(np.round(np.array(wanted) / np.maximum(sizes, 1) * blocks), np.floor(most * blocks)).astype(np.int64)
    shards = max(shards, int(quotas.sum()) * block // SHARD_WORDS)
    drawn = draw_slots(quotas, shards, seed)
    before = np.cumsum(drawn, axis=0) - drawn
    shard, source = np.nonzero(drawn)
    runs = spark.createDataFrame(pd.DataFrame({
        "source_key": [names[i] for i in source], "shard": shard, "first": before[shard, source],
        "last": (before + drawn)[shard, source] - 1, "blocks": blocks[source], "seed": seed * 4096 + source}),
        "source_key string, shard int, first long, last long, blocks long, seed long")
    slots = (runs.repartition(shards, "shard", "source_key")
             .select("source_key", "shard", "blocks", "seed", F.explode(F.sequence("first", "last")).alias("slot"))
             .mapInPandas(_slots, "source_key string, shard int, slot long, block long"))
    # Slots grow with the corpus, though they are planned from a small table: they are never broadcast.
    return documents, slots.hint("merge").join(parts, ["source_key", "block"]).select(
        "doc_id", "row", "source_key", "shard", "slot", "from_word", "n_words")


def mixed_words(docs: DataFrame, **settings) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target and
    taken (words, repeats counted); see :func:`mixture`."""
    documents, parts = mixture(docs, **settings)
    taken = parts.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents, in the columns of ``docs``.

    Each pass of a source gives a row for every unbroken stretch that it takes of a
    document, so a text is always a passage of its document, or all of it.
    ``n_chars``, where there is such a column, is that of the new text.  doc_id must
    be unique and not null.
    """
    _, parts = mixture(docs, **settings)
    spans = (parts.groupBy("doc_id", "from_word", "n_words").agg(F.count("*").cast("int").alias("uses"))
             .select("doc_id", F.explode(F.sequence(F.lit(1), "uses")).alias("pass"), "from_word",
                     (F.col("from_word") + F.col("n_words")).alias("to_word"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pass", "from_word", "to_word"))).alias("spans"))
             .select(F.col("doc_id").alias("mixed_id"), "spans"))

    def follows(span: Column, before: Column) -> Column:
        return F.coalesce((span["pass"] == before["pass"]) & (span["from_word"] == before["to_word"]), F.lit(False))

    # Beyond either end of the array, F.get gives null.
    first = F.filter("spans", lambda s, i: ~follows(s, F.get("spans", i - 1)))
    last = F.filter("spans", lambda s, i: ~follows(F.get("spans", i + 1), s))
    stretches = spans.select("mixed_id", F.zip_with(first, last, lambda a, b: F.struct(
        a["from_word"].cast("int").alias("from_word"), b["to_word"].cast("int").alias("to_word"))).alias("stretches"))

    # Each word with the white space after it, so that passages keep their text.
    text = F.col("doc.text")
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    taken = F.array_min(F.transform("stretches", lambda s: s["to_word"] - s["from_word"]))
    # As the only element of an array, the words of a text are found once for all its stretches.
    cut = F.flatten(F.transform(F.array(words), lambda w: F.transform("stretches", lambda s: F.array_join(
        F.slice(w, s["from_word"] + 1, s["to_word"] - s["from_word"]), ""))))
    texts = F.when(taken == word_count(text), F.array_repeat(text, F.size("stretches"))).otherwise(cut)
    # The documents' own columns are kept apart, whatever their names.
    mixed = docs.select(F.struct("*").alias("doc")).join(stretches, F.col("doc.doc_id") == F.col("mixed_id"))
    mixed = mixed.select("doc", F.explode(texts).alias("passage")).select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c != "text"), F.col("passage").alias("text"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def mixed_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes of each, by source weight."""
    return mixed_words(read_table(spark, tables_dir, "documents"))

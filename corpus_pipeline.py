"""A raw text corpus made ready for training, in five stages.

Texts of low quality go, then exact copies, then near copies; the rest is mixed
by source weight and packed into sequences of 4096 tokens.  Each stage takes the
documents that the one before it kept, written as Parquet and read again.

The first stage numbers the rows, by which the others tell them apart: a doc_id may
be null, repeated, or shared by different texts.  Mixing numbers its passages anew,
and packing returns these numbers with the token ids, so every sequence can be put
together and traced to its documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import exact_dedup, mixing, near_dedup, packing, quality
from tradelens.llm.tables import stored
from tradelens.sources.tables import read_table

#: Near copies share at least so many per cent of the shingles that either has.
NEAR_PERCENT = 80

#: The column that numbers rows.
ROW = "pipeline_row_id"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a number that no two rows share, fixed once the rows are written."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return with_row_ids(quality.accepted(docs, quality.trusted_documents(read_table(spark, tables_dir, "labels"))))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of equal texts, that of the largest doc_id."""
    decisions = exact_dedup.exact_duplicates(docs.select(F.struct("doc_id", ROW).alias("doc_id"), "text"))
    return docs.join(decisions.where("NOT kept").select(f"doc_id.{ROW}"), ROW, "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest doc_id."""
    groups = near_dedup.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"), NEAR_PERCENT)
    groups = groups.select(F.col("doc_id").alias(ROW), "component_id").join(docs.select(ROW, "doc_id"), ROW)
    # A null doc_id stays only where its whole group has none.
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the amounts that source weights ask for."""
    # Rows are told apart by their number, which takes the place of the doc_id meanwhile.
    swapped = {"doc_id": ROW, ROW: "doc_id"}
    by_row = docs.select(*(F.col(c).alias(swapped.get(c, c)) for c in docs.columns))
    return with_row_ids(mixing.mixed_documents(by_row).drop("doc_id").withColumnRenamed(ROW, "doc_id"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of each passage with their token ids and their places in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(docs, tokenizer, passage=ROW, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

"""Exact de-duplication by content-defined chunks.

A text is cut where its own characters say so, which gives equal texts equal
chunks wherever they lie.  Each chunk gets a short identifier; a text becomes its
recipe, the ordered list of its chunks' identifiers, and texts are equal when
their recipes are.  Only identifiers are shuffled, never text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import stored
from tradelens.sources.tables import read_table

#: A chunk ends after at least MIN_CHARS characters where the last two are one of
#: these letters and a white space, or else after MAX_CHARS.
MIN_CHARS, MAX_CHARS, CUT_AFTER = 1024, 8192, r"[dklntyñçß][ \n\t]"


def chunks(text: Column, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS) -> Column:
    """``text`` cut at content-defined places; the chunks joined are the text."""
    pattern = f"(?s).{{{min_chars},{max_chars}}}?(?<={CUT_AFTER})|.{{1,{max_chars}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def exact_duplicates(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64,
                     min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS) -> DataFrame:
    """One row per document: the document that stays of its group of equal texts.

    Columns: doc_id, keep_id (largest doc_id of the group), group_size, kept and
    text_sha256.  A null text counts as empty, and empty texts are equal.  Rows
    that repeat a doc_id with the same text are all returned and all count in
    group_size.  A null doc_id is never the one that stays unless its whole
    group has none.  Other columns are ignored; no rows give no rows.

    ``identifier`` turns a chunk's SHA-256 into its short identifier.  Every
    identifier is verified over all chunks: one that stands for two different
    digests is replaced by the digest itself, so results are exact however
    short identifiers are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    recipes = stored(docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks(text, min_chars, max_chars), lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
    ), "recipes")

    dictionary = (recipes.select(F.explode("digests").alias("digest"))
                  .select("digest", identifier(F.col("digest")).cast("string").alias("id"))
                  .groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")))
    # Identifiers of 64 bits clash about n^2 / 2^65 times among n chunks: a short list at any size.
    clashes = dictionary.where("low <> high").agg(F.collect_set("id").alias("ids")).scalar()
    verified = F.transform("digests", lambda d: F.when(
        F.array_contains(F.col("clashes"), identifier(d).cast("string")), F.hex(d))
        .otherwise(identifier(d).cast("string")))
    recipes = (recipes.withColumn("clashes", clashes)
               .select("doc_id", "text_sha256", F.concat_ws(" ", verified).alias("recipe")))

    # Stored, so that both sides of the join are plain exchanges: a group of very many
    # copies is then split over tasks.
    groups = stored(recipes.groupBy("recipe")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "groups")
    return (recipes.join(groups, "recipe", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts of ``documents``, with the document of each group that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: The same result stated over whole texts, for tests on a single machine.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

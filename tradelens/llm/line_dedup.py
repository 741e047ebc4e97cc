"""Repeated lines removed across documents by an index of sorted runs.

Documents are taken in batches by ascending doc_id.  A batch's distinct lines are
merge-anti-joined with the runs of all earlier batches; what is left is new and
becomes a run of its own.  Runs are tables bucketed by line, so they are never
shuffled again, and runs of one level are merged into one of the next as soon as
there are a few of them: a batch meets a number of runs that grows with the
logarithm of the batches before it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import lower_ascii, shuffle_partitions, stored
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table

#: Lines with shorter keys (blank ones, list marks, closing brackets) are never removed.
MIN_CHARS = 10
#: Documents come in so many batches; so many runs of a level are merged into one of the next.
BATCHES, FAN_IN = 8, 4

WHITE_SPACE = " \t\n\x0b\f\r"
#: Documents without a doc_id count as one document behind all others.
LAST = (1 << 63) - 1


@dataclass(frozen=True)
class Run:
    """Lines that no other run holds, each with the first document that has it."""
    level: int
    table: str
    path: str


def line_key(line: Column) -> Column:
    """``line`` without surrounding white space, A-Z as a-z; other letters keep their case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def line_id(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """128 bits of the SHA-256 of the line's key; null for a key under ``min_chars`` characters."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.substring(F.unhex(F.sha2(key, 256)), 1, 16))


def write_run(firsts: DataFrame, level: int) -> Run:
    """Store ``firsts`` (line, first) bucketed and sorted by line."""
    spark = firsts.sparkSession
    run = Run(level, f"line_run_{uuid.uuid4().hex}", fresh_path(spark, "line_run"))
    (firsts.write.format("parquet").bucketBy(shuffle_partitions(spark), "line").sortBy("line")
     .option("path", run.path).saveAsTable(run.table))
    return run


def add_batch(spark: SparkSession, runs: list[Run], lines: DataFrame, fan_in: int = FAN_IN) -> list[Run]:
    """``runs`` with the lines (line, doc) of one more batch.

    Every doc must lie behind those of earlier batches: a line that a run holds
    already keeps its first document.
    """
    fresh = lines.groupBy("line").agg(F.min("doc").alias("first"))
    for run in runs:
        fresh = fresh.join(spark.table(run.table).select("line").hint("merge"), "line", "left_anti")
    runs = [*runs, write_run(fresh, 0)]
    while len(full := [r for r in runs if r.level == runs[-1].level]) >= fan_in:
        merged = reduce(DataFrame.unionByName, (spark.table(r.table) for r in full))
        merged = write_run(merged.repartition(shuffle_partitions(spark), "line"), full[0].level + 1)
        forget(spark, full)
        runs = [*(r for r in runs if r not in full), merged]
    return runs


def forget(spark: SparkSession, runs: list[Run]) -> None:
    """Take ``runs`` out of the session's catalogue; their files stay in the shared folder."""
    for run in runs:
        spark.sql(f"DROP TABLE IF EXISTS {run.table}")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES,
                           fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and text, its lines that stay.

    Texts are split at line feeds.  Lines are equal when their keys are
    (:func:`line_key`).  A line of at least ``min_chars`` characters that several
    documents hold stays, with all its repeats, only in the one of smallest
    doc_id; other lines stay everywhere.

    A null or empty text is one empty line.  Rows that share a doc_id are one
    document and keep a line that none before them has; rows without a doc_id are
    together one document behind all others.  Other columns are ignored; no rows
    give no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.xxhash64(text).alias("content"),
                       F.split(text, "\n").alias("lines"))
    limits = docs.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)
    limits = sorted({min(int(x), LAST) for x in limits})
    batch = reduce(lambda n, x: n + (F.col("doc") > x).cast("int"), limits, F.lit(0))
    ids = stored(docs.select("doc", "content", F.transform("lines", lambda x: line_id(x, min_chars)).alias("ids"),
                             batch.alias("batch")), "line_ids", "batch")
    places = ids.select("batch", "doc", "content", F.posexplode("ids").alias("place", "line")).where("line IS NOT NULL")

    runs: list[Run] = []
    for i in range(len(limits) + 1):
        runs = add_batch(spark, runs, places.where(F.col("batch") == i), fan_in)
    # Read as plain files: both sides of the join are then exchanges, and the places of
    # a line that very many documents hold are split over tasks.
    firsts = reduce(DataFrame.unionByName, (spark.read.schema("line binary, first long").parquet(r.path)
                                           for r in runs))
    forget(spark, runs)
    gone = (places.join(firsts, "line").where("doc > first")
            .groupBy("doc", "content").agg(F.collect_list("place").alias("gone")))

    n_lines = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("gone", F.array().cast("array<int>")))
    # lines is a column of the join, not an expression, so it is not split again for each line.
    return (docs.join(gone, ["doc", "content"], "left")
            .select("doc_id", "lines", n_lines.cast("long").alias("n_lines"), stay.alias("stay"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("stay")).alias("n_dropped"),
                    F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n").alias("text")))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each of ``documents`` loses, and the SHA-256 of what stays."""
    return (without_repeated_lines(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


#: The same result stated over whole lines, for tests on a single machine.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

"""Repeated lines in small corpora made up for these tests, against plain Python."""

from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.conftest import assert_same_rows, duck_rows
from tradelens.llm import line_dedup

SCHEMA = "doc_id long, text string, lines string, first string, doc string"
TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _expected(rows):
    """Documents in order of doc_id, one after the other; rows of one document together."""
    rows = [(line_dedup.LAST if i is None else i, i, (t or "").split("\n")) for i, t in rows]
    first = {}
    for doc, _, lines in sorted(rows, key=lambda r: r[0]):
        for line in lines:
            first.setdefault(line.strip(line_dedup.WHITE_SPACE).translate(TO_LOWER), doc)
    for doc, doc_id, lines in rows:
        keys = [line.strip(line_dedup.WHITE_SPACE).translate(TO_LOWER) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 10 or first[k] == doc]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def _corpus():
    rng = random.Random(4)
    common = ["Read more here", "  read MORE here\t", "École du soir", "école du soir", "short", "", "ten chars!",
              " no ASCII space ", "no ASCII space"]
    rows = [(i, "\n".join(rng.choices(common + [f"own line {i}", f"own line {i}"], k=rng.randint(1, 9)))) for i in range(60)]
    # Made-up odd rows: repeated ones, one doc_id with two texts, none at all, a long text.
    return rows + [rows[7], (9, "only in this\nRead more here"), (None, "own line 3\nnobody else has it"),
                   (None, "nobody else has it"), (-5, "own line 8"), (61, None), (62, ""), (63, "\n"),
                   (64, "\n".join(f"line number {i % 7000}" for i in range(20000))), (65, "line number 5\r\nline number 6")]


@pytest.mark.parametrize("batches, fan_in", [(2, 4), (7, 2)])
def test_lines_stay_in_the_first_document_that_has_them(spark, batches, fan_in):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in _corpus()], SCHEMA)
    got = line_dedup.without_repeated_lines(docs, batches=batches, fan_in=fan_in)
    assert_same_rows(got.collect(), list(_expected(_corpus())))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_a_later_batch_adds_only_lines_that_no_run_holds(spark):
    runs = []
    for batch in ([("a", 1), ("b", 2), ("a", 3)], [("b", 4), ("c", 5)], [("c", 6)], [("d", 7), ("a", 8)]):
        runs = line_dedup.add_batch(spark, runs, spark.createDataFrame(batch, "line string, doc long"), fan_in=2)
    assert [r.level for r in runs] == [2]
    assert_same_rows(spark.table(runs[0].table).collect(), [("a", 1), ("b", 2), ("c", 5), ("d", 7)])
    line_dedup.forget(spark, runs)


def test_no_documents(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_equals_its_sql(spark, small):
    assert_same_rows(line_dedup.repeated_lines_job(spark, small).collect(), duck_rows(line_dedup.REPEATED_LINES_SQL, small))

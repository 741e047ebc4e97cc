"""Licence notices in documents, found despite small differences in spelling.

A notice that is allowed k errors is split into k + 1 parts: any text within k
errors of it holds one part exactly.  Parts are searched for as plain text, and
only around them is the whole notice matched with its errors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.textbytes import LOWER, find_words, text_bytes, text_slices
from tradelens.sources.tables import read_table

#: Phrases that count wherever their words stand one after another: phrase, label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Short notices and the errors (wrong, missing or added characters) each may have: notice, label, errors.
NOTICES = (
    ("licensed under the apache license", "apache", 3),
    ("released under the mit license", "mit", 2),
    ("permission is hereby granted free of charge to any person", "mit", 4),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("gnu general public license", "gpl", 2),
    ("gnu lesser general public license", "lgpl", 2),
    ("mozilla public license", "mpl", 2),
    ("creative commons attribution", "cc-by", 2),
    ("dedicated to the public domain", "public-domain", 2),
    ("all rights reserved", "reserved", 1),
)

#: Bytes of words: digits, lower-case letters and everything beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def split_notice(notice: str, errors: int) -> list[tuple[int, bytes]]:
    """``errors`` + 1 parts of a notice, of nearly equal length, with their places."""
    edges = np.linspace(0, len(notice), errors + 2).astype(int).tolist()
    return [(a, notice[a:b].encode()) for a, b in zip(edges[:-1], edges[1:])]


class Notice:
    """One notice with its exact parts and its pattern of bounded errors."""

    def __init__(self, text: str, label: str, errors: int):
        self.length, self.label, self.errors = len(text), label, errors
        self.parts = split_notice(text, errors)
        # The best match within a window, not the first; words are kept whole at both ends.
        self.pattern = regex.compile(rb"(?b)(?<![^ \n])(?:%s){e<=%d}(?![^ \n])" % (text.encode(), errors))

    def places(self, data: bytes, starts: dict[bytes, list[int]], edges: list[int]) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of the notice in normalised text, from left to right.
        Each is found between two of ``edges``, as if nothing stood beyond them."""
        around = set()
        for offset, part in self.parts:
            for at in starts[part]:
                row = bisect_right(edges, at)
                around.add((max(edges[row - 1], at - offset - self.errors - 1),
                            min(edges[row], at - offset + self.length + self.errors + 1)))
        around = sorted(around)
        done = 0
        for low, high in around:
            low = max(low, done)
            if high > low and (found := self.pattern.search(data, low, high)):
                yield found.start(), found.end(), sum(found.fuzzy_counts)
                done = found.end()


def _find_all(data: bytes, part: bytes) -> list[int]:
    found, at = [], data.find(part)
    while at >= 0:
        found.append(at)
        at = data.find(part, at + 1)
    return found


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All words with one space between them, a line end before each row's first,
    and the place of each word."""
    lengths, number = ends - starts, np.arange(len(starts))
    at = np.cumsum(lengths + 1) - lengths
    to = np.arange(lengths.sum()) + np.repeat(number + 1, lengths)
    flat = np.full(int((lengths + 1).sum()) + 1, 32, np.uint8)
    flat[to] = data[np.repeat(starts - at, lengths) + to]
    flat[at[first[:-1][first[:-1] < len(at)]] - 1] = 10
    return flat.tobytes(), at


def _scan(phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str, int]]):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fuzzy = [Notice(*n) for n in notices]
        parts = {part for n in fuzzy for _, part in n.parts}
        for rows in text_slices(batches):
            data, offsets = text_bytes(rows["text"])
            data = LOWER[data]
            starts, ends, first = find_words(data, offsets, IN_WORD)
            text, at = _joined(data, starts, ends, first)
            places = []
            for phrase, label in phrases:
                wanted = phrase.encode()
                places += [(i, i + len(wanted), label, True, 0) for i in _find_all(text, wanted)
                           if text[i - 1] in b" \n" and text[i + len(wanted)] in b" \n"]
            found = {part: _find_all(text, part) for part in parts}
            edges = [0, *(int(i) for i in at[first[1:-1][first[1:-1] < len(at)]] - 1), len(text)]
            for notice in fuzzy:
                places += [(a, b, notice.label, False, errors) for a, b, errors in notice.places(text, found, edges)]
            spans: dict[int, list] = defaultdict(list)
            for start, end, label, exact, errors in places:
                a, b = (np.searchsorted(at, [start, end - 1], "right") - 1).tolist()
                row = int(np.searchsorted(first, a, "right")) - 1
                if a >= 0 and b < first[row + 1]:  # a notice lies within one document
                    spans[row].append({"first_word": a - int(first[row]), "last_word": b - int(first[row]),
                                       "label": label, "exact": exact, "errors": errors})
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(np.diff(first)), pa.array([spans[i] for i in range(rows.num_rows)], _SPANS)],
                ["doc_id", "n_words", "spans"])
    return scan


_SPANS = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()),
                             ("last_word", pa.int64()), ("errors", pa.int32())]))


def licence_notices(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Where licence notices stand in the texts of ``docs`` (doc_id, text).

    Returns doc_id, n_words and spans: label, exact (a phrase word for word, or else
    a notice with at most its errors), first_word and last_word (from 0) and errors.
    A-Z count as a-z; words are runs of letters, digits and characters beyond
    ASCII.  Null and empty texts have no words and no spans.  Repeated rows are all
    returned; other columns are ignored; no rows give no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(phrases, notices), "doc_id long, n_words long, spans array<struct<label: string, exact: boolean, "
        "first_word: long, last_word: long, errors: int>>")


def licence_labels(docs: DataFrame) -> DataFrame:
    """One row per document: n_words, n_base (places of exact phrases), first_word
    and last_word (where the first and the last of them start), base_labels (theirs),
    labels (of notices with errors too) and score (1 for an exact phrase or notice,
    a tenth less for each error of the best one, 0 without any)."""
    exact = F.filter("spans", lambda s: s["exact"])
    start = F.transform(exact, lambda s: s["first_word"])
    best = F.array_min(F.transform("spans", lambda s: s["errors"]))

    def joined(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return licence_notices(docs).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"), joined(exact).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(1 - best / 10, F.lit(0.0)).alias("score"))


def licence_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every one of the ``documents``."""
    return licence_labels(read_table(spark, tables_dir, "documents"))

"""Spelling variants of words made up for these tests, against all pairs in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.conftest import assert_same_rows
from tradelens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


def _expected(words, min_chars, min_count):
    n = {w: k for w, k in Counter(words).items() if w is not None and len(w) >= min_chars and k >= min_count}
    form, near = {}, {}
    for w in n:
        found = sorted((-n[v], v) for v in n if _near(w, v))
        near[w] = len(found)
        if found and -found[0][0] >= 10 * n[w]:
            form[w] = found[0][1]
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], near[w], n.get(form.get(w))


def _edit(rng, word):
    i = rng.randrange(len(word) + 1)
    return word[:i] + rng.choice(["", "a", "é", "b"]) + word[i + rng.randrange(2):]


@pytest.mark.parametrize("min_chars, lengths", [(7, (7, 30)), (1, (1, 4))])
def test_variants_against_all_pairs(spark, monkeypatch, min_chars, lengths):
    rng = random.Random(min_chars)
    base = ["".join(rng.choices("abé", k=rng.randint(*lengths))) for _ in range(60)]
    words = []
    for w in base:
        once = [_edit(rng, w) for _ in range(6)]
        words += [w] * rng.choice([1, 30, 300]) + once * 3 + [_edit(rng, v) for v in once for _ in range(3)]
    words += [None, "", "aaaaaaaa" * 40, "aaaaaaaa" * 40, "aaaaaaaa" * 40 + "b", "b" + "aaaaaaaa" * 40] * 2
    df = spark.createDataFrame([(w, "x", 1) for w in words], "word string, form string, n long")
    got = spelling.spelling_variants(df, min_chars=min_chars).collect()
    assert_same_rows(got, list(_expected(words, max(1, min_chars), 2)))


def test_crowded_blocks_are_compared_in_tiles():
    import numpy as np
    words = sorted({f"same{a}{b}{c}" for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"})
    n, one = np.arange(len(words)), np.zeros(len(words), np.int64)
    whole = spelling.near_words(words, n, one, one + 7, one + 99)
    tile, spelling.TILE = spelling.TILE, 50
    try:
        parts = spelling.near_words(words, n, one, one + 7, one + 99)
    finally:
        spelling.TILE = tile
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all() and set(whole[0]) == {21}


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Übergröße; ÉCOLES x2Abcdefg-hijklmno'short", "w"), (2, None, "w"), (None, "lastword", "w")],
                                 "doc_id long, text string, word string")
    assert_same_rows(spelling.words(docs).collect(), [(1, "Übergröße"), (1, "abcdefg"), (1, "hijklmno"), (None, "lastword")])


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0

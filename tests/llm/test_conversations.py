"""The prefix trie of chats made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tests.conftest import assert_same_rows
from tradelens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, key string, path string"


def expected_trie(talks: dict[int, tuple[tuple[str, str], ...]]):
    """Rows of the trie of whole conversations, each a tuple of (role, text)."""
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    children = {p: [q for q in below[p] if len(q) == len(p) + 1] for p in members}
    for p, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if talks[c] == p)
        yield (min(found), len(p), min(members[p[:-1]]) if p else None, len(found), len(children[p]),
               sum(not children[q] for q in below[p]),
               sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below[p] if q),
               hashlib.sha256(ends.encode()).hexdigest())


def test_trie_against_every_prefix(spark):
    rng = random.Random(6)
    talks = {c * 40000 - 70000: tuple((rng.choice("ua"), rng.choice(["yes", "no way", "a b c", ""])) for _ in range(rng.randrange(5)))
             for c in range(150)}
    rows = [(c, i, role or None, text or None, "x", "y") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    keyed = conversations.keyed_conversations(spark.createDataFrame([*rows, (None, 0, "u", "lost", "x", "y")], SCHEMA))
    # Conversations without turns have no rows of their own.
    silent = spark.createDataFrame([(c, []) for c, turns in talks.items() if not turns], keyed.schema)
    assert_same_rows(conversations.prefix_trie(keyed.unionByName(silent)).collect(), list(expected_trie(talks)))


def test_order_of_turns(spark):
    rows = [(1, 2, "a", "second"), (1, None, "u", "first"), (1, 10, "u", "third"), (1, 10, "u", "third"),
            (2, 0, "u", "first"), (2, 1, "a", "second"), (2, 1, "b", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: (("u", "first"), ("a", "second"), ("u", "third"), ("u", "third")), 2: (("u", "first"), ("a", "second"), ("b", ""))}
    assert_same_rows(conversations.prefix_trie(conversations.keyed_conversations(df)).collect(), list(expected_trie(want)))


def test_long_conversation(spark):
    talks = {1: tuple(("u", f"turn {i}") for i in range(600))}
    talks[2] = talks[1][:300]
    rows = [(c, i, *t) for c, turns in talks.items() for i, t in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert_same_rows(conversations.prefix_trie(conversations.keyed_conversations(df)).collect(), list(expected_trie(talks)))


def test_no_conversations(spark):
    keyed = conversations.keyed_conversations(spark.createDataFrame([], SCHEMA))
    assert conversations.prefix_trie(keyed).count() == 0

"""Packing tokenised documents into sequences of a fixed length.

Pieces of equal length are alike, so packing is planned on how many pieces there
are of each length: sums of one, two or three available lengths that fill a gap
exactly are used as often as the counts allow, and what no such sum fills is
packed best-fit.  Pieces then take the planned places by their rank among those
of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import stored, with_offsets
from tradelens.llm.textbytes import text_slices
from tradelens.sources.tables import read_table

CAPACITY, END_ID = 4096, 1
#: A task's process remembers the ids of so many words, and of as many that it used before them.
REMEMBERED = 3 << 17

#: Separators that str.split() takes for white space and the tokenizer does not.
CONTROLS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

#: A word of letters alone and the ASCII signs that end it, or else all up to the next white
#: space; a tokenizer that keeps letters and signs apart gives the signs after a letter ids of their own.
SIGNS = r"[!-/:-;=?@\[-`{}~]"
WORDS = re.compile(rf"[^\W\d_]+(?={SIGNS}*(?:\s|\Z))|(?<=[^\W\d_]){SIGNS}+(?=\s|\Z)|\S+")

#: Latin letters, signs and the like, which normalising leaves one letter or sign each (not so the dotted capital I).
PLAIN = re.compile("[\x00-\u012f\u0131-\u024f\u2000-\u20cf]*")

#: What is known of a piece before it is placed.
PLACE = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """A tokenizer that remembers the ids of words.

    The tokenizer must drop white space and never join characters across it, or a
    letter with a sign after it, and must have a special token.  So a word is encoded
    once, without the signs that end it, and its ids are used wherever it stands.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("AÉ") == "aé"
        # Whether an id ends a word, for tokenizers that mark these.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        for token, i in vocabulary.items() if suffix else ():
            self.last[i] = token.endswith(suffix)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32)
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str], between: str) -> list[bytes]:
        """The ids of each word, from one text in which ``between``, a space or a special
        token, stands between words."""
        ids = self._ids([between.join(words)])[0]
        if between == " ":
            ends, gap = np.flatnonzero(self.last[ids]) + 1, 0
        else:
            ends, gap = np.append(np.flatnonzero(ids == self.tokenizer.token_to_id(between)), len(ids)), 1
        if len(ends) != len(words):  # a word holds that token, or is several words to the tokenizer
            return [found.tobytes() for found in self._ids(words)]
        data, starts = ids.tobytes(), [0, *(4 * (ends[:-1] + gap)).tolist()]
        return [data[a:b] for a, b in zip(starts, (4 * ends).tolist())]

    def words(self, text: str) -> list[str]:
        """``text`` in parts that are encoded each on its own."""
        if CONTROLS.search(text):
            return [w for w in WHITE_SPACE.split(text) if w]
        if not PLAIN.fullmatch(text):
            return text.split()
        return WORDS.findall(text.lower() if self.lowers else text)

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = words - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        new -= again
        letters = [w for w in new if w.isalpha()] if self.last is not None else []
        for between, some in ((" ", letters), (self.specials[0], list(new.difference(letters)))):
            for at in range(0, len(some), 4096):
                self.known.update(zip(some[at:at + 4096], self._encode(some[at:at + 4096], between)))


def token_ids(texts: list[str], path: str) -> list[np.ndarray]:
    """The ids of each text as unsigned 32-bit integers, by the tokenizer at ``path``
    (see :class:`Encoder`), which is loaded once per process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    encoder = _encoders[path]
    words = [encoder.words(text) for text in texts]
    encoder.learn(set().union(*words))
    return [np.frombuffer(b"".join(map(encoder.known.__getitem__, text)), np.uint32) for text in words]


def _pieces(tokenizer: str, capacity: int, keys: list[str], with_ids: bool):
    """Pieces of texts: the ``keys`` of a text, and the piece's place, length, checksum and perhaps its ids."""
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            out: list[tuple] = []
            texts = [t or "" for t in rows["text"].to_pylist()]
            for row, ids in enumerate(token_ids(texts, tokenizer)):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    out.append((row, piece, start, len(part), zlib.crc32(part.tobytes()), part))
            row, piece, start, length, crc, parts = zip(*out)
            columns = [*(rows[k].take(pa.array(row)) for k in keys), pa.array(piece, pa.int32()),
                       *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum((0, *length)), pa.int32()),
                                                        pa.array(np.concatenate(parts).view("<i4"))))
            yield pa.RecordBatch.from_arrays(columns, [*keys, *PLACE, *(["ids"] if with_ids else [])])
    return pieces


def _exact_fill(gap: int, left: np.ndarray) -> list[int] | None:
    """At most three available lengths that sum to ``gap``, large ones first."""
    if gap == 0:
        return []
    if left[gap] > 0:
        return [gap]

    def pair(total: int) -> list[int] | None:
        high = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (left[high] > 0) & (left[total - high] > 0) & ((2 * high != total) | (left[high] > 1))
        return [int(high[fits.argmax()]), int(total - high[fits.argmax()])] if fits.any() else None

    if found := pair(gap):
        return found
    for high in np.flatnonzero(left[:gap - 1])[::-1]:
        if 3 * high < gap:
            break
        rest = pair(gap - int(high))
        if rest and all(left[x] >= n for x, n in Counter([int(high), *rest]).items()):
            return [int(high), *rest]
    return None


def _best_fit(gap: int, left: np.ndarray) -> list[int]:
    """The largest available length that fits, again and again."""
    left, found = left.copy(), []
    while gap and len(fits := np.flatnonzero(left[:gap + 1])):
        length = int(fits[-1])
        n = min(gap // length, int(left[length]))
        found += [length] * n
        left[length] -= n
        gap -= n * length
    return found


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Counter]]:
    """How to pack ``counts`` pieces by length: (times, lengths of one sequence).

    Each entry uses up at least one length or all but a few of it, so the plan's
    size depends on the capacity and not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for fill in (_exact_fill, _best_fit):
        for longest in range(capacity, 0, -1):
            while left[longest]:
                left[longest] -= 1
                others = fill(capacity - longest, left)
                left[longest] += 1
                if others is None:
                    break
                sequence = Counter([longest, *others])
                times = min(int(left[length]) // n for length, n in sequence.items())
                for length, n in sequence.items():
                    left[length] -= times * n
                plan.append((times, sequence))
    return plan


def _places(plan: list[tuple[int, Counter]], capacity: int) -> np.ndarray:
    """Rows of (length * 2^40 + first rank, first rank, times, first sequence, offset), sorted."""
    rows, used, sequence = [], Counter(), 0
    for times, lengths in plan:
        offset = 0
        for length, n in lengths.items():
            rows.append((length * (1 << 40) + used[length], used[length], times, sequence, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, passage: str | None = None,
           with_ids: bool = False) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text), one row per piece.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit), sequence_id and offset
    (its place there).  ``tokenizer`` is the path of a tokenizers file that every
    task can read.  Each text ends with id 1, so a null or empty one is a piece of
    length 1.  Only texts longer than ``capacity`` are cut.  Rows that repeat a
    doc_id are packed each on its own; ``passage`` may name a column of whole numbers
    that tells them apart and is returned too.  With ``with_ids`` the column ids holds
    each piece's ids, from which the sequences can be put together.  Other columns are
    ignored; no rows give no rows.
    """
    keys = ["doc_id", *([passage] if passage else [])]
    schema = ", ".join([*(f"`{k}` long" for k in keys), *(f"{c} {t}" for c, t in PLACE.items()),
                        *(["ids array<int>"] if with_ids else [])])
    own = docs.select(*(F.col(f"`{k}`").cast("long").alias(k) for k in keys), "text")
    pieces = stored(own.mapInArrow(_pieces(tokenizer, capacity, keys, with_ids), schema), "pieces")
    # At most ``capacity`` rows.
    counts = dict(tuple(r) for r in pieces.groupBy("length").count().collect())
    places = _places(plan_sequences(counts, capacity), capacity)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, rank = rows["length"].to_numpy(), rows["rank"].to_numpy()
            found = places[np.searchsorted(places[:, 0], length * (1 << 40) + rank, side="right") - 1]
            turn, sequence = np.divmod(rank - found[:, 1], np.maximum(found[:, 2], 1))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(found[:, 3] + sequence), pa.array(found[:, 4] + turn * length)],
                [*rows.schema.names[:-1], "sequence_id", "offset"])

    ranked = with_offsets(pieces, "length", [*keys, "piece", "ids_crc32"], F.lit(1), "rank")
    return ranked.select(*pieces.columns, "rank").mapInArrow(
        place, f"{schema}, sequence_id long, offset long")


def packed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens, with the word
    tokenizer in the folder that TOKENIZER_DIR names."""
    return packed(read_table(spark, tables_dir, "documents"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

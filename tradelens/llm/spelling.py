"""Spelling variants grouped under the word they probably stand for.

Words that differ in one letter share all other letters, so a word is filed
under its letters outside each of a few pieces, and only words of one such block
are compared.  Inside a task the words form bitsets, one for each position and
letter.  Reading a word letter by letter, a few bit operations tell for all
others at once which agree so far, and which agree but for one letter replaced,
added or missing; for the last two, the bitsets of the next and the previous
position are used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import lower_ascii, stored

LETTERS = r"A-Za-zÀ-ÿ"
MIN_CHARS, MIN_COUNT = 7, 2
#: A word is a variant of a near one that occurs at least so many times as often.
TIMES = 10

#: A piece has about so many letters, but a word has at most so many pieces.
PIECE, MAX_PIECES = 3, 8
#: Words compared at once, and cells of their letter table.
TILE, CELLS = 1024, 1 << 22

FOUND = "word string, n long, near long, best_n long, best string"


def words(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every occurrence of a word in ``docs``: doc_id and word, A-Z as a-z.

    A word is a whole run of Latin letters; those of fewer than ``min_chars``
    are left out.  A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _posts(word: Column) -> Column:
    """The blocks of a word.

    A near pair has a shorter length s, which is the length of each of its words or
    one less.  s letters are cut into pieces; the pair's first difference lies in
    one of them, and the words agree before that piece and behind it.
    """
    def pieces(s: Column) -> Column:
        count = F.least(F.greatest(F.ceil(s / PIECE), F.lit(1)), F.lit(MAX_PIECES)).cast("int")

        def block(j: Column) -> Column:
            start, end = F.floor(s * j / count).cast("int"), F.floor(s * (j + 1) / count).cast("int")
            # A difference behind the last letter counts to the last piece.
            return F.struct(s.alias("s"), F.when(j + 1 < count, end).otherwise(s + 1).alias("cut"),
                            F.xxhash64(s, j, F.substr(word, F.lit(1), start),
                                       F.right(word, s - end)).alias("block"))
        return F.transform(F.sequence(F.lit(0), count - 1), block)
    length = F.char_length(word)
    return F.concat(pieces(length), F.when(length > 1, pieces(length - 1)).otherwise(F.array()))


def _pack(flags: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words."""
    bits = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, filled up with zeros."""
    width = max(map(len, words))
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


class _Index:
    """A bitset of words for each (position, letter), made when its position is reached."""

    def __init__(self, letters: np.ndarray, alphabet: np.ndarray):
        self.codes = np.searchsorted(alphabet, letters)
        # Letters no word has are not in the alphabet; code 0 is the filling.
        self.size = len(alphabet)

    def at(self, position: int) -> np.ndarray:
        flags = np.zeros((self.size, len(self.codes)), bool)
        if 0 <= position < self.codes.shape[1]:
            flags[self.codes[:, position], np.arange(len(self.codes))] = True
            flags[0] = False
        return _pack(flags)


def one_edit(read: list[str], others: list[str], same_block: np.ndarray, s: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Which of ``others`` each word of ``read`` equals but for one letter, as bitsets.

    Only pairs of ``same_block`` whose shorter word has the row's length ``s`` and
    whose first difference lies before ``cut`` are returned.
    """
    mine, theirs = _letters(read), _letters(others)
    alphabet = np.unique(np.concatenate([mine.ravel(), theirs.ravel(), np.zeros(1, np.uint32)]))
    index, codes = _Index(theirs, alphabet), np.searchsorted(alphabet, mine)
    lengths, other_lengths = np.array([len(w) for w in read]), np.array([len(w) for w in others])
    sizes, size = np.unique(s, return_inverse=True)
    of_size, one_more = _pack(other_lengths == sizes[:, None]), _pack(other_lengths == sizes[:, None] + 1)

    equal = _pack(same_block)
    replaced, longer, shorter = np.zeros_like(equal), np.zeros_like(equal), np.zeros_like(equal)
    late, found = np.zeros_like(equal), np.zeros_like(equal)
    before, here, after = index.at(-1), index.at(0), index.at(1)
    for i in range(mine.shape[1]):
        letter = codes[:, i]
        longer = (longer | equal) & after[letter]       # the other word has one more letter by now
        shorter = (shorter & before[letter]) | equal    # this word has one more
        replaced = (replaced & here[letter]) | equal
        equal = equal & here[letter]
        before, here, after = here, after, index.at(i + 2)
        at_cut = np.flatnonzero(cut == i + 1)
        late[at_cut] = equal[at_cut]
        # Words read to their end: of a pair, the shorter one has s letters.
        row = np.flatnonzero((lengths == i + 1) & (lengths == s))
        found[row] = ((replaced[row] & ~equal[row] & of_size[size[row]])
                      | ((longer[row] | equal[row]) & one_more[size[row]]))
        row = np.flatnonzero((lengths == i + 1) & (lengths > s))
        found[row] = shorter[row] & of_size[size[row]]
    return found & ~late


def near_words(words: list[str], n: np.ndarray, block: np.ndarray, s: np.ndarray,
               cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of near ones in its block, and the place of the most
    frequent of them (ties: smallest word), or -1."""
    # The others are in order of rank, so the best of a bitset is its first.
    rank = np.lexsort((np.unique(words, return_inverse=True)[1], -n))
    tile = max(1, min(TILE, CELLS // max(map(len, words))))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for a in range(0, len(words), tile):
        rows = slice(a, a + tile)
        for b in range(0, len(words), tile):
            others = rank[b:b + tile]
            same = block[rows, None] == block[None, others]
            if not same.any():
                continue
            bits = one_edit(words[rows], [words[i] for i in others], same, s[rows], cut[rows])
            near[rows] += np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            hit = np.flatnonzero(bits.any(axis=1) & (best[rows] < 0))
            best[a + hit] = others[np.unpackbits(bits[hit].view(np.uint8), axis=1, bitorder="little").argmax(axis=1)]
    return near, best


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows that come ordered by s and block."""
    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Whole blocks of two or more words, some at a time."""
        block = rows["block"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        sizes = np.diff(np.append(starts, len(block)))
        rows = rows.filter(pa.array(np.repeat(sizes > 1, sizes)))
        ends = np.cumsum(sizes[sizes > 1])
        at = 0
        while at < rows.num_rows:
            to = int(ends[max(np.searchsorted(ends, at + TILE, "right") - 1, np.searchsorted(ends, at, "right"))])
            part = rows.slice(at, to - at)
            at = to
            words, n = part["word"].to_pylist(), part["n"].to_numpy()
            near, best = near_words(words, n, part["block"].to_numpy(), part["s"].to_numpy(), part["cut"].to_numpy())
            hit = np.flatnonzero(near)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in hit], pa.string()), pa.array(n[hit]), pa.array(near[hit]),
                 pa.array(n[best[hit]]), pa.array([words[i] for i in best[hit]], pa.string())],
                ["word", "n", "near", "best_n", "best"])

    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.Table.from_batches([batch])
        waiting = batch if waiting is None else pa.concat_tables([waiting, batch])
        block = waiting["block"].to_numpy()
        # The last block may go on in the next batch.
        whole = int(np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))[-1])
        if whole:
            yield from found(waiting.slice(0, whole))
            waiting = waiting.slice(whole)
    if waiting is not None:
        yield from found(waiting)


def roots(forms: DataFrame) -> DataFrame:
    """word and root of ``forms`` (word, form): the last word reached over forms.

    Each round doubles the steps taken, so chains of n words take log2(n) rounds.
    """
    step = forms.select("word", F.col("form").alias("root"))
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(step.join(further, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root"),
                              F.col("further").isNotNull().alias("moved")), "roots")
        moved = step.where("moved").limit(1).count()
        step = step.drop("moved")
        if not moved:
            return step


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """One row per distinct word of ``words`` (column word, a row per occurrence).

    Columns: word; form, the near word it is a variant of, or null; root, the word
    reached by following forms, itself without one; n, its occurrences; n_near, how
    many words are near; and form_n.  Words with fewer than ``min_chars``
    characters or ``min_count`` occurrences take no part.  Two words are near when
    one character added, removed or replaced turns one into the other.  The form is
    the near word of most occurrences (ties: smallest in code-point order), if it
    has at least ``times`` as many as the word.

    Null words count as none.  Other columns are ignored; no rows give no rows.
    """
    vocabulary = stored(words.where(F.char_length("word") >= min_chars)
                        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    posts = (vocabulary.select("word", "n", F.explode(_posts(F.col("word"))).alias("post"))
             .select("word", "n", "post.*"))
    near = posts.repartition("block").sortWithinPartitions("s", "block").mapInArrow(_compare, FOUND)

    none = vocabulary.select("word", "n", F.lit(0).alias("near"), F.lit(None).alias("best_n"), F.lit(None).alias("best"))
    best = F.min(F.when(F.col("near") > 0, F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))))
    variants = stored(near.unionByName(none).groupBy("word")
                      .agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("best"))
                      .withColumn("best", F.when(-F.col("best.n") >= times * F.col("n"), F.col("best")))
                      .select("word", F.col("best.word").alias("form"), "n", "n_near",
                              (-F.col("best.n")).alias("form_n")), "variants")
    return (variants.join(roots(variants.where("form IS NOT NULL").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

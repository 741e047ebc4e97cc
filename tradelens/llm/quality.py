"""Text quality from trusted examples and unlabelled text.

Only good texts are known (the trusted ones); every other text is unlabelled.  A
small network is fitted by the non-negative unbiased risk: the loss of taking
unlabelled texts for bad, less the part that the good ones among them must
have, never below zero.  The share of good texts is estimated from all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import stored
from tradelens.llm.textbytes import RangeHash, find_words, text_bytes, text_slices
from tradelens.sources.tables import read_table

#: At most so many trusted and so many unlabelled rows are used to fit the weights.
FIT_ROWS = 20_000
FEATURES, HIDDEN, STEPS, RATE = 10, 12, 1500, 0.02


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode("latin-1"))] = True
    return found


_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _table("0123456789")
_POINTS = _table(".,;:!?'\"()-")
_SIGNS = _table("#$%&*+/<=>@[\\]^_`{|}~")


def text_features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: how much of it is capitals, digits, points and
    signs, how words vary and repeat, and how long it and its words are.  Shares
    are square roots, so that small ones show.  Empty and null texts give zeros."""
    data, offsets = text_bytes(column)
    starts, ends, first = find_words(data, offsets)
    n_bytes, n_words = np.diff(offsets), np.diff(first)

    def within(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[edges[1:]] - sums[edges[:-1]]

    words = RangeHash(data)(starts, ends)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], float)
    per_byte = [within(table[data], offsets) / np.maximum(n_bytes, 1) for table in (_UPPER, _DIGIT, _POINTS, _SIGNS)]
    lone_sign = (ends - starts == 1) & _SIGNS[data[starts]]
    per_word = [x / np.maximum(n_words, 1) for x in (within(repeats, first), within(lone_sign, first))]
    # Words repeat more in long texts; against the square root of their number, good texts of any length are alike.
    variety = distinct / np.maximum(np.sqrt(np.maximum(n_words, 1)), 1) / 10
    return np.column_stack([*(np.sqrt(x) for x in per_byte + per_word), variety,
                            distinct / np.maximum(n_words, 1), np.log1p(n_words) / 10,
                            n_bytes / np.maximum(n_words, 1) / 20])


class Network:
    """One hidden layer over standardised features, fitted with Adam."""

    def __init__(self, features: np.ndarray, seed: int = 3):
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
        rng, n = np.random.default_rng(seed), features.shape[1]
        self.weights = [rng.normal(0, n ** -0.5, (n, HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    @classmethod
    def constant(cls) -> "Network":
        """Scores every text above one half."""
        model = cls(np.zeros((1, FEATURES)))
        model.weights = [w * 0 for w in model.weights[:3]] + [np.ones(1)]
        return model

    def _hidden(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = np.clip((features - self.mean) / self.spread, -8, 8)
        return scaled, np.tanh(scaled @ self.weights[0] + self.weights[1])

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, higher for texts like the trusted ones."""
        _, hidden = self._hidden(features)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30)))

    def fit(self, features: np.ndarray, slopes: Callable[[np.ndarray], np.ndarray], steps: int = STEPS) -> "Network":
        """``slopes`` gives the risk's derivative by each row's output, from the scores."""
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            scaled, hidden = self._hidden(features)
            out = slopes(1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30))))
            back = np.outer(out, self.weights[2]) * (1 - hidden ** 2)
            for i, g in enumerate([scaled.T @ back, back.sum(axis=0), hidden.T @ out, out.sum(keepdims=True)]):
                g = g + 1e-4 * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        return self


def fit_trusted_against_rest(trusted: np.ndarray, rest: np.ndarray) -> Network:
    """A first ordering of texts: logistic loss, trusted against unlabelled."""
    is_trusted = np.concatenate([np.ones(len(trusted)), np.zeros(len(rest))])
    weight = np.where(is_trusted == 1, 0.5 / len(trusted), 0.5 / len(rest))
    rows = np.vstack([trusted, rest])
    return Network(rows).fit(rows, lambda score: weight * (score - is_trusted), STEPS // 10)


def fit_non_negative(trusted: np.ndarray, rest: np.ndarray, prior: float) -> Network:
    """Minimise the non-negative unbiased risk under the sigmoid loss.

    With f a row's output and s = sigmoid(f), the loss is 1 - s for good and s for
    bad.  The bad part is mean(s, rest) - prior * mean(s, trusted); where it falls
    below zero, the step goes against it alone.
    """
    n = len(trusted)
    rows = np.vstack([trusted, rest])

    def slopes(score: np.ndarray) -> np.ndarray:
        slope = score * (1 - score)
        bad = np.concatenate([-prior * slope[:n] / n, slope[n:] / len(rest)])
        if score[n:].mean() - prior * score[:n].mean() < 0:
            return -bad
        bad[:n] -= prior * slope[:n] / n
        return bad

    return Network(rows).fit(rows, slopes)


def class_prior(counts: list[tuple[int, int, int]]) -> float:
    """The share of good texts among the unlabelled from (score bucket, trusted, rest).

    Above any score, the unlabelled hold at least that share of what the trusted
    hold; the smallest ratio over scores that keep half of the trusted is taken.
    """
    table = np.array(sorted(counts, reverse=True), float)
    above = table[:, 1:].cumsum(axis=0) / np.maximum(table[:, 1:].sum(axis=0), 1)
    enough = above[:, 0] >= 0.5
    return float(np.clip((above[enough, 1] / above[enough, 0]).min(initial=1), 0.01, 0.99))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        features = text_features(rows["text"])
        edges = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.ListArray.from_arrays(pa.array(edges), pa.array(features.reshape(-1)))],
            ["doc_id", "features"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def scored(features: DataFrame, model: Network, *keep: str) -> DataFrame:
    """doc_id, the columns to ``keep`` and the score for a table of features."""
    kept = features.select("doc_id", *keep)
    names = [*kept.columns, "score"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(model.score(_matrix(rows["features"])))], names)
    return features.select(*kept.columns, "features").mapInArrow(
        score, kept.withColumn("score", F.lit(0.0)).schema)


def fit_quality(features: DataFrame, trusted: DataFrame, fit_rows: int = FIT_ROWS) -> Network:
    """Fit the classifier on a table of features and the doc_ids of trusted texts.

    The weights come from at most ``fit_rows`` trusted and as many other rows, the
    first by a hash of doc_id; the share of good texts comes from all rows.
    Without trusted or without other rows nothing can be told apart and every
    text scores above one half.
    """
    marked = features.join(trusted.select("doc_id", F.lit(True).alias("is_trusted")).distinct(), "doc_id", "left")
    marked = stored(marked.select("doc_id", "features", F.coalesce("is_trusted", F.lit(False)).alias("is_trusted"),
                                  F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")), "marked")

    def some(which: str) -> np.ndarray:
        rows = marked.where(which).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).select("features")
        return np.array([r[0] for r in rows.collect()], float)

    good, rest = some("is_trusted"), some("NOT is_trusted")
    if not len(good) or not len(rest):
        return Network.constant()
    priors = []
    for half in (0, 1):  # rows are ordered by a model that has not seen them
        a, b = some(f"is_trusted AND half = {half}"), some(f"NOT is_trusted AND half = {half}")
        if len(a) and len(b):
            counts = (scored(marked.where(f"half <> {half}"), fit_trusted_against_rest(a, b), "is_trusted")
                      .groupBy(F.floor(F.col("score") * 1000).alias("bucket"))
                      .agg(F.count_if("is_trusted"), F.count_if(~F.col("is_trusted"))).collect())
            priors.append(class_prior([tuple(r) for r in counts]))
    return fit_non_negative(good, rest, float(np.mean(priors or [0.5])))


def quality_features(docs: DataFrame) -> DataFrame:
    """doc_id and features of every whole text, stored for the steps that use them."""
    return stored(docs.select("doc_id", "text").mapInArrow(_features, "doc_id long, features array<double>"), "features")


def quality_scores(docs: DataFrame, trusted: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """doc_id and score (0 to 1, higher for better texts) of every row of ``docs``.

    ``trusted`` holds the doc_id of texts known to be good.  Null texts count as
    empty and are scored like any other.  Repeated rows are all returned; other
    columns are ignored; no rows give no rows.
    """
    features = quality_features(docs)
    return scored(features, fit_quality(features, trusted, fit_rows))


def accepted(docs: DataFrame, trusted: DataFrame, threshold: float = 0.5, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, all columns
    unchanged.  Texts are scored where they lie, so nothing but features moves."""
    model = fit_quality(quality_features(docs), trusted, fit_rows)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            yield rows.filter(pa.array(model.score(text_features(rows["text"])) >= threshold))
    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The documents marked good, without those whose labels are kept for testing."""
    return labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (its label was kept for
    testing), score and predicted (1 for a score of at least one half)."""
    scores = quality_scores(read_table(spark, tables_dir, "documents"),
                            trusted_documents(read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

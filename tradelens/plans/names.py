"""Names in landed lines that are probably misspelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import country_name
from tradelens.operators.lines import SEMICOLON, parse_lines
from tradelens.plans.jobs import table_job

#: A name is suspected when one so many times as frequent is an edit away.
TIMES = 20
MIN_CHARS = 5
#: A name is cut into so many pieces; one edit changes one of them, or two where they meet.
PIECES = 4


def name_counts(lines: DataFrame, fields: tuple[str, ...] = ("country", "commodity")) -> DataFrame:
    """field, name and n_lines: how many lines have the name in that field, whatever
    its case and surrounding spaces."""
    parsed = parse_lines(lines, SEMICOLON, fields)
    each = F.array(*[F.struct(F.lit(f).alias("field"), country_name(f).alias("name")) for f in fields])
    return (parsed.select(F.inline(each)).where("name IS NOT NULL")
            .groupBy("field", "name").agg(F.count("*").alias("n_lines")))


def edit_keys(name: Column) -> Column:
    """Hashes of a name without one piece; names one edit apart have one in common.

    An edit leaves a name's length or changes it by one, so pieces are measured on
    the length of the shorter of the two: a name has keys for its own length and for
    one less.  The character behind a piece is left out too, as a swap of neighbours
    may reach it.
    """
    def keys(shorter: Column) -> Column:
        def key(i: Column) -> Column:
            start, end = (F.floor(shorter * j / PIECES).cast("int") for j in (i, i + 1))
            return F.xxhash64(shorter, i, F.substr(name, F.lit(1), start), F.right(name, shorter - end - 1))
        return F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), key)
    length = F.char_length(name)
    return F.concat(keys(length), keys(length - 1))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one character added, removed or replaced, or two neighbours swapped, turns
    one text into the other."""
    letters = F.transform(F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b")),
                          lambda x, i: F.struct(i.alias("i"), x["a"].alias("a"), x["b"].alias("b")))
    # As the only element of an array, the differences are found once for all conditions.
    differing = F.array(F.filter(letters, lambda x: x["a"] != x["b"]))
    swapped = F.exists(differing, lambda d: (F.size(d) == 2) & (F.get(d, 1)["i"] == F.get(d, 0)["i"] + 1)
                       & (F.get(d, 0)["a"] == F.get(d, 1)["b"]) & (F.get(d, 0)["b"] == F.get(d, 1)["a"]))
    return (F.levenshtein(a, b, 1) == 1) | ((F.char_length(a) == F.char_length(b)) & swapped)


def likely_misspelled_names(lines: DataFrame, times: int = TIMES, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per field (country, commodity) the names that are probably misspelled: field,
    name, n_lines, suggestion and suggestion_lines.

    A name of ``min_chars`` or more characters is suspected when another name of the
    field is one edit away and stands on at least ``times`` as many lines; of several,
    the most frequent is suggested (ties: the smallest in byte order).

    Lines are counted per name first.  Rare names then meet frequent ones only where
    they share all but one piece, so the work follows the number of similar names.
    """
    counts = name_counts(lines)
    keyed = counts.withColumn("key", F.explode(edit_keys(F.col("name"))))
    rare = keyed.where(F.char_length("name") >= min_chars)
    frequent = (keyed.where((F.col("n_lines") >= times) & (F.char_length("name") >= min_chars - 1))
                .select("field", "key", F.col("name").alias("suggestion"), F.col("n_lines").alias("suggestion_lines")))
    pairs = rare.join(frequent, ["field", "key"]).where(
        (F.col("suggestion_lines") >= times * F.col("n_lines")) & one_edit_apart(F.col("name"), F.col("suggestion")))
    best = F.min(F.struct((-F.col("suggestion_lines")).alias("n"), "suggestion"))
    return (pairs.groupBy("field", "name").agg(F.max("n_lines").alias("n_lines"), best.alias("best"))
            .select("field", "name", "n_lines", "best.suggestion", (-F.col("best.n")).alias("suggestion_lines")))


likely_misspelled_names_job = table_job(likely_misspelled_names, "trade_lines")

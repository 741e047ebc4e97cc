"""String matching and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_exceptions() -> tuple[str, str]:
    """Characters whose one-character case fold differs from Spark's
    whole-string lower-case mapping, with the fold they should get.

    Matching "ignoring case" compares two strings character by character,
    each pair matching when both map to the same character after upper-case
    and then lower-case mapping of that single character.  For almost every
    character this equals ``lower``; the exceptions are derived here by that
    rule over the Basic Multilingual Plane (for example dotted capital I,
    U+0130, folds to ``i`` instead of ``i`` plus a combining dot, and
    dotless i, U+0131, folds to ``i``).  Capital sigma is added because a
    whole-string mapping lower-cases it by context.
    """
    src, dst = [], []
    for code in range(0x10000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        upper = ch.upper()
        upper = upper if len(upper) == 1 else ch
        folded = upper.lower()
        folded = folded if len(folded) == 1 else folded[0]
        if ch.lower() != folded:
            src.append(ch)
            dst.append(folded)
    src.append("Σ")
    dst.append("σ")
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_exceptions()


def fold_case(value: Column | str) -> Column:
    """Per-character case fold; keeps the length of the string."""
    value = F.col(value) if isinstance(value, str) else value
    return F.lower(F.translate(value, _FOLD_FROM, _FOLD_TO))


def equals_ignore_case(value: Column | str, expected: str) -> Column:
    """True when ``value`` equals ``expected`` ignoring case character by
    character.  Nothing is trimmed: ``' Brazil'`` does not equal ``Brazil``,
    while ``BRAZIL`` and ``BRAZİL`` do."""
    value = F.col(value) if isinstance(value, str) else value
    target = fold_case(F.lit(expected))
    return (F.length(value) == len(expected)) & (fold_case(value) == target)


def equals_exact(value: Column | str, expected: str) -> Column:
    """Exact, case-sensitive string equality; ``02016`` is not ``2016``."""
    value = F.col(value) if isinstance(value, str) else value
    return value == F.lit(str(expected))


def format_range(low: Column | str, high: Column | str) -> Column:
    """``Min: <low>, Max: <high>`` with Java number notation (``1.0E7``)."""
    low = F.col(low) if isinstance(low, str) else low
    high = F.col(high) if isinstance(high, str) else high
    return F.format_string("Min: %s, Max: %s", low.cast("string"), high.cast("string"))


def strip_spaces(value: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    value = F.col(value) if isinstance(value, str) else value
    return F.btrim(value, F.lit(" "))


def country_name(value: Column | str) -> Column:
    """A country's name whatever its spelling: no surrounding spaces, in lower case,
    dotted capital I as i."""
    return F.lower(F.translate(strip_spaces(value), "İ", "i"))


def utc_date(timestamp: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone
    (``to_date`` would use the session's zone)."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))

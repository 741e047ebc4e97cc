"""Reading numbers written as text.

A token is a number when, after removing surrounding characters up to and
including the space (U+0000 to U+0020), it is an optionally signed decimal
with optional point and exponent, optionally followed by one of ``fFdD``, a
hexadecimal floating literal such as ``0x1.8p3``, or exactly ``NaN`` or
``Infinity`` with an optional sign.  ``1,5``, ``n/a``, ``nan``, ``inf`` and
the empty string are not numbers.

Spark's cast from string to double accepts exactly that grammar plus the
case-insensitive spellings ``inf``, ``infinity`` and ``nan``; both of those
contain the letter n, so only tokens with an ``n`` need the stricter check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only spellings with an "n" that are numbers: signed NaN and Infinity.
_SPECIAL_NUMBER = r"^[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*$"


def parse_number(token: Column | str) -> Column:
    """The token as a double, or NULL when it is not a number."""
    token = F.col(token) if isinstance(token, str) else token
    as_double = token.try_cast("double")
    has_n = F.contains(token, F.lit("n")) | F.contains(token, F.lit("N"))
    return (F.when(~has_n, as_double)
            .when(token.rlike(_SPECIAL_NUMBER), as_double))


def parse_number_strict(token: Column | str, what: str = "value") -> Column:
    """Like :func:`parse_number`, but a token that is not a number raises
    an error that fails the whole job."""
    token = F.col(token) if isinstance(token, str) else token
    parsed = parse_number(token)
    message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(token, F.lit("<missing>")))
    return F.when(parsed.isNull(), F.raise_error(message).cast("double")).otherwise(parsed)


def finite(value: Column | str) -> Column:
    """Whether a double is neither NaN nor infinite; NULL stays NULL."""
    value = F.col(value) if isinstance(value, str) else value
    # NaN is greater than any other number.
    return F.abs(value) < float("inf")


def safe_mean(total: Column | str, n: Column | str) -> Column:
    """``total / n``, or 0.0 when ``n`` is 0."""
    total = F.col(total) if isinstance(total, str) else total
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n == 0, F.lit(0.0)).otherwise(total / n)

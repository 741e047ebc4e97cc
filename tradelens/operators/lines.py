"""Turning landed text lines into typed columns.

Fields are picked by position from a :class:`Layout`.  Nothing is dropped at
parse time: the reports disagree on which rows they admit, so each applies
its own guard (:func:`with_min_fields`, :func:`with_exact_fields`,
:func:`with_valid_number`) to the parsed frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import equals_ignore_case, field, field_count, parse_number, split_fields


@dataclass(frozen=True)
class Layout:
    """Delimiter, 1-based field positions and which fields are numbers."""

    sep: str
    positions: dict[str, int]
    numbers: frozenset[str] = dc_field(default_factory=frozenset)

    @property
    def names(self) -> list[str]:
        return list(self.positions)

    @property
    def width(self) -> int:
        """Fields of a whole line."""
        return max(self.positions.values())


# Ten-field semicolon layout of the landed trade files.
SEMICOLON = Layout(
    ";",
    {"country": 1, "year": 2, "comm_code": 3, "commodity": 4, "flow": 5,
     "price": 6, "weight_kg": 7, "quantity_name": 8, "quantity": 9, "category": 10},
    frozenset({"price", "weight_kg", "quantity"}),
)

# Short comma layout: record id, year, flow, country, amount, category.
COMMA = Layout(
    ",",
    {"record_id": 1, "year": 2, "flow": 3, "country": 4, "amount": 5, "category": 6},
    frozenset({"amount"}),
)

# The header line some landed semicolon files start with.
SEMICOLON_HEADER = ("country_or_area;year;comm_code;commodity;flow;trade_usd;"
                    "weight_kg;quantity_name;quantity;category")

# The same of the short comma layout.
COMMA_HEADER = "record_id,year,flow,country,trade_usd,category"


def parse_lines(lines: DataFrame, layout: Layout = SEMICOLON,
                columns: Sequence[str] | None = None,
                keep: Sequence[str] = (), raw_numbers: bool = False) -> DataFrame:
    """One row per line: the ``keep`` columns, ``n_fields`` and the chosen
    layout ``columns`` (all by default).

    Text fields stay as written (untrimmed, case kept) and are NULL when
    the line is too short; number fields are parsed with
    :func:`~tradelens.functions.parse_number`, or kept as raw tokens when
    ``raw_numbers`` is set.  The line is split once and every field is taken
    from that array.
    """
    names = list(columns) if columns is not None else layout.names
    staged = lines.select(*keep, split_fields("value", layout.sep).alias("_fields"))
    parsed: list[Column] = [field_count("_fields").alias("n_fields")]
    for name in names:
        token = field("_fields", layout.positions[name])
        if name in layout.numbers and not raw_numbers:
            token = parse_number(token)
        parsed.append(token.alias(name))
    # The parsed fields leave through a one-row generator.  Filters on them
    # then stay above it; without it Catalyst pushes each filter below the
    # projection and re-splits the line once per predicate.
    return staged.select(*keep, F.inline(F.array(F.struct(*parsed))))


def with_min_fields(df: DataFrame, n: int) -> DataFrame:
    """Rows with at least ``n`` fields."""
    return df.where(F.col("n_fields") >= n)


def with_exact_fields(df: DataFrame, n: int) -> DataFrame:
    """Rows with exactly ``n`` fields."""
    return df.where(F.col("n_fields") == n)


def with_valid_number(df: DataFrame, column: str = "price") -> DataFrame:
    """Rows whose number field parsed."""
    return df.where(F.col(column).isNotNull())


def where_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows meeting every predicate."""
    if not predicates:
        return df
    condition = predicates[0]
    for predicate in predicates[1:]:
        condition = condition & predicate
    return df.where(condition)


def first_field(value: Column | str, sep: str = ";") -> Column:
    """Text before the first ``sep`` (the whole value when there is none),
    without splitting the rest of the line."""
    value = F.col(value) if isinstance(value, str) else value
    return F.substring_index(value, sep, 1)


def lines_of_country(lines: DataFrame, country: str, sep: str = ";") -> DataFrame:
    """Lines whose first field equals ``country`` ignoring case.  Tested on
    the raw text before the line is split, so the other countries' lines
    (most of the input) are never parsed."""
    return lines.where(equals_ignore_case(first_field("value", sep), country))


def parse_country_lines(lines: DataFrame, country: str, layout: Layout, columns: Sequence[str]) -> DataFrame:
    """:func:`parse_lines` for the lines of one country, matched ignoring case."""
    if layout.positions["country"] == 1:
        return parse_lines(lines_of_country(lines, country, layout.sep), layout, columns)
    parsed = parse_lines(lines, layout, ["country", *columns])
    return parsed.where(equals_ignore_case("country", country)).drop("country")

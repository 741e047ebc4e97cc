"""Splitting a delimited line into fields.

Quotes are ordinary characters and trailing empty fields are dropped, so
``a;b;;`` has two fields while ``a;;b`` has three.  A line that is empty or
made only of delimiters has one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_pattern(sep: str) -> str:
    """A Java regular expression that matches the character ``sep``."""
    return sep if sep.isalnum() else "\\" + sep


def split_fields(line: Column | str, sep: str = ";") -> Column:
    """Array of the fields of ``line``, trailing empty fields removed.
    ``sep`` is a single character."""
    if len(sep) != 1:
        raise ValueError(f"the field separator must be one character, got {sep!r}")
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.rtrim(line, F.lit(sep)), _literal_pattern(sep), -1)


def field_count(fields: Column | str) -> Column:
    """Number of fields in an array made by :func:`split_fields`."""
    return F.size(fields)


def field(fields: Column | str, position: int) -> Column:
    """Field at 1-based ``position``, NULL when the line is shorter."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, position - 1)

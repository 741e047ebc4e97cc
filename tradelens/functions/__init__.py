"""Column expressions shared by every report: field splitting, number
parsing, case-insensitive matching and report formatting."""

from tradelens.functions.fields import field, field_count, split_fields
from tradelens.functions.numbers import parse_number, parse_number_strict, safe_mean
from tradelens.functions.text import (
    equals_exact,
    equals_ignore_case,
    fold_case,
    format_range,
    utc_date,
)

__all__ = [
    "equals_exact",
    "equals_ignore_case",
    "field",
    "field_count",
    "fold_case",
    "format_range",
    "parse_number",
    "parse_number_strict",
    "safe_mean",
    "split_fields",
    "utc_date",
]

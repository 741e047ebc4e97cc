"""Reading tables and landed text, writing text reports."""

from tradelens.sources.reports import (
    read_report_lines,
    report_partitions,
    sort_by_key,
    write_report,
)
from tradelens.sources.tables import read_table, read_text_lines, register_views

__all__ = [
    "read_report_lines",
    "read_table",
    "read_text_lines",
    "register_views",
    "report_partitions",
    "sort_by_key",
    "write_report",
]

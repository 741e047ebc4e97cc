"""Every report with a DuckDB restatement returns the same rows as DuckDB,
on the smallest tables and on the odd copy (nulls, repeated rows and
repeated keys)."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import assert_same_rows, duck_rows, rows

MODULES = ["line_reports", "line_breakdowns", "line_quality", "record_reports", "storage", "curation", "revisions", "shifts", "exports",
           "competitiveness"]


def _cases():
    for module_name in MODULES:
        module = importlib.import_module(f"tradelens.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(module, f"{name}_job", None)
                if job is not None:
                    yield pytest.param(job, getattr(module, attr), id=name)


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,statement", CASES)
def test_matches_duckdb(spark, tables, job, statement):
    got = rows(job(spark, tables))
    expected = duck_rows(statement, tables)
    assert_same_rows(got, expected, rel=1e-9)

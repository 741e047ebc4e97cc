"""All reports of one country in one run over text files."""

from __future__ import annotations

import glob
import math

import pytest

from tests.conftest import assert_same_rows, duck_rows
from tradelens.operators.lines import Layout
from tradelens.plans import line_reports
from tradelens.plans.report_suite import country_report_suite_job, country_reports, country_reports_sql
from tradelens.sources.tables import read_table

#: Made up: value, country, year, flow and category, then a note.
PIPES = Layout("|", {"price": 1, "country": 2, "year": 3, "flow": 4, "category": 5}, frozenset({"price"}))


def _report(path):
    return [line for file in sorted(glob.glob(f"{path}/part-*")) for line in open(file, encoding="utf-8").read().splitlines()]


def test_another_layout_by_hand(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("10|Chile|2014|Export|x\n30|CHILE|2014|export|x\nNaN|Chile|2014|Import|y\n7|Peru|2014|Export|x\n")
    (tmp_path / "in" / "b.txt").write_text("5|Chile|2015|Export|x|more\n?|Chile|2015|Export|x\n\n8|Chile\n")
    output = str(tmp_path / "out")
    got = country_report_suite_job(spark, text=str(tmp_path / "in"), country="chile", flow="EXPORT", year="2014", layout=PIPES,
                                   n_files=1, output=output)
    none = (None, None, None)
    assert_same_rows(got.collect(), [
        ("country", "Chile", 5, *none), ("country", "CHILE", 1, *none), ("year", "2014", 4, *none), ("year", "2015", 2, *none),
        ("flow", "Export", 4, *none), ("flow", "export", 1, *none), ("flow", "Import", 1, *none),
        ("category", "x", 5, *none), ("category", "y", 1, *none),
        ("average", "2014", 3, math.nan, None, None), ("flow_average", "2014", 2, 20.0, None, None),
        ("flow_average", "2015", 1, 5.0, None, None), ("range", "chile_2014", 3, None, 10.0, 30.0)])
    assert _report(f"{output}/country") == ["CHILE\t1", "Chile\t5"]
    assert _report(f"{output}/flow_average") == ["2014\t20.0", "2015\t5.0"]
    assert _report(f"{output}/range") == ["chile_2014\tMin: 10.0, Max: 30.0"]
    with pytest.raises(FileExistsError):
        country_report_suite_job(spark, text=str(tmp_path / "in"), output=output)


def test_suite_equals_separate_reports(spark, small, scratch):
    read_table(spark, small, "trade_lines").select("value").write.text(f"{scratch}/text")
    got = country_report_suite_job(spark, text=f"{scratch}/text", n_files=3, output=f"{scratch}/out")
    assert_same_rows(got.collect(), duck_rows(country_reports_sql("Brazil", "Export", "2016"), small))
    keys = [line.split("\t")[0] for line in _report(f"{scratch}/out/category")]
    assert keys == sorted(keys, key=str.encode) and len(glob.glob(f"{scratch}/out/category/part-*")) == 3


def test_odd_lines_and_compiled_plan(spark):
    # Made up: no text, an empty line, only delimiters, a line stored twice and a priced one without a year.
    lines = [None, "", "||||", "4|Chile|2014|Export|x", "4|Chile|2014|Export|x", "6|Chile||Export|x"]
    got = country_reports(spark.createDataFrame([(line,) for line in lines], "value string"), "Chile", "Export", "2014", PIPES)
    none = (None, None, None)
    assert_same_rows(got.collect(), [
        ("country", "Chile", 3, *none), ("year", "2014", 2, *none), ("year", "", 1, *none), ("flow", "Export", 3, *none),
        ("category", "x", 3, *none), ("average", "2014", 2, 4.0, None, None), ("average", "", 1, 6.0, None, None),
        ("flow_average", "2014", 2, 4.0, None, None), ("flow_average", "", 1, 6.0, None, None), ("range", "Chile_2014", 2, None, 4.0, 4.0)])
    # Functions over array elements are interpreted line by line.
    assert "lambda" not in got._jdf.queryExecution().executedPlan().toString()


def test_core_reports_read_another_layout(spark, tmp_path):
    (tmp_path / "a.txt").write_text("10|Chile|2014|Export|x\n30|CHILE|2014|export|x\n7|Peru|2014|Export|x\n5|Chile|2015|Import|x|more\n|Chile\n")
    here = {"text": str(tmp_path / "a.txt"), "layout": PIPES}
    assert_same_rows(line_reports.brazil_transaction_count_job(spark, None, country="chile", **here).collect(), [("Chile", 3), ("CHILE", 1)])
    assert_same_rows(line_reports.transactions_per_year_job(spark, None, **here).collect(), [("2014", 3), ("2015", 1)])
    assert_same_rows(line_reports.brazil_transaction_average_job(spark, None, country="chile", **here).collect(), [("2014", 20.0)])
    assert_same_rows(line_reports.brazil_export_transaction_average_job(spark, None, country="chile", flow="import", **here).collect(),
                     [("2015", 5.0)])
    assert_same_rows(line_reports.brazil_transaction_min_max_job(spark, None, country="Chile", year="2014", **here).collect(),
                     [("Chile_2014", 10.0, 30.0)])
    assert_same_rows(line_reports.custom_summary_job(spark, None, key="country", measures=["count(*) AS n"], **here).collect(),
                     [("Chile", 3), ("CHILE", 1), ("Peru", 1)])

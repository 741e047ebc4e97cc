"""Physical plan shape: pruned scans, partial aggregation, one exchange,
no Python evaluation, the line split once, partial top-N limits."""

from __future__ import annotations

import re

from tradelens.plans import line_breakdowns as B
from tradelens.plans import line_reports as R
from tradelens.plans import record_reports as D
from tradelens.sources.tables import read_table


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_average_plan_shape(spark, small):
    text = plan(R.brazil_transaction_average(read_table(spark, small, "trade_lines")))
    assert "ReadSchema: struct<value:string>" in text
    assert "partial_avg" in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_line_is_split_once(spark, small):
    for report in (R.brazil_transaction_average, B.yearly_average_by_country,
                   B.price_stats_by_category):
        text = plan(report(read_table(spark, small, "trade_lines")))
        assert len(re.findall(r"split\(rtrim", text)) == 1, text


def test_country_is_tested_before_splitting(spark, small):
    text = plan(R.brazil_export_transaction_average(read_table(spark, small, "trade_lines")))
    filter_at = text.index("substring_index")
    split_at = text.index("split(rtrim")
    assert filter_at > split_at  # lower in the printed tree means earlier in the pipeline


def test_record_filters_reach_the_scan_and_precede_the_shuffle(spark, small):
    text = plan(D.top_exporters_per_year(read_table(spark, small, "trade_records")))
    pushed = text[text.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    for condition in ("IsNotNull(year)", "IsNotNull(country)", "IsNotNull(trade_usd)",
                      "Not(EqualTo(comm_code,TOTAL))"):
        assert condition in pushed
    assert "SortAggregate" not in text
    assert "ReadSchema: struct<record_id:bigint,country:string,year:int,comm_code:string,flow:string," \
           "trade_usd:double>" in text


def test_top_n_limits_before_the_shuffle(spark, small):
    text = plan(D.largest_transactions_per_year(read_table(spark, small, "trade_records")))
    assert "WindowGroupLimit" in text
    assert text.count("WindowGroupLimit") >= 2  # a partial limit below the exchange, a final one above


def test_parse_runs_inside_whole_stage_codegen(spark, small):
    df = B.yearly_average_by_country(read_table(spark, small, "trade_lines"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text[text.index("Final Plan"):text.index("Initial Plan")]
    for operator in ("Generate inline", "Filter", "HashAggregate"):
        assert re.search(r"\*\(\d+\) " + operator, final), operator

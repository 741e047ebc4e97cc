"""The command-line entry runs a report and writes its output."""

from __future__ import annotations

import os

import pytest

from tradelens import cli


def test_every_report_is_available():
    jobs = cli.available_jobs()
    assert {"brazil_transaction_count", "median_value_by_country_year",
            "partitioned_trade_store", "custom_summary"} <= set(jobs)
    assert "table" not in jobs and len(jobs) == 76


def test_cli_writes_a_text_report(spark, small, tmp_path):
    out = str(tmp_path / "report")
    assert cli.main(["transactions_per_year", "--tables", small, "--output", out]) == 0
    assert any(name.startswith("part-") for name in os.listdir(out))


def test_cli_writes_parquet_for_plain_reports(spark, small, tmp_path):
    out = str(tmp_path / "counts")
    assert cli.main(["count_by_country", "--tables", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_reads_text_files_for_another_country(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    for i, price in enumerate((10, 20)):  # made-up lines
        (tmp_path / "landed" / f"{i}.csv").write_text(
            f"Chile;2015;1;x;Import;{price};1;kg;1;c\nBrazil;2015;1;x;Import;7;1;kg;1;c\n")
    out = str(tmp_path / "report")
    assert cli.main(["brazil_transaction_average", "--text", str(tmp_path / "landed"), "--country", "Chile",
                     "--output", out]) == 0
    assert [r.value for r in spark.read.text(out).collect()] == ["2015\t15.0"]


def test_cli_refuses_options_that_a_report_does_not_take(small):
    with pytest.raises(SystemExit):
        cli.main(["transactions_per_year", "--tables", small, "--country", "Chile"])


def test_cli_custom_summary_from_sql_expressions(spark, small, tmp_path):
    out = str(tmp_path / "summary")
    assert cli.main(["custom_summary", "--tables", small, "--output", out,
                     "--where", "n_fields = 10 AND price IS NOT NULL", "--key", "flow",
                     "--measure", "count(*) AS n", "--measure", "max(price) AS top"]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["flow", "n", "top"] and got.count() > 0


def test_cli_reads_another_layout(spark, tmp_path):
    (tmp_path / "a.txt").write_text("10|Chile|2014\n30|Chile|2014\n7|Peru|2014\n")  # made-up lines
    out = str(tmp_path / "report")
    assert cli.main(["brazil_transaction_average", "--text", str(tmp_path / "a.txt"), "--country", "Chile", "--sep", "|",
                     "--field", "price=1", "--field", "country=2", "--field", "year=3", "--output", out]) == 0
    assert [r.value for r in spark.read.text(out).collect()] == ["2014\t20.0"]

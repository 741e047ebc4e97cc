"""The text report sink: exact lines, byte order, file count, refusal to
overwrite, and the report jobs end to end."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tradelens.plans import line_reports as R
from tradelens.sources.reports import write_report
from tests.test_fixtures import CLEAN, COMMA, lines


def _files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def _text(path):
    out = []
    for name in _files(path):
        with open(name, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


def test_count_report_lines_in_byte_order(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("Z", 2), ("999", 3), ("2016", 4), ("", 5)],
                               "k string, n long")
    path = os.path.join(scratch, "out")
    write_report(df, path, "k", "n")
    assert len(_files(path)) == 1
    assert _text(path) == ["\t5", "2016\t4", "999\t3", "Z\t2", "a\t1"]


def test_report_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, n long")
    path = os.path.join(scratch, "out")
    write_report(df, path, "k", "n")
    with pytest.raises(Exception, match="already exists"):
        write_report(df, path, "k", "n")


def test_several_files_keep_each_key_once_and_global_order(spark, scratch):
    df = spark.createDataFrame([(str(i), i) for i in range(100)], "k string, n long")
    path = os.path.join(scratch, "out")
    write_report(df, path, "k", "n", n_files=4)
    text = _text(path)
    keys = [line.split("\t")[0] for line in text]
    assert len(_files(path)) <= 4 and sorted(keys) == keys and len(set(keys)) == 100


def test_number_notation(spark, scratch):
    df = spark.createDataFrame([("2016", 210.0), ("2017", 1e7)], "year string, avg_price double")
    path = os.path.join(scratch, "out")
    write_report(df, path, "year", "avg_price")
    assert _text(path) == ["2016\t210.0", "2017\t1.0E7"]


def test_min_max_job_text_and_read_back(spark, scratch, small):
    out = os.path.join(scratch, "mm")
    back = R.brazil_transaction_min_max_job(spark, small, output=out)
    (line,) = _text(out)
    label, text = line.split("\t")
    row = back.first()
    assert label == row.label == "Brazil_2016"
    assert text == f"Min: {row.min_price!r}, Max: {row.max_price!r}".replace("e+", "E")


def test_export_average_job_writes_one_sorted_file(spark, scratch, small):
    out = os.path.join(scratch, "avg")
    back = R.brazil_export_transaction_average_job(spark, small, output=out)
    assert len(_files(out)) == 1
    years = [line.split("\t")[0] for line in _text(out)]
    assert years == sorted(years, key=lambda y: y.encode("utf-8")) and len(years) == back.count() > 0


def test_comma_job_writes_nothing_when_a_line_is_bad(spark, scratch, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    bad = lines(spark, COMMA + ["6,2016,x,Chile,abc"]).selectExpr(
        "value", "'f.txt' AS file", "0L AS offset", "current_timestamp() AS landed_at")
    bad.write.parquet(str(tables / "trade_csv_lines.parquet"))
    out = os.path.join(scratch, "comma")
    with pytest.raises(Exception, match="malformed"):
        R.comma_layout_average_job(spark, str(tables), output=out)
    assert not os.path.exists(out)


def test_count_job_round_trip(spark, scratch, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    lines(spark, CLEAN).write.parquet(str(tables / "trade_lines.parquet"))
    back = R.transactions_per_year_job(spark, str(tables), output=os.path.join(scratch, "y"))
    assert sorted(tuple(r) for r in back.collect()) == [("2014", 1), ("2015", 2), ("2016", 5)]


def test_keys_with_tabs_and_carriage_returns_come_back_as_written(spark, scratch):
    from tradelens.sources import read_report_lines, write_report
    rows = [("2016\t7", 2), ("20\r16", 1), ("2017", 5)]  # made up
    path = f"{scratch}/report"
    write_report(spark.createDataFrame(rows, "year string, n long"), path, "year", "n")
    back = read_report_lines(spark, path, ["year", "n"]).collect()
    assert sorted((r.year, int(r.n)) for r in back) == sorted(rows)


def test_large_reports_are_written_by_several_tasks_in_key_order(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    try:
        counts = spark.range(20_000).select(F.col("id").cast("string").alias("category"), F.lit(1).alias("n"))
        write_report(counts, f"{scratch}/large", "category", "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    keys = [line.split("\t")[0] for f in _files(f"{scratch}/large") for line in open(f)]
    assert len(_files(f"{scratch}/large")) > 1 and keys == sorted(map(str, range(20_000)))

"""Reading landed text files and ordering report keys."""

from __future__ import annotations

from tradelens.plans import line_reports as R
from tradelens.sources import read_text_lines, sort_by_key


def test_text_files_with_mixed_line_ends(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up landed files: one with a byte-order mark and CRLF line ends,
    # one with LF and a trailing line without a break, one with CR only.
    (folder / "a.csv").write_bytes(b"\xef\xbb\xbfBrazil;2016;1;a;Export;100;1;u;1;live\r\n"
                                   b"Chile;2016;1;a;Export;7;1;u;1;live\r\n")
    (folder / "b.csv").write_bytes(b"BRAZIL;2015;1;a;Export;50;1;u;1;live\nBrazil;2016")
    (folder / "c.csv").write_bytes(b"Peru;2014\rPeru;2015\r")
    lines = read_text_lines(spark, str(folder))
    assert sorted(r.value for r in lines.collect()) == [
        "BRAZIL;2015;1;a;Export;50;1;u;1;live", "Brazil;2016",
        "Brazil;2016;1;a;Export;100;1;u;1;live", "Chile;2016;1;a;Export;7;1;u;1;live",
        "Peru;2014", "Peru;2015"]
    assert {r.file.rsplit("/", 1)[-1] for r in lines.collect()} == {"a.csv", "b.csv", "c.csv"}
    assert sorted(map(tuple, R.brazil_transaction_count(lines).collect())) == [("BRAZIL", 1), ("Brazil", 2)]
    assert sorted(map(tuple, R.brazil_transaction_average(lines).collect())) == [("2015", 50.0), ("2016", 100.0)]


def test_keys_sort_in_byte_order(spark):
    df = spark.createDataFrame([("a",), ("Z",), ("999",), ("2016",), ("É",), ("",)], "k string")
    assert [r.k for r in sort_by_key(df, "k").collect()] == ["", "2016", "999", "Z", "a", "É"]


def test_views_for_sql(spark, small):
    from tradelens.sources import register_views
    names = register_views(spark, small)
    assert {"parsed_trade_lines", "unique_trade_records", "trade_lines"} <= set(names)
    by_sql = spark.sql("SELECT year, count(*) AS n FROM parsed_trade_lines WHERE n_fields >= 2 GROUP BY year")
    assert sorted(map(tuple, by_sql.collect())) == sorted(
        map(tuple, R.transactions_per_year(spark.table("trade_lines")).collect()))
    assert spark.sql("SELECT count(*) - count(DISTINCT record_id) FROM unique_trade_records").first()[0] == 0

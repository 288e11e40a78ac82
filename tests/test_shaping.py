"""Column shaping and row selection on small rows built here."""

from __future__ import annotations

import datetime as dt

from trendlake.operators.shaping import (
    align_series,
    conform_columns,
    edge_rows,
    require_text,
    select_series,
    stamp_lineage,
    trailing_years,
)
from trendlake.sources.sinks import materialize_table, scan_table


def D(s):
    return dt.date.fromisoformat(s)


def test_align_series_fills_holes(spark):
    long = spark.createDataFrame(
        [(D("2024-01-01"), "A", 1), (D("2024-02-01"), "A", 2), (D("2024-02-01"), "B", 3), (D("2024-03-01"), "B", 4)],
        "date date, keyword string, interest long",
    )
    rows = sorted(tuple(r) for r in align_series(long, "date", "keyword", "interest", ["A", "B", "C"]).collect())
    assert rows == [(D("2024-01-01"), 1, None, None), (D("2024-02-01"), 2, 3, None), (D("2024-03-01"), None, 4, None)]


def test_trailing_years_anchored_on_data(spark):
    df = spark.createDataFrame([(D("2005-12-01"),), (D("2006-01-01"),), (D("2025-03-01"),)], "date date")
    assert sorted(r.date for r in trailing_years(df, "date", 20).collect()) == [D("2006-01-01"), D("2025-03-01")]
    keyed = spark.createDataFrame([("a", D("2005-12-01")), ("a", D("2025-03-01")), ("b", D("2001-01-01"))], "s string, date date")
    assert sorted((r.s, r.date) for r in trailing_years(keyed, "date", 20, ["s"]).collect()) == [
        ("a", D("2025-03-01")), ("b", D("2001-01-01"))]


def test_require_text_and_edges(spark):
    # made-up titles for the test
    df = spark.createDataFrame([(1, "a"), (2, ""), (3, None), (4, " "), (5, "a")], "i int, title string")
    assert [r.i for r in require_text(df).orderBy("i").collect()] == [1, 4, 5]
    assert [r.i for r in edge_rows(df, "i", n=2, last=True).orderBy("position").collect()] == [5, 4]


def test_conform_and_stamp(spark):
    df = spark.createDataFrame([(1, 2.0, 3)], "Date int, Close double, Volume int")
    out = conform_columns(df, {"Date": "date", "Close": "close"}, drop=["Volume", "Missing"])
    assert out.columns == ["date", "close"]
    stamped = stamp_lineage(out, "2024-07-01T07:00:00+07:00", ticker="BZ=F")
    assert stamped.collect()[0].ticker == "BZ=F" and stamped.columns[-2] == "extraction_at"


def test_select_series_range(spark):
    df = spark.createDataFrame([("X", D("2015-01-01")), ("X", D("2025-12-31")), ("Y", D("2020-01-01")), ("X", D("2026-01-01"))], "t string, date date")
    got = select_series(df, "t", ["X"], "2015-01-01", "2025-12-31").collect()
    assert sorted(r.date for r in got) == [D("2015-01-01"), D("2025-12-31")]


def test_materialize_and_scan(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    materialize_table(df, "gold_test.t1", str(tmp_path / "t1"))
    materialize_table(df.union(df), "gold_test.t1", str(tmp_path / "t1"))
    assert scan_table(spark, "gold_test.t1", ["v"]).count() == 2

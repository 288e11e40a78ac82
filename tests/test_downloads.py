"""Flattening of wide price downloads with two header lines; all values are made up."""

from __future__ import annotations

import datetime as dt

from trendlake.sources.downloads import flatten_downloads

LINES = [
    ("a", ["2024-01-02", "1.5", "", "NaN", "7", "x"]),
    ("a", ["2024-01-03 00:00:00", None, "2.5", "3", None, "1"]),
    ("a", ["2024-01-04", None, "", "NaN", None, "9"]),
    ("a", ["Date", "", "", "", "", ""]),
    ("a", ["Ticker", "B,1", "C", "B,1", "B,1", "C"]),
    ("a", ["Price", "Close", "Close", "Open", "Volume", "Adj Close"]),
    ("b", ["Price", "Volume", "Close"]),
    ("b", ["Ticker", "C", "C"]),
    ("b", ["2024-01-02", "12.0", "4"]),
]


def test_headers_are_flattened_per_download(spark):
    lines = spark.createDataFrame(LINES, "extraction_at string, cells array<string>")
    got = {tuple(r) for r in flatten_downloads(lines).collect()}
    second, third = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert got == {
        ("a", "B,1", second, None, None, None, 1.5, 7),
        ("a", "B,1", third, 3.0, None, None, None, None),
        ("a", "C", third, None, None, None, 2.5, None),
        ("b", "C", second, None, None, None, 4.0, 12),
    }


def test_no_lines_give_no_bars(spark):
    assert flatten_downloads(spark.createDataFrame([], "extraction_at string, cells array<string>")).count() == 0

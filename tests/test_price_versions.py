"""Versions of price bars read as of any instant equal the merge of what had landed by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.reference import canon_rows
from trendlake.operators.merge import PRICE_COLUMNS, merge_price_history, price_history_versions

NAN = float("nan")
#: (hour of the fetch, bar day, open, close, volume) of made-up fetches, in no order.
FETCHES = [
    (3, 1, 5.0, 5.5, 10), (1, 1, 5.0, 5.0, 10), (2, 1, 5.0, 5.0, 10), (4, 1, 5.0, 5.0, 10),  # changes and comes back
    (1, 2, None, None, None), (2, 2, None, NAN, None), (3, 2, NAN, None, None), (4, 2, NAN, NAN, None),
    (2, 3, 1.0, 2.0, 1), (2, 3, 1.0, 3.0, 1), (2, 3, 1.0, 3.0, 1), (2, 3, NAN, 3.0, 9),  # ties and a repeated row
]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [("T", dt.datetime(2024, 1, day), o, 9.0, 1.0, c, v, f"2024-02-01T0{hour}:00:00+00:00")
            for hour, day, o, c, v in FETCHES]
    return spark.createDataFrame(
        rows, "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume long, extraction_at string"
    )


def test_as_of_any_instant_equals_the_merge_until_then(bars):
    versions = price_history_versions(bars).cache()
    columns = ["ticker", "date", *PRICE_COLUMNS]
    for hour in range(1, 6):
        now = F.lit(f"2024-02-01T0{hour}:00:00+00:00").cast("timestamp")
        valid = versions.filter((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
        merged = merge_price_history(bars.filter(F.col("extraction_at").cast("timestamp") <= now))
        assert canon_rows(valid.select(columns).collect()) == canon_rows(merged.select(columns).collect())


def test_only_changes_open_a_version(bars):
    counts = {r.date.day: r["count"] for r in price_history_versions(bars).groupBy("date").count().collect()}
    assert counts == {1: 3, 2: 2, 3: 1}


def test_no_bars_give_no_versions(bars):
    assert price_history_versions(bars.limit(0)).count() == 0

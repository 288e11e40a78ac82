"""Payload decoders, dated snapshots and CSV round trips on rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from trendlake.sources.payloads import (
    decode_news,
    decode_pageviews,
    decode_price_pairs,
    pageview_rejects,
    price_pair_rejects,
)
from trendlake.sources.sinks import export_csv, read_csv, read_snapshot, write_snapshots

STAMP = "2024-07-01T07:00:00+07:00"


def test_pageview_bodies(spark):
    bodies = [
        (1, STAMP, "not json"),
        (2, STAMP, "{}"),
        (3, STAMP, '{"items":[]}'),
        (4, STAMP, '{"items":[{"article":"A","timestamp":"2024010100","views":5}'),
        (5, STAMP, '{"items":[{"article":"Électrique","timestamp":"2024010100","date":"20240102","views":7},'
                   '{"article":"B","timestamp":"2024020100","date":null,"views":null}]}'),
        (6, STAMP, None),
        (7, STAMP, '{"items":null}'),
    ]
    payloads = spark.createDataFrame(bodies, "payload_id long, extraction_at string, body string")
    rows = {(r.payload_id, r.item_index): r for r in decode_pageviews(payloads).collect()}
    assert set(rows) == {(5, 0), (5, 1)}
    assert rows[(5, 0)].date == "20240102" and rows[(5, 0)].article == "Électrique" and rows[(5, 0)].views == 7
    assert rows[(5, 1)].date == "2024020100" and rows[(5, 1)].views is None
    assert rows[(5, 0)].snapshot_date == dt.date(2024, 7, 1)
    reasons = {r.payload_id: r.reason for r in pageview_rejects(payloads).collect()}
    assert reasons == {1: "unparseable", 2: "no_items", 3: "empty_items", 4: "unparseable", 6: "unparseable",
                       7: "no_items"}


def test_price_pairs(spark):
    bodies = [
        (1, "s", STAMP, '{"data":[[-757382400000,1.17],[1704067200000,null]]}'),
        (2, "s", STAMP, "{}"),
        (3, "s", STAMP, '{"data":null}'),
        (4, "s", STAMP, '{"data":[]}'),
        (5, "s", STAMP, "truncated [["),
    ]
    payloads = spark.createDataFrame(bodies, "payload_id long, series string, extraction_at string, body string")
    rows = sorted(decode_price_pairs(payloads).collect(), key=lambda r: r.position)
    assert [(r.payload_id, r.position, r.date, r.price_usd) for r in rows] == [
        (1, 0, dt.datetime(1946, 1, 1), 1.17),
        (1, 1, dt.datetime(2024, 1, 1), None),
    ]
    assert sorted(r.payload_id for r in price_pair_rejects(payloads).collect()) == [2, 3, 5]


def test_news_records(spark):
    # made-up search results for the test
    body = ('[{"title":"a","date":"2024-01-01","media":"M","link":"l1"},{"title":""},{"title":null},'
            '{"title":" ","link":"l2"},{"title":"  \\"q\\", x\\ny  ","desc":"d"},{"date":"x"}]')
    payloads = spark.createDataFrame(
        [(1, "q", 1, STAMP, body), (2, "q", 1, STAMP, '{"title":"object, not array"}'),
         (3, "q", 1, STAMP, "<html>rate limited</html>"), (4, "q", 1, STAMP, "[]")],
        "payload_id long, query string, page int, extraction_at string, body string",
    )
    rows = sorted(decode_news(payloads).collect(), key=lambda r: r.position)
    assert [(r.payload_id, r.position, r.title) for r in rows] == [(1, 1, "a"), (1, 4, " "), (1, 5, '  "q", x\ny  ')]
    assert rows[2].desc == "d" and rows[0].link == "l1"


def test_snapshot_laws(spark, tmp_path):
    path = str(tmp_path / "bronze")
    schema = "ticker string, close double, extraction_at string"
    a = spark.createDataFrame([("X", 1.0, "2024-01-01T10:00:00+07:00")], schema)
    b1 = spark.createDataFrame([("X", 2.0, "2024-01-02T10:00:00+07:00"), ("Y", 3.0, "2024-01-02T11:00:00+07:00")], schema)
    b2 = spark.createDataFrame([("Z", 4.0, "2024-01-02T12:00:00-05:00")], schema)
    assert write_snapshots(a, path) == 1
    assert write_snapshots(b1, path) == 2
    assert write_snapshots(b2, path) == 1
    assert write_snapshots(b2.limit(0), path) == 0
    assert [r.ticker for r in read_snapshot(spark, path, "2024-01-01").collect()] == ["X"]
    assert [r.ticker for r in read_snapshot(spark, path, "2024-01-02").collect()] == ["Z"]
    with pytest.raises(Exception):
        read_snapshot(spark, path, "2023-12-31").collect()


def test_csv_round_trip(spark, tmp_path):
    # made-up titles with commas, quotes, newlines and outer blanks
    rows = [("SCRAP-001", '  "electric car", Ölpreis\nlive  ', None), ("SCRAP-002", "", "x,y")]
    schema = "scrapID string, title string, link string"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "news")
    assert export_csv(df, path) == 2
    back = sorted(read_csv(spark, path, schema).collect())
    assert [tuple(r) for r in back] == rows
    assert export_csv(df.limit(0), str(tmp_path / "empty")) == 0
    assert not os.path.exists(str(tmp_path / "empty"))


def test_hot_snapshot_date_is_written_by_several_tasks(spark, tmp_path):
    hot = [(f"T{i % 50}", float(i), "2024-01-02T10:00:00+07:00") for i in range(4000)]
    cold = [("X", float(i), f"2024-01-{d:02d}T10:00:00+07:00") for i, d in enumerate(range(3, 10))]
    df = spark.createDataFrame(hot + cold, "ticker string, close double, extraction_at string").repartition(4)
    path = str(tmp_path / "bronze")
    # a task's usual size would hold all of this small test data
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8k")
    try:
        assert write_snapshots(df, path) == 4007
    finally:
        spark.conf.set(key, before)
    hot_files = [f for f in os.listdir(os.path.join(path, "snapshot_date=2024-01-02")) if f.endswith(".parquet")]
    assert len(hot_files) > 1
    assert spark.read.parquet(path).count() == 4007

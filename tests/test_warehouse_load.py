"""The relational silver load: three tables replaced whole, each with its feed's snapshot date, or none at all."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from trendlake.plans.refresh import load_silver_to_warehouse

DAY_STAMP = "2024-07-01T07:00:00+07:00"
OLD_STAMP = "2024-06-01T07:00:00+07:00"


def _land(spark, folder, stamp):
    bars = spark.createDataFrame(
        [("XBR1=F", dt.datetime(2024, 6, 28), 1.0, 2.0, 0.5, 1.5, 10, stamp),
         ("XBR1=F", dt.datetime(2024, 6, 27), 1.0, 2.0, 0.5, float("nan"), 10, stamp)],
        "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume bigint, extraction_at string",
    )
    interest = spark.createDataFrame(
        [(k, "", dt.datetime(2024, 6, 1), 50, False, "2015-01-01 2024-07-01", stamp)
         for k in ("electric car", "EV charger")],
        "keyword string, geo string, date timestamp_ntz, interest bigint, isPartial boolean, timeframe string, extraction_at string",
    )
    body = ('{"items":[{"project":"en.encyclo","article":"Electric_car","granularity":"monthly",'
            '"timestamp":"2024060100","access":"all-access","agent":"all-agents","views":5},'
            '{"project":"en.encyclo","article":"Electric_car","granularity":"monthly",'
            '"timestamp":"2024130100","access":"all-access","agent":"all-agents","views":6}]}')
    payloads = spark.createDataFrame([(1, stamp, body)], "payload_id long, extraction_at string, body string")
    for name, df in (("price_bars", bars), ("interest_records", interest), ("pageview_payloads", payloads)):
        df.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_load_replaces_tables_and_fails_before_writing(spark, tmp_path):
    landed = str(tmp_path / "landed")
    _land(spark, landed, DAY_STAMP)
    _land(spark, landed, OLD_STAMP)
    root = str(tmp_path / "relational")
    counts = {r.table_name: r.row_count for r in load_silver_to_warehouse(spark, landed, root).collect()}
    assert counts == {"silver.oil_prices": 2, "silver.ev_google_trends": 4, "silver.ev_wiki_trends": 1}
    assert spark.table("silver.oil_prices").filter("close_price IS NULL").count() == 1
    with pytest.raises(ValueError, match="search interest.*2024-05-01"):
        load_silver_to_warehouse(spark, landed, root, price_day="2024-06-01", interest_day="2024-05-01")
    assert spark.table("silver.ev_google_trends").count() == 4
    assert spark.table("silver.oil_prices").agg({"extraction_at": "max"}).first()[0] == dt.datetime(2024, 7, 1)

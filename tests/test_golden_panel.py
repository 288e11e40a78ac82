"""The hand-worked monthly scenario: panel, spike events and rolling correlations.

The rows are invented for the test; the expected values follow from the rules
(rounding feeds forward, missing months disappear, "previous" means previous row).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from trendlake.plans.panel import (
    correlation_stats,
    event_impact,
    monthly_panel,
    panel_correlation_measures,
    panel_metrics,
)

KEYWORDS = ("Electric Vehicle", "Tesla", "Solid State Battery", "LFP Battery")
STAMP = dt.datetime(2024, 7, 1)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def golden(spark):
    prices = spark.createDataFrame(
        [
            ("BZ=F", d("2024-01-02"), 79.0), ("CL=F", d("2024-01-15"), 1.0), ("BZ=F", d("2024-01-31"), 81.0),
            ("BZ=F", d("2024-02-15"), 92.0), ("BZ=F", d("2024-03-15"), 78.2), ("BZ=F", d("2024-04-15"), 500.0),
            ("BZ=F", d("2024-05-15"), 89.92), ("BZ=F", d("2024-06-14"), 89.92), ("BZ=F", d("2024-06-17"), None),
        ],
        "ticker string, date date, close double",
    )
    wide = [
        ("2024-01-01", 40, 60, 0, 5), ("2024-02-01", 50, 60, 0, 5), ("2024-03-01", 45, 66, 2, 5),
        ("2024-04-01", 99, 99, 99, 99), ("2024-05-01", 45, None, 3, 5), ("2024-06-01", 36, 70, 0, 5),
    ]
    interest = spark.createDataFrame(
        [(k, "", d(day), v) for day, *vals in wide for k, v in zip(KEYWORDS, vals)],
        "keyword string, geo string, date date, interest bigint",
    )
    views = spark.createDataFrame(
        [
            ("en.encyclo", "Electric_vehicle", "all-access", "all-agents", "monthly", d(day), v)
            for day, v in [("2024-01-01", 100000), ("2024-02-01", 114996), ("2024-03-01", 138049),
                           ("2024-05-01", 138049), ("2024-06-01", 90000)]
        ],
        "project string, article string, access string, agent string, granularity string, date date, views bigint",
    )
    panel = monthly_panel(spark, prices, interest, views, ticker="BZ=F", keywords=KEYWORDS, article="Electric_vehicle")
    return panel


def test_panel_rows(golden):
    rows = golden.orderBy("month").collect()
    assert [r.month for r in rows] == [d("2024-01-01"), d("2024-02-01"), d("2024-03-01"), d("2024-05-01"), d("2024-06-01")]
    got = [(str(r.oil_avg_usd), str(r.oil_min_usd), str(r.oil_max_usd), str(r.google_interest_all),
            r.wiki_views_total, str(r.oil_normalized), str(r.wiki_normalized)) for r in rows]
    assert got == [
        ("80.00", "79.00", "81.00", "26.25", 100000, "13.04", "20.81"),
        ("92.00", "92.00", "92.00", "28.75", 114996, "100.00", "52.02"),
        ("78.20", "78.20", "78.20", "29.50", 138049, "0.00", "100.00"),
        ("89.92", "89.92", "89.92", "17.67", 138049, "84.93", "100.00"),
        ("89.92", "89.92", "89.92", "27.75", 90000, "84.93", "0.00"),
    ]
    assert rows[0].month_name == "January  " and rows[0].quarter == 1 and rows[0].year == 2024
    assert rows[3].google_tesla is None
    assert rows[0].wiki_views_avg_daily == Decimal("100000.00")


def test_events(golden):
    events = event_impact(golden, panel_metrics(KEYWORDS)).collect()
    got = [(str(r.month), r.metric, str(r.current_value), str(r.prev_value), str(r.pct_change), r.event_type, r.event_label)
           for r in events]
    assert got == [
        ("2024-02-01", "google_electric_vehicle", "50.00", "40.00", "25.00", "spike_up", "Google_electric_vehicle ▲ 25.0% vs bulan lalu"),
        ("2024-02-01", "oil_price", "92.00", "80.00", "15.00", "spike_up", "Oil_price ▲ 15.0% vs bulan lalu"),
        ("2024-02-01", "wiki_views", "114996.00", "100000.00", "15.00", "spike_up", "Wiki_views ▲ 15.0% vs bulan lalu"),
        ("2024-03-01", "oil_price", "78.20", "92.00", "-15.00", "spike_down", "Oil_price ▼ 15.0% vs bulan lalu"),
        ("2024-03-01", "wiki_views", "138049.00", "114996.00", "20.05", "spike_up", "Wiki_views ▲ 20.1% vs bulan lalu"),
        ("2024-05-01", "google_all", "17.67", "29.50", "-40.10", "spike_down", "Google_all ▼ 40.1% vs bulan lalu"),
        ("2024-05-01", "google_solid_state_battery", "3.00", "2.00", "50.00", "spike_up", "Google_solid_state_battery ▲ 50.0% vs bulan lalu"),
        ("2024-06-01", "google_all", "27.75", "17.67", "57.05", "spike_up", "Google_all ▲ 57.1% vs bulan lalu"),
        ("2024-06-01", "google_electric_vehicle", "36.00", "45.00", "-20.00", "spike_down", "Google_electric_vehicle ▼ 20.0% vs bulan lalu"),
        ("2024-06-01", "google_solid_state_battery", "0.00", "3.00", "-100.00", "spike_down", "Google_solid_state_battery ▼ 100.0% vs bulan lalu"),
        ("2024-06-01", "wiki_views", "90000.00", "138049.00", "-34.81", "spike_down", "Wiki_views ▼ 34.8% vs bulan lalu"),
    ]


def _fmt(v):
    return "NULL" if v is None else str(v)


def test_correlations(golden):
    measures = panel_correlation_measures(KEYWORDS)
    rows = correlation_stats(golden, "oil_avg_usd", measures).collect()
    assert len(rows) == 15
    cols = list(measures.values())
    got = {(str(r.month), r.window_months): [_fmt(r[c]) for c in cols] for r in rows}
    # columns: google_all, electric_vehicle, tesla, solid_state_battery, lfp_battery, wiki
    expected = {
        ("2024-01-01", 3): ["NULL"] * 6,
        ("2024-02-01", 3): ["1.0000", "1.0000", "NULL", "NULL", "NULL", "1.0000"],
        ("2024-03-01", 3): ["0.1802", "0.7998", "-0.6003", "-0.6003", "NULL", "-0.2396"],
        ("2024-05-01", 3): ["-0.4259", "0.6161", "-1.0000", "-0.3244", "NULL", "-0.6161"],
        ("2024-05-01", 6): ["-0.4135", "0.7060", "-0.6003", "0.0323", "NULL", "0.0790"],
        ("2024-06-01", 3): ["-0.6140", "-0.5000", "1.0000", "-0.1890", "NULL", "-0.5000"],
        ("2024-06-01", 6): ["-0.3100", "0.1809", "0.0777", "-0.1073", "NULL", "-0.1747"],
    }
    for key, vals in expected.items():
        assert got[key] == vals, key
    for month in ("2024-01-01", "2024-02-01", "2024-03-01", "2024-05-01", "2024-06-01"):
        assert got[(month, 12)] == got[(month, 6)]

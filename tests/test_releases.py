"""First releases against the panel itself, worked out anew for every moment of a made-up history."""

from __future__ import annotations

import datetime as dt
import random

from trendlake.operators.merge import (
    interest_fetch_versions,
    latest_interest_fetch,
    merge_pageviews,
    merge_price_history,
    pageview_versions,
    price_history_versions,
)
from trendlake.plans.histories import VIEW_SERIES, view_series
from trendlake.plans.releases import panel_first_release
from trendlake.plans.topics import monthly_panel_by_topic

MOMENTS = 9
MONTHS = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]


def _stamp(t, zone=0):
    """The same instant, written with different offsets."""
    return (dt.datetime(2024, 5, 1 + t, 3) + dt.timedelta(hours=zone)).isoformat() + f"+{zone:02}:00"


def _history(rng):
    bars, records, items = [], [], []
    for t in range(MOMENTS):
        zone = rng.choice([0, 7])
        for ticker in "TU":
            for month in rng.sample(MONTHS, rng.choice([0, 1, 2])):
                for day in rng.sample(range(3), 2):
                    close = rng.choice([None, float("nan"), rng.randint(1, 999) / 100])
                    bars.append((ticker, month + dt.timedelta(day), None, None, None, close, 1, _stamp(t, zone)))
        for keyword in ("k", "l"):
            if rng.random() < 0.6:  # a fetch that may lack months the last one had
                for month in rng.sample(MONTHS, rng.choice([1, 2, 3])):
                    records.append((keyword, "", month, rng.choice([None, rng.randint(0, 100)]), False, "2015-01-01 2024-05-01", _stamp(t, zone)))
        for article in "AB":
            for month in rng.sample(MONTHS, rng.choice([0, 1])):
                items.append((*VIEW_SERIES.values(), article, month.date(), rng.choice([None, rng.randint(0, 50)]), _stamp(t, zone), t, len(items)))
    return bars, records, items


def test_equals_the_panel_of_every_moment(spark):
    rng = random.Random(11)
    topics = spark.createDataFrame(
        [(1, "T", ["k", "l"], "A", None), (2, "T", ["l"], "B", ""), (3, "U", ["k"], "A", ""), (4, "U", ["k"], None, "")],
        "topic_id long, ticker string, keywords array<string>, article string, geo string",
    )
    bars, records, items = _history(rng)
    schemas = (
        "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume long, extraction_at string",
        "keyword string, geo string, date timestamp_ntz, interest long, isPartial boolean, timeframe string, extraction_at string",
        ", ".join(f"{c} string" for c in VIEW_SERIES) + ", article string, day date, views long, extraction_at string, payload_id long, item_index int",
    )
    bars, records, items = (spark.createDataFrame(rows * 2, schema) for rows, schema in zip((bars, records, items), schemas))
    want, today = {}, {}
    for t in range(MOMENTS):
        known = [df.filter(f"cast(extraction_at as timestamp) <= cast('{_stamp(t)}' as timestamp)") for df in (bars, records, items)]
        panel = monthly_panel_by_topic(spark, topics, merge_price_history(known[0]), latest_interest_fetch(known[1]), merge_pageviews(known[2]))
        today = {(r.topic_id, r.month): (r.oil_avg_usd, r.interest_all, r.wiki_views_total) for r in panel.collect()}
        for key, figures in today.items():
            want.setdefault(key, (t, *figures))
    got = panel_first_release(
        spark, topics, price_history_versions(bars), interest_fetch_versions(records), view_series(pageview_versions(items))
    ).selectExpr("*", "day(released_at) - 1 as t").collect()
    assert len(got) == len(want) > 5 and set(want) - set(today), "the made-up history should lose a month"
    assert {(r.topic_id, r.month): (r.t, *r[3:6]) for r in got} == want
    assert {(r.topic_id, r.month): tuple(r[6:9]) for r in got} == {k: today.get(k, (None, None, None)) for k in want}

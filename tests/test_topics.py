"""Per-topic analytics on a few made-up topics, against plain Python and hand-worked values."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from trendlake.plans.histories import VIEW_SERIES
from trendlake.plans.topics import (
    count_by_finders,
    dashboard_feed,
    interest_on_price_regression,
    joint_spikes,
    lead_lag_correlation,
    links_once,
    spike_news_context,
    topic_coverage,
    topic_news_counts,
)

PRICES = [10.0, 25.0, 15.0, 40.0, 35.0]
INTEREST = {"k1": [1, 9, 4, 7, 2], "k2": [3, 5, 4, 1, 8]}


def _month(m):
    return dt.date(2024, m + 1, 1)


@pytest.fixture(scope="module")
def topics(spark):
    rows = [
        (1, "T", ["k1", "k2", "k1", None], "A", None),
        (2, "T", ["k2", "k1"], None, ""),
        (3, "U", [], "B", ""),
        (4, "U", ["k1"], "A", "DE"),
    ]
    return spark.createDataFrame(rows, "topic_id long, ticker string, keywords array<string>, article string, geo string")


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([("T", _month(m), p) for m, p in enumerate(PRICES)], "ticker string, date date, close double")


@pytest.fixture(scope="module")
def interest(spark):
    rows = [(k, "", _month(m), v) for k, values in INTEREST.items() for m, v in enumerate(values)]
    return spark.createDataFrame(rows, "keyword string, geo string, date date, interest long")


def test_lead_lag_pairs_price_with_shifted_interest(topics, prices, interest):
    mean = [(a + b) / 2 for a, b in zip(*INTEREST.values())]
    got = {(r.topic_id, r.lag_months): r for r in lead_lag_correlation(topics, prices, interest).collect()}
    assert len(got) == 4 * 13
    for lag in range(-6, 7):
        pairs = [(p, mean[m + lag]) for m, p in enumerate(PRICES) if 0 <= m + lag < len(mean)]
        for topic in (1, 2):
            assert got[topic, lag].pairs == len(pairs)
            if len(pairs) >= 3:
                assert float(got[topic, lag].corr) == pytest.approx(statistics.correlation(*zip(*pairs)), abs=1e-4)
        assert got[3, lag].pairs == 0 and got[4, lag].corr is None


def test_coverage_counts_what_each_topic_has(spark, topics, prices, interest):
    names = list(VIEW_SERIES)
    rows = [("A", _month(m), 5, *VIEW_SERIES.values()) for m in range(3)] + [("A", _month(3), 5, *["other"] * len(names))]
    views = spark.createDataFrame(rows, ["article", "date", "views", *names])
    got = {r.topic_id: tuple(r)[1:] for r in topic_coverage(topics, prices, interest, views).collect()}
    assert got == {1: (5, 2, 2, 3), 2: (5, 2, 2, 0), 3: (0, 0, 0, 0), 4: (0, 1, 0, 3)}


def test_news_links_shared_by_keywords_count_once(spark, topics):
    january, february = "2024-01-31T23:00:00-05:00", "2024-02-01T01:00:00+07:00"
    rows = [("k1", january, "x"), ("k1", january, "x"), ("k2", january, "x"), ("k2", january, "y"), ("k1", february, None), ("other", january, "z")]
    records = spark.createDataFrame(rows, "query string, extraction_at string, link string")
    got = {(r.topic_id, r.month): (r.records, r.distinct_links) for r in topic_news_counts(topics, records).collect()}
    both = {(t, _month(m)): n for t in (1, 2) for m, n in ((0, (4, 2)), (1, (1, 0)))}
    assert got == both | {(4, _month(0)): (2, 1), (4, _month(1)): (1, 0)}


def test_links_are_counted_before_they_meet_topics(spark):
    rows = [(q, _month(0), f"{q}{i}") for q in ("k1", "k2") for i in range(50)]
    rows += [(q, _month(0), f"shared{i}") for q in ("k1", "k2") for i in range(5)] + [("k1", _month(0), None)] * 2
    found = count_by_finders(spark.createDataFrame(rows, "query string, month date, link string"))
    groups = sorted((r.query, r.records, r.links) for r in found.collect())
    assert groups == [("k1", 5, 5), ("k1", 52, 50), ("k2", 5, 5), ("k2", 50, 50)]
    both = links_once(found.selectExpr("array('k1', 'k2') AS tracked", "*")).first()
    assert (both.records, both.links) == (112, 105)


def test_regression_line_and_fit(spark):
    points = [(1.0, 3.0), (2.0, 5.0), (4.0, 8.0), (None, 9.0)]
    rows = [(1, x, y) for x, y in points] + [(2, 5.0, 1.0), (2, 5.0, 2.0)]
    panel = spark.createDataFrame(rows, "topic_id long, oil_avg_usd double, interest_all double")
    panel = panel.selectExpr("topic_id", "cast(oil_avg_usd as decimal(18,2)) oil_avg_usd", "cast(interest_all as decimal(18,2)) interest_all")
    got = {r.topic_id: r for r in interest_on_price_regression(panel).collect()}
    x, y = zip(*points[:3])
    line = statistics.linear_regression(x, y)
    assert (got[1].n, got[1].slope, got[1].intercept) == (3, pytest.approx(line.slope), pytest.approx(line.intercept))
    assert got[1].r2 == pytest.approx(statistics.correlation(x, y) ** 2)
    assert got[2].n == 2 and got[2].slope is None and got[2].r2 is None  # one price only: no line


def test_joint_spikes_need_both_measures(spark):
    rows = [
        (1, _month(0), "oil_price", 20.0, "spike"), (1, _month(0), "google_all", 30.0, "spike"), (1, _month(0), "wiki_views", 50.0, "spike"),
        (1, _month(1), "oil_price", 20.0, "spike"), (2, _month(1), "google_all", -30.0, "drop"),
        (2, _month(2), "google_all", -30.0, "drop"), (2, _month(2), "oil_price", 16.0, "spike"),
    ]
    events = spark.createDataFrame(rows, "topic_id long, month date, metric string, pct_change double, event_type string")
    assert sorted(map(tuple, joint_spikes(events).collect())) == [(1, _month(0), 20.0, 30.0, True), (2, _month(2), 16.0, -30.0, False)]


def test_spikes_meet_the_news_of_their_month(spark, topics):
    events = spark.createDataFrame(
        [(1, _month(0), "oil_price", 20.0, "up"), (1, _month(0), "wiki_views", -20.0, "down"),
         (1, _month(1), "oil_price", 30.0, "up"), (3, _month(0), "oil_price", 20.0, "up")],
        "topic_id long, month date, metric string, pct_change double, event_label string",
    )
    stamp = "2024-02-01T01:00:00+07:00"
    # made-up records: payload, position, query, title, date, media, link
    news = [
        (1, 1, "k1", "later", "2024-01-20", "M", "l1"), (2, 2, "k2", "first", "05/01/2024", "N", "l2"),
        (2, 3, "k2", "same day", "2024-01-05", "n", "l2"), (3, 1, "k1", "no link", "2024-01-31", None, None),
        (3, 2, "K1", "another query", "2024-01-01", "M", "l9"), (3, 3, "k1", "undated", "soon", "M", "l8"),
        (3, 4, "k1", "yesterday", "1 days ago", "M", "l1"),
    ]
    records = spark.createDataFrame(
        [(*n, stamp) for n in news],
        "payload_id long, position int, query string, title string, date string, media string, link string, extraction_at string",
    )
    got = {(r.topic_id, r.month, r.metric): (r.links, r.media, r.headline) for r in spike_news_context(topics, events, records).collect()}
    assert got == {
        (1, _month(0), "oil_price"): (2, 3, "first"), (1, _month(0), "wiki_views"): (2, 3, "first"),
        (1, _month(1), "oil_price"): (0, 0, None), (3, _month(0), "oil_price"): (0, 0, None),
    }


def test_dashboard_keeps_every_panel_row_once(spark):
    named = spark.createDataFrame([(1, "one"), (2, "no panel")], "topic_id long, topic_name string")
    panel = spark.createDataFrame(
        [(1, _month(m), 1.0 * m, 2.0, None) for m in range(3)],
        "topic_id long, month date, oil_normalized double, wiki_normalized double, interest_all double",
    )
    rolling = spark.createDataFrame(
        [(1, _month(m), w, w / 100, None) for m in range(3) for w in (3, 12)],
        "topic_id long, month date, window_months int, corr_oil_vs_interest double, corr_oil_vs_wiki double",
    )
    events = spark.createDataFrame(
        [(1, _month(1), "wiki_views", "b"), (1, _month(1), "google_all", "z"), (1, _month(2), "oil_price", "a")],
        "topic_id long, month date, metric string, event_label string",
    )
    rows = dashboard_feed(named, panel, rolling, events).orderBy("month").collect()
    assert [r.annotations for r in rows] == [[], ["z", "b"], ["a"]]
    assert {(r.topic_name, r.corr_interest, r.corr_wiki) for r in rows} == {("one", 0.12, None)}

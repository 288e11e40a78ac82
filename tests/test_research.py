"""Research jobs and payload fields against plain Python on small made-up series and bodies."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from trendlake.operators.causality import causality, f_tail
from trendlake.operators.medians import count_mean_median
from trendlake.plans.research import impact_of_price_spikes, price_interest_causality
from trendlake.sources.fields import body_fields, payload_fields


def _month(m):
    return dt.date(2015 + m // 12, m % 12 + 1, 1)


def test_f_tail_equals_known_quantiles():
    # 5 and 1 percent points of the F distribution
    for f, d1, d2, p in ((3.0984, 3, 20, 0.05), (4.9382, 3, 20, 0.01), (215.7073, 3, 1, 0.05), (2.6955, 3, 100, 0.05)):
        assert f_tail(f, d1, d2) == pytest.approx(p, rel=2e-4)
    assert f_tail(0.0, 3, 9) == 1
    assert 0 < f_tail(5000.0, 3, 90) < 1e-60


def test_causality_equals_two_least_squares_fits():
    rng = random.Random(3)
    for _ in range(5):
        x = {m: rng.randint(1, 900) for m in range(60) if rng.random() < 0.97}
        y = {m: rng.randint(1, 90) + x.get(m - 2, 5) // 9 for m in range(60)}
        months = [m for m in y if all(m - k in y and m - k in x for k in (1, 2, 3))]
        own = np.array([[1, *(y[m - k] for k in (1, 2, 3))] for m in months], float)
        both = np.hstack([own, [[x[m - k] for k in (1, 2, 3)] for m in months]])
        target = np.array([y[m] for m in months], float)
        r0, r1 = (float(np.linalg.lstsq(a, target)[1][0]) for a in (own, both))
        n, f, p = causality(y, x)
        assert n == len(months) and f == pytest.approx((r0 - r1) / 3 / (r1 / (n - 7))) and 0 <= p <= 1


def test_causality_needs_months_that_vary():
    line = {m: m for m in range(30)}
    noise = {m: m * m * 7919 % 101 for m in range(30)}
    assert causality(noise, dict.fromkeys(range(30), 4)) == (27, None, None)  # a constant driver
    assert causality(line, noise) == (27, None, None)  # past values of a line are dependent
    assert causality(noise, {m: noise[m] for m in range(9)})[0] == 7
    assert causality(noise, {m: noise[m] for m in range(9)})[1] is None


def test_every_topic_has_both_directions(spark):
    topics = spark.createDataFrame(
        [(1, "T", ["k"], "A", None), (2, "none", [], None, "")],
        "topic_id long, ticker string, keywords array<string>, article string, geo string",
    )
    rng = random.Random(1)
    p, i = ([rng.randint(1, 99) for _ in range(30)] for _ in range(2))
    prices = spark.createDataFrame([("T", _month(m), v / 4) for m, v in enumerate(p)], "ticker string, date date, close double")
    interest = spark.createDataFrame([("k", "", _month(m), v) for m, v in enumerate(i)], "keyword string, geo string, date date, interest long")
    got = {(r.topic_id, r.direction): (r.n, r.f_stat, r.p_value) for r in price_interest_causality(topics, prices, interest).collect()}
    p, i = (dict(enumerate(v)) for v in (p, i))
    assert got[1, "price_to_interest"] == pytest.approx(causality(i, p))
    assert got[1, "interest_to_price"] == pytest.approx(causality({m: 25 * v for m, v in p.items()}, i))
    assert got[2, "price_to_interest"] == got[2, "interest_to_price"] == (0, None, None) and len(got) == 4


def test_medians_are_exact(spark):
    rng = random.Random(8)
    groups = {
        "one": [4.0], "two": [1.0, 2.0], "ties": [0.0] * 5000 + [1.0] * 4999, "halves": [0.0] * 500 + [3.0] * 500,
        "many": [rng.gauss(0, 5) for _ in range(60_000)], "some": [rng.random() for _ in range(777)],
    }
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]] + [("nothing", None)], "k string, v double")
    got = {r.k: (r["count"], r.median) for r in count_mean_median(rows, ["k"], "v").collect()}
    assert got == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_impact_equals_a_plain_search(spark):
    rng = random.Random(5)
    panel = {
        (t, m): (Decimal(rng.randint(0, 9)), rng.choice([None, 0, 5, 8])) for t in (1, 2, 3) for m in range(30) if rng.random() < 0.8
    }
    events = {(t, m): rng.choice(["spike_up", "spike_down"]) for t, m in panel if rng.random() < 0.3 and t != 3}
    want = defaultdict(list)
    for t, m in panel:
        for k in range(7):
            for i, metric in enumerate(("google_all", "wiki_views")):
                before, after = (panel.get((t, n), (None, None))[i] for n in (m - 1, m + k))
                if before and after is not None:
                    want[events.get((t, m), "none"), metric, k].append(float(after - before) / float(before) * 100)
    frame = spark.createDataFrame([(t, _month(m), *v) for (t, m), v in panel.items()], "topic_id long, month date, interest_all decimal(18,2), wiki_views_total long")
    spikes = spark.createDataFrame(
        [(t, _month(m), "oil_price", e) for (t, m), e in events.items()] + [(3, _month(1), "wiki_views", "spike_up")],
        "topic_id long, month date, metric string, event_type string",
    )
    rows = impact_of_price_spikes(frame, spikes).collect()
    assert len(rows) == 42
    for r in rows:
        found = want[r.event_type, r.metric, r.months_after]
        assert r.changes == len(found)
        assert r.mean_change == (pytest.approx(statistics.mean(found)) if found else None)
        assert r.median_change == (pytest.approx(statistics.median(found)) if found else None)


def test_impact_works_out_changes_once_and_counts_repeated_months(spark):
    rows = [(t, _month(m), Decimal(m + 1), None) for t in (1, 1, 2, None) for m in range(3)]  # topic 1 comes twice
    panel = spark.createDataFrame(rows, "topic_id long, month date, interest_all decimal(18,2), wiki_views_total long")
    spikes = spark.createDataFrame(
        [(1, _month(1), "oil_price", "spike_up"), (1, _month(1), "oil_price", "spike_up"), (None, _month(1), "oil_price", "spike_up")],
        "topic_id long, month date, metric string, event_type string",
    )
    impact = impact_of_price_spikes(panel, spikes)
    assert "interest_all" not in impact._jdf.queryExecution().optimizedPlan().toString()  # the median reads stored changes
    got = {(r.event_type, r.months_after): (r.changes, r.mean_change) for r in impact.collect() if r.metric == "google_all" and r.changes}
    # A month later starts from 1: topic 1 has two rows with two spikes each; topics 2 and none have no spike.
    assert got == {("spike_up", 0): (4, 100), ("spike_up", 1): (4, 200), ("none", 0): (6, pytest.approx(200 / 3)), ("none", 1): (2, 200)}


def test_impact_of_no_spikes_has_all_rows(spark):
    panel = spark.createDataFrame([], "topic_id long, month date, interest_all decimal(18,2), wiki_views_total long")
    events = spark.createDataFrame([], "topic_id long, month date, metric string, event_type string")
    rows = impact_of_price_spikes(panel, events).collect()
    assert len(rows) == 42 and all((r.changes, r.mean_change, r.median_change) == (0, None, None) for r in rows)


def test_fields_of_bodies():
    assert body_fields('{"a": [1, 2.5, {"b": null}], "a": "x", "C d": true}') == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "number"), ("$.a[]", "object"), ("$.a[].b", "null"), ("$.a", "string"), ("$.C d", "boolean"),
    }
    assert body_fields(json.dumps({"é\n": 1})) == {("$", "object"), ("$.é\n", "number")}
    assert body_fields(" 7 ") == {("$", "number")} and body_fields("[" + "9" * 5000 + "]") == {("$", "array"), ("$[]", "number")}
    for broken in (None, "", "not json", '{"a": 1', "{} {}", "[NaN]", "{'a': 1}", "[1,]", "[" * 200_000):
        assert body_fields(broken) == {("$", "invalid")}


def test_fields_are_counted_once_a_payload(spark):
    rows = [('[{"t": 1}, {"t": 2}]', "2024-01-02T00:00:00+07:00"), ('[{"t": 1}]', "2023-05-01T00:00:00+00:00"), (None, "2024-01-01T00:00:00+00:00"),
            ('[{"t": "\\ud800"}, {"\\ud800": 1}]', "2024-03-01T00:00:00+00:00")]
    got = {(r.path, r.json_type): (r.payloads, str(r.first_seen), str(r.last_seen)) for r in payload_fields(spark.createDataFrame(rows, "body string, extraction_at string")).collect()}
    assert got == {
        ("$", "array"): (3, "2023-05-01", "2024-03-01"), ("$[]", "object"): (3, "2023-05-01", "2024-03-01"),
        ("$[].t", "number"): (2, "2023-05-01", "2024-01-02"), ("$[].t", "string"): (1, "2024-03-01", "2024-03-01"),
        ("$[].?", "number"): (1, "2024-03-01", "2024-03-01"), ("$", "invalid"): (1, "2024-01-01", "2024-01-01"),
    }

"""The closest monthly series against a plain-Python search over all pairs of made-up series."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np

from trendlake.operators import tracking
from trendlake.operators.tracking import closest_series, monthly_series


def _rows(series):
    return [(name, dt.date(2000 + m // 12, m % 12 + 1, 1), float(v)) for name, s in series.items() for m, v in s.items()]


def _expected(series, candidates, k, min_months):
    out = set()
    for name, s in series.items():
        found = []
        for other, o in candidates.items():
            both = sorted(s.keys() & o.keys())
            x, y = [s[m] for m in both], [o[m] for m in both]
            if len(both) >= min_months and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((other, len(both), round(statistics.correlation(x, y), 4)))
        found.sort(key=lambda f: (-abs(f[2]), f[0]))
        out |= {(name, rank, *f) for rank, f in enumerate(found[:k], 1)}
    return out


def test_equals_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(tracking, "BLOCK_SERIES", 5)  # several blocks on both sides
    rng = random.Random(4)

    def some(n, name):
        return {f"{name}{i}": {m: rng.randint(0, 50) for m in range(40) if rng.random() < 0.7} for i in range(n)}

    series, candidates = some(7, "t"), some(12, "k")
    candidates["copy"] = dict(candidates["k3"])  # a tie for every series
    candidates["flat"] = {m: 5 for m in range(40)}
    candidates["flat where others are"] = {m: 0 if m < 40 else m for m in range(60)}
    candidates["short"] = {m: m for m in range(5)}
    frames = [
        monthly_series(spark.createDataFrame(_rows(s), "id string, month date, v double"), "id", "v", 20)
        for s in (series, candidates)
    ]
    got = {(r.name, r.rank, r.candidate, r.months, float(r.corr)) for r in closest_series(*frames, k=4, min_months=20).collect()}
    assert got == _expected(series, candidates, 4, 20)


def test_no_series_give_no_rows(spark):
    empty = monthly_series(spark.createDataFrame([], "id string, month date, v double"), "id", "v", 2)
    assert closest_series(empty, empty).count() == 0


def test_screen_keeps_every_winner_and_drops_most_pairs():
    rng = np.random.default_rng(4)
    some, others = (np.round(np.cumsum(rng.normal(size=(n, 90)), axis=1), 2) for n in (6, 400))
    others[1], others[2] = -2 * others[0], others[0]  # equal up to rounding
    others[3], others[4] = others[0] * 1e200, others[0] + 1e12  # sums of squares overflow, or cancel out
    others[5, :60] = 7  # constant over most months
    for side in (some, others):
        side[rng.random(side.shape) < 0.3] = np.nan
    others[6, 10:] = np.nan  # too short
    flags = tracking.near_closest(some, others, 10, 24)
    assert not flags[:, 6].any() and flags.mean() < 0.1
    for one, near in zip(some, flags):
        with np.errstate(over="ignore"):
            r, months = tracking.correlations(one, others)
        parts = np.where((months >= 24) & ~np.isnan(r), np.floor(np.abs(r) * 10_000 + 0.5), -1)
        assert near[np.argsort(-parts, kind="stable")[:10]].all()

"""Reports over landed price bars against plain Python on small invented fetches."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from trendlake.operators.merge import merge_price_history
from trendlake.plans import prices

ZONES = ("+07:00", "+00:00", "-05:00")
SCHEMA = "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume long, extraction_at string"


@pytest.fixture(scope="module")
def landed(spark):
    """Overlapping fetches with revised, missing and NaN closes, repeated rows and stamps that tie as instants."""
    rng = random.Random(12)
    rows = []
    for ticker in ("AA", "BB", "CC"):
        for _ in range(12):
            start = dt.datetime(2024, 1, 1) + dt.timedelta(rng.randint(0, 60))
            stamp = f"{(start + dt.timedelta(rng.choice((9, 29, 31, 40)))).date()}T0{rng.randint(0, 2)}:00:00{rng.choice(ZONES)}"
            for day in range(8):
                close = rng.choice((10.0, 10.5, 11.0, None, math.nan))
                rows.append((ticker, start + dt.timedelta(day), 1.0, 2.0, 0.5, close, 3, stamp))
    rows += rows[:5]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache(), rows


def _known(close):
    return None if close is None or math.isnan(close) else close


def _instant(stamp):
    return dt.datetime.fromisoformat(stamp)


def _by_bar(rows):
    bars = defaultdict(list)
    for r in rows:
        bars[r[0], r[1].date()].append((_instant(r[7]), _known(r[5]), r[7]))
    return bars


def _rank(fetch):
    """Later instants first, then the larger close, a missing one lowest."""
    return fetch[0], fetch[1] is not None, fetch[1] or 0


def test_revisions(landed):
    bars, rows = landed
    want = set()
    for key, fetches in _by_bar(rows).items():
        known = [f for f in fetches if f[1] is not None]
        closes = {f[1] for f in known}
        if len(closes) > 1:
            want.add((*key, len(closes), min(known)[1], max(known)[1], min(closes), max(closes)))
    assert want and {tuple(r) for r in prices.price_revisions(bars).collect()} == want


def test_bars_that_landed_late(landed):
    bars, rows = landed
    want = {}
    for (ticker, day), fetches in _by_bar(rows).items():
        at = min(f[0] for f in fetches)
        lag = min((dt.date.fromisoformat(f[2][:10]) - day).days for f in fetches if f[0] == at)
        if lag > 30:
            want[ticker, day] = lag
    got = {(r.ticker, r.date): r.lag_days for r in prices.backfilled_bars(bars).collect()}
    assert want and got == want


def test_profile_of_extracts(landed):
    bars, rows = landed
    days = defaultdict(list)
    for r in rows:
        days[r[0], dt.date.fromisoformat(r[7][:10])].append(r[1].date())
    want = {(*k, len(v), min(v), max(v)) for k, v in days.items()}
    assert {tuple(r) for r in prices.extract_profile(bars).collect()} == want


def test_difference_of_two_snapshots(landed):
    bars, rows = landed
    stamps = sorted({r[7][:10] for r in rows})
    kinds = set()
    for a, b in zip(stamps, stamps[1:]):
        old, new = ({k: max(v, key=_rank)[1] for k, v in _by_bar([r for r in rows if r[7][:10] == d]).items()} for d in (a, b))
        want = {(*k, "added" if k not in old else "removed" if k not in new else "changed", old.get(k), new.get(k))
                for k in old.keys() | new.keys() if k not in old or k not in new or old[k] != new[k]}
        if old.keys() & new.keys():
            kinds |= {w[2] for w in want}
            assert {tuple(r) for r in prices.snapshot_diff(bars, a, b).collect()} == want
    assert kinds == {"added", "removed", "changed"}
    assert prices.latest_snapshot_dates(bars) == stamps[-2:]


def test_latest_bars(landed):
    bars, rows = landed
    best = {k: max(v, key=_rank)[1] for k, v in _by_bar(rows).items()}
    want = set()
    for ticker in ("AA", "BB", "CC"):
        days = sorted((d for t, d in best if t == ticker), reverse=True)[:5]
        want |= {(ticker, i, d, best[ticker, d]) for i, d in enumerate(days, 1)}
    assert {tuple(r) for r in prices.latest_bars(merge_price_history(bars)).collect()} == want


@pytest.fixture(scope="module")
def stats(spark):
    """Invented monthly means: tickers with gaps, one flat and one that shares a single month with the benchmark."""
    rng = random.Random(5)
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(30)]
    rows = [(t, m, Decimal(rng.randint(500, 2000)) / 100) for t in (prices.BENCHMARK_TICKER, "AA", "BB") for m in months if rng.random() < 0.8]
    rows += [("FLAT", m, Decimal(7)) for m in months] + [("ONCE", next(r[1] for r in rows), Decimal(3)), ("NULL", months[0], None)]
    return spark.createDataFrame(rows, "ticker string, month date, avg_close decimal(18,2)"), rows


def test_correlation_with_the_benchmark(stats):
    table, rows = stats
    series = defaultdict(dict)
    for t, m, v in rows:
        if v is not None:
            series[t][m] = float(v)
    bench = series[prices.BENCHMARK_TICKER]
    got = {r.ticker: r for r in prices.correlation_vs_benchmark(table).collect()}
    assert set(got) == {"AA", "BB", "FLAT", "ONCE", "NULL"}
    for ticker, r in got.items():
        shared = sorted(series[ticker].keys() & bench.keys())
        assert r.months == len(shared)
        if ticker in ("AA", "BB"):
            want = np.corrcoef([series[ticker][m] for m in shared], [bench[m] for m in shared])[0, 1]
            assert float(r["corr"]) == pytest.approx(want, abs=6e-5)
        else:
            assert r["corr"] is None


def test_largest_moves_come_first_and_ties_by_name(stats):
    table, rows = stats
    series = defaultdict(list)
    for t, m, v in sorted(rows, key=lambda r: (r[0], r[1])):
        series[t].append((m, v))
    moves = [(t, m, (v - before) / before * 100) for t, s in series.items() for (_, before), (m, v) in zip(s, s[1:])]
    want = sorted(moves, key=lambda r: (-abs(round(r[2], 2)), r[0], r[1]))[:20]
    got = sorted(prices.top_spikes(prices.price_monthly_changes(table)).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r.ticker, r.month) for r in got] == [(i, t, m) for i, (t, m, _) in enumerate(want, 1)]
    assert all(abs(r.pct_change - w[2]) <= Decimal("0.005") for r, w in zip(got, want))

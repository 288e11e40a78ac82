"""Property checks against plain-Python versions of the rules, on generated small inputs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlake.functions.numeric import percent_change, scaled_position
from trendlake.operators.merge import merge_price_history

BAR_SCHEMA = ("ticker string, date timestamp_ntz, open double, high double, low double, close double,"
              " volume bigint, extraction_at string")
STAMPS = ["2024-01-02T07:00:00+07:00", "2024-01-02T00:00:00+00:00", "2024-01-01T19:00:00-05:00",
          "2024-01-03T00:00:00.5+00:00", "2024-01-03T05:30:00.500000+05:30"]
price = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 1.5, 2.25, 99.99]))
bar = st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 3), price, price, st.sampled_from(STAMPS),
                st.one_of(st.none(), st.integers(0, 3)))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _instant(stamp: str) -> dt.datetime:
    return dt.datetime.fromisoformat(stamp).astimezone(dt.timezone.utc)


def _low(v):
    return (0, 0.0) if v is None or (isinstance(v, float) and math.isnan(v)) else (1, v)


@SETTINGS
@given(st.lists(bar, min_size=1, max_size=12))
def test_price_merge_matches_brute_force(spark, rows):
    data = [(t, dt.datetime(2024, 1, d), o, o, o, c, v, s) for t, d, c, o, s, v in rows]
    got = {(r.ticker, r.date.day): (r.close, r.fetches, r.extraction_at) for r in
           merge_price_history(spark.createDataFrame(data, BAR_SCHEMA)).collect()}
    want = {}
    for key in {(t, d) for t, d, *_ in rows}:
        mine = [r for r in data if (r[0], r[1].day) == key]
        best = max(mine, key=lambda r: (_instant(r[7]), _low(r[5]), _low(r[2]), _low(r[3]), _low(r[4]), _low(r[6])))
        close = None if best[5] is None or math.isnan(best[5]) else best[5]
        want[key] = (close, len({r[7] for r in mine}), _instant(best[7]).replace(tzinfo=None))
    assert got == want


cents = st.integers(-10**9, 10**9)


def _round2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@SETTINGS
@given(st.lists(st.tuples(cents, cents, cents), min_size=1, max_size=20))
def test_exact_percent_change_and_scaling(spark, triples):
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2), Decimal(c).scaleb(-2)) for a, b, c in triples]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2), c decimal(18,2)")
    out = df.select(
        percent_change(F.col("a"), F.col("b")).alias("p"),
        scaled_position(F.col("a"), F.least("b", "c"), F.greatest("b", "c")).alias("s"),
    ).collect()
    for (a, b, c), r in zip(rows, out):
        assert r.p == (None if b == 0 else _round2((a - b) * 100 / b))
        lo, hi = min(b, c), max(b, c)
        assert r.s == (None if hi == lo else _round2((a - lo) * 100 / (hi - lo)))


def test_keyed_monthly_stats_equal_per_key_runs(spark, small_dir):
    from trendlake.operators.monthly import monthly_price_stats
    from trendlake.plans.histories import price_history

    history = price_history(spark, small_dir).cache()
    keyed = monthly_price_stats(history)
    tickers = [r.ticker for r in history.select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    for t in tickers:
        one = monthly_price_stats(history.filter(F.col("ticker") == t), keys=()).select(F.lit(t).alias("ticker"), "*")
        mine = keyed.filter(F.col("ticker") == t)
        assert one.exceptAll(mine).count() == 0 and mine.exceptAll(one).count() == 0
    history.unpersist()

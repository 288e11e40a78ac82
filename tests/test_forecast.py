"""Forecasts of made-up seasonal series: every series gets its months, and simple forecasts do worse."""

from __future__ import annotations

import datetime as dt
import math
import random

from trendlake.operators.forecast import FIRST_GUESS, fitted_weights, forecast_errors, forecast_series, known_values
from trendlake.plans.forecasts import monthly_values


def _series(spark, months=60):
    rng = random.Random(2)
    rows = [
        (f"s{i}", m, max(0.0, 50 + 30 * math.sin((m + i) * math.pi / 6) + m / 4 + rng.gauss(0, 2)))
        for i in range(20) for m in range(months) if rng.random() < 0.97
    ]
    rows += [("short", 7, 3.0), ("gap", 0, 5.0), ("gap", 50, 6.0), *[("zero", m, 0.0) for m in range(30)]]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "name string, number int, value double")


def test_every_series_gets_six_months_whatever_the_order(spark):
    series = _series(spark)
    got = {(r.name, r.number): r.forecast for r in forecast_series(series, ["name"]).collect()}
    last = {r.name: r.last for r in series.groupBy("name").agg({"number": "max"}).toDF("name", "last").collect()}
    assert set(got) == {(name, m + k) for name, m in last.items() for k in range(1, 7)}
    assert all(v is not None and v >= 0 for v in got.values())
    assert got == {(r.name, r.number): r.forecast for r in forecast_series(series.repartition(5, "value"), ["name"]).collect()}


def test_left_out_months_are_forecast_better_than_simply(spark):
    errors = forecast_errors(_series(spark), ["name"]).first()
    assert errors.months > 100
    assert errors.model < 0.5 * min(errors.last_value, errors.mean_value)


def test_without_history_the_first_guess_holds(spark):
    one = spark.createDataFrame([("a", 3, 8.0)], "name string, number int, value double")
    assert fitted_weights(known_values(one, ["name"])).tolist() == [list(FIRST_GUESS)] * 6
    assert [r.forecast for r in forecast_series(one, ["name"]).collect()] == [8.0] * 6
    assert forecast_series(one.limit(0), ["name"]).count() == 0


def test_months_leave_out_partial_and_empty_cells(spark):
    day = lambda d: dt.date(2024, 12, d)
    rows = [("k", "", day(1), 4, False), ("k", "", day(9), 7, False), ("k", "", day(10), 90, True), ("k", "", day(11), None, False), ("e", "", day(1), None, False)]
    interest = spark.createDataFrame(rows, "keyword string, geo string, date date, interest long, is_partial boolean")
    assert [tuple(r) for r in monthly_values(interest).collect()] == [("k", "", 2024 * 12 + 11, 5.5)]

"""Charging windows, plugged-in time and the price backtest on small rows built here."""

import datetime as dt
import random

import pytest
from gridworks.plans.charging import charge_steps, cheapest_windows, planned_charges
from gridworks.plans.fleet import plugged_hours

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
FILLED = "market string, ts timestamp, _pos long, price_eur_mwh double"


def series(prices, market="m"):
    return [(market, START + i * dt.timedelta(minutes=15), i, p) for i, p in enumerate(prices)]


def naive(ts):
    return ts.replace(tzinfo=None)


def test_charge_steps():
    assert charge_steps(60, 10, 0.8) == 30
    assert charge_steps(60, 10, 0.85) == 29
    assert charge_steps(4, 10, 0.8) == 2


def test_cheapest_window(spark):
    rows = series([40.0, 20.0, 10.0, 30.0]) + series([None] * 4, "unpriced") + series([5.0], "short")
    got = cheapest_windows(spark.createDataFrame(rows, FILLED), 4, 10, 0.8).collect()
    assert [(r.market, r.day, r.start_ts) for r in got] == [("m", START.date(), naive(START) + dt.timedelta(minutes=15))]
    assert got[0].cost_eur == pytest.approx(0.075) and got[0].mean_cost_eur == pytest.approx(0.325 / 3)


def test_equal_windows_start_at_the_earliest(spark):
    got = cheapest_windows(spark.createDataFrame(series([0.1, 0.2, 0.3, 0.2, 0.1]), FILLED), 4, 10, 0.8).collect()
    assert got[0].start_ts == naive(START)


def test_planned_charge_skips_steps_without_forecast(spark):
    filled = spark.createDataFrame(series([10.0, 20.0, 30.0, 5.0, 5.0, 40.0]), FILLED)
    forecasts = [("m", "x", START + i * dt.timedelta(minutes=15), p) for i, p in enumerate([9.0, 9.0, 1.0, None, 0.0, 7.0])]
    latest = spark.createDataFrame(forecasts, "market string, model string, target_ts timestamp, predicted double")
    (r,) = planned_charges(latest, filled, 4, 10, 0.8).collect()
    assert r.planned_start == naive(START) + dt.timedelta(hours=1)
    assert (r.planned_cost_eur, r.best_cost_eur) == (pytest.approx(0.1125), pytest.approx(0.075))


def test_overlapping_sessions_count_once(spark):
    at = lambda h, m: dt.datetime(2024, 3, 4, h, m, tzinfo=dt.timezone.utc)
    rows = [(1, at(10, 30), at(11, 15)), (1, at(11, 0), at(12, 0)), (1, at(11, 5), at(11, 10)), (1, at(13, 0), None), (1, at(14, 0), at(14, 0))]
    got = plugged_hours(spark.createDataFrame(rows, "vehicle_id long, plug_in timestamp, plug_out timestamp")).collect()
    assert {r.hour.hour: r.plugged_us / 3.6e9 for r in got} == {10: 0.5, 11: 1.0}

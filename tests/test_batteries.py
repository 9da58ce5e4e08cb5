"""Batteries that trade, give reserve and are checked against telemetry, on small rows built here."""

import datetime as dt
import random

import pytest

from gridworks.plans.charging import trading_plans
from gridworks.plans.fleet import measured_sessions
from gridworks.plans.frequency import replay_reserve

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def plans(spark, series, *battery):
    rows = [(market, at(15 * i), price) for market, prices in series.items() for i, price in enumerate(prices)]
    found = {}
    for r in trading_plans(spark.createDataFrame(rows, "market string, ts timestamp, price_eur_mwh double"), *battery).orderBy("market", "ts").collect():
        found.setdefault(r.market, []).append(r)
    return found


def test_buys_low_and_sells_high(spark):
    found = plans(spark, {"m": [10.0, 100.0], "single": [50.0], "paid": [-20.0, -20.0], "unpriced": [None]})
    assert sorted(found) == ["m", "paid", "single"]
    assert [(r.trade_kwh, r.charge_kwh) for r in found["m"]] == [(2.5, 2.0), (-2.0, 0.0)]
    assert found["m"][0].day_profit_eur == pytest.approx(0.175)
    assert found["single"][0].day_profit_eur == 0 and found["single"][0].trade_kwh == 0
    assert found["paid"][0].day_profit_eur == pytest.approx(0.1)


def highest_profit(prices, capacity, buying, selling, efficiency, grid=0.25):
    """Every plan over a grid of charges, by plain recursion over reachable charges."""
    reached = {0.0: 0.0}
    for price in prices:
        after = {}
        for charge, profit in reached.items():
            for k in range(int(capacity / grid) + 1):
                moved = k * grid - charge
                if -selling <= moved <= buying * efficiency + 1e-9:
                    gain = profit - price / 1000 * (moved / efficiency if moved > 0 else moved)
                    after[k * grid] = max(after.get(k * grid, gain), gain)
        reached = after
    return max(reached.values())


def test_no_plan_earns_more(spark):
    rng = random.Random(5)
    series = {f"m{i}": [round(rng.uniform(-40, 120), 2) for _ in range(rng.choice([3, 12, 20]))] for i in range(6)}
    for market, rows in plans(spark, series, 6.0, 10.0, 15.0, 0.8).items():
        charge = 0.0
        for r in rows:
            assert -3.75 <= r.trade_kwh <= 2.5
            charge += r.trade_kwh * 0.8 if r.trade_kwh > 0 else r.trade_kwh
            assert r.charge_kwh == pytest.approx(charge, abs=1e-9) and -1e-9 <= charge <= 6 + 1e-9
        earned = sum(-r.trade_kwh * r.price_eur_mwh / 1000 for r in rows)
        assert rows[0].day_profit_eur == pytest.approx(earned) == pytest.approx(highest_profit(series[market], 6.0, 2.5, 3.75, 0.8))


DEVIATIONS = "recorder_id long, ts timestamp_ntz, deviation_mhz double"


def test_reserve_of_one_day(spark):
    rows = [(1, dt.datetime(2024, 3, 4, 0, 0, 10 * i), d) for i, d in enumerate([200.0, -100.0, -400.0])]
    [r] = replay_reserve(spark.createDataFrame(rows, DEVIATIONS)).collect()
    assert (r.charged_kwh, r.discharged_kwh, r.missed_kwh, r.close_kwh) == pytest.approx((0.027778, 0.027778, 0.034722, 0), abs=1e-6)


def test_reserve_equals_a_plain_loop_over_days(spark):
    rng = random.Random(3)
    rows = [(rec, dt.datetime(2024, 3, 4) + i * dt.timedelta(seconds=600), rng.choice([None, rng.uniform(-500, 500)]))
            for rec in (1, 2) for i in range(500)]
    want, charge = {}, {}
    for rec, ts, d in rows:
        x = max(-1, min(1, (d or 0) / 200))
        asked = x * (10 if x > 0 else 15) / 360
        before = charge.get(rec, 0.0)
        charge[rec] = min(0.05, max(0.0, before + asked))
        moved, day = charge[rec] - before, want.setdefault((rec, ts.date()), [0, 0, 0, 0])
        day[0] += max(moved, 0)
        day[1] += max(-moved, 0)
        day[2] += abs(asked - moved)
        day[3] = charge[rec]
    rng.shuffle(rows)
    got = {(r.recorder_id, r.day): list(r[2:]) for r in replay_reserve(spark.createDataFrame(rows, DEVIATIONS), 0.05).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9)


def test_sessions_against_telemetry(spark):
    sessions = [(1, 7, at(600), at(660), 7000.0, None), (2, 7, at(600), None, 7.0, 0.9), (3, 7, at(601), at(659), 7000.0, 0.9),
                (4, 7, at(660), at(600), 7000.0, 0.9), (5, 8, at(0), at(660), None, None), (6, 9, None, None, 1.0, 1.0)]
    readings = [(7, at(600), 10.0), (7, at(630), None), (7, at(660), 16.0), (7, at(2000), 4.0), (8, at(0), 5.0), (8, at(180), 5.0), (9, at(1), 1.0)]
    got = {r.session_id: tuple(r)[2:] for r in measured_sessions(
        spark.createDataFrame(sessions, "session_id long, vehicle_id long, plug_in timestamp, plug_out timestamp, power_w double, efficiency double"),
        spark.createDataFrame(readings, "vehicle_id long, ts timestamp, charge_kwh double")).collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[1] == (2, 1.0, 6.0, pytest.approx(5.6), True)
    assert got[2][0] == 3 and got[2][2] == -6.0 and got[2][4] is True
    assert got[5] == (2, 3.0, 0.0, None, None)

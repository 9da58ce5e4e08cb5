"""Forecasts from a stored model: against a plain loop, on repeating days and on very short series."""

import datetime as dt
import math

import numpy as np
from pyspark.ml import PipelineModel

from gridworks.plans.outlook import LAGS, WEEK, forecast_prices, learn_prices

T0 = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)


def filled(spark, series):
    rows = [(m, i, T0 + dt.timedelta(minutes=15 * i), None if v is None else float(v)) for m, x in series.items() for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "market string, _pos bigint, ts timestamp, price_eur_mwh double").repartition(4)


def forecasts(df):
    found = {}
    for r in df.orderBy("market", "step").collect():
        assert r["ts"].timestamp() % 900 == 0 and math.isfinite(r["predicted"])
        found.setdefault(r["market"], []).append(r["predicted"])
    return found


def test_forecasts_equal_a_plain_loop(spark, scratch):
    random, i = np.random.default_rng(1), np.arange(1500)
    series = {"A": 50 + 20 * np.sin(i * 2 * np.pi / 96) + random.normal(size=1500) * 3, "one": [7.0], "empty": [None] * 5, "short": [1.0, 3.0, 2.0]}
    prices = filled(spark, series)
    learn_prices(prices, f"{scratch}/model")
    found = forecasts(forecast_prices(prices, f"{scratch}/model", 120))
    weights = PipelineModel.load(f"{scratch}/model").stages[-1].coefficients.toArray()
    assert set(found) == {"A", "one", "short"}
    for market, got in found.items():
        x = np.array(series[market])
        known = [x.mean()] * (WEEK + 1) + list(x)
        for value in got:
            value_here = x.mean() + sum(w * (known[-n] - x.mean()) for w, n in zip(weights, LAGS))
            known.append(min(x.max(), max(x.min(), value_here)))
            assert math.isclose(value, known[-1], rel_tol=1e-9)
    assert forecasts(forecast_prices(prices, f"{scratch}/model", 5)) == {m: v[:5] for m, v in found.items()}


def test_repeating_days_go_on(spark, scratch):
    day = np.random.default_rng(2).normal(size=(2, 96)) * [[5], [80]] + 30
    learn_prices(filled(spark, {str(k): np.tile(d, 28) for k, d in enumerate(day)}), f"{scratch}/model")
    found = forecasts(forecast_prices(filled(spark, {str(k): np.tile(d, 28) for k, d in enumerate(day)}), f"{scratch}/model"))
    for k, d in enumerate(day):
        assert np.abs(np.array(found[str(k)]) - np.tile(d, 4)[:291]).max() < 0.02 * np.ptp(d)


def test_model_of_single_prices(spark, scratch):
    prices = filled(spark, {"one": [7.0], "two": [-3.0]})
    learn_prices(prices, f"{scratch}/model")
    assert forecasts(forecast_prices(prices, f"{scratch}/model", 3)) == {"one": [7.0] * 3, "two": [-3.0] * 3}

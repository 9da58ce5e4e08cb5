"""Jobs over small stored tables written by the test, with the values they must return."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridworks.functions.calendar import month_bounds
from gridworks.plans import forecasts, frequency, prices, stations

UTC = dt.timezone.utc
PRICE_ROWS = "market string, file_name string, row_no int, time_text string, price_text string"


def store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def store_prices(spark, folder, series):
    """``series``: time (UTC) and price texts per market."""
    rows = [(m, f"{m}.csv", i + 2, f"{t}+00:00", p) for m, points in series.items() for i, (t, p) in enumerate(points)]
    store(spark, folder, "spot_price_rows", rows, PRICE_ROWS)


def naive(text):
    return dt.datetime.fromisoformat(text)


def test_month_bounds(spark):
    year, month = F.col("y"), F.col("m")
    months = spark.createDataFrame([(2020, 2), (2021, 12)], "y int, m int")
    got = [tuple(r) for r in months.select(*month_bounds(year, month)).collect()]
    assert got == [(naive("2020-02-01"), naive("2020-02-29 23:59:59")), (naive("2021-12-01"), naive("2021-12-31 23:59:59"))]


def test_frequency_completeness_and_head(spark, scratch):
    # Made-up frequency lines for the test; the second recorder's file is for a leap February.
    def file(recorder, month, times):
        lines = ["Title", "Date;Value;", *[f"{t};{v};" for t, v in times], "End"]
        return [(recorder, f"X/{recorder}/{month}.txt", i + 1, line.encode("latin-1")) for i, line in enumerate(lines)]

    rows = file(1, "2020_01", [("2020-01-01 00:00:20", "50,010"), ("2020-01-01 00:00:00", ""), ("2020-01-01 00:00:20", "49,000")])
    rows += file(2, "2020_02", [("2020-02-29 23:59:50", "49,990")])
    store(spark, scratch, "grid_freq_lines", rows, "recorder_id long, file_name string, line_no int, line binary")
    got = {r.recorder_id: r for r in frequency.freq_month_completeness(spark, scratch).collect()}
    assert (got[1].expected, got[1].observed, got[1].missing) == (267840, 2, 267838)
    assert (got[2].expected, got[2].observed, got[2].missing) == (250560, 1, 250559)
    assert got[2].completeness == pytest.approx(1 / 250560)
    head = frequency.freq_series_head(spark, scratch, 2).orderBy("recorder_id", "position").collect()
    assert [(r.recorder_id, r.position, r.ts) for r in head] == [
        (1, 1, naive("2020-01-01 00:00:00")), (1, 2, naive("2020-01-01 00:00:20")), (2, 1, naive("2020-02-29 23:59:50"))]
    assert head[0].deviation_mhz is None and head[1].deviation_mhz == pytest.approx(10) and head[2].deviation_mhz == pytest.approx(-10)
    assert frequency.freq_series_head(spark, scratch, 1).count() == 2


def test_price_profile(spark, scratch):
    store_prices(spark, scratch, {"holes": [("2022-06-01T00:00:00", "1,0"), ("2022-06-01T00:15:00", "n/a"), ("2022-06-01T01:00:00", "2,0")],
                                  "one": [("2022-06-01T00:00:00", "1,0")],
                                  "even": [("2022-06-01T00:00:00", "1,0"), ("2022-06-01T00:30:00", "1,0"), ("2022-06-01T01:00:00", "1,0")]})
    got = {r.market: (r.n_rows, r.step_minutes, r.regular, r.missing_steps) for r in prices.price_series_profile(spark, scratch).collect()}
    assert got == {"holes": (3, 15, False, 2), "one": (1, None, True, 0), "even": (3, 30, True, 0)}


def test_calendar_covariates(spark, scratch):
    store_prices(spark, scratch, {"m": [("2021-12-31T23:45:00", "1,0"), ("2022-01-01T00:00:00", "2,0")], "flat": [("2022-06-06T13:00:00", "1,0")]})
    got = {(r.market, r.ts): r for r in prices.price_covariates(spark, scratch).collect()}
    old, new, flat = (got[k] for k in (("m", naive("2021-12-31 23:45")), ("m", naive("2022-01-01")), ("flat", naive("2022-06-06 13:00"))))
    assert (old.hour, old.month_scaled, new.hour, new.month_scaled, flat.hour, flat.month_scaled) == (23, 1.0, 0, 0.0, 13, 0.0)
    assert all(len(r.week) == 53 and sum(r.week) == 1 for r in got.values())
    # 1 January 2022 is a Saturday of the old year's last week; 6 June 2022 begins week 23.
    assert (old.week.index(1), new.week.index(1), flat.week.index(1)) == (51, 51, 22)


def test_forecasts_against_prices(spark, scratch):
    store_prices(spark, scratch, {"m": [("2022-08-31T00:00:00", "10,0"), ("2022-08-31T00:15:00", "n/a"), ("2022-08-31T00:30:00", "30,0")]})
    at = lambda minute: dt.datetime(2022, 8, 31, 0, minute, tzinfo=UTC)
    issued = dt.datetime(2022, 8, 30, tzinfo=UTC)
    rows = [(1, "m", " LSTM", issued, at(0), 99.0), (2, "m", "lstm", issued + dt.timedelta(hours=1), at(0), 12.0), (3, "m", "lstm", issued, at(15), 20.0),
            (4, "m", "lstm", issued, at(30), 28.0), (5, "m", "gru", issued, at(0), 12.0), (6, "m", "gru", issued, at(30), 32.0),
            (7, "m", "trees", issued, at(30), 31.0), (8, "m", "trees", issued, at(45), 1.0), (9, "unpriced", "gru", issued, at(0), 1.0)]
    store(spark, scratch, "price_forecasts", rows, "forecast_id long, market string, model string, issued_at timestamp, target_ts timestamp, predicted double")
    pairs = {(r.model, r.ts.minute): (r.actual, r.predicted, r.residual) for r in forecasts.forecast_alignment(spark, scratch).collect()}
    assert pairs == {("lstm", 0): (10.0, 12.0, 2.0), ("lstm", 15): (None, 20.0, None), ("lstm", 30): (30.0, 28.0, -2.0),
                     ("gru", 0): (10.0, 12.0, 2.0), ("gru", 30): (30.0, 32.0, 2.0), ("trees", 30): (30.0, 31.0, 1.0)}
    # Two models err by 2 everywhere: the name decides.
    ranks = {r.model: (r.rank, r.best, r.n, r.rmse) for r in forecasts.forecast_model_ranking(spark, scratch).collect()}
    assert ranks == {"trees": (1, True, 1, 1.0), "gru": (2, False, 2, 2.0), "lstm": (3, False, 2, 2.0)}
    steps = {(r.market, r.model, r.target_ts.minute): r for r in forecasts.forecast_step_covariates(spark, scratch).collect()}
    inside, outside, unpriced = steps["m", "trees", 30], steps["m", "trees", 45], steps["unpriced", "gru", 0]
    assert (inside.covered, inside.hour, inside.month_scaled, inside.week.index(1)) == (True, 0, 0.0, 34)
    assert (outside.covered, outside.hour) == (False, 0)
    assert (unpriced.covered, unpriced.hour, unpriced.month_scaled, unpriced.week) == (False, None, None, None)


def test_markers_and_tiles(spark, scratch):
    # Made-up stations for the test.
    station = lambda i, title, address, lat, lon: {"ID": i, "AddressInfo": {
        "Title": title, "AddressLine1": address, "CountryISO": "US", "Latitude": lat, "Longitude": lon}}
    body = json.dumps([station(1, "A ", "1 Road", 0.0, 0.0), station(2, None, "2 Road", 40.7128, -74.006), station(3, "C", None, 40.713, -74.0058),
                       station(4, None, None, 89.0, 180.0), station(5, "gone", "5 Road", None, 1.0)])
    store(spark, scratch, "station_pages", [(1, dt.datetime(2024, 1, 1, tzinfo=UTC), "US", body)],
          "page_id long, fetched_at timestamp, country_code string, body string")
    assert {r.station_id: r.label for r in stations.station_markers(spark, scratch).collect()} == {1: "A \n1 Road", 2: "2 Road", 3: "C", 4: None}
    tiles = {(r.tile_x, r.tile_y): r for r in stations.station_map_tiles(spark, scratch).collect()}
    assert {k: r.stations for k, r in tiles.items()} == {(2048, 2048): 1, (1205, 1540): 2, (4095, 0): 1}
    assert tiles[1205, 1540].lat == pytest.approx(40.7129) and tiles[4095, 0].lat == 89.0

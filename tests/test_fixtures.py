"""Literal cases for each job family, built from small rows in the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridworks.operators.autocorr import autocorrelation, seasonality
from gridworks.operators.metrics import accuracy
from gridworks.operators.stats import describe
from gridworks.plans.fleet import battery_charge_ledger, clean_battery_events, rate_vehicles
from gridworks.plans.frequency import clean_deviations, impute_hz, quarantine_lines
from gridworks.plans.prices import gap_fill, ingest_prices, quarantine_prices, split_and_scale
from gridworks.plans.stations import page_stations, parse_pages, resolve_requests
from gridworks.plans.telemetry import imbalance_per_tick

UTC = dt.timezone.utc


def test_vehicle_rating_golden_values(spark):
    rows = [(1, 1, 60.0, 400.0, 0.5, "ac1"), (2, 1, 60.0, 400.0, 0.5, " AC3 "), (3, 1, 60.0, 400.0, 0.5, "dc"),
            (4, 1, 60.0, 0.0, 0.5, "dc"), (5, 1, 60.0, 400.0, 0.5, "ac2"), (6, 1, None, 400.0, 0.5, "dc")]
    df = spark.createDataFrame(rows, "vehicle_id long, fleet_id long, capacity_kwh double, voltage_v double, "
                                     "c_rate double, supply string")
    got = {r.vehicle_id: (r.current_a, r.power_w) for r in rate_vehicles(df).collect()}
    assert got[1][0] == pytest.approx(106.06601717798215, rel=1e-15)
    assert got[2][0] == pytest.approx(61.237243569579455, rel=1e-15)
    assert got[3] == (75.0, 30000.0)
    assert got[1][1] == pytest.approx(30000.0) and got[2][1] == pytest.approx(30000.0)
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)


def test_charge_hours_golden_values(spark):
    from gridworks.functions.battery import charge_hours
    df = spark.createDataFrame([(60.0, 10.0, 0.85), (60.0, 10000.0, 0.85), (60.0, 10000.0, 0.8), (60.0, 0.0, 0.8)],
                               "c double, p double, e double")
    got = [r.h for r in df.select(charge_hours(F.col("c"), F.col("p"), F.col("e")).alias("h")).collect()]
    assert got[0] == pytest.approx(7058.823529411765)
    assert got[1] == pytest.approx(7.0588235294117645)
    assert got[2] == pytest.approx(7.5)
    assert got[3] is None


def test_accuracy_metrics_example(spark):
    ts = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    df = spark.createDataFrame([("m", "x", t, a, p) for t, a, p in zip(ts, [10.0, 20.0, 30.0, 40.0],
                                                                       [12.0, 18.0, 33.0, 41.0])],
                               "market string, model string, ts timestamp, actual double, predicted double")
    r = accuracy(df, ["market", "model"]).collect()[0]
    expected = dict(rmse=2.121320, mape=10.625, mape_ref=9.826928, rmspe=0.123111, r2=0.964, neg_r2_ref=-0.966292,
                    resid_std=1.870829, se_mean=0.935414, se_forecast=2.091650, se_forecast_ref=1.657054)
    for name, value in expected.items():
        assert getattr(r, name) == pytest.approx(value, abs=1e-6), name
    assert r.n == 4 and r.zero_actuals == 0


def test_seasonality_of_planted_period(spark):
    values = [0.0, 1.0, 0.0, -1.0] * 6
    rows = [("s", i, v) for i, v in enumerate(values)] + [("flat", i, 3.0) for i in range(24)]
    df = spark.createDataFrame(rows, "k string, pos long, x double")
    acf = autocorrelation(df, ["k"], "pos", "x", max_lag=500, block=8)
    r = {row.lag: row.r for row in acf.filter("k = 's'").collect()}
    assert [round(r[k], 6) for k in range(1, 6)] == [0.0, -0.916667, 0.0, 0.833333, 0.0]
    band4 = acf.filter("k = 's' AND lag = 4").collect()[0].band
    assert band4 == pytest.approx(0.655032, abs=1e-6)
    found = {row.k: (row.is_seasonal, row.period) for row in seasonality(acf, ["k"]).collect()}
    assert found["s"] == (True, 4)
    assert found["flat"] == (False, 0)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)], "k string, v double")
    r = describe(df, ["k"], "v").collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)


def test_ledger_clamps_at_every_step(spark):
    vehicles = spark.createDataFrame([(1, 60.0)], "vehicle_id long, capacity_kwh double")
    changes = [10, 10, -15, -15, 50, 20, -15]
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [(i, 1, base + dt.timedelta(hours=5 * i), i, "charge" if c > 0 else " Discharge", float(abs(c)), 1.0,
             base + dt.timedelta(hours=5 * i)) for i, c in enumerate(changes)]
    events = spark.createDataFrame(rows, "event_id long, vehicle_id long, ts timestamp, seq long, action string, "
                                         "rate_kw double, hours double, received_at timestamp")
    ledger = battery_charge_ledger(clean_battery_events(events), vehicles).orderBy("event_id").collect()
    assert [r.charge_kwh for r in ledger] == [10, 20, 5, 0, 50, 60, 45]


def test_imbalance_examples(spark):
    t = dt.datetime(2024, 3, 4, 0, 0, tzinfo=UTC)
    rows = [(1, 1, t, 0.0, 50.0), (1, 2, t, 0.0, 50.0),
            (2, 3, t, 0.0, 49.8), (2, 4, t, 0.0, 49.8),
            (3, 5, t, 10.0, 50.2), (3, 6, t + dt.timedelta(seconds=1), 20.0, 50.2),
            (3, 5, t - dt.timedelta(seconds=30), 99.0, 40.0)]
    df = spark.createDataFrame(rows, "fleet_id long, vehicle_id long, ts timestamp, charge_kwh double, "
                                     "frequency_hz double")
    got = {r.fleet_id: r for r in imbalance_per_tick(df).collect() if r.tick == dt.datetime(2024, 3, 4, 0, 0)}
    assert got[1].imbalance == pytest.approx(0.0) and got[1].signal == "discharge" and got[1].dispatch_kw == 15.0
    assert got[2].imbalance == pytest.approx(0.2) and got[2].signal == "charge"
    assert got[3].imbalance == pytest.approx(29.8) and got[3].vehicles == 2


# Made-up frequency export for the test: preamble, a repeated timestamp, an empty
# value, a stray carriage return, INVA, a blank line and a footer.
FREQ_FILE = ["Fréquence du réseau", "Date;Fréquence;", "2020-01-01 00:00:00;50,012;",
             "2020-01-01 00:00:10;49,987;", "2020-01-01 00:00:10;49,990;", "2020-01-01 00:00:20;;\r",
             "2020-01-01 00:00:40;50,031;", "2020-01-01 00:00:50;INVA;", "", "not a time;1,0;", "Fin du fichier"]


def _freq_lines(spark, lines=FREQ_FILE):
    rows = [(7, "GB/7/2020_01.txt", i + 1, t.encode("latin-1")) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "recorder_id long, file_name string, line_no int, line binary")


def test_frequency_cleaning(spark):
    lines = _freq_lines(spark)
    clean = {r.ts.strftime("%H:%M:%S"): r.deviation_mhz for r in clean_deviations(lines).collect()}
    assert clean["00:00:00"] == pytest.approx(12.0) and clean["00:00:10"] == pytest.approx(-13.0)
    assert clean["00:00:20"] is None and clean["00:00:50"] is None and "00:00:30" not in clean
    reasons = {r.line_no: r.reason for r in quarantine_lines(lines).collect()}
    assert reasons == {8: "bad_value", 9: "blank", 10: "bad_time"}
    imputed = {r.ts.strftime("%H:%M:%S"): (round(r.frequency_hz, 6), r.imputed)
               for r in impute_hz(clean_deviations(lines)).collect()}
    assert imputed["00:00:20"] == (50.010, True) and imputed["00:00:40"] == (50.031, False)


def test_frequency_strict_mode_fails_on_inva(spark):
    with pytest.raises(Exception):
        clean_deviations(_freq_lines(spark), strict=True).collect()


def test_price_ingest_across_clock_change(spark):
    rows = [("M", "f.csv", 2, "2022-10-30T02:30:00+02:00", "100,0"), ("M", "f.csv", 3, "2022-10-30T02:45:00+02:00", "50,0"),
            ("M", "f.csv", 4, "2022-10-30T02:00:00+01:00", "0,0"), ("M", "f.csv", 5, "2022-10-30T02:15:00+01:00", "-25,0"),
            ("M", "f.csv", 6, "2022-10-30T02:15:00+01:00", "7,0"), ("M", "f.csv", 7, "garbage", "1,0"),
            ("M", "f.csv", 8, "2022-10-30T03:00:00+01:00", "INVA")]
    df = spark.createDataFrame(rows, "market string, file_name string, row_no int, time_text string, price_text string")
    prices = ingest_prices(df)
    got = sorted((r.ts, r.price_eur_mwh) for r in prices.collect())
    assert [t.strftime("%H:%M") for t, _ in got] == ["00:30", "00:45", "01:00", "01:15"]
    assert [p for _, p in got] == [100.0, 50.0, 0.0, -25.0]
    reasons = {r.row_no: r.reason for r in quarantine_prices(df).collect()}
    assert reasons == {6: "duplicate", 7: "bad_time", 8: "bad_price"}
    cutoff = dt.datetime(2022, 10, 30, 1, 0, tzinfo=UTC)
    scaled = sorted((r.ts, r.scaled) for r in split_and_scale(gap_fill(prices), cutoff).collect())
    assert [s for _, s in scaled] == [1.0, 0.5, 0.0, -0.25]


def test_station_pages_and_places(spark):
    # Made-up station API pages for the test: a resubmitted station, an escaped
    # title, a zero latitude and a truncated body.
    pages = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, tzinfo=UTC), "US",
         '[{"ID": 10, "AddressInfo": {"Title": "Old", "Latitude": 40.0, "Longitude": -75.0, "CountryISO": "US"}}]'),
        (2, dt.datetime(2024, 2, 1, tzinfo=UTC), "US",
         '[{"ID": 10, "AddressInfo": {"Title": "Caf\\u00e9", "Latitude": 0, "Longitude": -75.0, "CountryISO": "US"}},'
         ' {"ID": 11, "AddressInfo": null}]'),
        (3, dt.datetime(2024, 3, 1, tzinfo=UTC), "US", '[{"ID": 12, "Addr')],
        "page_id long, fetched_at timestamp, country_code string, body string")
    objs = {r.station_id: r for r in page_stations(parse_pages(pages)).collect()}
    assert set(objs) == {10, 11}
    from gridworks.plans.stations import merge_catalog
    cat = {r.station_id: r for r in merge_catalog(page_stations(parse_pages(pages))).collect()}
    assert cat[10].title == "Café" and cat[10].latitude == 0.0 and cat[10].page_id == 2
    places = spark.createDataFrame([(1, "Springfield", "US", 1.0, 2.0, 10), (2, "springfield", "US", 3.0, 4.0, 99)],
                                   "place_id long, name string, country string, lat double, lon double, population long")
    reqs = spark.createDataFrame([(1, "  SPRINGFIELD\t"), (2, ""), (3, None), (4, "Nowhere")],
                                 "request_id long, place string").withColumn("requested_at", F.current_timestamp())
    resolved = resolve_requests(reqs, places)
    got = {r.request_id: (r.status, r.place_id) for r in resolved.collect()}
    assert got == {1: ("resolved", 2), 2: ("empty", None), 3: ("empty", None), 4: ("unknown", None)}
    from gridworks.plans.stations import rejected_requests
    assert sorted(r.request_id for r in rejected_requests(resolved).collect()) == [2, 3, 4]

"""Streaming jobs over small arriving files: results equal the batch jobs over the
kept rows, across micro-batches and a stop and restart on the same checkpoint."""

import datetime as dt
import os
import random
import time
from unittest.mock import MagicMock

from pyspark.sql import Row
from pyspark.sql import functions as F

from comparing import normalised_rows
from gridworks.plans.fleet import battery_charge_ledger, clean_battery_events
from gridworks.plans.prices import ingest_prices
from gridworks.streaming import jobs
from gridworks.streaming.ledger import BatteryLedger

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, tzinfo=UTC)
EVENT_SCHEMA = ("event_id long, vehicle_id long, ts timestamp, seq long, action string, rate_kw double, "
                "hours double, received_at timestamp")


def _arrive(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(1.1)  # later files get later modification times, so they are read later


def _event(i, vehicle, minutes, action, energy, delay_minutes, seq=None):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, vehicle, ts, seq if seq is not None else i, action, energy, 1.0, ts + dt.timedelta(minutes=delay_minutes))


def test_battery_ledger_stream_survives_restart(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    vehicles = spark.createDataFrame([(1, 60.0), (2, 10.0)], "vehicle_id long, capacity_kwh double")
    first = [_event(1, 1, 0, "charge", 30.0, 1), _event(2, 1, 10, "charge", 40.0, 1), _event(3, 2, 5, "charge", 8.0, 1)]
    # event 5 is earlier than event 4 but arrives after it (within the allowed lateness);
    # event 6 arrives two hours late; event 4 is delivered twice
    second = [_event(4, 1, 40, "discharge", 25.0, 2), _event(5, 1, 30, "discharge", 50.0, 15),
              _event(6, 2, 20, "discharge", 5.0, 120), _event(4, 1, 40, "discharge", 25.0, 2)]
    third = [_event(7, 1, 90, " CHARGE", 12.0, 1), _event(8, 2, 95, "discharge", 20.0, 1),
             _event(99, 99, 60 * 24, "charge", 0.0, 0)]  # closing event, vehicle not in the register
    _arrive(spark, first, EVENT_SCHEMA, src, "00001")
    _arrive(spark, second, EVENT_SCHEMA, src, "00002")
    args = dict(source_dir=src + "/*", schema=spark.createDataFrame([], EVENT_SCHEMA).schema, vehicles=vehicles,
                target_dir=out + "/ledger", late_dir=out + "/late", checkpoint_dir=out + "/ckpt")
    jobs.battery_ledger_stream(spark, **args)
    _arrive(spark, third, EVENT_SCHEMA, src, "00003")
    jobs.battery_ledger_stream(spark, **args)
    got = spark.read.parquet(out + "/ledger").select("vehicle_id", "event_id", "ts", "seq", "charge_kwh")
    events = spark.createDataFrame(first + second + third, EVENT_SCHEMA)
    kept = events.filter(F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 1 HOUR"))
    want = battery_charge_ledger(clean_battery_events(kept), vehicles)
    assert normalised_rows(got.collect()) == normalised_rows(want.collect())
    assert [r.event_id for r in spark.read.parquet(out + "/late").collect()] == [6]
    charges = {r.event_id: r.charge_kwh for r in got.collect()}
    assert charges[5] == 10.0 and charges[4] == 0.0 and charges[7] == 12.0 and charges[8] == 0.0


def test_battery_ledger_stream_over_many_small_batches(spark, scratch):
    rng = random.Random(2)
    events = [_event(i, 1 + i % 2, rng.randrange(600), rng.choice(["charge", "discharge"]), rng.uniform(1, 30), rng.randrange(50)) for i in range(60)]
    events.append(_event(99, 99, 60 * 24, "charge", 0.0, 0))
    events.sort(key=lambda e: e[-1])
    vehicles = spark.createDataFrame([(1, 60.0), (2, 10.0)], "vehicle_id long, capacity_kwh double")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    for n in range(6):  # each file also brings the last events of the one before again
        _arrive(spark, events[max(0, n * 11 - 3):n * 11 + 11], EVENT_SCHEMA, src, f"{n:05}")
    jobs.battery_ledger_stream(spark, src + "/*", spark.createDataFrame([], EVENT_SCHEMA).schema, vehicles, out + "/ledger", out + "/late", out + "/ckpt")
    want = battery_charge_ledger(clean_battery_events(spark.createDataFrame(events, EVENT_SCHEMA)), vehicles)
    assert normalised_rows(spark.read.parquet(out + "/ledger").select(want.columns).collect()) == normalised_rows(want.collect())


READING_SCHEMA = ("fleet_id long, vehicle_id long, ts timestamp, charge_kwh double, frequency_hz double, "
                  "received_at timestamp")


def test_reading_dedupe_stream_once_across_restart(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")

    def reading(v, sec, delay_sec):
        ts = T0 + dt.timedelta(seconds=sec)
        return (1, v, ts, 10.0 + sec, 50.0, ts + dt.timedelta(seconds=delay_sec))

    a = [reading(1, 0, 1), reading(2, 0, 1), reading(1, 60, 1)]
    b = [reading(1, 60, 1), reading(2, 30, 7200), reading(2, 120, 1)]
    _arrive(spark, a, READING_SCHEMA, src, "00001")
    schema = spark.createDataFrame([], READING_SCHEMA).schema
    jobs.dedupe_readings_stream(spark, src + "/*", schema, out + "/t", out + "/c")
    _arrive(spark, b, READING_SCHEMA, src, "00002")
    jobs.dedupe_readings_stream(spark, src + "/*", schema, out + "/t", out + "/c")
    jobs.dedupe_readings_stream(spark, src + "/*", schema, out + "/t", out + "/c")
    got = sorted((r.vehicle_id, r.ts) for r in spark.read.parquet(out + "/t").collect())
    late = T0 + dt.timedelta(seconds=30)
    want = {(v, ts.replace(tzinfo=None)) for _, v, ts, _, _, _ in a + b if (v, ts) != (2, late)}
    assert got == sorted(want)


PRICE_SCHEMA = "market string, file_name string, row_no int, time_text string, price_text string"


def test_price_stream_keeps_first_and_never_repeats(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    f1 = [("M", "a.csv", 2, "2022-10-30T02:30:00+02:00", "1,0"), ("M", "a.csv", 3, "2022-10-30T02:30:00+02:00", "9,0"),
          ("M", "a.csv", 4, "2022-10-30T02:30:00+01:00", "")]
    f2 = [("M", "b.csv", 2, "2022-10-30T02:30:00+02:00", "5,0"), ("M", "b.csv", 3, "2022-10-30T03:00:00+01:00", "n/a")]
    _arrive(spark, f1, PRICE_SCHEMA, src, "00001")
    _arrive(spark, f2, PRICE_SCHEMA, src, "00002")
    schema = spark.createDataFrame([], PRICE_SCHEMA).schema
    jobs.ingest_price_stream(spark, src + "/*", schema, out + "/t", out + "/c")
    # a second run with a fresh checkpoint re-reads every file and must add nothing
    jobs.ingest_price_stream(spark, src + "/*", schema, out + "/t", out + "/c2")
    got = jobs.read_ingested_prices(spark, out + "/t")
    want = ingest_prices(spark.createDataFrame(f1 + f2, PRICE_SCHEMA))
    assert normalised_rows(got.collect()) == normalised_rows(want.collect())


def test_stream_with_a_new_checkpoint_adds_to_its_target(spark, scratch):
    schema = "market string, file_name string, row_no int, time_text string, price_text string"
    for market in "MN":
        spark.createDataFrame([(market, market, 2, "2022-06-01T00:00:00+02:00", "1,5")], schema).write.parquet(f"{scratch}/{market}/0")
        jobs.ingest_price_stream(spark, f"{scratch}/{market}/*", spark.createDataFrame([], schema).schema, f"{scratch}/target", f"{scratch}/checkpoint-{market}")
    assert {r.market for r in jobs.read_ingested_prices(spark, f"{scratch}/target").collect()} == {"M", "N"}


def test_the_events_of_a_batch_are_stored_together():
    handle, ledger = MagicMock(), BatteryLedger()
    handle.getValueState().get.return_value = None
    ledger.init(handle)
    rows = [Row(vehicle_id=1, ts_us=i, seq=0, event_id=i, s=1.0, lo=0.0, hi=9.0) for i in range(1000)]
    assert not list(ledger.handleInputRows((1,), iter(rows), None))
    assert handle.getMapState().updateValue.call_count == 1

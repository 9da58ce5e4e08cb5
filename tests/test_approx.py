"""Approximate answers stay inside their stated error bounds."""

import bisect
import math
import os

from pyspark.sql import functions as F

from gridworks.plans.frequency import approx_freq_quantiles, freq_month_archive
from gridworks.plans.prices import approx_price_quantiles, price_file_ingest
from gridworks.plans.telemetry import approx_fleet_hourly_vehicles
from gridworks.sources.tables import read_table


def _rank_ok(sorted_values, value, p):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    target = math.ceil(p * n)
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_price_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    values = {}
    for r in price_file_ingest(spark, root).filter(F.col("price_eur_mwh").isNotNull()).collect():
        values.setdefault(r.market, []).append(r.price_eur_mwh)
    for r in approx_price_quantiles(spark, root).collect():
        s = sorted(values[r.market])
        assert r.n == len(s)
        for p, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(s, v, p), (r.market, p)


def test_frequency_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    values = {}
    for r in freq_month_archive(spark, root).filter(F.col("deviation_mhz").isNotNull()).collect():
        values.setdefault((r.recorder_id, r.year, r.month), []).append(r.deviation_mhz)
    for r in approx_freq_quantiles(spark, root).collect():
        s = sorted(values[(r.recorder_id, r.year, r.month)])
        for p, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert _rank_ok(s, v, p)


def test_distinct_vehicles_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = (read_table(spark, root, "fleet_readings")
             .groupBy("fleet_id", F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.count("*").alias("all_rows"), F.count_distinct("vehicle_id").alias("exact")))
    got = approx_fleet_hourly_vehicles(spark, root).join(exact, on=["fleet_id", "hour"])
    bad = got.filter((F.col("readings") != F.col("all_rows")) |
                     (F.abs(F.col("vehicles_approx") - F.col("exact")) > F.ceil(F.col("exact") * 0.05)))
    assert bad.count() == 0
    assert got.count() == exact.count()

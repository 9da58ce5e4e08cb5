"""Blocked and grid-based operators agree with brute force on random inputs."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from gridworks.functions.geo import EARTH_RADIUS_KM
from gridworks.operators.ledger import clamped_balance
from gridworks.operators.sequence import consecutive_runs, previous_instant
from gridworks.operators.spatial import SUMMARY_LEVELS_DEG, _summary_cell, cells_to_open, count_within, nearest_k
from gridworks.plans.stations import page_stations, parse_pages, quarantine_pages

UTC = dt.timezone.utc


def haversine(a1, o1, a2, o2):
    p1, p2 = math.radians(a1), math.radians(a2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _points(rng, n, start):
    pts = [(start + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(n)]
    # edge cases: poles, the 180th meridian, the origin, a cluster with exact ties
    pts += [(start + n, 89.99, 10.0), (start + n + 1, -89.9, -170.0), (start + n + 2, 10.0, 179.999),
            (start + n + 3, 10.0, -179.999), (start + n + 4, 0.0, 0.0), (start + n + 5, 40.0, -75.0),
            (start + n + 6, 40.0, -75.0)]
    return pts


def test_nearest_k_matches_brute_force(spark):
    rng = random.Random(7)
    targets = _points(rng, 60, 1000) + [(2000 + i, 40.0 + rng.uniform(-0.02, 0.02), -75.0 + rng.uniform(-0.02, 0.02))
                                          for i in range(30)]
    points = _points(rng, 40, 1)
    tdf = spark.createDataFrame(targets, "target_id long, lat double, lon double")
    pdf = spark.createDataFrame(points, "point_id long, lat double, lon double")
    got = {}
    for r in nearest_k(pdf, tdf, 5).collect():
        got.setdefault(r.point_id, []).append((r.rank, r.target_id, round(r.distance_km, 6)))
    for pid, lat, lon in points:
        ranked = sorted((haversine(lat, lon, tl, to), tid) for tid, tl, to in targets)[:5]
        want = [(i + 1, tid, round(d, 6)) for i, (d, tid) in enumerate(ranked)]
        assert sorted(got[pid]) == want, pid


def test_count_within_matches_brute_force(spark):
    rng = random.Random(11)
    targets = _points(rng, 400, 1000) + [(5000 + i, 89.8 + rng.uniform(0, 0.19), rng.uniform(-180, 180)) for i in range(20)]
    points = _points(rng, 50, 1) + [(900, 89.95, 0.0)]
    tdf = spark.createDataFrame(targets, "target_id long, lat double, lon double")
    pdf = spark.createDataFrame(points, "point_id long, lat double, lon double")
    for radius in (25.0, 900.0):
        got = {r.point_id: r.within for r in count_within(pdf, tdf, radius).collect()}
        for pid, lat, lon in points:
            want = sum(1 for _, tl, to in targets if haversine(lat, lon, tl, to) <= radius)
            assert got.get(pid, 0) == want, (pid, radius)


def test_runs_and_previous_instant_match_a_full_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1, 23, 50)
    rows = []
    for key in ("a", "b"):
        t = 0
        for _ in range(3000):
            t += 10 if rng.random() < 0.9 else 10 * rng.randint(2, 5)
            value = rng.choice([None, rng.uniform(-300, 300), rng.uniform(100, 300)])
            rows.append((key, base + dt.timedelta(seconds=t), value))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    runs = consecutive_runs(df, ["k"], "ts", 10, F.abs(F.col("v")) >= 100, "v", block_seconds=600)
    got = sorted((r.k, r.start_ts, r.end_ts, r.samples, r.peak) for r in runs.collect())
    want = []
    for key in ("a", "b"):
        seq = sorted((t, v) for k, t, v in rows if k == key)
        cur = None
        for t, v in seq:
            ok = v is not None and abs(v) >= 100
            if ok and cur and (t - cur[1]).total_seconds() == 10:
                cur[1], cur[2] = t, cur[2] + 1
                if abs(v) > abs(cur[3]):
                    cur[3] = v
            elif ok:
                if cur:
                    want.append((key, *cur))
                cur = [t, t, 1, v]
            else:
                if cur:
                    want.append((key, *cur))
                cur = None
        if cur:
            want.append((key, *cur))
    assert got == sorted((k, s, e, n, p) for k, s, e, n, p in want)
    prev = {(r.k, r.ts): r.prev_ts for r in previous_instant(df.select("k", "ts"), ["k"], "ts",
                                                                block_seconds=600).collect()}
    for key in ("a", "b"):
        seq = sorted(t for k, t, _ in rows if k == key)
        assert [prev[(key, t)] for t in seq] == [None] + seq[:-1]


def test_ledger_of_many_tasks_matches_sequential_fold(spark):
    """Vehicle 1 has thousands of events within one day, which several tasks share."""
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows, caps = [], {1: 60.0, 2: 10.0, 3: 100.0}
    for i in range(1500):
        ent = rng.choice([1, 1, 1, 2, 3])
        ts = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6))
        charge = rng.random() < 0.55
        e = rng.uniform(0, 30)
        s, lo, hi = (e, -math.inf, caps[ent]) if charge else (-e, 0.0, math.inf)
        rows.append((ent, i, ts, rng.randint(0, 3), s, lo, hi))
    for i in range(1500, 9000):
        e = rng.uniform(-9, 9)
        rows.append((1, i, base + dt.timedelta(seconds=rng.randint(0, 86399)), 0, e, *((-math.inf, caps[1]) if e > 0 else (0.0, math.inf))))
    df = spark.createDataFrame(rows, "ent long, id long, ts timestamp, seq long, s double, lo double, hi double")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        got = {r.id: r.balance for r in clamped_balance(df, "ent", "id", "ts", "seq").collect()}
    finally:
        spark.conf.set(key, "true")
    for ent in caps:
        x = 0.0
        for _, i, _, _, s, lo, hi in sorted((r for r in rows if r[0] == ent), key=lambda r: (r[2], r[3], r[1])):
            x = min(hi, max(lo, x + s))
            assert math.isclose(got[i], x, abs_tol=1e-9), i


def test_nearest_k_far_points_and_short_target_lists(spark):
    rng = random.Random(17)
    # targets only in one small region, so distant points must be answered from the cell summaries
    targets = [(3000 + i, 35 + rng.uniform(0, 10), -100 + rng.uniform(0, 15)) for i in range(80)]
    targets += [(4000, 89.95, 45.0), (4001, -60.0, 179.99)]
    points = _points(rng, 25, 1)
    tdf = spark.createDataFrame(targets, "target_id long, lat double, lon double")
    pdf = spark.createDataFrame(points, "point_id long, lat double, lon double")
    for k in (30, 200):
        got = {}
        for r in nearest_k(pdf, tdf, k).collect():
            got.setdefault(r.point_id, []).append((r.rank, r.target_id, round(r.distance_km, 6)))
        for pid, lat, lon in points:
            ranked = sorted((haversine(lat, lon, tl, to), tid) for tid, tl, to in targets)[:k]
            assert sorted(got[pid]) == [(i + 1, tid, round(d, 6)) for i, (d, tid) in enumerate(ranked)], (k, pid)


def test_runs_need_exact_steps(spark):
    """Off-grid instants, also across midnight, never join a run."""
    day = 86400
    for base in (0, day - 10, day - 5):
        rows = spark.createDataFrame([(1, s + base, -5.0) for s in (0, 5, 20)] + [(2, s + base, -5.0) for s in (0, 10, 20, 35)], "k int, s long, v double")
        runs = consecutive_runs(rows.withColumn("ts", F.timestamp_seconds("s")), ["k"], "ts", 10, F.col("v") < 0, "v")
        assert sorted((r.k, r.start_ts.timestamp() - base, r.samples) for r in runs.collect()) == [(1, 0, 1), (1, 5, 1), (1, 20, 1), (2, 0, 3), (2, 35, 1)]


def test_only_whole_json_arrays_are_pages(spark):
    """Bodies made up for the test; the first five are valid arrays."""
    bodies = ["[]", ' [{"ID": 1}]\n', "[1, null]", '[{"ID": "x", "UUID": 5}]', '[{"ID": 2, "NumberOfPoints": "many"}]', "['a']", "[{'ID': 1}]", '[{"ID": 1}] x',
              "[NaN]", '[{"ID": 1}', "[1],[2]", "[]]}", '{"ID": 1}', "", "  ", "7"]
    pages = spark.createDataFrame([(i, None, "US", b) for i, b in enumerate(bodies)], "page_id long, fetched_at timestamp, country_code string, body string")
    assert sorted(r.page_id for r in quarantine_pages(pages).collect()) == list(range(5, len(bodies)))
    assert sorted(r.station_id for r in page_stations(parse_pages(pages)).collect()) == [1, 2]


def test_far_points_meet_few_targets(spark):
    """Places far from every target open only the cells around their nearest ones."""
    r = random.Random(2)
    targets = spark.createDataFrame([(i, r.uniform(25, 49), r.uniform(-124, -67)) for i in range(4000)], "_tid int, _tlat double, _tlon double")
    points = spark.createDataFrame([(i, r.uniform(-60, 0), r.uniform(0, 170)) for i in range(50)], "_pid int, _plat double, _plon double")
    opened = cells_to_open(points, targets, 10)
    pairs = opened.join(targets.select("_tid", *_summary_cell(F.col("_tlat"), F.col("_tlon"), SUMMARY_LEVELS_DEG[-1])), ["ci", "cj"]).count()
    assert 50 * 10 <= pairs < 50 * 4000 * 0.05

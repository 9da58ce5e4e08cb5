"""Marker clusters for every zoom against a plain loop over all stations, on small rows built here."""

import math
import random

import pytest

from gridworks.operators.clusters import cluster_tree, settle


def plain_tree(stations, top, reach=80.0):
    """Every zoom by comparing each candidate with all centres found before it."""
    def pixel(lat, lon, zoom):
        phi = math.radians(max(-85.05112878, min(85.05112878, lat)))
        size = 256 * 2 ** zoom
        return (lon + 180) / 360 * size, (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2 * size

    rows, place = [], {s: (lat, lon) for s, lat, lon in stations}
    held = {s: 1 for s in place}
    for zoom in range(top, -1, -1):
        at = {s: pixel(*place[s], zoom) for s in held}
        centres, parent = [], {}
        for s in sorted(held):
            if all(math.dist(at[s], at[c]) > reach for c in centres):
                centres.append(s)
        for s in held:
            parent[s] = s if s in centres else min(centres, key=lambda c: (math.dist(at[s], at[c]), c))
        if zoom < top:
            rows += [(zoom + 1, s, parent[s], n, *place[s]) for s, n in held.items()]
        held = {c: sum(n for s, n in held.items() if parent[s] == c) for c in centres}
    return sorted(rows + [(0, s, None, n, *place[s]) for s, n in held.items()], key=lambda r: r[:2])


def stations():
    rng = random.Random(11)
    towns = [(rng.uniform(-60, 60), rng.uniform(-179, 179)) for _ in range(4)]
    spots = [(lat + rng.gauss(0, spread), lon + rng.gauss(0, spread)) for lat, lon in towns for spread in (0.0005, 0.02, 1.0) for _ in range(12)]
    spots += [spots[0]] * 5 + [(0.0, 0.0), (90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -180.0)]
    ids = rng.sample(range(1000), len(spots))
    return [(i, *spot) for i, spot in zip(ids, spots)]


SCHEMA = "station_id long, latitude double, longitude double"


@pytest.mark.parametrize(("top", "few"), [(18, 20_000), (12, 30), (5, 0)])
def test_equals_a_plain_loop(spark, top, few):
    rows = stations()
    got = sorted((tuple(r) for r in cluster_tree(spark.createDataFrame(rows, SCHEMA), top, few=few).collect()), key=lambda r: r[:2])
    assert got == plain_tree(rows, top)


def test_a_chain_longer_than_the_margin_of_a_block(spark):
    # Each station is near the one before it only, so every second one becomes a centre.
    rows = [(i, 0.0, -170 + i * 60 * 360 / (256 * 2 ** 6)) for i in range(120)]
    got = [r for r in cluster_tree(spark.createDataFrame(rows, SCHEMA), 6, few=10).collect() if r.zoom == 6]
    assert [r.station_id for r in sorted(got, key=lambda r: r.station_id)] == list(range(0, 120, 2))


def test_no_stations(spark):
    assert cluster_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_settled_in_one_call_do_not_see_each_other():
    assert settle([5.0] * 3, [5.0] * 3, 80.0, [-1] * 3, [True] * 3, [0, 1, 0]) == ([1, 1, 0], [0, 1, 0])

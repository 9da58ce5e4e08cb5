"""Vector searches against brute force and the web archive by exact round trips."""

import hashlib

import numpy as np

from gridworks.llm import covertree, neighbours, warc
from gridworks.llm.vectors import KEY_BITS, hilbert_keys

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 8, [NAN] * 8, [INF] + [0.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]


def rows_of(spark, seed, n, groups):
    """Clustered vectors with copies, then improper ones; labels of odd rows vary."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(groups, 8))
    points = centres[random.integers(0, groups, n)] + random.normal(size=(n, 8)) * random.choice([0.02, 0.3, 2], (n, 1))
    points[5] = points[6] = points[7]
    labels = [None if i % 50 == 9 else int(i % 3 > 0) for i in range(n)]
    rows = [(i, p.tolist(), label, "x") for i, (p, label) in enumerate(zip(points, labels))] + [(n + i, v, 1, "x") for i, v in enumerate(ODD)]
    return points, labels, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, id string").repartition(5)


def test_nearest_equals_brute_force(spark):
    points, _, rows = rows_of(spark, 1, 3000, 40)
    found = {}
    for r in neighbours.nearest(rows, "id % 100 = 0 or id = 7").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["distance"]))
    assert set(found) == {*range(0, 3000, 100), 7}
    for query, got in found.items():
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(points)), distance)) if i != query][:10]
        assert [g[:2] for g in got] == list(enumerate(best, 1))
        assert np.allclose([g[2] for g in got], distance[best], rtol=1e-12)
    few = neighbours.nearest(rows.filter("vec_id < 3 or vec_id > 3000"), "true")
    assert few.count() == 6
    assert neighbours.nearest(rows.limit(0), "true").count() == 0


def test_hilbert_neighbours_share_a_side():
    """Along the curve, each cell lies next to the one before it."""
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(2, 2)))[0]
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 400)] * 2), -1).reshape(-1, 2)
    keys = hilbert_keys(grid @ axes.T, 0, 2.0)
    order = np.argsort(keys, kind="stable")
    steps = np.abs(np.diff(grid[order], axis=0)).max(1)
    assert np.quantile(steps, 0.99) < 0.05 and keys.max() < 1 << 2 * KEY_BITS


def test_linked_vectors_equal_brute_force(spark):
    points, labels, rows = rows_of(spark, 2, 2500, 60)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.93) & same & ~np.eye(len(unit), dtype=bool)
    least = np.arange(len(unit))
    while True:
        new = np.minimum(least, np.where(linked, least, len(unit)).min(1))
        if (new == least).all():
            break
        least = new
    found = {r["vec_id"]: tuple(r)[1:] for r in covertree.near_duplicates(rows).collect()}
    assert found == {i: (int(linked[i].sum()), int(least[i]), bool(least[i] == i)) for i in range(len(unit))} | {
        len(unit) + i: (0, len(unit) + i, True) for i in range(len(ODD))}
    assert covertree.near_duplicates(rows.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = [(3, "http://a/", long), (1, None, long), (2, "http://b/\r\nX: y", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", long + "\r\n\r\n")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    warc.write_archive(table, f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    records = warc.read_archive(spark, f"{tmp_path}/archive")
    raw = {r["page_id"]: bytes(r["record"]) for r in warc.record_bytes(records).collect()}
    html = {i: (h or "").encode() for i, _, h in pages}
    for r in records.collect():
        i, revisit = r["page_id"], r["page_id"] in (2, 3)
        assert bytes(r["payload"]) == html[i] and r["payload_digest"] == hashlib.sha256(html[i]).hexdigest()
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        header, _, block = raw[i].partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert block == (b"" if revisit else html[i]) + b"\r\n\r\n" and int(fields["Content-Length"]) == len(block) - 4
    assert len(raw) == len(pages)
    warc.write_archive(table.limit(0), f"{tmp_path}/empty")
    assert warc.read_archive(spark, f"{tmp_path}/empty").count() == 0

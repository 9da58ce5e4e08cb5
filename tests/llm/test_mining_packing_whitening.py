"""Hard negatives and whitening against brute force, best-fit packing against its own limits."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridworks.llm import bestfit, hardnegatives, queries, whitening

NAN, INF = float("nan"), float("inf")


def vectors(seed, n, groups, spread):
    random = np.random.default_rng(seed)
    points = random.normal(size=(groups, 6))[random.integers(0, groups, n)] + spread * random.normal(size=(n, 6))
    points[n // 3: n // 2] = points[0]
    return points


def mined(ids, x, labels, anchors):
    """Every score of every anchor, sorted."""
    rows = set()
    for a in anchors:
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            rows |= {(int(ids[a]), int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(near, 1)}
    return rows


@pytest.mark.parametrize("groups, spread", [(30, 0.05), (1, 1.0)])
def test_hard_negatives_equal_brute_force(spark, groups, spread):
    """Clustered vectors, a third of them equal, and shapeless ones; label 2 has three rows, label 3 one."""
    points = vectors(3, 5000, groups, spread)
    ids, x = np.arange(5000), np.floor(256 * points).astype(np.int64)
    labels = np.where(ids % 3 == 0, 1, 0)
    labels[[20, 40, 41]], labels[60] = 2, 3
    odd = [(6000, None, 0), (6020, [NAN] * 6, 1), (6040, [INF] + [1.0] * 5, 1), (6060, [None] + [1.0] * 5, 1), (6080, [], 1), (6100, [1.0], 1),
           (None, [9.0] * 6, 1), (6120, [9.0] * 6, None)]
    rows = spark.createDataFrame([(int(i), p.tolist(), int(n)) for i, p, n in zip(ids, points, labels)] + odd, "vec_id bigint, embedding array<double>, label int")
    extra = rows.union(rows.filter("vec_id % 10 = 0")).withColumn("id", F.lit("x")).withColumn("tree", F.lit("y")).repartition(7)
    found = [tuple(r) for r in hardnegatives.mine(extra, "id % 20 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == mined(ids, x, labels, range(0, 5000, 20))
    assert hardnegatives.mine(rows.limit(0), "true").count() == 0


def test_clustered_trees_skip_most_candidates():
    """Where anchors lie close together, bounds leave few scores to compute."""
    anchors = np.array([1000.0, 0, 0]) + np.random.default_rng(0).normal(size=(64, 3))
    points = np.random.default_rng(1).normal(size=(500, 3)) * 100
    inner = np.arange(0, 64, hardnegatives.BRANCHES)
    parent = inner[((anchors[:, None] - anchors[inner]) ** 2).sum(2).argmin(1)]
    parent[inner] = 0
    edge = np.sqrt(((anchors - anchors[parent]) ** 2).sum(1))
    scores, exact = hardnegatives.tree_scores(anchors, parent, edge, points, np.full(64, 2e5), np.full(64, INF)), anchors @ points.T
    known = np.isfinite(scores)
    assert known[1:].mean() < 0.1 and np.allclose(scores[known], exact[known]) and known[exact >= 2e5].all()


def packed_items(spark, lengths, size):
    items = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id bigint, size bigint")
    sequences = {}
    for r in bestfit.assign(items, size).collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], lengths[r["id"]]))
    assert sum(map(len, sequences.values())) == len(lengths)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    return len(sequences)


def best_fit(lengths, size):
    """Longest first, each into the fullest sequence with room."""
    room = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, free in enumerate(room) if free >= n]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= n
        else:
            room.append(size - n)
    return len(room)


def test_best_fit_packing_is_tight(spark):
    random = np.random.default_rng(5)
    cases = [random.integers(1, 101, 900).tolist(), [51] * 40 + [49] * 30 + [3] * 50, [1] * 777, [100] * 5, [34] * 30 + [33] * 7]
    for lengths in cases:
        assert packed_items(spark, lengths, 100) <= 1.02 * best_fit(lengths, 100) + 1


def test_longest_items_share_the_best_gaps(spark):
    """An item takes the smallest gap that holds it; a longer one that wants the same gap comes first."""
    gaps = spark.createDataFrame([(0, 10, 1, 10), (1, 7, 1, 7), (2, 7, 1, 7), (3, 2, 1, 2)], "id bigint, size bigint, part int, free bigint")
    items = spark.createDataFrame([(0, 7), (1, 6), (2, 6), (3, 5), (4, 3), (5, 12)], "id bigint, size bigint")
    swept = bestfit.sweep(gaps, items).filter("kind = 0 and matched").collect()
    assert {(r["length"], r["size"]) for r in swept} == {(7, 7), (6, 7), (6, 10)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_packed_documents_hold_every_token(spark):
    tokenizer = Tokenizer.from_str(queries.tokenizer_definition())
    texts = [None, "", " ", "a small text", "long words " * 40, "long words " * 40] + [f"number {i}" for i in range(30)]
    docs = spark.createDataFrame([(i if i != 3 else None, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, item string, size string")
    rows = bestfit.pack(docs, queries.tokenizer_definition(), size=32).collect()
    expected = Counter()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 32)):
            part = np.array(ids[at: at + 32], "<u4")
            expected[(i if i != 3 else None, piece, at, len(part), zlib.crc32(part.tobytes()))] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    tokens = sum(r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) <= math.ceil(tokens / 32) + 1
    assert bestfit.pack(docs.limit(0), queries.tokenizer_definition()).count() == 0


def test_leading_eigenpairs():
    random = np.random.default_rng(2)
    shapes = [random.normal(size=(200, d)) for d in (1, 2, 7, 40)] + [random.normal(size=(50, 3)) @ random.normal(size=(3, 12))]
    for a in [x.T @ x for x in shapes] + [np.eye(9), np.diag([5.0, 4, 3, 3, 3, 1])]:
        k = min(3, len(a))
        values, axes = whitening.leading_eigenpairs(a, k)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:k], rtol=1e-12)
        assert np.allclose(a @ axes, axes * values, atol=1e-10 * values[0]) and np.allclose(axes.T @ axes, np.eye(k), atol=1e-12)
        lines = whitening.tridiagonal(a)
        assert all(whitening.count_above(lines, s) == (np.linalg.eigvalsh(a) > s).sum() for s in (-1.0, 0.5, 2.5, 1e9))


def test_whitening_equals_direct_computation(spark):
    points = np.vstack([vectors(4, 800, 5, 0.5), np.zeros((1, 6))])
    odd = [None, [], [1.0], [NAN] * 6, [INF] + [1.0] * 5, [None] + [1.0] * 5, [1e300] * 6]
    rows = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)] + [(900 + i, v, "x") for i, v in enumerate(odd)] + [(None, points[1].tolist(), "x")],
                                 "vec_id bigint, embedding array<double>, x string").repartition(5)
    x = np.floor(256 * points).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes / np.sqrt(values)
    found = whitening.whiten(rows).collect()
    assert len(found) == 4 * (len(points) + 1)
    signs = {r["component"]: np.sign(r["whitened"] * white[0, r["component"] - 1]) for r in found if r["vec_id"] == 0}
    for r in found:
        i, c = 1 if r["vec_id"] is None else r["vec_id"], r["component"]
        assert r["n"] == n and int(r["deviation"]) == int(((n * x[i] - sums) ** 2).sum())
        assert math.isclose(r["whitened"] * signs[c], white[i, c - 1], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["explained"], values[c - 1] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9
    assert whitening.whiten(rows.limit(0)).count() == 0
    assert whitening.whiten(rows.filter("vec_id = 3")).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(9)], "vec_id bigint, embedding array<double>")
    assert {r["component"] for r in whitening.whiten(flat).collect()} == {1}

"""Autocorrelation at all lags and the cycles found in it, against direct computation."""

import math

import numpy as np

from gridworks.operators.autocorr import autocorrelation
from gridworks.operators.cycles import autocorrelation_all_lags, cycles


def found_directly(x):
    """Cycles of one series by comparing all lags with each other."""
    n, d = len(x), x - x.mean()
    r = np.array([d[: n - k] @ d[k:] / (d @ d) for k in range(n)])
    rounded = r.round(9)
    result = []
    for k in range(2, n // 2 + 1):
        around = np.arange(math.ceil(k / 2), min(n - 1, 3 * k // 2) + 1)
        best = around[rounded[around] == rounded[around].max()][0]
        if best == k and r[k] > 1.96 * math.sqrt((1 + 2 * (r[1:k] ** 2).sum()) / n):
            result.append(k)
    return result


def test_cycles_of_every_length(spark):
    """A short and a long cycle planted in noise, two exact cycles, noise alone, a constant, gaps, and no values."""
    random, i = np.random.default_rng(3), np.arange(2100)
    series = {"both": np.sin(2 * np.pi * i / 24) + np.sin(2 * np.pi * i / 168) + random.normal(size=2100) * 0.5,
              "exact": np.tile([1.0, 5, 2], 40), "shift": np.tile([1.0, 5, 2], 40) + 7, "noise": random.normal(size=700), "short": np.array([1.0, 2])}
    rows = [(name, k, float(v)) for name, x in series.items() for k, v in enumerate(x)]
    rows += [("constant", k, 0.1) for k in range(50)] + [("empty", k, None) for k in range(50)] + [("gap", k, None if k == 9 else float(k % 5)) for k in range(100)]
    table = spark.createDataFrame(rows, "name string, pos bigint, value double").repartition(5)
    series["gap"] = np.array([k % 5 for k in range(100)], float)
    series["gap"][9] = np.delete(series["gap"], 9).mean()
    acf = autocorrelation_all_lags(table, ["name"], "pos", "value", block=256).cache()
    got = {name: [] for name in series}
    for r in cycles(acf, ["name"]).orderBy("lag").collect():
        got[r["name"]].append(r["lag"])
    assert got == {name: found_directly(x) for name, x in series.items()}
    assert got["exact"] == got["shift"] and 3 in got["exact"] and any(abs(k - 24) <= 1 for k in got["both"]) and any(abs(k - 168) <= 2 for k in got["both"])
    by_blocks = {(r["name"], r["lag"]): r["r"] for r in acf.filter("lag <= 500").collect()}
    direct = autocorrelation(table.filter("name in ('both', 'noise')"), ["name"], "pos", "value").collect()
    assert all(math.isclose(by_blocks[r["name"], r["lag"]], r["r"], abs_tol=1e-12) for r in direct if (r["name"], r["lag"]) in by_blocks)
    assert len(direct) == 1000

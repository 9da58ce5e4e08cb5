"""Whitening of embeddings: leading principal components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridworks.llm.storage import saved
from gridworks.llm.vectors import matrix, whole_vectors

#: Points of the contour above the real axis; those below are their mirror images.
CONTOUR_POINTS = 32
#: Most times that a projection is repeated.
ROUNDS = 60


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``, by Householder reflections."""
    a, beside = a.copy(), np.zeros(len(a))
    for i in range(1, len(a)):
        mirror, left = a[i:, i - 1].copy(), a[i:, i:]
        beside[i] = mirror @ mirror
        mirror[0] += np.copysign(np.sqrt(beside[i]), mirror[0])
        if mirror.any():
            mirror /= np.linalg.norm(mirror)
            turned = left @ mirror
            change = np.outer(mirror, 2 * turned - 2 * (mirror @ turned) * mirror)
            left -= change + change.T
    return a.diagonal(), beside


def count_above(matrix: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Number of eigenvalues of a tridiagonal matrix above ``shift``: by Sylvester's law of inertia, its positive pivots less ``shift``."""
    positive, pivot = 0, 1.0
    for diagonal, beside in zip(*(part.tolist() for part in matrix)):
        pivot = diagonal - shift - beside / pivot or -1e-300
        positive += pivot > 0
    return positive


def _interval(lines: tuple[np.ndarray, np.ndarray], norm: float, k: int) -> tuple[float, float]:
    """An interval with the ``k`` largest eigenvalues, and others only if they are as good as equal."""
    low, above = -1e-3 * norm, 1.001 * norm
    while above - low > 1e-12 * norm:
        middle = (low + above) / 2
        found = count_above(lines, middle)
        low, above = (middle, above) if found >= k else (low, middle)
        if found == k:
            break
    else:
        low -= 1e-10 * norm
    high = 1.001 * norm
    while high - low > 1e-9 * norm and not count_above(lines, (low + high) / 2):
        high = (low + high) / 2
    return low, high


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Contour integration: solves with ``z - a`` for points z on a circle around the interval that
    holds the wanted eigenvalues, summed, project any vectors onto their eigenvectors. The
    Rayleigh-Ritz method extracts these from the projected space, and the projection is repeated
    until they are exact. Inertia counts choose the interval and the size of the
    space, and confirm that no eigenvalue in the interval is missed.
    """
    norm, lines = np.abs(a).sum(1).max(), tridiagonal(a)
    low, high = _interval(lines, norm, k)
    space = min(len(a), count_above(lines, low - (high - low) / 10) + 4)
    radius, turn = (high - low) / 2, np.exp(1j * np.pi * (np.arange(CONTOUR_POINTS) + 0.5) / CONTOUR_POINTS)
    basis = np.random.default_rng(0).normal(size=(len(a), space))
    best = np.inf
    for _ in range(ROUNDS):
        projected = sum((radius * t * np.linalg.solve((low + radius + radius * t) * np.eye(len(a)) - a, basis.astype(complex))).real
                        for t in turn)
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ a @ basis)
        basis = basis @ inner[:, ::-1]
        values = values[::-1]
        worst = np.abs(a @ basis[:, :k] - basis[:, :k] * values[:k]).max()
        if worst >= best / 2 and best < 1e-10 * norm:
            break
        best = min(best, worst)
    found, there = (values > low - 1e-12 * norm).sum(), count_above(lines, low + 1e-12 * norm)
    if found < there:
        raise ArithmeticError(f"{found} eigenvalues found above {low}, but there are {there}")
    return values[:k], basis[:, :k]


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure`` over all vectors ``x``: one array a task, added up entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(matrix(batch["x"])).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["entry", "value"])

    sums = rows.select("x").mapInArrow(run, f"entry bigint, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("entry").collect()])


def whiten(rows: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their leading principal components, scaled to unit variance.

    Every component c of a vector is taken as the whole number x = floor(``scale`` * c). The
    covariance is that of the distinct vectors x, each counted once, however many copies
    there are. Returns one row per input row and component: the id, ``component`` from 1
    by falling variance, ``n`` (distinct vectors), ``deviation`` (the sum of (n * x - S)^2 over
    the dimensions, S being the sums of the distinct vectors; exact), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``, the largest difference between
    the covariance of ``whitened`` and the identity.

    ``whole_vectors`` says which vectors are left out. Zero vectors and repeated rows take
    part; rows without an id are returned without one. Components without variance are not returned, so one distinct
    vector, like an empty table, gives no rows.

    Tasks send sums, never vectors: the driver sees one covariance matrix, whose size depends on
    the dimensions alone.
    """
    x = whole_vectors(rows, scale, id_col, vector_col)
    distinct = saved(x.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _summed(distinct, lambda v: v.sum(0), "bigint") if n else np.zeros(1, np.int64)
    size, mean = len(sums), sums / max(n, 1)

    def products(v: np.ndarray) -> np.ndarray:
        centred = v - mean
        return centred.T @ centred

    covariance = _summed(distinct, products, "double").reshape(size, size) / n if n else np.zeros((size, size))
    k = min(components, count_above(tridiagonal(covariance), 1e-12 * covariance.trace()))
    values, vectors = leading_eigenpairs(covariance, k) if k else (np.ones(0), np.zeros((size, 0)))
    project = vectors / np.sqrt(values)

    def spread(v: np.ndarray) -> np.ndarray:
        white = (v - mean) @ project
        return white.T @ white

    error = float(np.abs(_summed(distinct, spread, "double").reshape(k, k) / n - np.eye(k)).max()) if k else 0.0
    explained = values / covariance.trace() if k else values
    exact = [int(s) for s in sums]
    square = sum(s * s for s in exact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and k:
                v = matrix(batch["x"])
                white = (v - mean) @ project
                # n^2 x^2 - 2 n x S + S^2 in whole numbers of any size; x S may outgrow 64 bits.
                small = np.abs(v).max() * np.abs(sums).sum(dtype=float) < 1 << 62
                crosses = (v @ sums if small else v.astype(object) @ np.array(exact, object)).tolist()
                deviation = [n * (n * own - 2 * cross) + square for own, cross in zip((v * v).sum(1).tolist(), crosses)]
                each = np.repeat(np.arange(len(v)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(v))),
                     pa.array(deviation, pa.decimal128(38)).take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(explained, len(v)))],
                    names=["id", "component", "deviation", "whitened", "explained"])

    kind = x.schema["id"].dataType.simpleString()
    found = x.mapInArrow(run, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return found.select(F.col("id").alias(id_col), "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                        F.lit(error).alias("identity_error"))

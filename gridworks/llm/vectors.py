"""Shared steps of the vector searches: usable vectors, Hilbert keys and packed blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in one packed block.
BLOCK_ROWS = 1024
#: Dimensions and bits a dimension of a Hilbert key; together at most 62 bits.
KEY_DIMENSIONS, KEY_BITS = 6, 10


def usable(rows: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """``id``, ``v`` (array of double) and the columns ``more`` of rows with a proper vector.

    Null, empty and zero vectors and those holding a null or non-finite component are left
    out, as are vectors of another length than most.
    """
    found = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), *more).filter(
        "id is not null and forall(v, x -> x is not null and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    lengths = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("v") == (lengths["n"] if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def unpacked(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, float).reshape(rows, -1)


def hilbert_keys(points: np.ndarray, curve: int, spread: float) -> np.ndarray:
    """Places of ``points`` along one of many Hilbert curves.

    Each curve numbers the cells of a random projection with a random shift, both drawn from
    the curve's number. ``spread`` is the usual size of a component; far outliers share the
    outermost cells.
    """
    random = np.random.default_rng(curve)
    axes = np.linalg.qr(random.normal(size=(points.shape[1], min(KEY_DIMENSIONS, points.shape[1]))))[0]
    cells = (points @ axes / (8 * spread) + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])) * (1 << KEY_BITS)
    x = np.clip(cells, 0, (1 << KEY_BITS) - 1).astype(np.int64).T.copy()
    # From axes to the transposed Hilbert index: undo the rotations from the coarsest bit down.
    bit = 1 << (KEY_BITS - 1)
    while bit > 1:
        for i in range(len(x)):
            upper, lower = (x[i] & bit) > 0, bit - 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(upper, lower, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(KEY_BITS - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(KEY_BITS - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> b & 1
    return key


#: Largest scaled component of ``whole_vectors``; products of such numbers stay exact in a double.
LARGEST = float(1 << 22)


def whole_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """``id``, ``x`` and the columns ``more``: every component c as the whole number floor(``scale`` * c).

    Left out are vectors that are null, empty, of another length than most, or hold a null, a
    non-finite number or one beyond ``LARGEST`` when scaled. Zero vectors stay.
    """
    scaled = F.transform(vector_col, lambda c: c.cast("double") * scale)
    fits = (F.size(vector_col) > 0) & F.forall(scaled, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    found = rows.filter(fits).select(F.col(id_col).alias("id"), F.transform(scaled, lambda c: F.floor(c)).alias("x"), *more)
    lengths = found.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("x") == (lengths["n"] if lengths else 0))

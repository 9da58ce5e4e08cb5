"""Cycles of long series: autocorrelation at every lag, and the lags that stand out.

Direct sums cost rows x lags, too much for a weekly cycle of values ten seconds apart. Here each
series is cut into blocks, and pairs of blocks are correlated by fast Fourier
transform, each pair in a task of its own. A month of such values is two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridworks.operators.autocorr import BAND_Z
from gridworks.operators.stats import bounded_mean
from gridworks.session import cut_lineage

BLOCK = 1 << 17
#: Lags are searched in bins whose ends are this far apart; a cycle is the peak of its bin.
BIN_RATIO = 1.5


def _lag_products(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``a[i] * b[i + k]`` for every k, positive and negative, at which they overlap."""
    length = 1 << (len(a) + len(b) - 1).bit_length()
    sums = np.fft.irfft(np.conj(np.fft.rfft(a, length)) * np.fft.rfft(b, length), length)
    lags = np.arange(1 - len(a), len(b))
    return lags, sums[lags]


def autocorrelation_all_lags(series: DataFrame, key: Sequence[str], pos: str, value: str, block: int = BLOCK) -> DataFrame:
    """``key..., lag, r, n`` for every lag from 1 to three quarters of a series' length.

    ``series`` holds one row per key and position 0..n-1; missing values count as the mean.
    Estimator as in ``autocorr``. Series that are constant or have no values give no rows.
    """
    key = list(key)
    ordered = F.sort_array(F.collect_list(F.struct(F.col(pos).alias("_pos"), F.col(value).cast("double").alias("_value"))))
    blocks = cut_lineage(series.groupBy(*key, F.floor(F.col(pos) / block).alias("_block")).agg(ordered["_value"].alias("_values")))
    length = F.max(F.col("_block") * block + F.col("_at") + 1).alias("_n")
    stats = blocks.select(*key, "_block", F.posexplode("_values").alias("_at", "_v")).groupBy(*key).agg(
        length, bounded_mean("_v").alias("_mean"), (F.var_pop("_v") * F.count("_v")).alias("_s0"),
        (F.max("_v") > F.min("_v")).alias("_varies")).filter("_varies").drop("_varies")
    later = blocks.select(*key, F.col("_block").alias("_later"), F.col("_values").alias("_later_values"))
    pairs = blocks.join(later, key).join(stats, key).filter(f"_later >= _block and (_later - _block - 1) * {block} < 0.75 * _n")
    names = [*key, "_n", "_s0"]

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                first, second, n, mean = (row[c][0].as_py() for c in ("_block", "_later", "_n", "_mean"))
                a, b = (np.nan_to_num(row[c].flatten().to_numpy(zero_copy_only=False) - mean) for c in ("_values", "_later_values"))
                lags, sums = _lag_products(a, b)
                lags = lags + block * (second - first)
                wanted = (lags > 0) & (lags <= 0.75 * n)
                same = pa.array(np.zeros(wanted.sum(), np.int64))
                yield pa.RecordBatch.from_arrays([*[row[c].take(same) for c in names], pa.array(lags[wanted]), pa.array(sums[wanted])], names=[*names, "lag", "_s"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.select(*names).schema)
    return pairs.mapInArrow(correlate, f"{kinds}, lag bigint, _s double").groupBy(*names, "lag").agg(F.sum("_s").alias("_s")).select(
        *key, "lag", (F.col("_s") / F.col("_s0")).alias("r"), F.col("_n").alias("n"))


def cycles(acf: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key..., lag, r`` of every cycle: a lag k from 2 to n / 2 that exceeds its significance band and all lags from k / 2 to 3k / 2.

    Lags are compared at 9 decimals, and of equal ones the smallest counts. All lags that share a bin
    with k lie in that range, so each bin has one candidate, its peak. Only these
    few are compared with the lags of the bins around them.
    """
    key = list(key)
    at = F.floor(F.log(F.col("lag").cast("double")) / math.log(BIN_RATIO)).cast("int")
    lags = cut_lineage(acf.withColumn("_bin", at).withColumn("_r", F.round("r", 9)))
    earlier = Window.partitionBy(*key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    peaks = lags.groupBy(*key, "_bin").agg(
        F.max(F.struct("_r", -F.col("lag"), "r", "n")).alias("_top"), F.sum(F.col("r") * F.col("r")).alias("_squares")).select(
        *key, F.col("_bin").alias("_own"), (-F.col("_top.col2")).alias("_k"), F.col("_top._r").alias("_peak"), F.col("_top.r").alias("_exact"),
        F.col("_top.n").alias("_n"), F.coalesce(F.sum("_squares").over(earlier), F.lit(0.0)).alias("_before")).filter("_k >= 2 and _k <= _n / 2 and _peak > 0")
    around = peaks.withColumn("_bin", F.explode(F.sequence(F.col("_own") - 2, F.col("_own") + 1)))
    inside = F.col("lag").between(F.col("_k") / 2, F.col("_k") * 1.5)
    better = inside & ((F.col("_r") > F.col("_peak")) | ((F.col("_r") == F.col("_peak")) & (F.col("lag") < F.col("_k"))))
    shorter = (F.col("_bin") == F.col("_own")) & (F.col("lag") < F.col("_k"))
    judged = lags.join(around, [*key, "_bin"]).groupBy(*key, "_k", "_exact", "_n", "_before").agg(
        F.count_if(better).alias("_better"), F.coalesce(F.sum(F.when(shorter, F.col("r") * F.col("r"))), F.lit(0.0)).alias("_rest"))
    band = BAND_Z * F.sqrt((1 + 2 * (F.col("_before") + F.col("_rest"))) / F.col("_n"))
    return judged.filter((F.col("_better") == 0) & (F.col("_exact") > band)).select(*key, F.col("_k").alias("lag"), F.col("_exact").alias("r"))

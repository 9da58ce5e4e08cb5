"""Autocorrelation with a significance band, and seasonality detection.

r(k) = sum_{i<n-k} (x_i - m)(x_{i+k} - m) / sum_i (x_i - m)^2 with one mean m
for the whole series (the Box-Jenkins estimator, not corr(x, lag(x, k))).
band(k) = 1.96 * sqrt((1 + 2 * sum_{j<k} r(j)^2) / n) (Bartlett's formula).

The work is rows x lags. Each series is cut into blocks of consecutive
positions; every block also receives the next ``max_lag`` values (a halo), so a
block computes its share of every lag sum with NumPy, independently of the
others. Block shares are summed per lag. No task ever holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAND_Z = 1.96


def _lag_sums(max_lag: int, block: int, key: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        b = int(pdf["_blk"].iloc[0])
        x = np.zeros(block + max_lag + 1, dtype=np.float64)
        idx = pdf["_pos"].to_numpy(dtype=np.int64) - b * block
        x[idx] = pdf["_d"].to_numpy(dtype=np.float64)
        head = x[:block]
        sums = np.array([float(np.dot(head, x[k:k + block])) for k in range(max_lag + 1)])
        out = pd.DataFrame({"lag": np.arange(max_lag + 1, dtype=np.int32), "_s": sums})
        for c in key:
            out[c] = pdf[c].iloc[0]
        return out
    return run


def autocorrelation(series: DataFrame, key: Sequence[str], pos: str, value: str, max_lag: int = 500,
                    block: int = 4096) -> DataFrame:
    """``key..., lag, r, band, n`` for lags 1..min(max_lag, n - 1).

    ``series`` holds one row per key and position 0..n-1 with a non-NULL value.
    """
    key = list(key)
    block = max(block, max_lag)
    stats = series.groupBy(*key).agg(F.count(value).alias("n"), F.avg(value).alias("_m"),
                                     F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                     (F.var_pop(value) * F.count(value)).alias("_s0"))
    centred = (series.join(stats.select(*key, "_m"), on=key)
               .select(*key, F.col(pos).cast("bigint").alias("_pos"), (F.col(value) - F.col("_m")).alias("_d"))
               .withColumn("_blk", F.floor(F.col("_pos") / F.lit(block))))
    halo = (centred.filter((F.col("_pos") % F.lit(block) < F.lit(max_lag)) & (F.col("_blk") > 0))
            .withColumn("_blk", F.col("_blk") - 1))
    key_fields = [series.schema[c] for c in key]
    schema = T.StructType([*key_fields, T.StructField("lag", T.IntegerType()), T.StructField("_s", T.DoubleType())])
    partial = (centred.unionByName(halo).groupBy(*key, "_blk")
               .applyInPandas(_lag_sums(max_lag, block, key), schema))
    sums = partial.groupBy(*key, "lag").agg(F.sum("_s").alias("_s"))
    lagged = (sums.filter(F.col("lag") > 0).join(stats, on=key)
              .filter(F.col("lag") <= F.least(F.lit(max_lag), F.col("n") - 1)))
    r = F.when(F.col("_hi") > F.col("_lo"), F.try_divide(F.col("_s"), F.col("_s0")))
    lagged = lagged.withColumn("r", r)
    w = Window.partitionBy(*key).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.col("r") * F.col("r")).over(w), F.lit(0.0))
    band = F.when(F.col("r").isNotNull(),
                  F.lit(BAND_Z) * F.sqrt((F.lit(1.0) + F.lit(2.0) * prior) / F.col("n")))
    return lagged.withColumn("band", band).select(*key, F.col("lag").cast("int").alias("lag"), "r", "band",
                                                  F.col("n").cast("bigint").alias("n"))


def seasonality(acf: DataFrame, key: Sequence[str], max_lag: int = 500) -> DataFrame:
    """``key..., is_seasonal, period``: the smallest lag 2..max_lag-1 that is a strict
    local maximum of r above its band; (false, 0) when none or r is undefined."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy("lag")
    peaks = (acf.withColumn("_prev", F.lag("r").over(w)).withColumn("_next", F.lead("r").over(w))
             .withColumn("_peak", (F.col("lag") >= 2) & (F.col("lag") <= max_lag - 1)
                         & (F.col("r") > F.col("_prev")) & (F.col("r") > F.col("_next"))
                         & (F.col("r") > F.col("band"))))
    found = peaks.groupBy(*key).agg(F.min(F.when(F.col("_peak"), F.col("lag"))).alias("_period"))
    return found.select(*key, F.col("_period").isNotNull().alias("is_seasonal"),
                        F.coalesce(F.col("_period"), F.lit(0)).cast("int").alias("period"))

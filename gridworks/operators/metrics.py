"""Forecast accuracy metrics over (actual a, predicted p) pairs, e = p - a.

All metrics are sums over pairs, so one grouped aggregate computes them for
every series and model at once, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pairs: DataFrame, key: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row per key with n, rmse, mape, mape_ref, rmspe, r2, neg_r2_ref, resid_std,
    se_mean, se_forecast, se_forecast_ref and zero_actuals.

    ``mape_ref`` and ``neg_r2_ref`` swap actual and prediction the way the
    original research scripts called their metric library; ``se_forecast_ref``
    adds a standard deviation to a variance as those scripts did. The plain
    columns use the standard definitions.
    """
    a, p = F.col(actual), F.col(predicted)
    e = p - a
    ok = pairs.filter(a.isNotNull() & p.isNotNull()).withColumn("_e", e)
    e = F.col("_e")
    agg = ok.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.when(a != 0, F.abs(e) / F.abs(a))).alias("_ape"),
        F.avg(F.when(p != 0, F.abs(e) / F.abs(p))).alias("_ape_ref"),
        F.avg(F.when(a != 0, F.pow(e / a, 2))).alias("_spe"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(a).alias("_var_a"),
        F.var_pop(p).alias("_var_p"),
        F.stddev_pop(e).alias("resid_std"),
        F.count(F.when(a == 0, 1)).alias("zero_actuals"),
    )
    n = F.col("n").cast("double")
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var_a") * n)
    r2_ref = -(F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var_p") * n))
    se_mean = F.col("resid_std") / F.sqrt(n)
    return agg.select(
        *key, F.col("n").cast("bigint").alias("n"),
        F.sqrt("_mse").alias("rmse"),
        (F.lit(100.0) * F.col("_ape")).alias("mape"),
        (F.lit(100.0) * F.col("_ape_ref")).alias("mape_ref"),
        F.sqrt("_spe").alias("rmspe"),
        F.when(F.col("_var_a") > 0, r2).alias("r2"),
        F.when(F.col("_var_p") > 0, r2_ref).alias("neg_r2_ref"),
        "resid_std",
        se_mean.alias("se_mean"),
        F.sqrt(F.pow(F.col("resid_std"), 2) + F.pow(se_mean, 2)).alias("se_forecast"),
        F.sqrt(F.col("resid_std") + F.pow(se_mean, 2)).alias("se_forecast_ref"),
        F.col("zero_actuals").cast("bigint").alias("zero_actuals"),
    )

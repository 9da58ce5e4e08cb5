"""Summary statistics per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def describe_aggs(value: str) -> list[Column]:
    """n, mean, sample std, min, exact interpolated quartiles, max of non-NULL ``value``.

    The quartiles use linear interpolation at position (n - 1) * p, which is
    what ``percentile`` computes (``summary()`` would pick nearest ranks).
    """
    v = F.col(value)
    q = F.percentile(v, F.array(*[F.lit(p) for p in QUARTILES]))
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ]


def describe(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    out = df.groupBy(*key).agg(*describe_aggs(value))
    return out.select(*key, "n", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                      "max")


def approx_quantiles(df: DataFrame, key: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles from Spark's mergeable quantile sketch.

    With accuracy ``A`` the rank error is at most n / A, well inside 1% of n
    for the default. ``n`` is exact.
    """
    v = F.col(value)
    out = (df.filter(v.isNotNull()).groupBy(*key)
           .agg(F.count(v).alias("n"),
                F.percentile_approx(v, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q")))
    return out.select(*key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def bounded_mean(value: str) -> Column:
    """Mean that rounding cannot carry past the smallest or largest value, so equal values have exactly their own mean."""
    return F.greatest(F.min(value), F.least(F.max(value), F.avg(value)))

"""Daily, weekly and other cycles of all stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.operators.cycles import autocorrelation_all_lags, cycles
from gridworks.operators.timeaxis import regular_axis
from gridworks.plans.frequency import MONTH_KEY, SAMPLE_SECONDS, as_archived, freq_month_archive, impute_hz
from gridworks.plans.prices import STEP_SECONDS, gap_fill, price_file_ingest


def frequency_axis(hz: DataFrame) -> DataFrame:
    """``_pos`` and ``frequency_hz`` on every 10-second instant of each recorder and month, from its first; others are left out."""
    bounds = hz.groupBy(*MONTH_KEY).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    axis = regular_axis(bounds, MONTH_KEY, "first_ts", "last_ts", SAMPLE_SECONDS)
    return axis.join(hz.select(*MONTH_KEY, "ts", "frequency_hz"), [*MONTH_KEY, "ts"], "left").drop("ts")


def seasonal_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Every cycle of every market's prices and every recorder-month's frequency, searched over all lags."""
    prices = gap_fill(price_file_ingest(spark, root), keep_position=True).select(
        F.lit("price").alias("kind"), F.col("market").alias("series"), "_pos", F.col("price_eur_mwh").alias("value"))
    hz = frequency_axis(impute_hz(as_archived(freq_month_archive(spark, root))))
    name = F.format_string("%d %04d-%02d", *MONTH_KEY)
    both = prices.union(hz.select(F.lit("frequency"), name, "_pos", "frequency_hz"))
    found = cycles(autocorrelation_all_lags(both, ["kind", "series"], "_pos", "value"), ["kind", "series"])
    step = F.when(F.col("kind") == "price", STEP_SECONDS).otherwise(SAMPLE_SECONDS)
    return found.select("kind", "series", F.col("lag").cast("int").alias("period_steps"), (F.col("lag") * step).cast("bigint").alias("period_seconds"), "r")

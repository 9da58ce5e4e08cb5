"""Spot-price jobs: ingest raw 15-minute CSV rows, clean and describe each market's
series, put it on a regular axis, analyse seasonality and prepare scaled inputs
for forecasting models.

Every job takes the Spark session and the folder holding the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.functions.calendar import axis_month_range, scaled_month, week_one_hot
from gridworks.functions.parsing import decimal_comma_value, is_decimal_comma, parse_utc_time, strip_ws
from gridworks.operators.autocorr import autocorrelation, seasonality
from gridworks.operators.dedupe import keep_first
from gridworks.operators.features import minmax_apply, minmax_fit, sliding_windows
from gridworks.operators.sequence import consecutive_runs, epoch_seconds, previous_instant
from gridworks.operators.stats import approx_quantiles, bounded_mean, describe
from gridworks.operators.timeaxis import regular_axis
from gridworks.sources.tables import read_table

STEP_SECONDS = 900
# Split point between training and validation data (UTC).
DEFAULT_CUTOFF = dt.datetime(2022, 8, 31, 0, 0, tzinfo=dt.timezone.utc)
# Price texts that mean "no price" rather than a bad value.
MISSING_PRICE_TEXTS = ("", "n/a")


def parse_price_rows(rows: DataFrame) -> DataFrame:
    """Typed view of raw price rows: UTC ``ts``, ``price_eur_mwh`` and a validity flag per row."""
    text = strip_ws(F.col("price_text"))
    missing = F.lower(text).isin(*MISSING_PRICE_TEXTS)
    return (rows.withColumn("ts", parse_utc_time(F.col("time_text")))
            .withColumn("_price_ok", missing | is_decimal_comma(text))
            .withColumn("price_eur_mwh", F.when(~missing, decimal_comma_value(text))))


def ingest_prices(rows: DataFrame) -> DataFrame:
    """One row per market and UTC instant; the first row in file order wins, even with a NULL price."""
    parsed = parse_price_rows(rows).filter(F.col("ts").isNotNull() & F.col("_price_ok"))
    first = keep_first(parsed, ["market", "ts"], ["file_name", "row_no"], ["price_eur_mwh"])
    return first.select("market", "ts", "price_eur_mwh")


def quarantine_prices(rows: DataFrame) -> DataFrame:
    """Rows not used by ingest, with the first reason: bad_time, bad_price or duplicate."""
    parsed = parse_price_rows(rows)
    usable = parsed.filter(F.col("ts").isNotNull() & F.col("_price_ok"))
    winners = keep_first(usable, ["market", "ts"], ["file_name", "row_no"], []).select(
        "market", "ts", F.col("file_name").alias("_wf"), F.col("row_no").alias("_wr"))
    dupes = (usable.join(winners, on=["market", "ts"])
             .filter((F.col("file_name") != F.col("_wf")) | (F.col("row_no") != F.col("_wr")))
             .withColumn("reason", F.lit("duplicate")))
    bad = (parsed.filter(F.col("ts").isNull() | ~F.col("_price_ok"))
           .withColumn("reason", F.when(F.col("ts").isNull(), F.lit("bad_time")).otherwise(F.lit("bad_price"))))
    cols = ["file_name", "row_no", "market", "reason", "time_text", "price_text"]
    return bad.select(*cols).unionByName(dupes.select(*cols))


def axis_bounds(prices: DataFrame) -> DataFrame:
    """First and last instant and mean price of each market's series."""
    return prices.groupBy("market").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                        bounded_mean("price_eur_mwh").alias("mean_price"))


def gap_fill(prices: DataFrame, keep_position: bool = False) -> DataFrame:
    """Complete 15-minute axis per market from its first to last instant; holes and NULL
    prices take the market mean and are flagged ``imputed``."""
    bounds = axis_bounds(prices)
    axis = regular_axis(bounds, ["market"], "first_ts", "last_ts", STEP_SECONDS)
    filled = (axis.join(prices, on=["market", "ts"], how="left")
              .join(bounds.select("market", "mean_price"), on="market")
              .withColumn("imputed", F.col("price_eur_mwh").isNull() & F.col("mean_price").isNotNull())
              .withColumn("price_eur_mwh", F.coalesce(F.col("price_eur_mwh"), F.col("mean_price"))))
    cols = ["market", "ts", "price_eur_mwh", "imputed"] + (["_pos"] if keep_position else [])
    return filled.select(*cols)


def series_profile(prices: DataFrame) -> DataFrame:
    """Span, length, smallest step, regularity and missing steps of each market's axis."""
    with_prev = previous_instant(prices.select("market", "ts"), ["market"], "ts")
    diff = epoch_seconds(F.col("ts")) - epoch_seconds(F.col("prev_ts"))
    agg = with_prev.withColumn("_d", diff).groupBy("market").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_rows"),
        F.min("_d").alias("_step"), F.max("_d").alias("_maxstep"))
    span = epoch_seconds(F.col("end_ts")) - epoch_seconds(F.col("start_ts"))
    return agg.select(
        "market", "start_ts", "end_ts", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.floor(F.col("_step") / 60).cast("bigint").alias("step_minutes"),
        F.coalesce(F.col("_maxstep") == F.col("_step"), F.lit(True)).alias("regular"),
        F.when(F.col("_step").isNull(), F.lit(0)).otherwise(
            F.floor(span / F.col("_step")) + 1 - F.col("n_rows")).cast("bigint").alias("missing_steps"))


def _centred_series(filled: DataFrame) -> DataFrame:
    return filled.filter(F.col("price_eur_mwh").isNotNull()).select("market", "_pos", "price_eur_mwh")


def split_and_scale(filled: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train (ts <= cutoff) / val split and [0, 1] scaling fitted on the train part only."""
    split = filled.withColumn("split", F.when(F.col("ts") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("val")))
    bounds = minmax_fit(split, ["market"], "price_eur_mwh", F.col("split") == "train")
    scaled = split.join(bounds, on="market").withColumn(
        "scaled", minmax_apply(F.col("price_eur_mwh"), F.col("lo"), F.col("hi")))
    return scaled


def with_month_range(bounds: DataFrame) -> DataFrame:
    """Adds the smallest and largest month number on each market's axis, ``_ma`` and ``_mb``."""
    lo, hi = axis_month_range(F.col("first_ts"), F.col("last_ts"))
    return bounds.withColumns({"_ma": lo, "_mb": hi})


def covariates(steps: DataFrame, ts: str = "ts") -> DataFrame:
    """hour, month scaled from ``_ma`` to ``_mb``, and the one-hot ISO week of ``ts``; NULL where there is no range."""
    known = F.col("_ma").isNotNull()
    return (steps.withColumn("hour", F.when(known, F.hour(ts)))
            .withColumn("month_scaled", scaled_month(F.col(ts), F.col("_ma"), F.col("_mb")))
            .withColumn("week", F.when(known, week_one_hot(F.col(ts))))
            .drop("_ma", "_mb"))


def calendar_covariates(axis: DataFrame, bounds: DataFrame, ts: str = "ts") -> DataFrame:
    """The covariates of every row of ``axis``, by its market's range of months."""
    return covariates(axis.join(with_month_range(bounds).select("market", "_ma", "_mb"), on="market", how="left"), ts)


# ---------------------------------------------------------------- jobs


def price_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed price table: one row per market and UTC instant."""
    return ingest_prices(read_table(spark, root, "spot_price_rows"))


def price_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Price rows that ingest cannot use, with the reason."""
    return quarantine_prices(read_table(spark, root, "spot_price_rows"))


def price_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each market's prices on a complete 15-minute axis, holes filled with the market mean."""
    return gap_fill(price_file_ingest(spark, root))


def price_series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Span, length, step and regularity of each market's time axis."""
    return series_profile(price_file_ingest(spark, root))


def price_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of prices per market."""
    return describe(price_file_ingest(spark, root), ["market"], "price_eur_mwh").withColumn(
        "n", F.col("n").cast("bigint"))


def price_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily min, max, mean, spread and count of negative prices per market."""
    p = F.col("price_eur_mwh")
    out = price_file_ingest(spark, root).groupBy("market", F.to_date("ts").alias("day")).agg(
        F.count(p).alias("n"), F.min(p).alias("min"), F.max(p).alias("max"), F.avg(p).alias("mean"),
        F.count(F.when(p < 0, 1)).alias("negative"))
    return out.select("market", "day", F.col("n").cast("bigint").alias("n"), "min", "max", "mean",
                      (F.col("max") - F.col("min")).alias("spread"),
                      F.col("negative").cast("bigint").alias("negative"))


def price_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average daily price shape by hour of day, split into weekdays and weekends."""
    p = F.col("price_eur_mwh")
    day_type = F.when(F.dayofweek("ts").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    out = (price_file_ingest(spark, root).filter(p.isNotNull())
           .groupBy("market", day_type.alias("day_type"), F.hour("ts").alias("hour"))
           .agg(F.count(p).alias("n"), F.avg(p).alias("mean"), F.min(p).alias("min"), F.max(p).alias("max")))
    return out.select("market", "day_type", F.col("hour").cast("int").alias("hour"),
                      F.col("n").cast("bigint").alias("n"), "mean", "min", "max")


def negative_price_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of consecutive negative quarter-hours per market."""
    prices = price_file_ingest(spark, root)
    runs = consecutive_runs(prices, ["market"], "ts", STEP_SECONDS, F.col("price_eur_mwh") < 0, "price_eur_mwh",
                            peak="min")
    return runs.select("market", "start_ts", "end_ts", F.col("samples").alias("steps"),
                       F.col("peak").alias("min_price"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of prices per market."""
    return approx_quantiles(price_file_ingest(spark, root), ["market"], "price_eur_mwh", (0.05, 0.5, 0.95),
                            ("p05", "p50", "p95"))


def price_autocorrelation(spark: SparkSession, root: str, max_lag: int = 500) -> DataFrame:
    """Autocorrelation of each market's gap-filled series per lag, with its significance band."""
    filled = gap_fill(price_file_ingest(spark, root), keep_position=True)
    acf = autocorrelation(_centred_series(filled), ["market"], "_pos", "price_eur_mwh", max_lag=max_lag)
    return acf.select("market", "lag", "r", "band")


def price_seasonality(spark: SparkSession, root: str, max_lag: int = 500) -> DataFrame:
    """Whether each market's prices are seasonal, and the period in steps and minutes."""
    prices = price_file_ingest(spark, root)
    filled = gap_fill(prices, keep_position=True)
    acf = autocorrelation(_centred_series(filled), ["market"], "_pos", "price_eur_mwh", max_lag=max_lag)
    found = seasonality(acf, ["market"], max_lag=max_lag)
    markets = prices.select("market").distinct()
    out = markets.join(found, on="market", how="left")
    steps = F.coalesce(F.col("period"), F.lit(0)).cast("int")
    return out.select("market", F.coalesce(F.col("is_seasonal"), F.lit(False)).alias("is_seasonal"),
                      steps.alias("period_steps"), (steps * F.lit(STEP_SECONDS // 60)).cast("int").alias("period_minutes"))


def price_minmax_scale(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train/val split at the cutoff and [0, 1] scaling fitted on train; keeps lo and hi to scale back."""
    scaled = split_and_scale(gap_fill(price_file_ingest(spark, root)), cutoff)
    return scaled.select("market", "ts", "split", "price_eur_mwh", "scaled", "lo", "hi")


def price_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Hour, scaled month and one-hot ISO week for every step of each market's axis."""
    prices = price_file_ingest(spark, root)
    cov = covariates(regular_axis(with_month_range(axis_bounds(prices)), ["market", "_ma", "_mb"], "first_ts", "last_ts", STEP_SECONDS))
    return cov.select("market", "ts", F.col("hour").cast("int").alias("hour"), "month_scaled",
                      F.col("week").cast("array<int>").alias("week"))


def price_training_windows(spark: SparkSession, root: str, length: int = 20,
                           cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Sliding sequences of ``length`` scaled train prices with targets one step ahead."""
    filled = gap_fill(price_file_ingest(spark, root), keep_position=True)
    train = split_and_scale(filled, cutoff).filter(F.col("split") == "train")
    return sliding_windows(train, ["market"], "_pos", "ts", "scaled", length)

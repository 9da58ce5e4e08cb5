"""Submitted price forecasts: resolve resubmissions, attach calendar covariates,
pair with actual prices, and score and rank the forecasting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridworks.functions.parsing import strip_ws
from gridworks.operators.dedupe import keep_latest
from gridworks.operators.metrics import accuracy
from gridworks.plans.prices import axis_bounds, calendar_covariates, price_file_ingest
from gridworks.sources.tables import read_table


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per market, model and target step: the latest submission (ties: larger id)."""
    normalised = forecasts.withColumn("model", F.lower(strip_ws(F.col("model"))))
    latest = keep_latest(normalised, ["market", "model", "target_ts"], ["issued_at", "forecast_id"], ["predicted"],
                         count_as="submissions")
    return latest.select("market", "model", "target_ts", "issued_at", "predicted", "forecast_id",
                         F.col("submissions").cast("bigint").alias("submissions"))


def align(latest: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecast steps that have an ingested actual price at the same instant."""
    actual = prices.select("market", F.col("ts").alias("target_ts"), F.col("price_eur_mwh").alias("actual"))
    return (latest.join(actual, on=["market", "target_ts"])
            .select("market", "model", F.col("target_ts").alias("ts"), "actual", "predicted",
                    (F.col("predicted") - F.col("actual")).alias("residual"), "issued_at"))


def forecast_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest submission per market, model and target step, with the number of submissions."""
    return latest_forecasts(read_table(spark, root, "price_forecasts"))


def forecast_step_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covariates of every forecast step and whether it lies on the market's price axis."""
    latest = forecast_latest(spark, root)
    bounds = axis_bounds(price_file_ingest(spark, root)).select("market", "first_ts", "last_ts")
    with_bounds = latest.join(bounds, on="market", how="left")
    cov = calendar_covariates(with_bounds, bounds, ts="target_ts")
    covered = F.coalesce((F.col("target_ts") >= F.col("first_ts")) & (F.col("target_ts") <= F.col("last_ts")),
                         F.lit(False))
    return cov.select("market", "model", "target_ts", F.col("hour").cast("int").alias("hour"), "month_scaled",
                      F.col("week").cast("array<int>").alias("week"), covered.alias("covered"))


def forecast_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Each latest forecast paired with the actual price at the same instant, with the residual."""
    return align(forecast_latest(spark, root), price_file_ingest(spark, root)).drop("issued_at")


def forecast_accuracy_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy metrics per market and model."""
    pairs = forecast_alignment(spark, root)
    return accuracy(pairs, ["market", "model"])


def forecast_model_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked per market by RMSE (ties by name); the best has rank 1."""
    report = forecast_accuracy_report(spark, root)
    w = Window.partitionBy("market").orderBy(F.col("rmse").asc_nulls_last(), "model")
    ranked = report.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("market", "model", "n", "rmse", "mape", "rank", (F.col("rank") == 1).alias("best"))


def forecast_error_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Error by model and whole hours of lead time between issue and target, over all markets."""
    pairs = align(forecast_latest(spark, root), price_file_ingest(spark, root)).filter(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    lead = F.floor((F.unix_micros("ts") - F.unix_micros("issued_at")) / F.lit(3_600_000_000)).cast("int")
    e = F.col("residual")
    out = pairs.withColumn("lead_hours", lead).groupBy("model", "lead_hours").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("mean_error"),
        F.count_distinct("market").alias("markets"))
    return out.select("model", "lead_hours", F.col("n").cast("bigint").alias("n"), "rmse", "mean_error",
                      F.col("markets").cast("bigint").alias("markets"))


"""Prices after the last known quarter-hour, forecast from a stored model.

One linear model serves all markets. It forecasts a price from those one step, one day and one week before,
as distances from the market's mean, so markets of any price level share it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridworks.operators.stats import bounded_mean
from gridworks.plans.prices import STEP_SECONDS, gap_fill, price_file_ingest
from gridworks.session import cut_lineage, new_work_dir

DAY, WEEK = 96, 672
#: Steps back to the prices that a forecast builds on.
LAGS = (1, DAY, DAY + 1, WEEK, WEEK + 1)
#: Latest steps of each market that are learned from and that bound its forecasts.
LEARNED_STEPS = 4 * WEEK
HORIZON = 291


def _recent(filled: DataFrame) -> DataFrame:
    """The last four weeks of every market with prices: ``market, _pos, ts, price``."""
    ends = filled.filter("price_eur_mwh is not null").groupBy("market").agg(F.max("_pos").alias("_last"))
    return filled.join(ends, "market").filter(F.col("_pos") > F.col("_last") - LEARNED_STEPS).select("market", "_pos", "ts", F.col("price_eur_mwh").alias("price"))


def learn_prices(filled: DataFrame, path: str) -> None:
    """Fit the model on gap-filled prices (with ``_pos``) of all markets and store it at ``path``, which must be new."""
    order = Window.partitionBy("market").orderBy("_pos")
    away = F.col("price") - F.col("mean")
    recent = _recent(filled)
    rows = recent.join(recent.groupBy("market").agg(bounded_mean("price").alias("mean")), "market").select("market", "_pos", away.alias("label")).select("label", *[F.lag("label", n).over(order).alias(f"lag{n}") for n in LAGS])
    # A price at its market's mean follows others at the mean: true of any market, and all that short series can tell.
    still = filled.sparkSession.createDataFrame([(0.0,) * (1 + len(LAGS))], rows.schema)
    stages = [VectorAssembler(inputCols=rows.columns[1:], outputCol="features"), LinearRegression(fitIntercept=False, regParam=1e-4, solver="normal")]
    Pipeline(stages=stages).fit(rows.na.drop().union(still)).write().save(path)


def forecast_prices(filled: DataFrame, path: str, horizon: int = HORIZON) -> DataFrame:
    """``market, step, ts, predicted`` for each market's ``horizon`` steps after its last one, from the model stored at ``path``.

    A market is one row that holds its last week. The model is applied step by step, each forecast
    joining the prices that the next ones build on, and stays within the market's prices of the last four weeks. Where
    a market has less than a week, its mean stands in. Prices are summed in order of time, so
    that each call gives exactly the same forecasts.
    """
    weights = PipelineModel.load(path).stages[-1].coefficients.toArray().tolist()
    mean = F.col("mean")
    priced = F.array_compact("known")
    average = F.aggregate(priced, F.lit(0.0), lambda total, price: total + price) / F.size(priced)
    markets = _recent(filled).groupBy("market").agg(
        F.max("ts").alias("last_ts"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.sort_array(F.collect_list(F.struct("_pos", "price")))["price"].alias("known")).withColumn(
        "mean", F.greatest("low", F.least("high", average)))
    week = F.slice(F.concat(F.array_repeat(mean, F.lit(WEEK + 1)), "known"), -(WEEK + 1), WEEK + 1)

    def following(prices: F.Column, step: F.Column) -> F.Column:
        value = mean + sum(w * (F.element_at(prices, -n) - mean) for w, n in zip(weights, LAGS))
        return F.concat(prices, F.array(F.greatest(F.col("low"), F.least(F.col("high"), value))))

    steps = F.sequence(F.lit(1), F.lit(horizon))
    path_of = F.slice(F.aggregate(steps, week, following), WEEK + 2, horizon)
    return markets.select("market", "last_ts", F.posexplode(path_of).alias("_i", "predicted")).select(
        "market", (F.col("_i") + 1).alias("step"),
        F.timestamp_seconds(F.unix_seconds("last_ts") + (F.col("_i") + 1) * STEP_SECONDS).alias("ts"), "predicted")


def price_next_days(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """The next days' prices in every market: one step learns from all markets and stores a model, the next forecasts from it."""
    filled = cut_lineage(gap_fill(price_file_ingest(spark, root), keep_position=True))
    model = new_work_dir(spark, "price-model")
    learn_prices(filled, model)
    return forecast_prices(filled, model, horizon)

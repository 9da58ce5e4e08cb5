"""When to charge a vehicle: the cheapest windows by actual prices and by submitted forecasts, and when to sell energy back."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.operators.features import sums_ahead
from gridworks.operators.trading import best_trades
from gridworks.plans.forecasts import forecast_latest
from gridworks.plans.prices import STEP_SECONDS, gap_fill, price_file_ingest

# A full charge of the usual vehicle.
CAPACITY_KWH, POWER_KW, EFFICIENCY = 60.0, 10.0, 0.80
DISCHARGING_KW = 15.0


def charge_steps(capacity_kwh: float, power_kw: float, efficiency: float) -> int:
    """Quarter-hours that a full charge takes, the last one begun counted whole."""
    return ceil(round(capacity_kwh / (power_kw * efficiency) * 3600 / STEP_SECONDS, 9))


def charge_cost(price_sum: Column, power_kw: float) -> Column:
    """Cost in EUR of drawing ``power_kw`` over steps whose EUR/MWh prices sum to ``price_sum``."""
    return price_sum / 1000 * power_kw * STEP_SECONDS / 3600


def cheapest_start(price_sum: str) -> Column:
    """Order of windows: the smallest sum, to 6 decimals, then the earliest."""
    return F.struct(F.round(price_sum, 6), "ts")


def cheapest_windows(filled: DataFrame, capacity_kwh: float = CAPACITY_KWH, power_kw: float = POWER_KW,
                     efficiency: float = EFFICIENCY) -> DataFrame:
    """Cheapest full charge among those that start on each UTC day, per market.

    ``filled`` is a gap-filled series with positions. A charge may end the next day.
    """
    starts = sums_ahead(filled.select("market", "ts", "_pos", F.col("price_eur_mwh").alias("price")), ["market"], "_pos", ["price"],
                        charge_steps(capacity_kwh, power_kw, efficiency))
    best = F.min_by(F.struct("ts", "price_sum"), cheapest_start("price_sum"))
    days = starts.groupBy("market", F.to_date("ts").alias("day")).agg(best.alias("best"), F.avg("price_sum").alias("mean_sum"))
    return days.select("market", "day", F.col("best.ts").alias("start_ts"), charge_cost(F.col("best.price_sum"), power_kw).alias("cost_eur"),
                       charge_cost(F.col("mean_sum"), power_kw).alias("mean_cost_eur"))


def planned_charges(latest: DataFrame, filled: DataFrame, capacity_kwh: float = CAPACITY_KWH, power_kw: float = POWER_KW,
                    efficiency: float = EFFICIENCY) -> DataFrame:
    """Actual cost of the full charge that each model's forecast makes look cheapest, per market and UTC day.

    Only charges with a forecast and a price at every step are compared; ``best_cost_eur``
    is the cheapest of them by actual prices.
    """
    priced = filled.select("market", "ts", "_pos", F.col("price_eur_mwh").alias("price"))
    steps = latest.select("market", "model", F.col("target_ts").alias("ts"), F.col("predicted").alias("forecast")).join(priced, ["market", "ts"])
    starts = sums_ahead(steps, ["market", "model"], "_pos", ["price", "forecast"], charge_steps(capacity_kwh, power_kw, efficiency))
    planned = F.min_by(F.struct("ts", "price_sum"), cheapest_start("forecast_sum"))
    days = starts.groupBy("market", "model", F.to_date("ts").alias("day")).agg(planned.alias("planned"), F.min("price_sum").alias("best_sum"))
    return days.select("market", "model", "day", F.col("planned.ts").alias("planned_start"),
                       charge_cost(F.col("planned.price_sum"), power_kw).alias("planned_cost_eur"),
                       charge_cost(F.col("best_sum"), power_kw).alias("best_cost_eur"))


def trading_plans(filled: DataFrame, capacity_kwh: float = CAPACITY_KWH, charging_kw: float = POWER_KW,
                  discharging_kw: float = DISCHARGING_KW, efficiency: float = EFFICIENCY) -> DataFrame:
    """The most profitable plan of buying and selling for a battery that starts each UTC day empty, per market.

    ``filled`` is a gap-filled series, so a day has at most 96 steps. Markets without prices are left out.
    """
    hours = STEP_SECONDS / 3600
    trades = best_trades(capacity_kwh, charging_kw * hours, discharging_kw * hours, efficiency)
    steps = F.array_sort(F.collect_list(F.struct("ts", "price_eur_mwh")))
    days = filled.filter("price_eur_mwh is not null").groupBy("market", F.to_date("ts").alias("_day")).agg(steps.alias("_steps"))
    planned = days.withColumn("_plan", trades(F.col("_steps.price_eur_mwh")))
    profit = F.aggregate(F.zip_with("_steps", "_plan.trade", lambda s, e: -e * s["price_eur_mwh"] / 1000), F.lit(0.0), lambda a, v: a + v)
    rows = planned.select("market", profit.alias("day_profit_eur"), F.explode(F.arrays_zip(
        F.col("_steps").alias("step"), F.col("_plan.trade").alias("trade"), F.col("_plan.charge").alias("charge"))).alias("_r"))
    return rows.select("market", "_r.step.ts", "_r.step.price_eur_mwh", F.col("_r.trade").alias("trade_kwh"),
                       F.col("_r.charge").alias("charge_kwh"), "day_profit_eur")


# ---------------------------------------------------------------- jobs


def cheapest_charge_window(spark: SparkSession, root: str) -> DataFrame:
    """When a full charge is cheapest, per market and day, and what it costs."""
    return cheapest_windows(gap_fill(price_file_ingest(spark, root), keep_position=True))


def forecast_charge_cost(spark: SparkSession, root: str) -> DataFrame:
    """What charging by each model's forecast costs, against the cheapest start."""
    return planned_charges(forecast_latest(spark, root), gap_fill(price_file_ingest(spark, root), keep_position=True))


def battery_trading_plan(spark: SparkSession, root: str) -> DataFrame:
    """When a battery buys and sells for the highest profit, per market and day."""
    return trading_plans(gap_fill(price_file_ingest(spark, root)))

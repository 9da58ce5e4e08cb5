"""Fleet telemetry jobs: imbalance against grid frequency and the resulting
dispatch signal, band limits, hourly state of charge, arrival delays and the
latest state of every vehicle.

Repeated readings are identical copies, so per-vehicle "last reading" picks are
unaffected by them and are done by aggregation (partial on the map side)
rather than by an extra de-duplication shuffle; counts de-duplicate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.functions.units import BAND_HI_HZ, BAND_LO_HZ, NOMINAL_HZ, band_excursion, clamp
from gridworks.sources.tables import read_table

CHARGE_DISPATCH_KW = 10.0
DISCHARGE_DISPATCH_KW = 15.0
LATE_AFTER_SECONDS = 60


def distinct_readings(readings: DataFrame) -> DataFrame:
    return readings.dropDuplicates(["vehicle_id", "ts"])


def last_values(cols, ts: str = "ts"):
    """Values of the latest reading by ``ts`` (NULLs kept). Readings sharing a vehicle and
    ts are identical copies, so the columns come from one reading; ``max_by`` keeps
    fixed-width buffers and lets Spark use a hash aggregate."""
    return [F.max_by(c, ts).alias(c) for c in cols]


def imbalance_per_tick(readings: DataFrame, target_hz: float = NOMINAL_HZ) -> DataFrame:
    """Per fleet and minute: each vehicle's last reading, summed charge, mean frequency,
    imbalance = charge - (frequency - target) and the dispatch signal."""
    tick = F.date_trunc("minute", "ts")
    last = (readings.groupBy("fleet_id", "vehicle_id", tick.alias("tick"))
            .agg(*last_values(["charge_kwh", "frequency_hz"])))
    per_tick = last.groupBy("fleet_id", "tick").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("charge_kwh"), F.lit(0.0)).alias("charge_sum_kwh"),
        F.avg("frequency_hz").alias("frequency_hz"))
    return with_signal(per_tick, target_hz)


def with_signal(per_tick: DataFrame, target_hz: float = NOMINAL_HZ) -> DataFrame:
    imbalance = F.col("charge_sum_kwh") - (F.col("frequency_hz") - F.lit(target_hz))
    signal = F.when(F.col("imbalance") > 0, F.lit("charge")).when(F.col("imbalance").isNotNull(), F.lit("discharge"))
    dispatch = (F.when(F.col("signal") == "charge", F.lit(CHARGE_DISPATCH_KW))
                .when(F.col("signal") == "discharge", F.lit(DISCHARGE_DISPATCH_KW)))
    return (per_tick.withColumn("imbalance", imbalance).withColumn("signal", signal)
            .withColumn("dispatch_kw", dispatch)
            .select("fleet_id", "tick", F.col("vehicles").cast("bigint").alias("vehicles"), "charge_sum_kwh",
                    "frequency_hz", "imbalance", "signal", "dispatch_kw"))


def fleet_imbalance(spark: SparkSession, root: str, target_hz: float = NOMINAL_HZ) -> DataFrame:
    """Fleet imbalance and charge/discharge signal per fleet and minute."""
    return imbalance_per_tick(read_table(spark, root, "fleet_readings"), target_hz)


def freq_band_clamp(spark: SparkSession, root: str, lo: float = BAND_LO_HZ, hi: float = BAND_HI_HZ) -> DataFrame:
    """Measured frequency limited to the band, with low/high excursion flags, per reading."""
    r = distinct_readings(read_table(spark, root, "fleet_readings"))
    f = F.col("frequency_hz")
    return r.select("vehicle_id", "ts", "fleet_id", "frequency_hz", clamp(f, lo, hi).alias("clamped_hz"),
                    band_excursion(f, lo, hi).alias("excursion"))


def fleet_soc_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fleet state of charge from each vehicle's last reading with a charge value."""
    r = read_table(spark, root, "fleet_readings").filter(F.col("charge_kwh").isNotNull())
    hour = F.date_trunc("hour", "ts")
    last = r.groupBy("fleet_id", "vehicle_id", hour.alias("hour")).agg(*last_values(["charge_kwh"]))
    c = F.col("charge_kwh")
    out = last.groupBy("fleet_id", "hour").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(c).alias("total_kwh"), F.avg(c).alias("mean_kwh"),
        F.min(c).alias("min_kwh"), F.max(c).alias("max_kwh"))
    return out.select("fleet_id", "hour", F.col("vehicles").cast("bigint").alias("vehicles"), "total_kwh",
                      "mean_kwh", "min_kwh", "max_kwh")


def readings_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay of telemetry per fleet and hour of measurement."""
    r = distinct_readings(read_table(spark, root, "fleet_readings"))
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    out = r.withColumn("_d", delay).groupBy("fleet_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("_d") > LATE_AFTER_SECONDS, 1)).alias("late"),
        F.max("_d").alias("max_delay_s"))
    return out.select("fleet_id", "hour", F.col("readings").cast("bigint").alias("readings"),
                      F.col("late").cast("bigint").alias("late"), "max_delay_s",
                      (F.col("late") / F.col("readings")).alias("share_late"))


def vehicle_last_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading with a charge value of every vehicle."""
    r = read_table(spark, root, "fleet_readings").filter(F.col("charge_kwh").isNotNull())
    last = r.groupBy("vehicle_id").agg(F.max("ts").alias("ts"), *last_values(["fleet_id", "charge_kwh", "frequency_hz"]))
    return last.select("vehicle_id", "fleet_id", "ts", "charge_kwh", "frequency_hz")


def approx_fleet_hourly_vehicles(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Readings and an approximate distinct-vehicle count per fleet and hour (HyperLogLog++)."""
    r = read_table(spark, root, "fleet_readings")
    out = r.groupBy("fleet_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_approx"))
    return out.select("fleet_id", "hour", F.col("readings").cast("bigint").alias("readings"),
                      F.col("vehicles_approx").cast("bigint").alias("vehicles_approx"))


def fleet_signal_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of charge, discharge and undefined signals per fleet, with mean imbalance."""
    ticks = fleet_imbalance(spark, root)
    out = ticks.groupBy("fleet_id", F.to_date("tick").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("signal") == "charge", 1)).alias("charge_ticks"),
        F.count(F.when(F.col("signal") == "discharge", 1)).alias("discharge_ticks"),
        F.count(F.when(F.col("signal").isNull(), 1)).alias("null_ticks"),
        F.avg("imbalance").alias("mean_imbalance"))
    return out.select("fleet_id", "day", *[F.col(c).cast("bigint").alias(c) for c in
                                            ("ticks", "charge_ticks", "discharge_ticks", "null_ticks")],
                      "mean_imbalance")


def fleet_dispatch_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy the dispatch signals request per fleet and UTC day.

    Each minute tick asks every reporting vehicle of the fleet to charge or
    discharge at the signal's rate for one minute: dispatch_kw x vehicles / 60
    kWh. Ticks without a signal request nothing.
    """
    ticks = fleet_imbalance(spark, root)
    energy = F.col("dispatch_kw") * F.col("vehicles") / F.lit(60.0)
    out = ticks.groupBy("fleet_id", F.to_date("tick").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("signal") == "charge", energy)), F.lit(0.0)).alias("charge_kwh"),
        F.coalesce(F.sum(F.when(F.col("signal") == "discharge", energy)), F.lit(0.0)).alias("discharge_kwh"),
        F.sum(F.when(F.col("signal").isNotNull(), F.col("vehicles"))).cast("bigint").alias("vehicle_minutes"))
    return out.select("fleet_id", "day", "charge_kwh", "discharge_kwh",
                      F.coalesce(F.col("vehicle_minutes"), F.lit(0)).cast("bigint").alias("vehicle_minutes"))

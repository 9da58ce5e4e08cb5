"""EV fleet jobs: vehicle ratings, charge durations, battery-event cleaning, the
clamped battery ledger and its daily roll-ups, fleet capacity and session checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridworks.functions.battery import (DEFAULT_EFFICIENCY, charge_hours, effective_voltage, max_current_a,
                                         normalise_supply)
from gridworks.functions.parsing import strip_ws
from gridworks.operators.ledger import clamped_balance, event_function
from gridworks.sources.tables import read_table

# Battery actions that move energy.
ENERGY_ACTIONS = ("charge", "discharge")
HOUR_US = 3_600_000_000


def rate_vehicles(vehicles: DataFrame) -> DataFrame:
    """Maximum current (A) and power (W) of each vehicle from its supply type."""
    supply = normalise_supply(F.col("supply"))
    v_eff = effective_voltage(F.col("supply_norm"), F.col("voltage_v"))
    current = max_current_a(F.col("capacity_kwh"), F.col("_v_eff"), F.col("c_rate"))
    return (vehicles.withColumn("supply_norm", supply).withColumn("_v_eff", v_eff)
            .withColumn("current_a", current)
            .withColumn("power_w", F.col("current_a") * F.col("_v_eff"))
            .drop("_v_eff"))


def clean_battery_events(events: DataFrame) -> DataFrame:
    """One row per event id, normalised."""
    return normalise_battery_events(events.dropDuplicates(["event_id"]))


def normalise_battery_events(events: DataFrame) -> DataFrame:
    """Events with a normalised action, an ``applies`` flag and signed energy."""
    action = F.lower(strip_ws(F.col("action")))
    named = events.withColumn("action", action)
    applies = (F.col("action").isin(*ENERGY_ACTIONS) & F.col("rate_kw").isNotNull() & F.col("hours").isNotNull())
    energy = F.when(applies, F.when(F.col("action") == "charge", F.col("rate_kw") * F.col("hours"))
                    .otherwise(-(F.col("rate_kw") * F.col("hours"))))
    return named.withColumn("applies", applies).withColumn("energy_kwh", energy).select(
        "event_id", "vehicle_id", "ts", "seq", "action", "rate_kw", "hours", "applies", "energy_kwh", "received_at")


def battery_charge_ledger(events: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Charge after each applied event of every vehicle with a known capacity.

    ``events`` are cleaned events; only rows with ``applies`` are used.
    """
    caps = vehicles.filter(F.col("capacity_kwh").isNotNull()).select("vehicle_id", "capacity_kwh")
    applied = events.filter(F.col("applies")).join(caps, on="vehicle_id")
    is_charge = F.col("action") == "charge"
    s, lo, hi = event_function(is_charge, F.col("rate_kw") * F.col("hours"), F.col("capacity_kwh"))
    fn = applied.select("vehicle_id", "event_id", "ts", "seq", s.alias("s"), lo.alias("lo"), hi.alias("hi"))
    return clamped_balance(fn, "vehicle_id", "event_id", "ts", "seq", out="charge_kwh")


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.dropDuplicates(["session_id"])


def plugged_hours(sessions: DataFrame) -> DataFrame:
    """``plugged_us``, the microseconds each vehicle is plugged in, per UTC ``hour``.

    Time that several sessions of a vehicle cover counts once. Sessions are cut at full hours
    first, so overlaps are resolved within one vehicle's hour, however many sessions it has.
    Open sessions and those that do not end after they start are left out.
    """
    last = F.date_trunc("hour", F.col("plug_out") - F.expr("interval 1 microsecond"))
    hours = F.explode(F.sequence(F.date_trunc("hour", "plug_in"), last, F.expr("interval 1 hour")))
    start = F.unix_micros("hour")
    parts = (sessions.filter(F.col("plug_out") > F.col("plug_in")).select("vehicle_id", "plug_in", "plug_out", hours.alias("hour"))
             .select("vehicle_id", "hour", F.greatest(F.unix_micros("plug_in"), start).alias("from_us"),
                     F.least(F.unix_micros("plug_out"), start + HOUR_US).alias("to_us")))
    earlier = Window.partitionBy("vehicle_id", "hour").orderBy("from_us", "to_us").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("from_us", F.max("to_us").over(earlier))
    return (parts.withColumn("new_us", F.greatest(F.lit(0), F.col("to_us") - new_from))
            .groupBy("vehicle_id", "hour").agg(F.sum("new_us").alias("plugged_us")))


def measured_sessions(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """What the telemetry says about each session with at least two readings, against what its charger allows.

    ``readings`` has ``vehicle_id, ts, charge_kwh``, each reading once. Sessions and readings meet by vehicle and
    hour, so a busy vehicle spreads over many tasks. An open session lasts to its vehicle's last reading.
    """
    known = readings.filter("charge_kwh is not null").select("vehicle_id", "ts", "charge_kwh")
    spans = known.groupBy("vehicle_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    within = (sessions.join(spans, "vehicle_id").withColumn("_from", F.greatest("plug_in", "_first")).withColumn("_to", F.least("plug_out", "_last"))
              .filter("plug_in is not null and _from <= _to"))
    hours = F.sequence(F.date_trunc("hour", "_from"), F.date_trunc("hour", "_to"), F.expr("interval 1 hour"))
    parts = within.select("session_id", "vehicle_id", "_from", "_to", F.explode(hours).alias("_hour"))
    found = parts.join(known.withColumn("_hour", F.date_trunc("hour", "ts")), ["vehicle_id", "_hour"]).filter("ts between _from and _to")
    reading = F.struct("ts", "charge_kwh")
    measured = found.groupBy("session_id").agg(F.count("*").alias("readings"), F.min(reading).alias("_a"), F.max(reading).alias("_b")).filter("readings > 1")
    covered = (F.unix_micros("_b.ts") - F.unix_micros("_a.ts")) / HOUR_US
    possible = F.col("power_w") / 1000 * F.coalesce("efficiency", F.lit(DEFAULT_EFFICIENCY)) * F.col("covered_hours")
    return (sessions.join(measured, "session_id").withColumn("covered_hours", covered)
            .withColumn("measured_kwh", F.col("_b.charge_kwh") - F.col("_a.charge_kwh")).withColumn("possible_kwh", possible)
            .select("session_id", "vehicle_id", "readings", "covered_hours", "measured_kwh", "possible_kwh",
                    (F.round(F.abs("measured_kwh"), 3) > F.col("possible_kwh")).alias("excess")))


# ---------------------------------------------------------------- jobs


def vehicle_rating(spark: SparkSession, root: str) -> DataFrame:
    """Maximum charging current and power of every vehicle."""
    rated = rate_vehicles(read_table(spark, root, "vehicles"))
    return rated.select("vehicle_id", "fleet_id", "supply_norm", "current_a", "power_w")


def charge_time(spark: SparkSession, root: str) -> DataFrame:
    """Hours to fully charge or discharge each session's battery at its power and efficiency."""
    sessions = distinct_sessions(read_table(spark, root, "charge_sessions"))
    vehicles = read_table(spark, root, "vehicles").select("vehicle_id", "capacity_kwh")
    eff = F.coalesce(F.col("efficiency"), F.lit(DEFAULT_EFFICIENCY))
    joined = sessions.join(vehicles, on="vehicle_id", how="left").withColumn("efficiency_used", eff)
    return joined.select("session_id", "vehicle_id", "capacity_kwh", "power_w", "efficiency_used",
                         charge_hours(F.col("capacity_kwh"), F.col("power_w"), F.col("efficiency_used")).alias("hours"))


def battery_event_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Battery events without redeliveries, with normalised action and signed energy."""
    return clean_battery_events(read_table(spark, root, "battery_events"))


def battery_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Battery charge of every vehicle after each applied event, clamped at every step."""
    events = battery_event_dedupe(spark, root)
    vehicles = read_table(spark, root, "vehicles")
    return battery_charge_ledger(events, vehicles)


def fleet_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Requested charge and discharge energy per fleet and UTC day, before clamping."""
    events = battery_event_dedupe(spark, root).filter(F.col("applies"))
    fleets = read_table(spark, root, "vehicles").select("vehicle_id", "fleet_id")
    e = F.col("rate_kw") * F.col("hours")
    out = events.join(fleets, on="vehicle_id").groupBy("fleet_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.coalesce(F.sum(F.when(F.col("action") == "charge", e)), F.lit(0.0)).alias("charged_kwh"),
        F.coalesce(F.sum(F.when(F.col("action") == "discharge", e)), F.lit(0.0)).alias("discharged_kwh"))
    return out.select("fleet_id", "day", F.col("events").cast("bigint").alias("events"),
                      F.col("vehicles").cast("bigint").alias("vehicles"), "charged_kwh", "discharged_kwh")


def fleet_flex_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Total rated power and battery capacity per fleet."""
    rated = rate_vehicles(read_table(spark, root, "vehicles"))
    out = rated.groupBy("fleet_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count("power_w").alias("rated"),
        F.coalesce(F.sum(F.col("power_w") / F.lit(1000.0)), F.lit(0.0)).alias("power_kw"),
        F.coalesce(F.sum("capacity_kwh"), F.lit(0.0)).alias("capacity_kwh"))
    return out.select("fleet_id", F.col("vehicles").cast("bigint").alias("vehicles"),
                      F.col("rated").cast("bigint").alias("rated"), "power_kw", "capacity_kwh")


def fleet_flex_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Energy each fleet's plugged-in vehicles could exchange with the grid, per UTC hour.

    Unrated vehicles count as plugged in but add no energy.
    """
    plugged = plugged_hours(distinct_sessions(read_table(spark, root, "charge_sessions")))
    energy = F.col("power_w") / 1000 * F.col("plugged_us") / HOUR_US
    return plugged.join(vehicle_rating(spark, root), on="vehicle_id").groupBy("fleet_id", "hour").agg(
        F.count("*").alias("vehicles"), (F.sum("plugged_us") / HOUR_US).alias("plugged_hours"),
        F.coalesce(F.sum(energy), F.lit(0.0)).alias("flex_kwh"))


def session_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Charging sessions whose vehicle is missing from the fleet register."""
    sessions = distinct_sessions(read_table(spark, root, "charge_sessions"))
    vehicles = read_table(spark, root, "vehicles").select("vehicle_id")
    return sessions.join(vehicles, on="vehicle_id", how="left_anti").select("session_id", "vehicle_id", "plug_in")


def session_energy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sessions checked against telemetry: did the battery change by more than the charger's power allows?"""
    sessions = distinct_sessions(read_table(spark, root, "charge_sessions"))
    readings = read_table(spark, root, "fleet_readings").select("vehicle_id", "ts", "charge_kwh")
    return measured_sessions(sessions, readings.dropDuplicates(["vehicle_id", "ts"]))


def station_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, vehicles, plugged hours and open sessions per station and plug-in day."""
    sessions = distinct_sessions(read_table(spark, root, "charge_sessions")).filter(F.col("station_id").isNotNull())
    hours = (F.unix_micros("plug_out") - F.unix_micros("plug_in")) / F.lit(3_600_000_000.0)
    out = sessions.groupBy("station_id", F.to_date("plug_in").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.coalesce(F.sum(hours), F.lit(0.0)).alias("plugged_hours"),
        F.count(F.when(F.col("plug_out").isNull(), 1)).alias("open_sessions"))
    return out.select("station_id", "day", F.col("sessions").cast("bigint").alias("sessions"),
                      F.col("vehicles").cast("bigint").alias("vehicles"), "plugged_hours",
                      F.col("open_sessions").cast("bigint").alias("open_sessions"))


def battery_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's closing charge per UTC day with events, and the day's range."""
    ledger = battery_ledger(spark, root)
    out = ledger.groupBy("vehicle_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.struct("ts", "seq", "charge_kwh")).alias("_last"),
        F.min("charge_kwh").alias("min_kwh"), F.max("charge_kwh").alias("max_kwh"))
    return out.select("vehicle_id", "day", F.col("events").cast("bigint").alias("events"),
                      F.col("_last.charge_kwh").alias("close_kwh"), "min_kwh", "max_kwh")

"""Structured Streaming versions of the ingest and telemetry jobs.

Every job reads files as they arrive in a source folder, keeps its progress
(and any state) in a checkpoint folder, and writes to a target table with an
exactly-once sink, so a stopped job resumes without losing or repeating rows.
``trigger_available_now`` processes what is there and stops (batch-style
catch-up); otherwise the query keeps running and is returned to the caller.

* ``ingest_price_stream``   spot-price rows → typed price table (first row per instant kept)
* ``ingest_frequency_stream`` whole frequency files → cleaned deviation table
* ``dedupe_readings_stream`` telemetry → table without repeats, late rows dropped
* ``fleet_imbalance_stream`` telemetry → imbalance and dispatch signal per completed minute
* ``band_alerts_stream``     telemetry → per-minute alerts for out-of-band frequency
* ``battery_ledger_stream``  battery events → clamped charge per event, in event order
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridworks.functions.units import BAND_HI_HZ, BAND_LO_HZ, NOMINAL_HZ
from gridworks.operators.dedupe import keep_first
from gridworks.operators.ledger import event_function
from gridworks.plans.fleet import normalise_battery_events
from gridworks.plans.frequency import data_lines, first_deviations
from gridworks.plans.prices import parse_price_rows
from gridworks.plans.telemetry import last_values, with_signal
from gridworks.streaming.ledger import APPLIED, BatteryLedger


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, trigger_available_now: bool) -> StreamingQuery:
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_available_now:
        query.awaitTermination()
    return query


def _write_version(target_dir: str, checkpoint_dir: str, *partition_by: str):
    """A sink that gives every batch of every stream a folder of its own; a replayed batch replaces its folder only.

    A stream is known by the id in its checkpoint, so one with a new checkpoint, which counts
    its batches from 0 again, adds to the target.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.read.json(f"{checkpoint_dir.rstrip('/')}/metadata").first()["id"]
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{target_dir.rstrip('/')}/stream={stream}/batch={batch_id}")
    return write


def read_ingested_prices(spark: SparkSession, target_dir: str) -> DataFrame:
    """The typed price table as of the last batch that ``ingest_price_stream`` wrote."""
    return keep_first(spark.read.parquet(target_dir), ["market", "ts"], ["file_name", "row_no"], ["price_eur_mwh"]).select(
        "market", "ts", "price_eur_mwh")


def ingest_price_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                        checkpoint_dir: str, trigger_available_now: bool = True,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    """Typed price table kept correct whatever the order and batching of arriving files.

    Of a market's repeated instants the row first in file order counts, whenever it
    arrives. The best row per market and instant lives in checkpointed state; each batch
    appends the keys it touched, and ``read_ingested_prices`` resolves them.
    """
    rows = parse_price_rows(_source(spark, source_dir, schema, files_per_batch)).filter(F.col("ts").isNotNull() & F.col("_price_ok"))
    first = rows.groupBy("market", "ts").agg(F.min(F.struct("file_name", "row_no", "price_eur_mwh")).alias("first"))
    writer = (first.select("market", "ts", "first.*").writeStream.outputMode("update").foreachBatch(_write_version(target_dir, checkpoint_dir))
              .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger_available_now)


def read_ingested_deviations(spark: SparkSession, target_dir: str) -> DataFrame:
    """The cleaned deviation table as of the last batch that ``ingest_frequency_stream`` wrote."""
    return first_deviations(spark.read.parquet(target_dir))


def ingest_frequency_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                            checkpoint_dir: str, trigger_available_now: bool = True,
                            files_per_batch: int | None = 1) -> StreamingQuery:
    """Cleaned deviation table from line files that each hold whole text files.

    Each batch is cleaned like the batch job (framing needs whole files) and appended with
    its lines' places; ``read_ingested_deviations`` picks the first line of repeated
    instants, so neither arrival order nor restarts matter and no batch reads the target.
    """
    def clean(batch: DataFrame, batch_id: int) -> None:
        rows = data_lines(batch).withColumns({"year": F.year("ts"), "month": F.month("ts")})
        _write_version(target_dir, checkpoint_dir, "year", "month")(rows, batch_id)

    lines = _source(spark, source_dir, schema, files_per_batch)
    writer = lines.writeStream.foreachBatch(clean).option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger_available_now)


def _kept_readings(readings: DataFrame, lateness: str) -> DataFrame:
    on_time = F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness}")
    return readings.filter(on_time).withWatermark("ts", lateness)


def dedupe_readings_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                           checkpoint_dir: str, lateness: str = "1 hour", trigger_available_now: bool = True,
                           files_per_batch: int | None = 1) -> StreamingQuery:
    """Telemetry without repeats; readings arriving later than ``lateness`` are dropped.

    Seen (vehicle, ts) keys live in checkpointed state and are evicted once
    the watermark passes them; the file sink commits each batch exactly once.
    """
    readings = _kept_readings(_source(spark, source_dir, schema, files_per_batch), lateness)
    deduped = readings.dropDuplicates(["vehicle_id", "ts"]).select(
        "fleet_id", "vehicle_id", "ts", "charge_kwh", "frequency_hz", "received_at")
    writer = (deduped.writeStream.format("parquet").outputMode("append").option("path", target_dir)
              .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger_available_now)


def fleet_imbalance_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                           checkpoint_dir: str, lateness: str = "10 minutes", target_hz: float = NOMINAL_HZ,
                           trigger_available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Fleet imbalance per minute tick, appended once the tick can no longer change.

    Two chained windowed aggregations: each vehicle's last reading per tick,
    then the fleet totals per tick; both are finalised by the watermark.
    """
    readings = _kept_readings(_source(spark, source_dir, schema, files_per_batch), lateness)
    last = (readings.groupBy(F.window("ts", "1 minute").alias("w"), "fleet_id", "vehicle_id")
            .agg(*last_values(["charge_kwh", "frequency_hz"])))
    per_tick = (last.groupBy("w", "fleet_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.coalesce(F.sum("charge_kwh"), F.lit(0.0)).alias("charge_sum_kwh"),
        F.avg("frequency_hz").alias("frequency_hz")).withColumn("tick", F.col("w.start")))
    out = with_signal(per_tick, target_hz)
    writer = (out.writeStream.format("parquet").outputMode("append").option("path", target_dir)
              .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger_available_now)


def band_alerts_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                       checkpoint_dir: str, lateness: str = "10 minutes", lo: float = BAND_LO_HZ,
                       hi: float = BAND_HI_HZ, trigger_available_now: bool = True,
                       files_per_batch: int | None = 1) -> StreamingQuery:
    """Per fleet and minute, the count and range of out-of-band readings, appended as ticks complete."""
    readings = _kept_readings(_source(spark, source_dir, schema, files_per_batch), lateness)
    f = F.col("frequency_hz")
    outside = readings.dropDuplicates(["vehicle_id", "ts"]).filter((f < lo) | (f > hi))
    alerts = (outside.groupBy(F.window("ts", "1 minute").alias("w"), "fleet_id")
              .agg(F.count(F.lit(1)).alias("excursions"), F.min(f).alias("min_hz"), F.max(f).alias("max_hz"))
              .select("fleet_id", F.col("w.start").alias("tick"),
                      F.col("excursions").cast("bigint").alias("excursions"), "min_hz", "max_hz"))
    writer = (alerts.writeStream.format("parquet").outputMode("append").option("path", target_dir)
              .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger_available_now)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def battery_ledger_stream(spark: SparkSession, source_dir: str, schema: T.StructType, vehicles: DataFrame,
                          target_dir: str, late_dir: str, checkpoint_dir: str, lateness: str = "1 hour",
                          trigger_available_now: bool = True,
                          files_per_batch: int | None = 1) -> tuple[StreamingQuery, StreamingQuery]:
    """Clamped battery charge per applied event from a stream of events.

    Events later than ``lateness`` go to ``late_dir``. Kept events wait in
    state until the watermark passes them, then are applied in
    event order, so the result does not depend on arrival order. Redeliveries
    are recognised by event id (pending) or by order (already applied).
    """
    events = normalise_battery_events(_source(spark, source_dir, schema, files_per_batch))
    on_time = F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness}")
    caps = vehicles.filter(F.col("capacity_kwh").isNotNull()).select("vehicle_id", "capacity_kwh")
    # Redeliveries carry the same times, so these keys leave the state once the watermark passes.
    late = events.filter(~on_time).withWatermark("received_at", lateness).dropDuplicates(["event_id", "received_at"])
    late_writer = (late.writeStream.format("parquet").outputMode("append").option("path", late_dir)
                   .option("checkpointLocation", checkpoint_dir.rstrip("/") + "-late"))
    late_query = _start(late_writer, trigger_available_now)
    kept = (events.filter(on_time & F.col("applies")).withWatermark("ts", lateness).join(caps, on="vehicle_id"))
    step, lo, hi = event_function(F.col("action") == "charge", F.col("rate_kw") * F.col("hours"), F.col("capacity_kwh"))
    fn = kept.select("vehicle_id", F.unix_micros("ts").alias("ts_us"), "seq", "event_id", step.alias("s"), lo.alias("lo"), hi.alias("hi"), "ts")
    # ``ts`` carries the watermark; the ledger itself reads the columns before it.
    ledger = fn.groupBy("vehicle_id").transformWithState(BatteryLedger(), APPLIED, "append", "EventTime").select(
        "vehicle_id", "event_id", F.timestamp_micros("ts_us").alias("ts"), "seq", "charge_kwh")
    writer = (ledger.writeStream.format("parquet").outputMode("append").option("path", target_dir)
              .option("checkpointLocation", checkpoint_dir))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # maps and timers need it; a query keeps the settings that it starts with
    try:
        return _start(writer, trigger_available_now), late_query
    finally:
        spark.conf.set(STATE_STORE, before)


__all__ = ["ingest_price_stream", "ingest_frequency_stream", "dedupe_readings_stream", "fleet_imbalance_stream",
           "band_alerts_stream", "battery_ledger_stream", "read_ingested_prices", "read_ingested_deviations"]

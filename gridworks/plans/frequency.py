"""Grid-frequency jobs: clean raw monthly text files into a deviation series per
recorder, archive it, impute and convert to hertz, and report completeness,
gaps, excursions, daily statistics, quantiles and seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridworks.functions.calendar import month_bounds
from gridworks.functions.parsing import parse_number
from gridworks.functions.units import NOMINAL_HZ, hz_to_mhz, mhz_to_hz
from gridworks.operators.autocorr import autocorrelation, seasonality
from gridworks.operators.dedupe import keep_first
from gridworks.operators.ledger import clamped_balance, event_function
from gridworks.operators.sequence import consecutive_runs, epoch_seconds, previous_instant
from gridworks.operators.stats import approx_quantiles, bounded_mean, describe
from gridworks.session import new_work_dir
from gridworks.sources.archives import (read_monthly_archives, read_series_csv, write_monthly_archives,
                                        write_series_csv)
from gridworks.sources.exports import make_current, new_version
from gridworks.sources.frequency_text import classify_lines, select_months
from gridworks.sources.tables import read_table

SAMPLE_SECONDS = 10
EXCURSION_MHZ = 100.0
# A battery that supplies reserve: full power is due from this deviation on.
RESERVE_BAND_MHZ = 200.0
RESERVE_CAPACITY_KWH, RESERVE_CHARGING_KW, RESERVE_DISCHARGING_KW = 60.0, 10.0, 15.0
MONTH_KEY = ("recorder_id", "year", "month")


def clean_deviations(lines: DataFrame, strict: bool = False, years: Sequence[int] | None = None,
                     months: Sequence[int] | None = None, nominal_hz: float = NOMINAL_HZ) -> DataFrame:
    """One row per recorder and timestamp: deviation from the nominal frequency in mHz.

    A repeated timestamp keeps the line with the smallest line number, even when
    its value is empty. In strict mode a non-numeric value fails the job.
    """
    return first_deviations(data_lines(select_months(lines, years, months), strict, nominal_hz))


def data_lines(lines: DataFrame, strict: bool = False, nominal_hz: float = NOMINAL_HZ) -> DataFrame:
    """Every data line's instant and deviation, with the line's place."""
    c = classify_lines(lines)
    data = c.filter(~F.col("framing") & F.col("ts").isNotNull() & (F.col("text") != ""))
    hz = parse_number(F.col("value_text"), strict=strict)
    return data.select("recorder_id", "ts", "line_no", "file_name", hz_to_mhz(hz, nominal_hz).alias("deviation_mhz"))


def first_deviations(data: DataFrame) -> DataFrame:
    """The first of each recorder's lines with the same instant, by line number, then file name."""
    first = keep_first(data, ["recorder_id", "ts"], ["line_no", "file_name"], ["deviation_mhz"])
    return first.select("recorder_id", "ts", "deviation_mhz", F.year("ts").alias("year"),
                        F.month("ts").alias("month"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)
    return c.filter(F.col("reason").isNotNull()).select("recorder_id", "file_name", "line_no", "reason",
                                                        F.col("text").alias("line_text"))


def impute_hz(archived: DataFrame, nominal_hz: float = NOMINAL_HZ) -> DataFrame:
    """Hz from archived mHz; NULLs take the recorder-month mean (a grouped mean joined back)."""
    hz = archived.withColumn("frequency_hz", mhz_to_hz(F.col("deviation_mhz"), nominal_hz))
    means = hz.groupBy(*MONTH_KEY).agg(bounded_mean("frequency_hz").alias("_mean"))
    filled = hz.join(means, on=list(MONTH_KEY))
    imputed = F.col("frequency_hz").isNull() & F.col("_mean").isNotNull()
    return filled.select("recorder_id", "ts", F.coalesce(F.col("frequency_hz"), F.col("_mean")).alias("frequency_hz"),
                         imputed.alias("imputed"), "year", "month")


def as_archived(clean: DataFrame, decimals: int = 1) -> DataFrame:
    """The values exactly as the archive stores them (fixed decimals)."""
    return clean.withColumn("deviation_mhz", F.round("deviation_mhz", decimals))


def seasonality_report(series: DataFrame, max_lag: int = 500) -> DataFrame:
    """Summary and seasonality per recorder-month of non-NULL ``frequency_hz`` in time order.

    Positions are ranks within a recorder-month, a group bounded by the month's
    sample count; autocorrelation is then computed in blocks (see operators.autocorr).
    """
    values = series.filter(F.col("frequency_hz").isNotNull())
    pos = F.row_number().over(Window.partitionBy(*MONTH_KEY).orderBy("ts")) - 1
    ranked = values.withColumn("_pos", pos)
    summary = describe(values, list(MONTH_KEY), "frequency_hz")
    acf = autocorrelation(ranked.select(*MONTH_KEY, "_pos", "frequency_hz"), list(MONTH_KEY), "_pos",
                          "frequency_hz", max_lag=max_lag)
    found = seasonality(acf, list(MONTH_KEY), max_lag=max_lag)
    out = summary.join(found, on=list(MONTH_KEY), how="left")
    return out.select(*MONTH_KEY, F.col("n").cast("bigint").alias("n"), "mean", "std", "min", "q25", "q50", "q75",
                      "max", F.coalesce(F.col("is_seasonal"), F.lit(False)).alias("is_seasonal"),
                      F.coalesce(F.col("period"), F.lit(0)).cast("int").alias("period"))


def run_frequency_pipeline(lines: DataFrame, out_root: str, strict: bool = False,
                           years: Sequence[int] | None = None, months: Sequence[int] | None = None,
                           nominal_hz: float = NOMINAL_HZ) -> dict[str, str]:
    """The whole file flow: clean → monthly archives → reload → impute → series CSV → report.

    Keeps ``archive``, ``quarantine``, ``series`` and ``report`` below ``out_root`` and returns
    the paths of their new versions. Another run there replaces what ``current_path`` names, once it is
    complete. ``years`` and ``months`` select files by name.
    """
    lines = select_months(lines, years, months)
    spark = lines.sparkSession
    paths = {name: new_version(f"{out_root.rstrip('/')}/{name}") for name in ("archive", "quarantine", "series", "report")}
    write_monthly_archives(clean_deviations(lines, strict=strict, nominal_hz=nominal_hz), paths["archive"])
    quarantine_lines(lines).write.parquet(paths["quarantine"])
    reloaded = read_monthly_archives(spark, paths["archive"])
    write_series_csv(impute_hz(reloaded, nominal_hz), paths["series"])
    seasonality_report(read_series_csv(spark, paths["series"])).write.parquet(paths["report"])
    for path in paths.values():
        make_current(spark, path)
    return paths


def replay_reserve(deviations: DataFrame, capacity_kwh: float = RESERVE_CAPACITY_KWH, charging_kw: float = RESERVE_CHARGING_KW,
                   discharging_kw: float = RESERVE_DISCHARGING_KW, band_mhz: float = RESERVE_BAND_MHZ) -> DataFrame:
    """What a battery that answers every deviation for one sample exchanges with the grid, per recorder and day.

    The battery starts empty and is never reset. It charges while the frequency is high and discharges while
    it is low, in proportion to the deviation. Energy that it is too full or too empty for is missed.
    """
    x = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce("deviation_mhz", F.lit(0.0)) / band_mhz))
    energy = F.abs("_x") * F.when(F.col("_x") > 0, charging_kw).otherwise(discharging_kw) * SAMPLE_SECONDS / 3600
    s, lo, hi = event_function(F.col("_x") > 0, energy, F.lit(capacity_kwh))
    asked = deviations.select("recorder_id", "ts", F.lit(0).alias("_id"), F.lit(0).alias("_seq"), x.alias("_x"))
    steps = clamped_balance(asked.select("*", s.alias("s"), lo.alias("lo"), hi.alias("hi")), "recorder_id", "_id", "ts", "_seq",
                            out="charge_kwh", moves=True)
    return steps.groupBy("recorder_id", F.to_date("ts").alias("day")).agg(
        F.sum(F.greatest("moved", F.lit(0.0))).alias("charged_kwh"), F.sum(F.greatest(-F.col("moved"), F.lit(0.0))).alias("discharged_kwh"),
        F.sum(F.abs(F.col("asked") - F.col("moved"))).alias("missed_kwh"), F.max_by("charge_kwh", "ts").alias("close_kwh"))


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_freq_lines")


def freq_month_archive(spark: SparkSession, root: str, years: Sequence[int] | None = None,
                       months: Sequence[int] | None = None, strict: bool = False) -> DataFrame:
    """Cleaned deviation series per recorder and timestamp, as archived by month."""
    return clean_deviations(_lines(spark, root), strict=strict, years=years, months=months)


def freq_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every non-framing line that is blank, has no valid time, or has a non-numeric value."""
    return quarantine_lines(_lines(spark, root))


def freq_hz_impute(spark: SparkSession, root: str) -> DataFrame:
    """Archived deviations in Hz with missing values filled by the recorder-month mean."""
    return impute_hz(as_archived(freq_month_archive(spark, root))).select("recorder_id", "ts", "frequency_hz",
                                                                           "imputed")


def freq_seasonality_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics and seasonality test per recorder-month."""
    return seasonality_report(impute_hz(as_archived(freq_month_archive(spark, root))))


def freq_pipeline_files(spark: SparkSession, root: str, years: Sequence[int] | None = None,
                        months: Sequence[int] | None = None, nominal_hz: float = NOMINAL_HZ) -> DataFrame:
    """The monthly report of the whole file flow, which leaves its files in a new shared folder."""
    paths = run_frequency_pipeline(_lines(spark, root), new_work_dir(spark, "frequency"), years=years, months=months, nominal_hz=nominal_hz)
    return spark.read.parquet(paths["report"])


def freq_month_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Expected, observed and missing 10-second samples per recorder-month."""
    archive = freq_month_archive(spark, root)
    out = archive.groupBy(*MONTH_KEY).agg(F.count_distinct("ts").alias("observed"))
    start, end = month_bounds(F.col("year"), F.col("month"))
    expected = F.floor((epoch_seconds(end) - epoch_seconds(start)) / SAMPLE_SECONDS) + 1
    return out.select(*MONTH_KEY, expected.alias("expected"), F.col("observed").cast("bigint").alias("observed"),
                      (expected - F.col("observed")).cast("bigint").alias("missing"),
                      (F.col("observed") / expected).alias("completeness"))


def freq_series_head(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned samples of each recorder (top-n per group, limited before the shuffle)."""
    archive = freq_month_archive(spark, root)
    pos = F.row_number().over(Window.partitionBy("recorder_id").orderBy("ts"))
    return (archive.withColumn("position", pos).filter(F.col("position") <= n)
            .select("recorder_id", F.col("position").cast("int").alias("position"), "ts", "deviation_mhz"))


def freq_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily deviation statistics per recorder."""
    archive = freq_month_archive(spark, root)
    d = F.col("deviation_mhz")
    out = archive.groupBy("recorder_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.count(d).alias("valid"), F.avg(d).alias("mean_mhz"),
        F.stddev_samp(d).alias("std_mhz"), F.min(d).alias("min_mhz"), F.max(d).alias("max_mhz"),
        F.count(F.when(F.abs(d) > 200, 1)).alias("outside_200"))
    return out.select("recorder_id", "day", F.col("samples").cast("bigint").alias("samples"),
                      F.col("valid").cast("bigint").alias("valid"), "mean_mhz", "std_mhz", "min_mhz", "max_mhz",
                      F.col("outside_200").cast("bigint").alias("outside_200"))


def freq_excursion_events(spark: SparkSession, root: str, threshold: float = EXCURSION_MHZ) -> DataFrame:
    """Runs of consecutive 10-second samples with |deviation| at or above the threshold."""
    archive = freq_month_archive(spark, root)
    runs = consecutive_runs(archive, ["recorder_id"], "ts", SAMPLE_SECONDS,
                            F.abs(F.col("deviation_mhz")) >= F.lit(threshold), "deviation_mhz", peak="absmax")
    return runs.select("recorder_id", "start_ts", "end_ts", "samples", F.col("peak").alias("peak_mhz"))


def freq_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each recorder-month's 10-second sampling."""
    archive = freq_month_archive(spark, root).select(*MONTH_KEY, "ts")
    with_prev = previous_instant(archive, list(MONTH_KEY), "ts")
    diff = epoch_seconds(F.col("ts")) - epoch_seconds(F.col("prev_ts"))
    gaps = with_prev.withColumn("_d", diff).filter(F.col("_d") > SAMPLE_SECONDS)
    step = F.expr(f"INTERVAL {SAMPLE_SECONDS} SECONDS")
    return gaps.select("recorder_id", (F.col("prev_ts") + step).alias("gap_start"),
                       (F.col("ts") - step).alias("gap_end"),
                       (F.floor(F.col("_d") / F.lit(SAMPLE_SECONDS)) - 1).cast("bigint").alias("missing_samples"))


def approx_freq_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of deviation per recorder-month."""
    return approx_quantiles(freq_month_archive(spark, root), list(MONTH_KEY), "deviation_mhz", (0.01, 0.5, 0.99),
                            ("p01", "p50", "p99"))


def freq_reserve_replay(spark: SparkSession, root: str) -> DataFrame:
    """Energy a vehicle battery would have exchanged and missed as frequency reserve, per recorder and day."""
    return replay_reserve(freq_month_archive(spark, root))

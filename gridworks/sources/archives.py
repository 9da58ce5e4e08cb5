"""Compressed monthly CSV archives and exported series files.

* ``write_monthly_archives``: one gzip CSV per recorder and month under
  ``year=/month=/recorder_id=`` folders, values with a fixed number of decimals.
  Rows are hash-partitioned by (recorder, year, month), so each recorder-month
  lands in exactly one task and one file.
* ``read_monthly_archives``: reads them back with a fixed schema; the folder
  layout gives partition pruning by year and month.
* ``write_series_csv`` / ``read_series_csv``: a CSV with a header whose first
  column is the row position in time order, per recorder-month file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridworks.functions.units import format_fixed


def _archive_schema() -> T.StructType:
    return (T.StructType().add("Time", T.TimestampNTZType()).add("Frequency", T.DoubleType())
            .add("year", T.IntegerType()).add("month", T.IntegerType()).add("recorder_id", T.LongType()))


def write_monthly_archives(df: DataFrame, root: str, value: str = "deviation_mhz", decimals: int = 1,
                           mode: str = "errorifexists") -> None:
    """Write ``recorder_id, ts, value, year, month`` rows as one gzip CSV per recorder-month."""
    out = (df.repartition("recorder_id", "year", "month")
           .sortWithinPartitions("recorder_id", "year", "month", "ts")
           .select(F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("Time"),
                   format_fixed(F.col(value), decimals).alias("Frequency"), "year", "month", "recorder_id"))
    (out.write.mode(mode).partitionBy("year", "month", "recorder_id")
     .option("header", "true").option("compression", "gzip").csv(root))


def read_monthly_archives(spark: SparkSession, root: str) -> DataFrame:
    """Read archives back as ``recorder_id, ts, deviation_mhz, year, month``."""
    raw = spark.read.option("header", "true").schema(_archive_schema()).csv(root)
    return raw.select("recorder_id", F.col("Time").alias("ts"), F.col("Frequency").alias("deviation_mhz"),
                      "year", "month")


def write_series_csv(df: DataFrame, root: str, key: tuple[str, ...] = ("recorder_id", "year", "month"),
                     ts: str = "ts", value: str = "frequency_hz", mode: str = "errorifexists") -> None:
    """CSV per key with a header and the row position (0-based, time order) as first column.

    Positions come from a window per recorder-month, a group bounded by the
    number of 10-second samples in a month.
    """
    pos = F.row_number().over(Window.partitionBy(*key).orderBy(ts)) - 1
    out = (df.withColumn("position", pos).repartition(*key).sortWithinPartitions(*key, ts)
           .select("position", F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("Time"),
                   F.col(value).alias("Frequency"), *key))
    out.write.mode(mode).partitionBy(*key).option("header", "true").csv(root)


def read_series_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read exported series back as ``recorder_id, year, month, position, ts, frequency_hz``."""
    schema = (T.StructType().add("position", T.LongType()).add("Time", T.TimestampNTZType())
              .add("Frequency", T.DoubleType()).add("recorder_id", T.LongType()).add("year", T.IntegerType())
              .add("month", T.IntegerType()))
    raw = spark.read.option("header", "true").schema(schema).csv(root)
    return raw.select("recorder_id", "year", "month", "position", F.col("Time").alias("ts"),
                      F.col("Frequency").alias("frequency_hz"))

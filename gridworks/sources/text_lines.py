"""Lines of text files of any size, with exact line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridworks.session import new_work_dir


def read_lines(spark: SparkSession, path: str, names: str = "*", folders: str | None = None) -> DataFrame:
    """``file_name, line_no, line`` of all files below ``path`` whose name matches ``names``.

    Only a line feed ends a line; ``line`` holds the other bytes as they are, and ``line_no`` counts from
    1. ``folders`` types columns that ``name=value`` folders hold, as ``"area string"``; they are returned too, and
    one called ``file_name`` replaces the path.

    Large files are cut into byte ranges that separate tasks read, so no task holds a file. Each task
    numbers the lines of its range; the lines of the ranges before are added afterwards. The lines
    are stored in between, so that both steps see the same ranges.
    """
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", names)
    if folders:
        reader = reader.schema(f"value string, {folders}")
    else:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(path)
    kept = [c for c in raw.columns if c != "value"]
    stored = new_work_dir(spark, "lines")
    raw.select(*kept, F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("_file"),
               F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_at")).write.parquet(stored)
    lines = spark.read.parquet(stored)
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("_file", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines")).select(
        "_file", "_start", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    name = F.col("file_name" if "file_name" in kept else "_file").alias("file_name")
    return lines.join(ranges, ["_file", "_start"]).select(
        name, (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line", *[c for c in kept if c != "file_name"])

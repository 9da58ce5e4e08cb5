"""Raw export files and output tables.

* ``read_price_csv``: spot-price CSV exports (``;``-separated, header, time first,
  decimal comma) as the raw row table the price jobs take, with file name and
  row number (the header is row 1).
* ``read_station_pages``: stored station API responses, one JSON array per file.
* ``read_months``: a ``year=/month=`` partitioned table filtered by year and month,
  so only the chosen partitions are listed and read.
* ``write_table``: write a result table, optionally partitioned.
* ``replace_table``, ``merge_into``: give a versioned table new content, or merge rows into it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridworks.sources.text_lines import read_lines

#: Versions of a table in the order they became current.
VERSIONS = "number bigint, folder string"


def read_price_csv(spark: SparkSession, path: str, market_from: str = r"/([^/]+)/[^/]*$") -> DataFrame:
    """Rows of ``*.csv`` price exports below ``path`` as (market, file_name, row_no, time_text, price_text).

    Values stay text (the decimal comma would silently become NULL in a typed
    read); the market is taken from the folder name. Files of any size are read in ranges.
    """
    text = F.regexp_replace(F.decode("line", "UTF-8"), "\r$", "")
    fields = F.split(text, ";", -1)
    return read_lines(spark, path, "*.csv").filter((F.col("line_no") > 1) & (text != "")).select(
        F.regexp_extract("file_name", market_from, 1).alias("market"), "file_name", F.col("line_no").cast("int").alias("row_no"),
        fields[0].alias("time_text"), F.coalesce(F.try_element_at(fields, F.lit(2)), F.lit("")).alias("price_text"))


def read_station_pages(spark: SparkSession, path: str, country_from: str = r"/([A-Z]{2})/[^/]*$") -> DataFrame:
    """Stored API responses (one JSON array per ``*.json`` file) as the page table
    (page_id, fetched_at, country_code, body); fetched_at is the file time."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
           .option("recursiveFileLookup", "true").load(path))
    return raw.select(F.xxhash64("path").alias("page_id"), F.col("modificationTime").alias("fetched_at"),
                      F.regexp_extract("path", country_from, 1).alias("country_code"),
                      F.decode(F.col("content"), "UTF-8").alias("body"))


def read_months(spark: SparkSession, path: str, years: Sequence[int] | None = None,
                months: Sequence[int] | None = None, schema: T.StructType | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A ``year=/month=`` partitioned table, pruned to the given years and months."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if years:
        df = df.filter(F.col("year").isin(*years))
    if months:
        df = df.filter(F.col("month").isin(*months))
    return df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_version(path: str) -> str:
    """A folder of its own below ``path`` for the next content of the table kept there."""
    return f"{path.rstrip('/')}/data-{uuid.uuid4().hex}"


def make_current(spark: SparkSession, folder: str) -> None:
    """Record a completely written version as the content of its table."""
    path, _, name = folder.rpartition("/")
    last = _versions(spark, path)
    number = 0 if last is None else last.agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, name)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_path(spark: SparkSession, path: str) -> str | None:
    """Folder with the current content of the table kept at ``path``; None if there is none yet."""
    versions = _versions(spark, path.rstrip("/"))
    latest = None if versions is None else versions.agg(F.max_by("folder", "number")).first()[0]
    return latest and f"{path.rstrip('/')}/{latest}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table kept at ``path``; None if there is none yet."""
    folder = current_path(spark, path)
    return folder and spark.read.parquet(folder)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the content of the table kept at ``path`` and return it as stored.

    Every run writes a folder of its own, which counts from the moment it is complete. So readers never
    see half a table, and a run that fails or is killed changes nothing and is in nobody's way.
    """
    folder = new_version(path)
    write_table(df, folder, partition_by)
    make_current(df.sparkSession, folder)
    return df.sparkSession.read.parquet(folder)


def merge_into(spark: SparkSession, path: str, incoming: DataFrame,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``incoming`` into the table kept at ``path`` and return its new content.

    ``merge`` takes the current table (None at first) and the new rows; it decides which rows win.
    """
    return replace_table(merge(read_current(spark, path), incoming), path)

"""Jobs that write result tables or merge deliveries into them.

The functions that take a path keep a table there over many runs; the jobs that take the
session and a data folder use a new shared folder, so each run stands alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.functions.parsing import strip_ws
from gridworks.plans.features import merge_weather, upsert_weather
from gridworks.plans.prices import MISSING_PRICE_TEXTS, parse_price_rows, quarantine_prices
from gridworks.plans.stations import merge_catalog, page_stations, parse_pages, upsert_catalog
from gridworks.session import new_work_dir
from gridworks.sources.exports import merge_into, replace_table
from gridworks.sources.tables import read_table


def update_weather(deliveries: DataFrame, path: str) -> DataFrame:
    """Merge weather deliveries into the table at ``path``; only later deliveries replace a row."""
    return merge_into(deliveries.sparkSession, path, deliveries,
                      lambda current, new: merge_weather(new) if current is None else upsert_weather(current, new))


def update_stations(pages: DataFrame, path: str) -> DataFrame:
    """Merge station pages into the catalog at ``path``; only newer fetches replace a station."""
    return merge_into(pages.sparkSession, path, pages,
                      lambda current, new: merge_catalog(page_stations(parse_pages(new))) if current is None else upsert_catalog(current, new))


def load_price_files(rows: DataFrame, path: str) -> DataFrame:
    """Load files into the tables ``prices``, by market, and ``rejected`` below ``path``; return a report per file.

    Both hold what the last complete load gave, so loading the same files again changes nothing. The first row in file order of each market and instant
    is kept. The report counts each file's rows by what became of them.
    """
    rejected = replace_table(quarantine_prices(rows), f"{path}/rejected").select("file_name", "row_no", "reason")
    missing = F.lower(strip_ws(F.col("price_text"))).isin(*MISSING_PRICE_TEXTS)
    judged = parse_price_rows(rows).withColumn("missing", missing).join(rejected, ["file_name", "row_no"], "left")
    kept = F.col("reason").isNull()
    replace_table(judged.filter(kept).select("market", "ts", "price_eur_mwh"), f"{path}/prices", ["market"])
    count = lambda condition, name: F.count_if(condition).alias(name)
    return judged.groupBy("file_name").agg(
        F.count("*").alias("total"), count(kept, "kept"), count(kept & F.col("missing"), "null_prices"),
        count(F.col("reason") == "bad_time", "bad_time"), count(F.col("reason") == "bad_price", "bad_price"),
        count(F.col("reason") == "duplicate", "duplicates"), F.min(F.when(kept, F.col("ts"))).alias("first_ts"),
        F.max(F.when(kept, F.col("ts"))).alias("last_ts"))


# ---------------------------------------------------------------- jobs


def weather_table(spark: SparkSession, root: str) -> DataFrame:
    """The current weather table after merging all stored deliveries."""
    return update_weather(read_table(spark, root, "market_weather"), new_work_dir(spark, "weather"))


def station_table(spark: SparkSession, root: str) -> DataFrame:
    """The current station catalog after merging all stored pages."""
    return update_stations(read_table(spark, root, "station_pages"), new_work_dir(spark, "stations"))


def price_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all price files into the typed table and report what was kept and rejected."""
    return load_price_files(read_table(spark, root, "spot_price_rows"), new_work_dir(spark, "prices"))

"""Charging-station jobs: parse stored station API pages into a current station
catalog, build map markers and tiles, resolve typed place names, and find the
nearest stations for searches and gazetteer places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridworks.functions.geo import tile_x, tile_y
from gridworks.functions.parsing import strip_ws
from gridworks.functions.text import place_key_col
from gridworks.operators.clusters import cluster_tree
from gridworks.operators.dedupe import keep_first, keep_latest
from gridworks.operators.spatial import count_within, nearest_k
from gridworks.session import new_work_dir
from gridworks.sources.exports import write_table
from gridworks.sources.tables import read_table

DEFAULT_COUNTRY = "US"
DEFAULT_ZOOM = 12
SEARCH_K = 10
COVERAGE_RADIUS_KM = 25.0
TOP_PLACES = 10
# Edits that a suggested place name may be away, and characters by which names are looked up.
TYPOS, INDEXED = 2, 12

ADDRESS_SCHEMA = T.StructType([
    T.StructField("Title", T.StringType()), T.StructField("AddressLine1", T.StringType()),
    T.StructField("Town", T.StringType()), T.StructField("CountryISO", T.StringType()),
    T.StructField("Latitude", T.DoubleType()), T.StructField("Longitude", T.DoubleType())])
STATION_PAGE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("ID", T.LongType()), T.StructField("UUID", T.StringType()),
    T.StructField("NumberOfPoints", T.IntegerType()), T.StructField("AddressInfo", ADDRESS_SCHEMA)]))
STATION_COLUMNS = ("station_id", "title", "address_line1", "town", "country", "latitude", "longitude", "points",
                   "fetched_at", "page_id")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed station array (NULL when the body is not one valid JSON array).

    The body is parsed as the only element of an array that more text follows, so
    anything before or after it makes the whole invalid. Its elements are parsed one by one, so
    those that are not stations are allowed and give none.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(F.concat(F.lit('{"v":['), "body", F.lit('],"end":1}')), "v array<string>, end int", strict)
    valid = strip_ws(F.col("body")).startswith("[") & (F.size(whole["v"]) == 1) & (whole["end"] == 1)
    objects = F.filter(F.from_json("body", "array<string>", strict), lambda text: text.startswith("{"))
    stations = F.transform(objects, lambda text: F.from_json(text, STATION_PAGE_SCHEMA.elementType))
    return pages.withColumn("stations", F.when(valid, stations))


def page_stations(parsed: DataFrame) -> DataFrame:
    """One row per station object in a valid page, with its position in the array."""
    objs = parsed.filter(F.col("stations").isNotNull()).select(
        "page_id", "fetched_at", F.posexplode("stations").alias("pos", "s"))
    a = F.col("s.AddressInfo")
    return objs.select(
        F.col("s.ID").alias("station_id"), a["Title"].alias("title"), a["AddressLine1"].alias("address_line1"),
        a["Town"].alias("town"), a["CountryISO"].alias("country"), a["Latitude"].alias("latitude"),
        a["Longitude"].alias("longitude"), F.col("s.NumberOfPoints").alias("points"), "fetched_at", "page_id",
        "pos").filter(F.col("station_id").isNotNull())


def merge_catalog(objects: DataFrame) -> DataFrame:
    """One current row per station: latest fetch, then larger page id, then later array position."""
    latest = keep_latest(objects, ["station_id"], ["fetched_at", "page_id", "pos"],
                         [c for c in STATION_COLUMNS if c not in ("station_id", "fetched_at", "page_id")])
    return latest.select(*STATION_COLUMNS)


def upsert_catalog(current: DataFrame, pages: DataFrame) -> DataFrame:
    """Merge newly fetched pages into a station table; a row is replaced only by a newer fetch."""
    incoming = page_stations(parse_pages(pages))
    existing = current.select(*STATION_COLUMNS).withColumn("pos", F.lit(-1))
    return merge_catalog(existing.unionByName(incoming.select(*STATION_COLUMNS, "pos")))


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON array."""
    return parse_pages(pages).filter(F.col("stations").isNull()).select("page_id", "fetched_at", "country_code",
                                                                          "body")


def with_coordinates(catalog: DataFrame, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    out = catalog.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if country is not None:
        out = out.filter(F.col("country") == F.lit(country))
    return out


def marker_label(title, address):
    """Title, a newline and the address; either alone when the other is NULL."""
    return (F.when(title.isNull() & address.isNull(), F.lit(None).cast("string"))
            .otherwise(F.concat_ws("\n", title, address)))


def resolve_requests(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Each request with status 'empty', 'unknown' or 'resolved' and the chosen place.

    Names are matched on a normalised key; among places sharing a key the
    largest population wins, then the smallest id. The gazetteer side is one
    row per key, so Spark broadcasts it when its measured size allows.
    """
    by_name = keep_first(places.withColumn("_key", place_key_col(F.col("name"))).withColumn(
        "_neg_pop", -F.col("population")), ["_key"], ["_neg_pop", "place_id"], ["lat", "lon"])
    req = requests.withColumn("_key", place_key_col(F.col("place")))
    joined = req.join(by_name.select("_key", "place_id", "lat", "lon"), on="_key", how="left")
    status = (F.when(F.col("_key").isNull() | (F.col("_key") == ""), F.lit("empty"))
              .when(F.col("place_id").isNull(), F.lit("unknown")).otherwise(F.lit("resolved")))
    resolved = F.col("status") == "resolved"
    return (joined.withColumn("status", status)
            .select("request_id", "requested_at", "place", "status",
                    F.when(resolved, F.col("place_id")).alias("place_id"),
                    F.when(resolved, F.col("lat")).alias("lat"), F.when(resolved, F.col("lon")).alias("lon")))


def _shortened(text: Column) -> Column:
    """The start of a text without up to ``TYPOS`` (2) of its characters, in every way.

    Two texts within two edits become equal when up to two characters are deleted from each. As
    only the first ``INDEXED`` characters count, a long text has no more variants than a short one.
    """
    start = F.substring(text, 1, INDEXED + TYPOS)
    without = lambda t, i: F.when(i == 0, t).otherwise(F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.lit(INDEXED + TYPOS))))
    both = F.transform(F.sequence(F.lit(0), F.length(start)), lambda j: F.transform(
        F.sequence(F.lit(0), F.greatest(j - 1, F.lit(0))), lambda i: F.substring(without(without(start, j), i), 1, INDEXED)))
    return F.array_distinct(F.flatten(both))


def suggest_places(requests: DataFrame, places: DataFrame) -> DataFrame:
    """The place that each misspelt request probably means: the nearest name at most two edits away.

    ``requests`` has ``request_id`` and ``typed``, a text as ``place_key`` gives it. An edit inserts, removes or
    replaces one character; of equally near places the one with the largest population counts, then the
    smallest id. Requests without such a place are left out. Names and distinct typed texts
    meet where they share a shortened form, so no text is compared with all names.
    """
    named = keep_first(places.withColumn("_key", place_key_col(F.col("name"))).withColumn("_less", -F.col("population")).filter("_key <> ''"),
                       ["_key"], ["_less", "place_id"], ["name", "lat", "lon"])
    index = named.select("*", F.explode(_shortened(F.col("_key"))).alias("_form"))
    asked = requests.select("typed").distinct().select("typed", F.explode(_shortened(F.col("typed"))).alias("_form"))
    near = index.join(asked, "_form").withColumn("distance", F.levenshtein("typed", "_key", TYPOS)).filter("distance >= 0")
    best = near.groupBy("typed").agg(F.min(F.struct("distance", "_less", "place_id", "name", "lat", "lon")).alias("_place"))
    return requests.join(best, "typed").select("request_id", "typed", "_place.place_id", "_place.name", "_place.distance", "_place.lat", "_place.lon")


def rejected_requests(resolved: DataFrame) -> DataFrame:
    """Requests that could not be resolved (empty or unknown), for their own table."""
    return resolved.filter(F.col("status") != "resolved").select("request_id", "requested_at", "place", "status")


# ---------------------------------------------------------------- jobs


def station_catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog row per station from all stored pages."""
    return merge_catalog(page_stations(parse_pages(read_table(spark, root, "station_pages"))))


def stations_with_coordinates(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Stations of one country that have both coordinates (0 counts as present)."""
    return with_coordinates(station_catalog_merge(spark, root), country).select(
        "station_id", "title", "address_line1", "latitude", "longitude")


def station_markers(spark: SparkSession, root: str) -> DataFrame:
    """Map markers: coordinates and a title/address label."""
    s = stations_with_coordinates(spark, root)
    return s.select("station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                    marker_label(F.col("title"), F.col("address_line1")).alias("label"))


def station_map_tiles(spark: SparkSession, root: str, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Stations clustered into Web-Mercator tiles with a count and centroid."""
    s = stations_with_coordinates(spark, root)
    out = s.groupBy(tile_x(F.col("longitude"), zoom).alias("tile_x"), tile_y(F.col("latitude"), zoom).alias("tile_y")).agg(
        F.count(F.lit(1)).alias("stations"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    return out.select(F.lit(zoom).cast("int").alias("zoom"), "tile_x", "tile_y",
                      F.col("stations").cast("bigint").alias("stations"), "lat", "lon")


def station_cluster_tree(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of station markers for every map zoom, each with the cluster it merges into at the next smaller zoom."""
    return cluster_tree(stations_with_coordinates(spark, root))


def place_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Typed place names resolved to gazetteer coordinates, with empty and unknown requests flagged."""
    out = resolve_requests(read_table(spark, root, "place_requests"), read_table(spark, root, "places"))
    return out.select("request_id", "status", "place_id", "lat", "lon")


def station_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages that must be fetched again, written to their own table."""
    path = new_work_dir(spark, "station-quarantine")
    write_table(quarantine_pages(read_table(spark, root, "station_pages")), path)
    return spark.read.parquet(path)


def place_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Empty and unknown place requests, written to their own table."""
    path = new_work_dir(spark, "place-rejects")
    write_table(rejected_requests(resolve_requests(read_table(spark, root, "place_requests"), read_table(spark, root, "places"))), path)
    return spark.read.parquet(path)


def station_search(spark: SparkSession, root: str, k: int = SEARCH_K) -> DataFrame:
    """The k nearest US stations of every resolved place search.

    Distances depend only on the resolved place, so the search runs once per
    distinct place and is joined back to the requests.
    """
    resolved = place_resolution(spark, root).filter(F.col("status") == "resolved")
    stations = stations_with_coordinates(spark, root)
    places = resolved.select("place_id", "lat", "lon").distinct()
    near = nearest_k(places, stations.select(F.col("station_id").alias("target_id"), F.col("latitude").alias("lat"),
                                             F.col("longitude").alias("lon")), k, point_id="place_id")
    labelled = near.join(stations.select(F.col("station_id").alias("target_id"), "latitude", "longitude",
                                         marker_label(F.col("title"), F.col("address_line1")).alias("label")),
                         on="target_id")
    return resolved.select("request_id", "place_id").join(labelled, on="place_id").select(
        "request_id", "rank", F.col("target_id").alias("station_id"), "distance_km", "latitude", "longitude", "label")


def place_station_coverage(spark: SparkSession, root: str, radius_km: float = COVERAGE_RADIUS_KM) -> DataFrame:
    """Stations within the radius and the nearest station of every gazetteer place."""
    places = read_table(spark, root, "places").select("place_id", "lat", "lon")
    stations = with_coordinates(station_catalog_merge(spark, root), None).select(
        F.col("station_id").alias("target_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    within = count_within(places, stations, radius_km, point_id="place_id")
    nearest = nearest_k(places, stations, 1, point_id="place_id").select(
        "place_id", F.col("target_id").alias("nearest_station_id"), F.col("distance_km").alias("nearest_km"))
    return (places.select("place_id").join(within, on="place_id", how="left").join(nearest, on="place_id", how="left")
            .select("place_id", F.coalesce(F.col("within"), F.lit(0)).cast("bigint").alias("stations_within"),
                    "nearest_station_id", "nearest_km"))


def top_requested_places(spark: SparkSession, root: str, n: int = TOP_PLACES) -> DataFrame:
    """The most requested resolved places per UTC day (ties by place id)."""
    resolved = resolve_requests(read_table(spark, root, "place_requests"), read_table(spark, root, "places")).filter(
        F.col("status") == "resolved")
    counts = resolved.groupBy(F.to_date("requested_at").alias("day"), "place_id").agg(
        F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), "place_id")
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    names = read_table(spark, root, "places").select("place_id", "name")
    return top.join(names, on="place_id").select("day", F.col("rank").cast("int").alias("rank"), "place_id", "name",
                                                  F.col("requests").cast("bigint").alias("requests"))

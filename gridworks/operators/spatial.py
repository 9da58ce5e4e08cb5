"""Exact spatial lookups without a cross join.

Points and targets are bucketed into latitude/longitude grid cells, and
candidates come from an equi-join on neighbouring cells.

``nearest_k`` searches a ladder of cell sizes. At each level a point takes its
k best candidates from the 3 x 3 cells around it, and the answer is certified
exact when the k-th distance is below the *clearance*: the shortest distance
from the point to anything outside those cells. Only uncertified points go on
to the next, coarser level. Points still open after the last level (far from
all targets) descend through summaries of the targets in nested cells. Each
non-empty cell has a centre, a count and the exact largest distance R from its
centre to its targets, so for a point at distance D from the centre every target
in the cell lies between D - R and D + R. Ordering cells by D + R gives a bound
that already holds k targets, and only cells whose D - R is within that bound are
opened: their child cells are joined next, and at last their targets. Each
level's leftover points are checkpointed so the chain is not recomputed.

``count_within`` covers the whole search circle with cells, widening the
longitude span with latitude and wrapping at the 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridworks.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km
from gridworks.session import cut_lineage

# Cell sizes in degrees of the neighbourhood search; each divides 180 and 360.
LEVELS_DEG = (0.05, 0.2, 1.0)
# Cell sizes of the target summaries, coarse to fine, used for points left after the last
# level; each divides the one before and 180.
SUMMARY_LEVELS_DEG = (90.0, 30.0, 10.0, 2.0)
CLEARANCE_MARGIN_KM = 1e-6


def _lat_cell(lat: Column, c: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(c))


def _lon_cell(lon: Column, c: float) -> Column:
    n = int(round(360.0 / c))
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(c)), F.lit(n))


def _neighbour_cells(ci: Column, cj: Column, c: float) -> Column:
    n = int(round(360.0 / c))
    cells = [F.struct((ci + F.lit(di)).alias("ci"), F.pmod(cj + F.lit(dj), F.lit(n)).alias("cj"))
             for di in (-1, 0, 1) for dj in (-1, 0, 1)]
    return F.array_distinct(F.array(*cells))


def _clearance_km(lat: Column, lon: Column, ci: Column, cj: Column, c: float) -> Column:
    """Shortest great-circle distance from the point to outside its 3 x 3 cells."""
    inf = F.lit(float("inf"))
    south = ci - 1
    north = ci + 2
    south_edge = south * F.lit(c) - F.lit(90.0)
    north_edge = north * F.lit(c) - F.lit(90.0)
    south_gap = F.when(south_edge <= F.lit(-90.0), inf).otherwise((lat - south_edge) * F.lit(KM_PER_DEGREE))
    north_gap = F.when(north_edge >= F.lit(90.0), inf).otherwise((north_edge - lat) * F.lit(KM_PER_DEGREE))
    if 3 * c >= 360.0:
        lon_gap = inf
    else:
        west = (cj - 1) * F.lit(c) - F.lit(180.0)
        east = (cj + 2) * F.lit(c) - F.lit(180.0)
        delta = F.least(lon - west, east - lon)
        phi = F.radians(lat)
        near = F.asin(F.least(F.lit(1.0), F.cos(phi) * F.sin(F.radians(delta))))
        pole = F.radians(F.lit(90.0) - F.abs(lat))
        lon_gap = F.lit(EARTH_RADIUS_KM) * F.when(delta <= F.lit(90.0), near).otherwise(pole)
    return F.least(south_gap, north_gap, lon_gap)


def nearest_k(points: DataFrame, targets: DataFrame, k: int, point_id: str = "point_id",
              target_id: str = "target_id", levels: tuple[float, ...] = LEVELS_DEG) -> DataFrame:
    """The k nearest targets of every point by haversine distance, ties by target id.

    ``points``: ``point_id, lat, lon``; ``targets``: ``target_id, lat, lon``
    (non-NULL coordinates). Returns ``point_id, rank, target_id, distance_km``;
    fewer than k rows when fewer targets exist.
    """
    pts = points.select(F.col(point_id).alias("_pid"), F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    tg = cut_lineage(targets.select(F.col(target_id).alias("_tid"), F.col("lat").alias("_tlat"), F.col("lon").alias("_tlon")))
    results = []
    for c in levels:
        pts = cut_lineage(pts)
        cells = (pts.withColumn("_ci", _lat_cell(F.col("_plat"), c)).withColumn("_cj", _lon_cell(F.col("_plon"), c))
                 .withColumn("_clear", _clearance_km(F.col("_plat"), F.col("_plon"), F.col("_ci"), F.col("_cj"), c)))
        probe = cells.select("_pid", "_plat", "_plon", F.explode(_neighbour_cells(F.col("_ci"), F.col("_cj"), c))
                             .alias("_cell")).select("_pid", "_plat", "_plon", "_cell.ci", "_cell.cj")
        tcells = tg.withColumn("ci", _lat_cell(F.col("_tlat"), c)).withColumn("cj", _lon_cell(F.col("_tlon"), c))
        cand = (probe.join(tcells, on=["ci", "cj"])
                .withColumn("distance_km", haversine_km(F.col("_plat"), F.col("_plon"), F.col("_tlat"),
                                                        F.col("_tlon"))))
        ranked = cand.withColumn("rank", F.row_number().over(
            Window.partitionBy("_pid").orderBy("distance_km", "_tid"))).filter(F.col("rank") <= k)
        summary = (ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_found"), F.max("distance_km").alias("_dk"))
                   .join(cells.select("_pid", "_clear"), on="_pid")
                   .filter((F.col("_found") == k) & (F.col("_dk") < F.col("_clear") - F.lit(CLEARANCE_MARGIN_KM)))
                   .select("_pid"))
        results.append(ranked.join(summary, on="_pid", how="left_semi").select("_pid", "rank", "_tid", "distance_km"))
        pts = pts.join(summary, on="_pid", how="left_anti")
    results.append(_summary_search(cut_lineage(pts), tg, k))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("_pid").alias(point_id), F.col("rank").cast("int").alias("rank"),
                      F.col("_tid").alias(target_id), "distance_km")


def _summary_cell(lat: Column, lon: Column, c: float) -> list[Column]:
    """Cell of a coordinate; the pole itself belongs to the last row."""
    return [F.least(_lat_cell(lat, c), F.lit(int(180 / c) - 1)).alias("ci"), _lon_cell(lon, c).alias("cj")]


def cells_to_open(pts: DataFrame, tg: DataFrame, k: int) -> DataFrame:
    """The finest summary cells that can hold one of a point's k nearest targets.

    ``pts``: ``_pid, _plat, _plon``; ``tg``: ``_tid, _tlat, _tlon``. Returns the points'
    columns with ``ci`` and ``cj``, one row per point and cell.
    """
    coarsest = SUMMARY_LEVELS_DEG[0]
    rows, columns = int(180 / coarsest), int(360 / coarsest)
    opened = (pts.withColumn("pi", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
              .withColumn("pj", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))))
    above = coarsest
    for c in SUMMARY_LEVELS_DEG:
        centre_lat = (F.col("ci") + F.lit(0.5)) * F.lit(c) - F.lit(90.0)
        centre_lon = (F.col("cj") + F.lit(0.5)) * F.lit(c) - F.lit(180.0)
        away = haversine_km(F.col("_clat"), F.col("_clon"), F.col("_tlat"), F.col("_tlon"))
        cells = (tg.select("_tlat", "_tlon", *_summary_cell(F.col("_tlat"), F.col("_tlon"), c))
                 .withColumn("_clat", centre_lat).withColumn("_clon", centre_lon)
                 .groupBy("ci", "cj", "_clat", "_clon").agg(F.count(F.lit(1)).alias("_n"), F.max(away).alias("_r"))
                 .withColumn("pi", F.floor(F.col("ci") * F.lit(c / above) + F.lit(1e-9)))
                 .withColumn("pj", F.floor(F.col("cj") * F.lit(c / above) + F.lit(1e-9))))
        pairs = (opened.join(cells, on=["pi", "pj"])
                 .withColumn("_d", haversine_km(F.col("_plat"), F.col("_plon"), F.col("_clat"), F.col("_clon")))
                 .withColumn("_lb", F.col("_d") - F.col("_r") - F.lit(CLEARANCE_MARGIN_KM))
                 .withColumn("_ub", F.col("_d") + F.col("_r") + F.lit(CLEARANCE_MARGIN_KM)))
        by_ub = Window.partitionBy("_pid").orderBy("_ub", "ci", "cj")
        pairs = pairs.withColumn("_cum", F.sum("_n").over(by_ub.rowsBetween(Window.unboundedPreceding, 0)))
        bound = F.min(F.when(F.col("_cum") >= k, F.col("_ub"))).over(Window.partitionBy("_pid"))
        opened = (pairs.withColumn("_bound", F.coalesce(bound, F.lit(float("inf"))))
                  .filter(F.col("_lb") <= F.col("_bound"))
                  .select("_pid", "_plat", "_plon", F.col("ci").alias("pi"), F.col("cj").alias("pj")))
        above = c
    return opened.withColumnsRenamed({"pi": "ci", "pj": "cj"})


def _summary_search(pts: DataFrame, tg: DataFrame, k: int) -> DataFrame:
    """Exact k nearest for the remaining points through nested target summaries."""
    targets = tg.select("_tid", "_tlat", "_tlon", *_summary_cell(F.col("_tlat"), F.col("_tlon"), SUMMARY_LEVELS_DEG[-1]))
    cand = (cells_to_open(pts, tg, k).join(targets, on=["ci", "cj"])
            .withColumn("distance_km", haversine_km(F.col("_plat"), F.col("_plon"), F.col("_tlat"), F.col("_tlon"))))
    ranked = cand.withColumn("rank", F.row_number().over(
        Window.partitionBy("_pid").orderBy("distance_km", "_tid"))).filter(F.col("rank") <= k)
    return ranked.select("_pid", "rank", "_tid", "distance_km")


def _span_cells(lo: Column, hi: Column) -> Column:
    return F.sequence(lo, hi)


def count_within(points: DataFrame, targets: DataFrame, radius_km: float, point_id: str = "point_id",
                 cell_deg: float = 0.25) -> DataFrame:
    """Number of targets within ``radius_km`` of each point (points without any give no row).

    Every cell that can hold a target within the radius is probed: the latitude
    band is widened by the radius, and the longitude span by the radius
    divided by the cosine of the band's highest latitude (all longitudes when
    the band reaches a pole).
    """
    c = max(cell_deg, 1e-6)
    nlon = int(round(360.0 / c))
    rdeg = radius_km / KM_PER_DEGREE
    pts = points.select(F.col(point_id).alias("_pid"), F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    lat_lo = F.col("_plat") - F.lit(rdeg)
    lat_hi = F.col("_plat") + F.lit(rdeg)
    max_abs = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    sin_r = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi / 2))
    ratio = F.lit(sin_r) / F.cos(F.radians(F.least(max_abs, F.lit(90.0))))
    all_lon = (max_abs >= F.lit(90.0)) | (ratio >= F.lit(1.0))
    half = F.degrees(F.asin(F.least(ratio, F.lit(1.0))))
    j_lo = F.floor((F.col("_plon") - half + F.lit(180.0)) / F.lit(c))
    j_hi = F.floor((F.col("_plon") + half + F.lit(180.0)) / F.lit(c))
    lon_cells = F.when(all_lon | (j_hi - j_lo + 1 >= F.lit(nlon)), F.sequence(F.lit(0), F.lit(nlon - 1))).otherwise(
        F.transform(_span_cells(j_lo, j_hi), lambda j: F.pmod(j, F.lit(nlon))))
    lat_cells = _span_cells(_lat_cell(F.greatest(lat_lo, F.lit(-90.0)), c), _lat_cell(F.least(lat_hi, F.lit(90.0)), c))
    probe = (pts.withColumn("ci", F.explode(lat_cells))
             .withColumn("cj", F.explode(F.array_distinct(lon_cells))))
    tg = targets.select(F.col("lat").alias("_tlat"), F.col("lon").alias("_tlon"))
    tcells = tg.withColumn("ci", _lat_cell(F.col("_tlat"), c)).withColumn("cj", _lon_cell(F.col("_tlon"), c))
    hits = (probe.join(tcells, on=["ci", "cj"])
            .filter(haversine_km(F.col("_plat"), F.col("_plon"), F.col("_tlat"), F.col("_tlon")) <= F.lit(radius_km)))
    return hits.groupBy("_pid").agg(F.count(F.lit(1)).alias("within")).select(
        F.col("_pid").alias(point_id), F.col("within").cast("bigint").alias("within"))

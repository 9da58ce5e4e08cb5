"""Map markers for every zoom: near markers merge as the map zooms out.

At each zoom, markers become centres in order of their id unless an earlier centre is near. Whether a marker
is a centre thus depends only on earlier ones around it. So the map is cut into blocks that tasks settle on
their own, each with a margin of its surroundings. A marker whose fate depends on markers beyond the margin
waits for the next pass, which knows what the blocks around found. Most blocks hold few markers, so
each call settles many blocks.

From the second zoom on, markers keep a distance from each other, so a block holds a few thousand at most.
"""

from __future__ import annotations

from functools import reduce
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridworks.functions.geo import map_x, map_y
from gridworks.session import new_work_dir

TILE_PIXELS = 256
#: Width and margin of a block, in distances within which markers merge.
BLOCK, MARGIN = 32, 4
#: As many markers as one task may take through all zooms that are left, and about as many as one call settles.
FEW, AT_ONCE = 20_000, 2_000

MARKER = "id long, x double, y double, lat double, lon double, stations long"
LEVEL = "zoom int, station_id long, parent_id long, stations long, lat double, lon double"


def settle(x: list[float], y: list[float], reach: float, known: list[int], inside: list[bool],
           block: list[int] | None = None) -> tuple[list[int], list[int]]:
    """Which markers are centres (1), are not (0) or depend on others out of view (-1), and the nearest centre of each.

    Markers come in order of their id. ``known`` has what earlier passes found; ``inside`` tells whose whole surroundings are in
    view. Markers see only those of their own ``block``. The nearest centre is given by its position in the lists, and is -1 while unknown.
    """
    state, centres, open_ = list(known), {}, {}  # the latter two by cell
    cells = [(floor(a / reach), floor(b / reach), n) for a, b, n in zip(x, y, block or [0] * len(x))]

    def near(found: dict, i: int) -> list[tuple[float, int]]:
        column, row, n = cells[i]
        around = (j for a in (-1, 0, 1) for b in (-1, 0, 1) for j in found.get((column + a, row + b, n), ()))
        return [(d, j) for j in around if (d := (x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2) <= reach * reach]

    for i in range(len(x)):
        if state[i] < 0:
            state[i] = 0 if near(centres, i) else 1 if inside[i] and not near(open_, i) else -1
        if state[i]:
            (centres if state[i] > 0 else open_).setdefault(cells[i], []).append(i)
    nearest = [-1] * len(x)
    for i, is_centre in enumerate(state):
        if is_centre > 0:
            nearest[i] = i
        elif is_centre == 0 and inside[i] and not near(open_, i):
            nearest[i] = min(near(centres, i))[1]
    return state, nearest


def _settle_blocks(markers: pd.DataFrame, zoom: int, reach: float) -> pd.DataFrame:
    """The markers of some blocks, without the margins, with their ``state`` and ``centre``."""
    markers = markers.sort_values("id", ignore_index=True)
    pixels, blocks = markers[["x", "y"]].to_numpy() * TILE_PIXELS * 2 ** zoom, markers[["_bx", "_by"]].to_numpy()
    width, seen = BLOCK * reach, (MARGIN - 1) * reach
    inside = ((pixels >= blocks * width - seen) & (pixels < blocks * width + width + seen)).all(axis=1)
    state, nearest = settle(*pixels.T.tolist(), reach, markers["state"].tolist(), inside.tolist(),
                            markers.groupby(["_bx", "_by"]).ngroup().tolist())
    ids = markers["id"].to_numpy()
    markers["state"] = state
    markers["centre"] = pd.array([ids[j] if j >= 0 else None for j in nearest], "Int64")
    return markers[(np.floor(pixels / width) == blocks).all(axis=1)].drop(columns=["_bx", "_by"])


def _settled(markers: DataFrame, zoom: int, reach: float, folder: str, calls: int) -> DataFrame:
    """All markers with the ``centre`` that each is or joins at ``zoom``, settled in so many calls."""
    width, margin, scale = BLOCK * reach, MARGIN * reach, TILE_PIXELS * 2 ** zoom
    blocks = [F.explode(F.sequence(F.floor((F.col(c) * scale - margin) / width), F.floor((F.col(c) * scale + margin) / width))).alias(f"_b{c}")
              for c in ("x", "y")]
    found, turn = markers.withColumn("state", F.lit(-1)), 0
    while True:
        spread = found.select("*", blocks[0]).select("*", blocks[1])
        path = f"{folder}/zoom-{zoom}-{turn}"
        (spread.groupBy(F.pmod(F.hash("_bx", "_by"), F.lit(calls))).applyInPandas(
            lambda rows: _settle_blocks(rows, zoom, reach), f"{MARKER}, state int, centre long")
         .write.parquet(path))
        found = markers.sparkSession.read.parquet(path)
        if found.filter("centre is null").isEmpty():
            return found.drop("state")
        found, turn = found.drop("centre"), turn + 1


def _finish(markers: pd.DataFrame, zoom: int, top: int, reach: float) -> pd.DataFrame:
    """All levels from ``zoom`` down to 0, as rows of the tree."""
    markers, levels = markers.sort_values("id", ignore_index=True), []

    def add(level: int, parents) -> None:
        levels.append(pd.DataFrame({"zoom": level, "station_id": markers["id"], "parent_id": pd.array(parents, "Int64"),
                                    **{c: markers[c] for c in ("stations", "lat", "lon")}}))

    for z in range(zoom, -1, -1):
        pixels = markers[["x", "y"]].to_numpy() * TILE_PIXELS * 2 ** z
        _, nearest = settle(*pixels.T.tolist(), reach, [-1] * len(markers), [True] * len(markers))
        if z < top:
            add(z + 1, markers["id"].to_numpy()[nearest])
        counts = markers["stations"].groupby(np.array(nearest)).sum()
        markers = markers.iloc[counts.index].assign(stations=counts.to_numpy()).reset_index(drop=True)
    add(0, [None] * len(markers))
    return pd.concat(levels)


def cluster_tree(stations: DataFrame, zoom: int = 18, reach: float = 80.0, few: int = FEW) -> DataFrame:
    """Clusters of stations at every zoom from ``zoom`` down to 0, each with its parent at the next smaller one.

    ``stations`` has a unique ``station_id``, ``latitude`` and ``longitude``. Markers merge within ``reach`` pixels; at the largest
    zoom all stations are candidates, then the centres of the zoom before. Up to ``few`` markers are finished in one task.
    Returns ``zoom, station_id, parent_id, stations, lat, lon``, where ``stations`` counts those that a centre holds.
    """
    spark, top, levels = stations.sparkSession, zoom, []
    folder = new_work_dir(spark, "clusters")
    # Stations at one spot share their centre, so the first stands for all.
    markers = (stations.groupBy(map_x(F.col("longitude"), 0).alias("x"), map_y(F.col("latitude"), 0).alias("y"))
               .agg(F.min(F.struct("station_id", "latitude", "longitude")).alias("_s"), F.count("*").alias("stations"))
               .select(F.col("_s.station_id").alias("id"), "x", "y", F.col("_s.latitude").alias("lat"), F.col("_s.longitude").alias("lon"), "stations"))
    markers.write.parquet(f"{folder}/stations")
    markers = spark.read.parquet(f"{folder}/stations")
    while zoom >= 0 and (size := markers.count()) > few:
        settled = _settled(markers, zoom, reach, folder, size // AT_ONCE + 1)
        if zoom < top:
            levels.append(settled.select(F.lit(zoom + 1).alias("zoom"), F.col("id").alias("station_id"), F.col("centre").alias("parent_id"),
                                         "stations", "lat", "lon"))
        own = F.max(F.when(F.col("id") == F.col("centre"), F.struct("x", "y", "lat", "lon"))).alias("_own")
        markers = settled.groupBy("centre").agg(own, F.sum("stations").alias("stations")).select(F.col("centre").alias("id"), "_own.*", "stations")
        zoom -= 1
    rest = markers.groupBy().applyInPandas(lambda rows: _finish(rows, zoom, top, reach), LEVEL)
    return reduce(DataFrame.unionByName, levels, rest)

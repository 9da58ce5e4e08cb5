"""Great-circle distance and Web-Mercator tiles as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), used for every distance.
EARTH_RADIUS_KM = 6371.0088
# Web-Mercator latitude limit in degrees.
MERCATOR_MAX_LAT = 85.05112878
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula; valid across the 180th meridian."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def map_x(lon: Column, zoom: int) -> Column:
    """Position from the left edge of the Web-Mercator map, in tiles."""
    return (lon + F.lit(180.0)) / F.lit(360.0) * F.lit(float(2 ** zoom))


def map_y(lat: Column, zoom: int) -> Column:
    """Position from the upper edge of the Web-Mercator map, in tiles; latitudes beyond the map lie on its edge."""
    phi = F.radians(F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT)))
    return (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0) * F.lit(float(2 ** zoom))


def _tile(position: Column, zoom: int) -> Column:
    return F.least(F.greatest(F.floor(position), F.lit(0)), F.lit(2 ** zoom - 1)).cast("int")


def tile_x(lon: Column, zoom: int) -> Column:
    return _tile(map_x(lon, zoom), zoom)


def tile_y(lat: Column, zoom: int) -> Column:
    return _tile(map_y(lat, zoom), zoom)

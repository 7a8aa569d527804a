"""Geodesy on a sphere: great-circle distance, unit vectors and WKT text.

Distances use the haversine formula on a sphere of radius 6371.0088 km (the IUGG mean Earth radius).
Against the WGS84 ellipsoid the spherical error stays within about 0.5 %; ``functions.geodesic`` has none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two (lat, lon) points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def haversine_to_point_km(lat, lon, lat0: float, lon0: float) -> Column:
    return haversine_km(lat, lon, F.lit(float(lat0)), F.lit(float(lon0)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point; free of pole and antimeridian special cases."""
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def unit_vector_py(lat: float, lon: float) -> tuple[float, float, float]:
    p, l = math.radians(lat), math.radians(lon)
    return math.cos(p) * math.cos(l), math.cos(p) * math.sin(l), math.sin(p)


def chord_for_km(distance_km: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance in km."""
    angle = min(distance_km / EARTH_RADIUS_KM, math.pi)
    return 2 * math.sin(angle / 2)


def plain_double_text(value) -> Column:
    """Shortest round-trip decimal text of a double, written without an exponent."""
    v = _c(value)
    text = v.cast("string")
    plain = F.regexp_replace(v.cast("decimal(38,20)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when(text.contains("E"), plain).otherwise(text)


def point_wkt(lat, lon) -> Column:
    """'POINT (lon lat)'; NULL when either coordinate is NULL."""
    return F.concat(F.lit("POINT ("), plain_double_text(lon), F.lit(" "), plain_double_text(lat), F.lit(")"))


def cap_area_km2(radius_km: float) -> float:
    """Area of a spherical cap (the buffer around a point) of the given great-circle radius."""
    return 2 * math.pi * EARTH_RADIUS_KM ** 2 * (1 - math.cos(radius_km / EARTH_RADIUS_KM))

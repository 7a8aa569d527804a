"""Shortest distances over the surface of the WGS84 ellipsoid.

A geodesic is a great circle of the auxiliary sphere, whose latitudes are the ellipsoid's reduced ones. It is fixed by
the azimuth at which it leaves the first point. With the point farther from the equator first, and south of it,
the longitude it has covered when it reaches the other point's latitude grows with that azimuth all the way from 0 to
180 degrees. Halving the azimuth's range therefore always finds the geodesic, for points opposite each other too,
where the usual iterations on longitude fail.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EQUATOR_KM = 6378.137
FLATTENING = 1 / 298.257223563
_POLE_KM = EQUATOR_KM * (1 - FLATTENING)
_SECOND_ECCENTRICITY2 = FLATTENING * (2 - FLATTENING) / (1 - FLATTENING) ** 2
#: Places and weights of Gauss-Legendre integration from 0 to 1, exact here to a tenth of a millimetre.
_PLACES, _WEIGHTS = (v / 2 for v in np.polynomial.legendre.leggauss(12))
_PLACES = _PLACES + 0.5


def _arc(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray], turn: np.ndarray):
    """The geodesic that leaves latitude 1 at azimuth ``turn`` and reaches latitude 2, which is nearer to the equator: the
    longitude covered, the length, and how much length a further radian of longitude adds."""
    (cos1, sin1), (cos2, sin2) = first, second  # of the reduced latitudes
    sin_a, cos_a = np.sin(turn), np.cos(turn)
    sin_0 = sin_a * cos1  # the azimuth at which the geodesic crosses the equator
    cos_0 = np.hypot(cos_a, sin_a * sin1)
    cos_b = np.sqrt(np.maximum((cos_a * cos1) ** 2 + (cos2 - cos1) * (cos2 + cos1), 0))
    from_, to = np.arctan2(sin1, cos_a * cos1), np.arctan2(sin2, cos_b)
    around = np.arctan2(sin_0 * sin1, cos_a * cos1), np.arctan2(sin_0 * sin2, cos_b)
    k2 = _SECOND_ECCENTRICITY2 * cos_0 ** 2
    root = np.sqrt(1 + k2[:, None] * np.sin(from_[:, None] + (to - from_)[:, None] * _PLACES) ** 2)
    lag = (to - from_) * (((2 - FLATTENING) / (1 + (1 - FLATTENING) * root)) @ _WEIGHTS)
    return around[1] - around[0] - FLATTENING * sin_0 * lag, _POLE_KM * (to - from_) * (root @ _WEIGHTS), EQUATOR_KM * sin_0


def geodesic_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Shortest distance in km between points in degrees (arrays of equal length); NaN where a latitude is no latitude
    or a value is not finite."""
    lat1, lon1, lat2, lon2 = (np.asarray(v, float) for v in (lat1, lon1, lat2, lon2))
    known = np.isfinite(lat1 + lon1 + lat2 + lon2) & (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90)
    out = np.full(len(known), np.nan)
    lat1, lon1, lat2, lon2 = (v[known] for v in (lat1, lon1, lat2, lon2))
    apart = np.radians(np.abs(np.remainder(np.remainder(lon1, 360) - np.remainder(lon2, 360) + 180, 360) - 180))
    swap = np.abs(lat1) < np.abs(lat2)
    far, near = np.where(swap, lat2, lat1), np.where(swap, lat1, lat2)
    near = np.where(far > 0, -near, near)  # mirrored, so that the far point lies in the south
    reduced = [np.arctan2((1 - FLATTENING) * np.sin(np.radians(v)), np.cos(np.radians(v))) for v in (-np.abs(far), near)]
    cos1 = np.maximum(np.cos(reduced[0]), 1e-30)
    ends = (cos1, np.sin(reduced[0])), (np.maximum(np.cos(reduced[1]), cos1), np.sin(reduced[1]))
    low, high = np.zeros(len(far)), np.full(len(far), np.pi)
    for _ in range(38):
        middle = (low + high) / 2
        short = _arc(*ends, middle)[0] < apart
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    # Along the equator longitude leaps with the azimuth; what is still missing of it adds length in proportion.
    covered, length, more = _arc(*ends, low)
    out[known] = np.where((apart == 0) & (lat1 == lat2), 0.0, length + more * (apart - covered))
    return out


def geodesic_to_point_km(lat: Column, lon: Column, lat0: float, lon0: float) -> Column:
    """Shortest distance over the ellipsoid from each point to one point."""

    def distances(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series(geodesic_km(lat, lon, np.full(len(lat), lat0), np.full(len(lat), lon0)))

    return F.pandas_udf(distances, "double")(lat, lon)

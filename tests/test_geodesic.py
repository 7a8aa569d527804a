"""Distances over the ellipsoid: published lengths of geodesics, and the laws they keep."""

import math

import numpy as np
import pytest

from stratum.functions.geodesic import geodesic_km
from stratum.plans.spatial import ellipsoid_distance

# Published lengths in metres for pairs of points, among them nearly opposite ones.
PUBLISHED = [
    (36.493349428792, 0, 36.49334942879201, .0000008, 0.072),
    (88.202499451857, 0, -88.202499451857, 179.981022032992859592, 20003898.214),
    (89.262080389218, 0, -89.262080389218, 179.992207982775375662, 20003925.854),
    (56.320923501171, 0, -56.320923501171, 179.664747671772880215, 19993558.287),
    (52.784459512564, 0, -52.784459512563990912, 179.634407464943777557, 19991596.095),
    (48.522876735459, 0, -48.52287673545898293, 179.599720456223079643, 19989144.774),
    (0, 0, .5, 179.5, 19936288.579), (0, 0, 0, 180, 20003931.4586), (90, 0, -90, 77, 20003931.4586),
    (0, 0, 0, 1, 111319.4908), (0, 0, 0, 179, 179 * 111319.49079327358), (1e-10, 0, -1e-10, 1, 111319.4908), (1e-6, 0, -1e-7, 90, 90 * 111319.49079327358),
    (40.7, -74, 40.7, 286, 0), (90, 3, 90, 100, 0),
]


def test_published_distances():
    points = np.array(PUBLISHED)
    np.testing.assert_allclose(geodesic_km(*points.T[:4]) * 1000, points[:, 4], atol=0.0006, rtol=0)


def test_laws_of_distance():
    rng = np.random.default_rng(2)
    lat1, lat2 = rng.uniform(-90, 90, (2, 2000))
    lon1, lon2 = rng.uniform(-180, 180, (2, 2000))
    there = geodesic_km(lat1, lon1, lat2, lon2)
    np.testing.assert_allclose(there, geodesic_km(lat2, lon2, lat1, lon1), atol=1e-7)
    np.testing.assert_allclose(there, geodesic_km(lat1, lon1 + 360, lat2, lon2), atol=1e-7)
    pole = np.full(2000, 90.0)
    np.testing.assert_allclose(geodesic_km(pole, lon1, lat2, lon2), geodesic_km(pole, lon1 * 0, lat2, lon2), atol=1e-7)
    assert np.isnan(geodesic_km([91.0, np.nan, 0.0], [0.0] * 3, [0.0] * 3, [0.0, 0.0, np.inf])).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_located_transaction(spark, sf_dir, folder):
    source = sf_dir.replace("sf0.01", folder)
    rows = ellipsoid_distance(spark, source).collect()
    wanted = [r for r in spark.read.parquet(f"{source}/txns.parquet").select("txn_id", "latitude", "longitude").collect()
              if None not in (r.latitude, r.longitude) and math.isfinite(r.latitude + r.longitude) and abs(r.latitude) <= 90]
    assert sorted(r.txn_id for r in rows) == sorted(r.txn_id for r in wanted)
    assert all(0 <= r.distance_km < 20004 and r.distance_miles == r.distance_km / 1.609344 for r in rows)

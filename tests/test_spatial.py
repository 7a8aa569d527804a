"""Spatial queries: DuckDB references, a brute-force closest-pair check and polygon edge cases."""

import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from conftest import assert_columns, assert_same_rows, duck_for
from stratum.functions.geo import EARTH_RADIUS_KM
from stratum.functions.money import txn_amount
from stratum.operators.spatial import _in_reached_cells, closest_pairs, points_in_polygons, polygon_edges
from stratum.plans import spatial as Sp
from stratum.plans.common import Tables

CASES = [
    (Sp.spatial_proximity, Sp.SPATIAL_PROXIMITY_SQL,
     "txn_id bigint, amount decimal(18,2), latitude double, longitude double, distance_km double, proximity string"),
    (Sp.spatial_within, Sp.SPATIAL_WITHIN_SQL, "txn_id bigint, amount decimal(18,2)"),
    (Sp.territory_contains, Sp.TERRITORY_CONTAINS_SQL, "txn_id bigint, amount decimal(18,2), in_territory boolean"),
    (Sp.route_metrics, Sp.ROUTE_METRICS_SQL,
     "employee_id bigint, num_points bigint, length_km double, second_wkt string, min_lat double, max_lat double, "
     "min_lon double, max_lon double"),
]


@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, fn, sql, cols):
    df = fn(spark, sf_dir)
    assert_columns(df, cols)
    assert_same_rows(df, duck, sql, digits=6, tol=1e-9)


def _brute_force(lat, lon, ids, k):
    p, l = np.radians(lat), np.radians(lon)
    best = []
    for i in range(len(ids) - 1):
        dp = p[i + 1:] - p[i]
        dl = l[i + 1:] - l[i]
        a = np.sin(dp / 2) ** 2 + np.cos(p[i]) * np.cos(p[i + 1:]) * np.sin(dl / 2) ** 2
        d = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0, 1)))
        take = np.argsort(d, kind="stable")[:k]
        best.extend((d[j], min(ids[i], ids[i + 1 + j]), max(ids[i], ids[i + 1 + j])) for j in take)
    best.sort()
    return best[:k]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closest_pairs_equal_brute_force(spark, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = Sp.spatial_closest_pairs(spark, src)
    assert_columns(df, "from_txn bigint, to_txn bigint, distance_km double, from_wkt string, to_wkt string")
    got = sorted((r.distance_km, r.from_txn, r.to_txn) for r in df.collect())
    rows = duck_for(src).execute("select txn_id, latitude, longitude from txns where latitude is not null and "
                                 "longitude is not null order by txn_id").fetchall()
    ids = np.array([r[0] for r in rows])
    want = _brute_force(np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), ids, 50)
    assert len(got) == len(want) == 50
    d50 = want[-1][0]
    for g, w in zip(got, want):
        assert abs(g[0] - w[0]) < 1e-9
    sure = {(a, b) for d, a, b in want if d < d50 - 1e-9}
    assert sure <= {(a, b) for _, a, b in got}


def test_closest_pairs_move_few_copies_and_keep_coincident_points(spark):
    # Made-up places: most lie apart, eighty share one place.
    rng = np.random.default_rng(5)
    rows = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(zip(rng.uniform(-80, 80, 3000), rng.uniform(-180, 180, 3000)))]
    pts = spark.createDataFrame(rows + [(5000 + i, 10.0, 20.0) for i in range(80)], "id bigint, lat double, lon double")
    assert _in_reached_cells(pts, 0.001).count() < 2 * 3080
    assert [(r.id1, r.id2, r.distance_km < 1e-9) for r in closest_pairs(pts, 50).orderBy("id2").collect()] == [
        (5000, 5001 + i, True) for i in range(50)]


def test_polygon_orientation_and_antimeridian(spark):
    # Made-up rings: a clockwise box, a counter-clockwise box, and a box across +-180.
    verts = []
    for tid, ring in ((1, [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]), (2, [(20, 20), (30, 20), (30, 30), (20, 30), (20, 20)]),
                      (3, [(-10, 170), (-10, -170), (10, -170), (10, 170), (-10, 170)])):
        for i, (la, lo) in enumerate(ring):
            verts.append((tid, f"t{tid}", 1, i + 1, float(la), float(lo)))
    v = spark.createDataFrame(verts, "territory_id int, territory_name string, ring int, vertex_seq int, latitude double, longitude double")
    pts = spark.createDataFrame([(1, 5.0, 5.0), (2, 25.0, 25.0), (3, 0.0, 179.0), (4, 0.0, -179.0), (5, 0.0, 160.0),
                                 (6, 15.0, 5.0)], "id bigint, lat double, lon double")
    got = {(r.id, r.territory_id) for r in points_in_polygons(pts, polygon_edges(v)).collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (4, 3)}


def test_territory_join(spark, sf_dir):
    df = Sp.territory_join(spark, sf_dir)
    assert_columns(df, "territory_id int, territory_name string, txn_count bigint, total_amount decimal(28,2)")
    tables = Tables(spark, sf_dir)
    sales = tables.txns.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("latitude", "longitude", txn_amount().alias("amount")).collect()
    rings = defaultdict(list)
    for v in tables.territories.orderBy("territory_id", "ring", "vertex_seq").collect():
        rings[v.territory_id, v.ring].append((v.longitude, v.latitude))
    lon, lat = np.array([s.longitude for s in sales]), np.array([s.latitude for s in sales])
    inside = {territory: np.zeros(len(sales), bool) for territory, _ in rings}
    for (territory, _), ring in rings.items():
        xs = np.unwrap([x for x, _ in ring], period=360)
        ys = [y for _, y in ring]
        for shift in (-360, 0, 360):
            odd = np.zeros(len(sales), bool)
            for x1, y1, x2, y2 in zip(xs, ys, np.roll(xs, -1), np.roll(ys, -1)):
                if y1 != y2:
                    odd ^= ((y1 > lat) != (y2 > lat)) & (lon + shift < x1 + (lat - y1) * (x2 - x1) / (y2 - y1))
            inside[territory] |= odd
    want = {k: (int(v.sum()), sum((s.amount or 0 for s, hit in zip(sales, v) if hit), Decimal(0))) for k, v in inside.items()}
    assert {r.territory_id: (r.txn_count, r.total_amount) for r in df.collect()} == want
    assert any(n for n, _ in want.values())

"""Spatial queries over located transactions (latitude / longitude in WGS84 degrees).

Distances are great-circle distances on a sphere of radius 6371.0088 km.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.geo import EARTH_RADIUS_KM, haversine_km, point_wkt, unit_vector, unit_vector_py
from stratum.functions.geodesic import geodesic_to_point_km
from stratum.functions.money import txn_amount
from stratum.operators.ordering import segmented_scan
from stratum.operators.spatial import closest_pairs, nearest_within, on_earth, place, points_in_polygons, polygon_edges
from stratum.plans.common import AMOUNT_SQL, Tables
from stratum.session import checkpoint_root

CENTRE = (40.7128, -74.0060)


def located(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def spatial_closest_pairs(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` closest pairs of transaction locations over the whole table (adaptive grid join)."""
    checkpoint_root(spark)
    pts = located(Tables(spark, source_dir).txns).select(
        F.col("txn_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    best = closest_pairs(pts, k)
    return best.select(F.col("id1").alias("from_txn"), F.col("id2").alias("to_txn"), "distance_km",
                       point_wkt("lat1", "lon1").alias("from_wkt"), point_wkt("lat2", "lon2").alias("to_wkt"))


def spatial_proximity(spark: SparkSession, source_dir: str, lat: float = CENTRE[0], lon: float = CENTRE[1],
                      radius_km: float = 5000.0) -> DataFrame:
    """Distance of every located transaction from a point, inside or outside the radius buffer."""
    rows = located(Tables(spark, source_dir).txns)
    d = haversine_km("latitude", "longitude", F.lit(lat), F.lit(lon))
    return rows.select("txn_id", txn_amount().alias("amount"), "latitude", "longitude", d.alias("distance_km")) \
        .withColumn("proximity", F.when(F.col("distance_km") <= radius_km, "Within Range").otherwise("Outside Range"))


def ellipsoid_distance(spark: SparkSession, source_dir: str, lat: float = CENTRE[0], lon: float = CENTRE[1]) -> DataFrame:
    """Length of the shortest path over the WGS84 ellipsoid from a point to every located transaction."""
    rows = Tables(spark, source_dir).txns.filter(on_earth())
    return rows.select("txn_id", geodesic_to_point_km(F.col("latitude"), F.col("longitude"), lat, lon).alias("distance_km")) \
        .withColumn("distance_miles", F.col("distance_km") / 1.609344)


def _duck_haversine(lat: float, lon: float) -> str:
    return (f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, greatest(0, pow(sin((radians({lat}) - radians(latitude)) / 2), 2) + "
            f"cos(radians(latitude)) * cos(radians({lat})) * pow(sin((radians({lon}) - radians(longitude)) / 2), 2)))))")


SPATIAL_PROXIMITY_SQL = f"""
SELECT txn_id, {AMOUNT_SQL} AS amount, latitude, longitude, {_duck_haversine(*CENTRE)} AS distance_km,
       CASE WHEN {_duck_haversine(*CENTRE)} <= 5000 THEN 'Within Range' ELSE 'Outside Range' END AS proximity
FROM txns WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


def spatial_within(spark: SparkSession, source_dir: str, lat: float = CENTRE[0], lon: float = CENTRE[1],
                   radius_km: float = 10000.0) -> DataFrame:
    """Located transactions within ``radius_km`` of a point: a cheap unit-vector dot-product test
    (valid at the poles and across +-180) prunes, the exact distance decides."""
    rows = located(Tables(spark, source_dir).txns)
    cx, cy, cz = unit_vector_py(lat, lon)
    x, y, z = unit_vector("latitude", "longitude")
    min_dot = math.cos(min(radius_km / EARTH_RADIUS_KM, math.pi)) - 1e-9
    near = rows.filter(x * cx + y * cy + z * cz >= min_dot)
    d = haversine_km("latitude", "longitude", F.lit(lat), F.lit(lon))
    return near.filter(d <= radius_km).select("txn_id", txn_amount().alias("amount"))


SPATIAL_WITHIN_SQL = f"""
SELECT txn_id, {AMOUNT_SQL} AS amount FROM txns
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {_duck_haversine(*CENTRE)} <= 10000
"""


def propose_sellers(spark: SparkSession, source_dir: str, radius_m: int = 25_000) -> DataFrame:
    """For every sale without an employee, the employee of the nearest sale within ``radius_m`` (great-circle metres)."""
    checkpoint_root(spark)
    txns = Tables(spark, source_dir).txns.select("txn_id", "employee_id", "latitude", "longitude")
    unsigned = txns.filter("employee_id IS NULL")
    known = txns.filter("employee_id IS NOT NULL").select(F.col("txn_id").alias("id"), F.col("employee_id").alias("value"), "latitude", "longitude")
    nearest = nearest_within(unsigned, known, radius_m)
    at = [F.when(on_earth(), c).alias(n) for c, n in zip(place("latitude", "longitude"), ("lat", "lon"))]
    return unsigned.select("txn_id", *at).join(nearest, ["lat", "lon"], "left").select(
        "txn_id", F.col("nearest.id").alias("matched_txn_id"), F.col("nearest.value").alias("employee_id"), "nearest.distance_m")


PROPOSE_SELLERS_SQL = f"""
WITH l AS (SELECT txn_id, employee_id, latitude, longitude FROM txns
           WHERE latitude BETWEEN -90 AND 90 AND isfinite(longitude)),
d AS (
  SELECT o.txn_id, k.txn_id AS matched, k.employee_id, CAST(round(2000 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, greatest(0,
           pow(sin((radians(k.latitude) - radians(o.latitude)) / 2), 2) + cos(radians(k.latitude)) * cos(radians(o.latitude)) *
           pow(sin((radians(k.longitude) - radians(o.longitude)) / 2), 2)))))) AS BIGINT) AS m
  FROM l o JOIN l k ON o.employee_id IS NULL AND k.employee_id IS NOT NULL),
b AS (SELECT DISTINCT ON (txn_id) * FROM d WHERE m <= 25000 ORDER BY txn_id, m, matched)
SELECT t.txn_id, b.matched AS matched_txn_id, b.employee_id, b.m AS distance_m
FROM txns t LEFT JOIN b ON b.txn_id = t.txn_id WHERE t.employee_id IS NULL
"""


# Sales territory as two planar boxes (lon_min, lon_max, lat_min, lat_max).
TERRITORY_BOXES = [(-125.0, -100.0, 25.0, 50.0), (-100.0, -80.0, 30.0, 45.0)]


def territory_contains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each located transaction lies strictly inside the two-box territory."""
    rows = located(Tables(spark, source_dir).txns)
    lon, lat = F.col("longitude"), F.col("latitude")
    inside = F.lit(False)
    for x0, x1, y0, y1 in TERRITORY_BOXES:
        inside = inside | ((lon > x0) & (lon < x1) & (lat > y0) & (lat < y1))
    return rows.select("txn_id", txn_amount().alias("amount"), inside.alias("in_territory"))


TERRITORY_CONTAINS_SQL = f"""
SELECT txn_id, {AMOUNT_SQL} AS amount,
  (longitude > -125 AND longitude < -100 AND latitude > 25 AND latitude < 50)
  OR (longitude > -100 AND longitude < -80 AND latitude > 30 AND latitude < 45) AS in_territory
FROM txns WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


def territory_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located transactions assigned to every territory polygon containing them; count and amount
    per territory (0 when none).

    Sales at one place are summed first, and the sums go with the place through the polygon test, so
    transactions are read once and not joined back."""
    t = Tables(spark, source_dir)
    places = located(t.txns).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), txn_amount().alias("amount")).groupBy(
        "lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    inside = points_in_polygons(places.select(F.struct("lat", "lon", "n", "amount").alias("id"), "lat", "lon"), polygon_edges(t.territories))
    sums = inside.groupBy("territory_id").agg(
        F.sum("id.n").alias("txn_count"), F.sum("id.amount").cast("decimal(28,2)").alias("total_amount"))
    names = t.territories.select("territory_id", "territory_name").distinct()
    return names.join(sums, "territory_id", "left").select(
        "territory_id", "territory_name", F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(28,2)")).alias("total_amount"))


def route_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's located transactions in (txn_time, txn_id) order as a route: length, point
    count, second point and bounding box.

    The walk is a segmented scan: rows are range-sorted on (employee, txn_time, txn_id), so a hot
    employee's route is spread over many tasks, and each row gets the previous and next point of
    its route, carried across task boundaries by a table with one row per partition. A route's
    first row is the one without a previous point; its next point is the route's second point.
    Everything else is a partial aggregation per employee."""
    rows = located(Tables(spark, source_dir).txns).filter(F.col("employee_id").isNotNull()).select(
        "employee_id", "txn_id", "txn_time", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("pt"))
    walk = segmented_scan(rows, "employee_id", [F.col("txn_time"), F.col("txn_id")], "pt", "r", running_sum=False)
    leg = F.when(F.col("r_prev").isNotNull(),
                 haversine_km(F.col("r_prev.lat"), F.col("r_prev.lon"), F.col("lat"), F.col("lon"))).otherwise(F.lit(0.0))
    per = walk.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("num_points"), F.sum(leg).alias("length_km"),
        F.first(F.when(F.col("r_prev").isNull(), F.col("r_next")), ignorenulls=True).alias("_second"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"), F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"))
    return per.select("employee_id", "num_points", F.col("length_km").cast("double"),
                      point_wkt(F.col("_second.lat"), F.col("_second.lon")).alias("second_wkt"),
                      "min_lat", "max_lat", "min_lon", "max_lon")


ROUTE_METRICS_SQL = f"""
WITH p AS (
  SELECT employee_id, txn_id, txn_time, latitude AS lat, longitude AS lon,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, row_number() OVER w AS rn
  FROM txns WHERE employee_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY employee_id ORDER BY txn_time, txn_id))
SELECT employee_id, count(*) AS num_points,
  coalesce(sum(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, greatest(0, pow(sin((radians(lat) - radians(plat)) / 2), 2) +
      cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))))), 0) AS length_km,
  max(CASE WHEN rn = 2 THEN 'POINT (' || CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR) || ')' END) AS second_wkt,
  min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM p GROUP BY employee_id
"""

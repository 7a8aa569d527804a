"""Spatial operators: closest pairs by an adaptive 3-D grid, and point-in-polygon by latitude bands.

Closest pairs never enumerate all pairs. Points are placed on a grid over their 3-D unit vectors
(no pole or antimeridian special cases) and compared by an equi-join on the cell. Cells are much wider
than the chord c that is searched, and one point of each pair also goes to the other cells within c of
it. Most points have none, so the join moves little more than each point twice and still finds every
pair within c. When at least k such pairs exist the k closest overall are among them. The chord doubles
while fewer than k pairs are found and halves while the candidate count exceeds a budget. Micro-cells smaller than the distance tolerance keep only their
k+1 smallest ids: all their pairs are equally close within the tolerance, and any pair among the
dropped ids ties with the kept ones, so a hot cluster (for example every point on a pole) cannot
blow up quadratically.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector

MICRO_CELL = 2.0 ** -45  # chord units; sqrt(3) * MICRO_CELL * R ~ 3e-10 km, below a 1e-9 km tolerance
_WIDTH = 16  # side of the cells in which closest pairs meet, in searched chords
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _with_xyz(points: DataFrame) -> DataFrame:
    x, y, z = unit_vector("lat", "lon")
    return points.withColumn("x", x).withColumn("y", y).withColumn("z", z)


def _cell(c: float):
    return [F.floor(F.col(a) / F.lit(c)).cast("bigint").alias(f"c{a}") for a in ("x", "y", "z")]


def _thin_micro_cells(pts: DataFrame, keep: int) -> DataFrame:
    """Keep the ``keep`` smallest ids of each micro-cell (rank filter: Spark applies the limit per
    partition before the shuffle, so a hot cell is cut down map-side)."""
    w = Window.partitionBy("cx", "cy", "cz").orderBy("id")
    cells = _with_xyz(pts).select("id", "lat", "lon", *_cell(MICRO_CELL))
    return cells.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= keep).select("id", "lat", "lon")


def _candidate_count(pts: DataFrame, c: float) -> int:
    counts = _with_xyz(pts).groupBy(*_cell(_WIDTH * c)).agg(F.count(F.lit(1)).alias("n"))
    return int(counts.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0)


def _in_reached_cells(pts: DataFrame, c: float) -> DataFrame:
    """``pts`` once for each cell that comes within ``c`` of the point on every axis."""
    reach = c + 1e-15  # coordinates are rounded to about 1e-16
    rows = _with_xyz(pts)
    for axis in "xyz":
        low, high = (F.floor((F.col(axis) + d) / F.lit(_WIDTH * c)).cast("bigint") for d in (-reach, reach))
        rows = rows.withColumn(f"c{axis}", F.explode(F.sequence(low, high)))
    return rows.drop("x", "y", "z")


def _pairs_within(pts: DataFrame, c: float) -> DataFrame:
    a = _with_xyz(pts).select(F.col("id").alias("id1"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), *_cell(_WIDTH * c))
    b = _in_reached_cells(pts, c).withColumnsRenamed({"id": "id2", "lat": "lat2", "lon": "lon2"})
    j = a.join(b, ["cx", "cy", "cz"]).filter(F.col("id1") < F.col("id2"))
    j = j.select("id1", "id2", "lat1", "lon1", "lat2", "lon2", haversine_km("lat1", "lon1", "lat2", "lon2").alias("distance_km"))
    return j.filter(F.col("distance_km") <= F.lit(2 * EARTH_RADIUS_KM * math.asin(min(c / 2, 1.0))))


def closest_pairs(points: DataFrame, k: int = 50, budget_per_point: int = 64) -> DataFrame:
    """The ``k`` closest pairs (id1 < id2) of ``points`` (id, lat, lon), ties by (id1, id2).

    Columns: id1, id2, lat1, lon1, lat2, lon2, distance_km."""
    pts = _thin_micro_cells(points, k + 1).checkpoint(eager=True)
    n = pts.count()
    if n < 2:
        return _pairs_within(pts, 2.0).limit(0)
    budget = max(budget_per_point * n, 1_000_000)
    c = min(2.0, 2 * math.sin(min(40.0 / n, math.pi) / 2))
    too_few = 0.0  # largest chord known to give fewer than k pairs
    while True:
        if c < 2.0 and c / 2 > max(too_few, MICRO_CELL * 4) and _candidate_count(pts, c) > budget:
            c /= 2
            continue
        found = _pairs_within(pts, c).orderBy("distance_km", "id1", "id2").limit(k).checkpoint(eager=True)
        if c >= 2.0 or found.count() >= k:
            return found
        too_few = c
        c = min(2.0, c * 2)


# ---------------------------------------------------------------- nearest neighbour of many points

def on_earth(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Whether two coordinates in degrees are a place: both finite, the latitude within -90 and 90."""
    return F.col(lat).between(-90, 90) & (F.abs(F.col(lon)) < float("inf"))  # NaN is larger than any number


def place(lat: str, lon: str) -> list[Column]:
    """One pair of coordinates for each place: longitudes from 0 to 360, and 0 at the poles."""
    turned = F.when(F.abs(F.col(lat)) == 90, 0.0).otherwise(F.pmod(F.col(lon), F.lit(360.0)))
    return [(F.col(lat) + 0.0).alias("lat"), (turned + 0.0).alias("lon")]


def nearest_within(points: DataFrame, known: DataFrame, radius_m: int, rounds: int = 3) -> DataFrame:
    """The nearest row of ``known`` (id, latitude, longitude, value) for every place of ``points`` (latitude, longitude).

    Returns lat, lon (as ``place`` writes them) and ``nearest``: distance_m in whole metres, id and value, ties to the
    lowest id. Places without a row within ``radius_m`` are absent.

    A grid of cells as wide as the radius makes this an equi-join with the cells around each place. Points that share
    a place are one row on either side. Radii grow by 16: where rows lie close together, the first small cells find
    the nearest one, and only places with nothing near them look into larger cells."""
    best = F.min(F.struct("id", "value")).alias("best")
    kept = known.filter(on_earth()).select(*place("latitude", "longitude"), "id", "value").groupBy("lat", "lon").agg(best)
    kept = _with_xyz(kept).checkpoint(eager=True)
    left = points.filter(on_earth()).select(*place("latitude", "longitude")).distinct().checkpoint(eager=True)
    found = []
    for step in reversed(range(rounds)):
        reach = radius_m / 16 ** step
        side = chord_for_km((reach + 1) / 1000)
        around = _with_xyz(left).select("lat", "lon", *_cell(side)).withColumn(
            "o", F.explode(F.array(*[F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y"), F.lit(dz).alias("z")) for dx, dy, dz in _OFFSETS])))
        around = around.select("lat", "lon", *[(F.col(f"c{a}") + F.col(f"o.{a}")).alias(f"c{a}") for a in "xyz"])
        others = kept.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "best", *_cell(side))
        metres = F.round(haversine_km("lat", "lon", "lat2", "lon2") * 1000).cast("bigint")
        # Rows farther than the reach may be missing here, so a match counts only if none of them can tie with it.
        limit = radius_m if not step else reach - 1
        near = around.join(others, ["cx", "cy", "cz"]).withColumn("distance_m", metres).filter(F.col("distance_m") <= limit)
        matches = near.groupBy("lat", "lon").agg(F.min(F.struct("distance_m", "best.id", "best.value")).alias("nearest")).checkpoint(eager=True)
        found.append(matches)
        left = left.join(matches, ["lat", "lon"], "left_anti")
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- point in polygon

def polygon_edges(vertices: DataFrame) -> DataFrame:
    """Edges of closed rings (territory_id, ring, vertex_seq, latitude, longitude), longitudes
    unwrapped so that no edge spans more than 180 degrees (an edge crossing +-180 is taken the short way)."""
    v = vertices.distinct()
    w = Window.partitionBy("territory_id", "ring").orderBy("vertex_seq")
    v = v.withColumn("lat2", F.lead("latitude").over(w)).withColumn("lon2", F.lead("longitude").over(w))
    d = F.col("lon2") - F.col("longitude")
    v = v.withColumn("dlon", F.when(d > 180, d - 360).when(d < -180, d + 360).otherwise(d))
    upto = w.rowsBetween(Window.unboundedPreceding, -1)
    first_lon = F.first("longitude").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    v = v.withColumn("x1", first_lon + F.coalesce(F.sum("dlon").over(upto), F.lit(0.0)))
    e = v.filter(F.col("lat2").isNotNull())
    return e.select("territory_id", "ring", F.col("x1"), F.col("latitude").alias("y1"),
                    (F.col("x1") + F.col("dlon")).alias("x2"), F.col("lat2").alias("y2"))


def points_in_polygons(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, territory_id) for every point (id, lat, lon) inside a territory (union of its rings),
    by even-odd ray crossing in planar (longitude, latitude) degrees.

    Edges are joined to points by 1-degree latitude band, an equi-join, so each point meets only the
    edges crossing its band. Spark broadcasts the edges if they are few; points are also
    tried at lon +- 360 where an unwrapped ring extends beyond +-180."""
    ext = edges.agg(F.min(F.least("x1", "x2")), F.max(F.greatest("x1", "x2"))).first()
    shifts = [0.0] + ([360.0] if ext[1] is not None and ext[1] > 180 else []) + \
        ([-360.0] if ext[0] is not None and ext[0] < -180 else [])
    banded = edges.select("*", F.explode(F.sequence(F.floor(F.least("y1", "y2")).cast("int"),
                                                    F.floor(F.greatest("y1", "y2")).cast("int"))).alias("band"))
    pts = points.select("id", F.col("lat").alias("py"), F.explode(F.array(*[F.lit(s) for s in shifts])).alias("shift"),
                        "lon")
    pts = pts.withColumn("px", F.col("lon") + F.col("shift"))
    if len(shifts) > 1:
        pts = pts.filter((F.col("shift") == 0) | F.col("px").between(ext[0], ext[1]))
    pts = pts.withColumn("band", F.floor("py").cast("int"))
    j = pts.join(banded, "band")
    straddles = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    slope = (F.col("x2") - F.col("x1")) / F.when(F.col("y2") != F.col("y1"), F.col("y2") - F.col("y1"))
    crosses = straddles & (F.col("px") < F.col("x1") + (F.col("py") - F.col("y1")) * slope)
    parity = j.groupBy("id", "territory_id", "ring", "shift").agg(F.sum(F.when(crosses, 1).otherwise(0)).alias("n"))
    return parity.filter(F.col("n") % 2 == 1).select("id", "territory_id").distinct()

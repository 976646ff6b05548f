"""Nearest-place lookup on a sphere, as a grid-cell equi-join (no cross product)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_KM / 360.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees; longitudes wrap at ±180."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def _cells(max_km: float) -> tuple[float, int]:
    size = max(max_km / KM_PER_DEGREE, 1e-6)
    n_lon = max(1, int(math.ceil(360.0 / size)))
    return size, n_lon


def _pairs_within(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """(point, place, distance) for every place within ``radius_km`` of a point, by a grid-cell equi-join.

    Places are bucketed into cells of ``radius_km`` of latitude by an equal
    angle of longitude. A point looks at the latitude rows next to its own
    and, in each, at as many longitude cells as ``radius_km`` can span there,
    wrapping at ±180. From the haversine formula, a place within the radius
    satisfies sin(dlon / 2) <= sin(r / 2R) / cos(phi), phi being the largest
    |latitude| of the point and of the candidate row; near the poles every
    cell of the row qualifies.
    """
    size, n_lon = _cells(radius_km)
    cells = places.select("_pid", "_plat", "_plon", "_carry",
                          F.floor(F.col("_plat") / size).cast("long").alias("_glat"),
                          F.pmod(F.floor((F.col("_plon") + 180.0) / size).cast("long"), F.lit(n_lon)).alias("_glon"))
    row = F.floor(F.col("_lat") / size).cast("long")
    p = points.withColumn("_row", F.explode(F.array(row - 1, row, row + 1)))
    edge = F.greatest(F.abs(F.col("_lat")), F.abs(F.col("_row") * size), F.abs((F.col("_row") + 1) * size))
    ratio = F.lit(math.sin(radius_km / (2 * EARTH_RADIUS_KM))) / F.cos(F.radians(F.least(edge, F.lit(90.0))))
    reach = F.when(ratio < 1, F.degrees(2 * F.asin(ratio)))
    whole_row = F.lit(n_lon // 2 + 1)
    span = F.coalesce(F.least(F.ceil(reach / size).cast("long") + 1, whole_row), whole_row)
    home = F.floor((F.col("_lon") + 180.0) / size).cast("long")
    p = p.withColumn("_step", F.explode(F.sequence(-span, span)))
    p = p.withColumn("_col", F.pmod(home + F.col("_step"), F.lit(n_lon))).dropDuplicates(["_id", "_row", "_col"])
    pairs = p.join(cells, (p["_row"] == cells["_glat"]) & (p["_col"] == cells["_glon"]))
    dist = haversine_km(F.col("_lat"), F.col("_lon"), F.col("_plat"), F.col("_plon"))
    return pairs.select("_id", "_pid", "_carry", dist.alias("_d")).where(F.col("_d") <= radius_km)


def nearest_place(points: DataFrame, point_id: str, lat: str, lon: str, places: DataFrame, place_id: str,
                  place_lat: str, place_lon: str, carry: list[str], max_km: float,
                  distance_col: str = "distance_km", levels: int = 2) -> DataFrame:
    """Attach to each point the nearest place within ``max_km`` (ties to the smaller place id).

    The search is exact and runs from fine to coarse: radii ``max_km / 4**i``
    down to ``max_km``. At each radius every place within it is a candidate,
    so a point that finds one there has found its nearest; only the points
    with nothing in range go on to the next, wider radius. Dense areas thus
    resolve on small cells and never pair every point with every place of a
    wide cell. Candidate pairs always come from an equi-join on grid cells,
    never a cross product. Points with no place within ``max_km``, or without
    coordinates, get NULLs.
    """
    pl = places.select(F.col(place_id).alias("_pid"), F.col(place_lat).alias("_plat"),
                       F.col(place_lon).alias("_plon"),
                       F.struct(*[F.col(c).alias(c) for c in carry]).alias("_carry"))
    remaining = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)) \
        .select(F.col(point_id).alias("_id"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"))
    found = None
    for i in reversed(range(max(1, levels))):
        radius = max_km / (4 ** i)
        best = _pairs_within(remaining, pl, radius).groupBy("_id").agg(
            F.min_by(F.struct("_pid", "_d", "_carry"), F.struct("_d", "_pid")).alias("_b"))
        found = best if found is None else found.unionByName(best)
        if i:
            remaining = remaining.join(best.select("_id"), "_id", "left_anti")
    found = found.select("_id", F.col("_b._pid").alias(place_id),
                         *[F.col(f"_b._carry.{c}").alias(c) for c in carry], F.col("_b._d").alias(distance_col))
    return points.join(found, points[point_id] == found["_id"], "left").drop("_id")

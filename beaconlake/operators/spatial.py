"""Spatial joins without a geometry library, as equi-joins on computed cells.

* Nearest airport: airports are copied to the 3x3 block of grid cells around
  their own; a point joins the airports of its cell and keeps the nearest. That
  answer is exact when its distance is at most the cell size; the remaining
  points repeat the search on a coarser grid (up to one covering the globe).
  No cross join, and the candidate count per point stays near the local
  airport density.
* Point in polygon: polygon edges are copied to the latitude bands they span;
  a point joins the edges of its band and counts ray crossings per ring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions.geo import azimuth_sql, great_circle_sql, planar_sql

# Grid cell sizes in degrees, finest first; the last covers the whole globe.
NEAREST_LEVELS = (0.25, 4.0, 360.0)


def _cell(col: Column, size: float) -> Column:
    return F.floor(col / F.lit(size)).cast("long")


def _airport_cells(airports: DataFrame, size: float) -> DataFrame:
    """Each airport copied to the 3x3 block of cells of side ``size`` around its own."""
    return airports.selectExpr(
        "*", f"explode(transform(sequence(0, 8), k -> named_struct("
             f"'_cx', CAST(floor(a_lon / {size}) AS BIGINT) + (k div 3) - 1, "
             f"'_cy', CAST(floor(a_lat / {size}) AS BIGINT) + (k % 3) - 1))) AS _cell"
    ).selectExpr("*", "_cell._cx AS _cx", "_cell._cy AS _cy").drop("_cell")


def nearest_airport(points: DataFrame, airports: DataFrame, levels=NEAREST_LEVELS, place: bool = False) -> DataFrame:
    """For each distinct non-NULL (lon, lat) of ``points``: the nearest airport by planar degree
    distance (ties: smaller name, then code), with great-circle distance in metres and the planar
    azimuth from the point to the airport; with ``place`` also the airport's own position.

    ``airports`` has name, code, iso2, lon, lat, altitude (see ``load_airports``).
    """
    pts = points.selectExpr("lon", "lat").filter("lon IS NOT NULL AND lat IS NOT NULL").distinct()
    ap = airports.filter("lon IS NOT NULL AND lat IS NOT NULL").selectExpr(
        "name AS a_name", "code AS a_code", "iso2 AS a_iso2", "lon AS a_lon", "lat AS a_lat", "altitude AS a_alt")
    dist = planar_sql("lon", "lat", "a_lon", "a_lat")
    found = []
    remaining = pts
    for i, size in enumerate(levels):
        # Left join, so points without any airport nearby stay in the result with a NULL best.
        cand = (remaining.selectExpr("lon", "lat", f"CAST(floor(lon / {size}) AS BIGINT) AS _cx",
                                     f"CAST(floor(lat / {size}) AS BIGINT) AS _cy")
                .join(_airport_cells(ap, size), ["_cx", "_cy"], "left"))
        best = cand.groupBy("lon", "lat").agg(F.expr(
            f"min_by(named_struct('a_name', a_name, 'a_code', a_code, 'a_iso2', a_iso2, 'a_lon', a_lon, "
            f"'a_lat', a_lat, 'a_alt', a_alt, '_d', {dist}), "
            f"named_struct('n', a_name IS NULL, 'd', {dist}, 'a', a_name, 'c', a_code)) AS _b"))
        if i == len(levels) - 1:
            found.append(best.filter("_b._d IS NOT NULL"))
            break
        # Exact when the nearest found lies within one cell; the rest search a coarser grid.
        exact = f"_b._d IS NOT NULL AND _b._d <= {size}"
        found.append(best.filter(exact))
        remaining = best.filter(f"NOT ({exact})").selectExpr("lon", "lat")
    hits = reduce(DataFrame.unionByName, found)
    return hits.selectExpr(
        "lon", "lat", "_b.a_name AS airport_name", "_b.a_code AS airport_code", "_b.a_iso2 AS airport_iso2",
        "_b.a_alt AS airport_altitude", f"{great_circle_sql('lon', 'lat', '_b.a_lon', '_b.a_lat')} AS distance",
        f"{azimuth_sql('lon', 'lat', '_b.a_lon', '_b.a_lat')} AS azimuth",
        *(["_b.a_lon AS airport_lon", "_b.a_lat AS airport_lat"] if place else []))


# Latitude band height (degrees) used to bucket polygon edges.
EDGE_BAND = 1.0


def polygon_edges(parts: DataFrame, key: str = "iso_a2_eh") -> DataFrame:
    """Edges of polygon parts (``load_country_shapes`` rows), one row per (edge, latitude band)."""
    rings = parts.select(key, "part", F.posexplode("rings").alias("ring", "pts"))
    edges = rings.select(
        key, "part", "ring",
        F.explode(F.arrays_zip(F.slice("pts", 1, F.size("pts") - 1).alias("a"),
                               F.slice("pts", 2, F.size("pts") - 1).alias("b"))).alias("e"),
    ).select(key, "part", "ring", F.col("e.a.lon").alias("x1"), F.col("e.a.lat").alias("y1"),
             F.col("e.b.lon").alias("x2"), F.col("e.b.lat").alias("y2"))
    lo = _cell(F.least("y1", "y2"), EDGE_BAND)
    hi = _cell(F.greatest("y1", "y2"), EDGE_BAND)
    return edges.withColumn("_band", F.explode(F.sequence(lo, hi)))


def _crossings(points: DataFrame, edges: DataFrame, key: str, point_cols: list[str]) -> DataFrame:
    x, y = F.col("lon"), F.col("lat")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    pairs = points.withColumn("_band", _cell(y, EDGE_BAND)).join(edges, "_band")
    # Ray to the east: the edge straddles the point's latitude (half-open) and meets it east of the point.
    straddles = (y1 > y) != (y2 > y)
    x_at = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    crosses = straddles & (x < x_at)
    # Point on the edge: collinear and within the segment's box.
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_edge = (cross == 0) & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2)) \
        & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2))
    per_ring = pairs.groupBy(*point_cols, key, "part", "ring").agg(
        F.sum(F.when(crosses, 1).otherwise(0)).alias("_n"), F.max(on_edge).alias("_on"))
    return per_ring


def point_in_polygons(points: DataFrame, parts: DataFrame, key: str = "iso_a2_eh",
                      boundary_inside: bool = False) -> DataFrame:
    """Pairs (point, polygon key) where the point lies in some part of the polygon.

    ``points`` needs lon and lat; a point is inside a part when it is inside
    the outer ring and in no hole. ``boundary_inside`` decides points exactly
    on an edge or vertex (outside by default).
    """
    pts = points.select("lon", "lat").filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    rings = _crossings(pts, polygon_edges(parts, key), key, ["lon", "lat"])
    odd = (F.col("_n") % 2) == 1
    per_part = rings.groupBy("lon", "lat", key, "part").agg(
        F.max(F.when(F.col("ring") == 0, odd)).alias("_outer"),
        F.max(F.when(F.col("ring") > 0, odd)).alias("_in_hole"),
        F.max(F.when(F.col("ring") == 0, F.col("_on"))).alias("_on_outer"),
        F.max(F.when(F.col("ring") > 0, F.col("_on"))).alias("_on_hole"),
    )
    on_outer = F.coalesce(F.col("_on_outer"), F.lit(False))
    on_hole = F.coalesce(F.col("_on_hole"), F.lit(False))
    in_hole = F.coalesce(F.col("_in_hole"), F.lit(False))
    outer = F.coalesce(F.col("_outer"), F.lit(False))
    if boundary_inside:
        inside = (outer | on_outer) & ~(in_hole & ~on_hole)
    else:
        inside = outer & ~on_outer & ~in_hole & ~on_hole
    return per_part.filter(inside).select("lon", "lat", key).distinct()


def assign_country(stations: DataFrame, parts: DataFrame, key: str = "iso_a2_eh") -> DataFrame:
    """Left join of station positions (src_call, lon, lat) to the containing country polygons."""
    located = stations.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    hits = point_in_polygons(located, parts, key)
    return located.join(hits, ["lon", "lat"], "left").select("src_call", "lon", "lat", key)


def assign_timezone(airports: DataFrame, zones: DataFrame, key: str = "tzid") -> DataFrame:
    """Sets ``tzid`` of airports from the zone polygon containing or touching them; others unchanged.

    ``zones`` are polygon parts as ``load_country_shapes`` returns them, keyed by ``key``.
    Where several zones match, the smallest id wins.
    """
    base = airports if "tzid" in airports.columns else airports.withColumn("tzid", F.lit(None).cast("string"))
    hits = (point_in_polygons(base, zones, key, boundary_inside=True)
            .groupBy("lon", "lat").agg(F.min(key).alias("_tz")))
    return (base.join(hits, ["lon", "lat"], "left")
            .withColumn("tzid", F.coalesce(F.col("_tz"), F.col("tzid"))).drop("_tz"))

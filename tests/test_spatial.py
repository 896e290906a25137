"""Nearest airport and point in polygon, against brute force and hand-placed edge cases."""

import math
import random

from beaconlake.operators import spatial
from beaconlake.sources import loaders


def _airports(spark, rows):
    return spark.createDataFrame(rows, "name string, code string, iso2 string, lon double, lat double, altitude double")


def test_nearest_equals_brute_force(spark):
    rnd = random.Random(5)
    aps = [(f"A{i:03d}", f"C{i}", "QX", rnd.uniform(5, 20), rnd.uniform(44, 56), 100.0) for i in range(150)]
    # Two airports at the same distance from a point: the smaller name wins.
    aps += [("Btie", "T1", "QX", 30.5, 10.0, 0.0), ("Atie", "T2", "QX", 29.5, 10.0, 0.0)]
    pts = [(rnd.uniform(0, 25), rnd.uniform(40, 60)) for _ in range(200)]
    # Points on cell borders, far from every airport, and between the tied pair.
    pts += [(10.25, 50.0), (10.0, 50.25), (-120.0, -40.0), (30.0, 10.0)]
    got = {(r["lon"], r["lat"]): r["airport_name"] for r in
           spatial.nearest_airport(spark.createDataFrame(pts, "lon double, lat double"), _airports(spark, aps)).collect()}
    for x, y in pts:
        best = min(aps, key=lambda a: (math.hypot(a[3] - x, a[4] - y), a[0], a[1]))
        assert got[(x, y)] == best[0], (x, y)


def test_nearest_without_airports_gives_no_rows(spark):
    empty = _airports(spark, [])
    pts = spark.createDataFrame([(1.0, 2.0)], "lon double, lat double")
    assert spatial.nearest_airport(pts, empty).collect() == []


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


def test_point_in_polygon_edges_holes_and_parts(spark):
    # Country QA: a square with a hole, and a second part; NA is a plain code.
    geoms = [("QA", "Qa", [[_square(0, 0, 10, 10), _square(4, 4, 6, 6)], [[*_square(20, 0, 22, 2)]]]),
             ("NA", "Enclave", [[_square(4, 4, 6, 6)]])]
    shapes = spark.createDataFrame(geoms, "iso_a2_eh string, name string, "
                                          "geom array<array<array<struct<lon:double,lat:double>>>>")
    parts = loaders.load_country_shapes(shapes)
    stations = spark.createDataFrame([
        ("inside", 1.0, 1.0), ("edge", 0.0, 5.0), ("vertex", 10.0, 10.0), ("hole", 5.0, 5.0),
        ("hole_edge", 4.0, 5.0), ("second", 21.0, 1.0), ("outside", 15.0, 5.0)], "src_call string, lon double, lat double")
    got = {}
    for r in spatial.assign_country(stations, parts).collect():
        got.setdefault(r["src_call"], set()).add(r["iso_a2_eh"])
    assert got == {"inside": {"QA"}, "edge": {None}, "vertex": {None}, "hole": {"NA"}, "hole_edge": {None},
                   "second": {"QA"}, "outside": {None}}

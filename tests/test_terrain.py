"""Ground heights and off-field landings over small made-up terrain grids."""

import datetime as dt

import numpy as np

from beaconlake.operators.flights import off_field_landings
from beaconlake.operators.spatial import assign_timezone
from beaconlake.operators.terrain import fill_elevation, ground_heights, rejected_files
from beaconlake.sources.files import load_elevation_tiles


def _grid(values) -> bytearray:
    return bytearray(np.array(values, ">i2").tobytes())


FILES = [("N48E012.hgt", _grid([[1, 2, 3], [4, 5, -32768], [-7, 8, 9]])), ("S01W001.hgt", _grid([[10, 20], [30, 40]])),
         ("N48E013 (copy).hgt", _grid([[1, 1], [1, 1]])), ("N48E013.hgt", _grid([1, 2, 3])), ("N48E014.hgt", None),
         ("N48E015.hgt", bytearray()), ("N48E016.hgt", _grid([[1, 1], [1, 1]]) + b"x")]


def _terrain(spark):
    return spark.createDataFrame(FILES, "name string, content binary")


def test_nearest_grid_point_of_each_resolution(spark):
    expected = {(12.0, 48.0): -7, (12.0, 48.99): 1, (12.9, 48.9): 3, (12.6, 48.4): 5, (12.9, 48.5): None, (12.4, 48.1): 8,
                (-0.1, -0.1): 20, (-1.0, -0.9): 30, (13.5, 48.5): None, (0.0, 0.0): None}
    points = spark.createDataFrame([*expected, *expected, (None, 1.0), (1.0, None)], "lon double, lat double")
    got = [tuple(r) for r in ground_heights(points, _terrain(spark)).collect()]
    assert sorted(got) == sorted((*p, h) for p, h in expected.items() if h is not None)
    assert {r["name"] for r in rejected_files(_terrain(spark)).collect()} == {name for name, _ in FILES[2:]}


def test_landings_count_as_off_field_by_distance_and_height(spark):
    at = dt.datetime(2026, 5, 1, 12)
    events = [("far", at, 100, 12.6, 48.4, 7), ("high", at, 700, 12.6, 48.4, 7), ("takeoff", at, 100, 12.6, 48.4, 6),
              ("near", at, 0, 12.4, 48.1, 1), ("void", at, 0, 12.9, 48.5, 1), ("lost", at, 0, None, None, 1), ("flat", at, None, 12.6, 48.4, 1)]
    events = spark.createDataFrame(events, "src_call string, receiver_ts timestamp, altitude int, lon double, lat double, event smallint")
    airports = spark.createDataFrame([("Field", "F", "XX", 12.401, 48.1, 8.0)],
                                     "name string, code string, iso2 string, lon double, lat double, altitude double")
    square = [[(12.0, 48.0), (13.0, 48.0), (13.0, 49.0), (12.0, 49.0), (12.0, 48.0)]]
    parts = spark.createDataFrame([("YY", 0, square), ("XX", 0, square)],
                                  "iso_a2_eh string, part int, rings array<array<struct<lon: double, lat: double>>>")
    (row,) = off_field_landings(events, airports, _terrain(spark), parts).collect()
    assert (row.src_call, row.event, row.ground, row.airport_name, row.iso_a2_eh) == ("far", 7, 5, "Field", "XX")
    assert 36_000 < row.airport_distance < 37_000
    (row,) = off_field_landings(events, airports.where("false"), _terrain(spark), parts).where("src_call = 'far'").collect()
    assert row.airport_name is None


def test_only_missing_elevations_are_filled(spark):
    rows = [(1, 500, (12.0, 48.0)), (2, None, (12.0, 48.0)), (3, None, (-0.1, -0.1)), (4, None, None), (5, None, (12.9, 48.5)),
            (6, None, (60.0, 10.0)), (7, None, (None, 1.0)), (2, None, (12.0, 48.0))]
    positions = spark.createDataFrame(rows, "ts int, elevation int, location struct<lon: double, lat: double>")
    got = fill_elevation(positions, _terrain(spark)).collect()
    assert sorted((r.ts, r.elevation or 0) for r in got) == [(1, 500), (2, -7), (2, -7), (3, 20), (4, 0), (5, 0), (6, 0), (7, 0)]
    assert sum(r.elevation is not None for r in fill_elevation(positions, _terrain(spark), lo=3).collect()) == 2


def test_tiles_leave_out_the_shared_last_row_and_column(spark):
    tiles = load_elevation_tiles(_terrain(spark).withColumnRenamed("name", "path"), tile=1).collect()
    assert {(t.file, t.x0, t.y0): t["values"] for t in tiles} == {
        ("N48E012.hgt", 11.75, 48.75): [1], ("N48E012.hgt", 12.25, 48.75): [2], ("N48E012.hgt", 11.75, 48.25): [4],
        ("N48E012.hgt", 12.25, 48.25): [5], ("S01W001.hgt", -1.5, -0.5): [10]}


def test_zones_touching_an_airport_count_and_the_smallest_wins(spark):
    box = lambda west: [[(west, 0.0), (west + 1, 0.0), (west + 1, 1.0), (west, 1.0), (west, 0.0)]]  # a one-degree zone
    zones = spark.createDataFrame([("B", 0, box(0.0)), ("A", 0, box(1.0))], "tzid string, part int, rings array<array<struct<lon: double, lat: double>>>")
    airports = spark.createDataFrame([("in", 0.5, 0.5), ("edge", 1.0, 0.5), ("out", 5.0, 0.5), ("lost", None, None)], "name string, lon double, lat double")
    assert {r["name"]: r["tzid"] for r in assign_timezone(airports, zones).collect()} == {"in": "B", "edge": "A", "out": None, "lost": None}

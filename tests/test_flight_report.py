"""The flight report against a plain loop over all fixes, and on hand-made flights (made up for the test)."""

import datetime as dt
import math

import numpy as np
import pytest

from beaconlake.operators.flight_report import flight_reports
from tests.rows import at, fix, naive, positions


def metres(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.77 * math.asin(math.sqrt(h))


def test_flights_across_midnight_and_beyond_the_terrain(spark):
    def flight(call, start, lon):
        """Ten minutes from one field to another 0.06 degrees east; the third fix is heard twice and the fourth has no place."""
        speeds = [0, 0, 60, 60, 60] + [60] * 15 + [60, 60, 10, 0, 0]
        rows = [fix(call, start + 25 * i, s, lon + 0.0025 * i, 48.5, altitude=700 if i in (0, 1, 2, 22, 23, 24) else 3000) for i, s in enumerate(speeds)]
        rows[10] |= {"lon": None, "lat": None}
        return rows + [{**rows[12], "receiver": "Rxbeta", "error": 2, "altitude": 90_000}] * 2

    midnight = 12 * 3600
    rows = positions(spark, flight("FLR0A0A01", midnight - 300, 12.1) + flight("FLR0A0A02", midnight - 300, 40.1) + flight("FLR0A0A01", midnight + 7200, 12.1))
    airports = [(f"{side}{lon:.0f}", side, "XX", lon + 0.005 + 0.05 * (side == "E"), 48.5, 210.0) for lon in (12.1, 40.1) for side in "WE"]
    airports = spark.createDataFrame(airports, "name string, code string, iso2 string, lon double, lat double, altitude double")
    box = [[(12.0, 48.0), (12.105, 48.0), (12.105, 49.0), (12.0, 49.0), (12.0, 48.0)]]  # the western field lies on its edge
    zones = spark.createDataFrame([("Zone/B", 0, box), ("Zone/A", 0, box)], "tzid string, part int, rings array<array<struct<lon: double, lat: double>>>")
    terrain = spark.createDataFrame([("N48E012.hgt", bytearray(np.full((3, 3), 200, ">i2").tobytes()))], "name string, content binary")
    events = [(call, naive(at(start + 25 * i)), 90, 700, lon + 0.0025 * i, 48.5, code) for call, start, lon in
              (("FLR0A0A01", midnight - 300, 12.1), ("FLR0A0A02", midnight - 300, 40.1), ("FLR0A0A01", midnight + 7200, 12.1)) for i, code in ((2, 6), (22, 7))]
    events = spark.createDataFrame([(c, t.replace(tzinfo=dt.timezone.utc), *r) for c, t, *r in events],
                                   "src_call string, receiver_ts timestamp, course int, altitude int, lon double, lat double, event int")
    got = sorted(flight_reports(rows, events, airports, zones, terrain).collect())
    step = metres((12.1, 48.5), (12.15, 48.5))
    assert [(r.src_call, r.ts_takeoff, r.ts_landing, r.airport_takeoff, r.airport_landing, r.tzid, r.altitude_max, r.receivers) for r in got] == [
        (call, naive(at(start + 50)), naive(at(start + 550)), f"W{lon}", f"E{lon}", zone, 3000, 2) for call, start, lon, zone in
        (("FLR0A0A01", midnight - 300, 12, "Zone/A"), ("FLR0A0A01", midnight + 7200, 12, "Zone/A"), ("FLR0A0A02", midnight - 300, 40, None))]
    assert all(r.distance == pytest.approx(step, rel=1e-6) for r in got)
    assert [r.height_max for r in got] == [pytest.approx(3000 * 0.3048 - 200)] * 2 + [None]

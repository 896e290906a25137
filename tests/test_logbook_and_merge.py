"""Logbook pairing and keyed merges."""

import datetime as dt

from beaconlake.operators import flights

UTC = dt.timezone.utc


def _located(spark, rows):
    return spark.createDataFrame(
        [(c, dt.datetime(2026, 6, d, h, m, s, tzinfo=UTC), 0, e, a, "QX") for c, d, h, m, s, e, a in rows],
        "src_call string, receiver_ts timestamp, course smallint, event smallint, airport_name string, "
        "airport_iso2 string")


def test_logbook_cases(spark):
    rows = [
        ("L1", 1, 8, 0, 0, 7, "A"),                                   # first event a landing: no row
        ("L1", 1, 9, 0, 30, 6, "A"), ("L1", 1, 10, 15, 59, 7, "B"),   # takeoff -> landing
        ("T2", 2, 9, 0, 0, 4, "A"), ("T2", 2, 9, 30, 0, 2, "A"),      # takeoff -> takeoff, then not landed
        ("D3", 3, 9, 0, 0, 1, "A"), ("D3", 3, 10, 0, 0, 3, "B"),      # landing -> landing
        ("M4", 4, 23, 50, 0, 0, "A"), ("M4", 5, 0, 20, 0, 1, "A"),    # across midnight
    ]
    got = sorted((r["src_call"], r["check_state"], r["str_date"], r["str_takeoff"], r["str_landing"],
                  r["str_duration"]) for r in flights.logbook(_located(spark, rows)).collect())
    assert got == [
        ("D3", "ERROR: NO TAKEOFF FOUND", "2026-06-03", None, "10:00", None),
        ("L1", "OK", "2026-06-01", "09:00", "10:15", "01:15"),
        ("M4", "OK", "2026-06-04", "23:50", "00:20", "00:30"),
        ("T2", "ERROR: NO LANDING FOUND", "2026-06-02", "09:00", None, None),
        ("T2", "WARNING: NOT LANDED YET", "2026-06-02", "09:30", None, None),
    ]

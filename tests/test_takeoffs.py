"""Takeoff and landing detection, stepped over arrival ranges as the periodic job runs it."""

import pytest

from beaconlake.operators import flights
from tests.rows import at, fix, naive, positions

LINKED, APART = 10, 60  # seconds between fixes


def _roll(spark, speeds, gaps=(LINKED,) * 4):
    times = [sum(gaps[:i]) for i in range(len(speeds))]
    return positions(spark, [fix("FLR0B1B2B", t, s, 9.5 + 0.001 * i, 47.5)
                             for i, (t, s) in enumerate(zip(times, speeds, strict=True))])


@pytest.mark.parametrize("speeds, landing", [((8, 14, 36, 44, 52), 0), ((60, 45, 18, 12, 4), 1), ((29, 29, 30, 30, 30), 0),
                                             ((22, 22, 21, 21, 21), 1)])
@pytest.mark.parametrize("gaps, code", [((LINKED, LINKED, LINKED, LINKED), 6), ((LINKED, LINKED, LINKED, APART), 4),
                                        ((LINKED, LINKED, APART, LINKED), 2), ((APART, LINKED, APART, LINKED), 0)])
def test_code_follows_the_longest_linked_run(spark, speeds, landing, gaps, code):
    rows = flights.detect_takeoffs(_roll(spark, speeds, gaps)).collect()
    assert [(r["receiver_ts"], r["event"]) for r in rows] == [(naive(at(gaps[0] + gaps[1])), code + landing)]


def test_gap_of_exactly_30_seconds_is_not_linked(spark):
    rows = [fix("FLR0D0D0D", t, s, 10.0 + 0.0001 * i, 48.0) for i, (t, s) in enumerate([(0, 0), (30, 40)])]
    assert flights.detect_takeoffs(positions(spark, rows)).collect() == []


def test_failing_longest_tier_gives_no_event(spark):
    # Five linked fixes whose last speed is slow again: the longest tier fails and shorter ones are not tried.
    speeds = [0, 0, 40, 40, 10]
    rows = [fix("FLR0E0E0E", 2 * i, s, 10.0 + 0.0002 * i, 48.0) for i, s in enumerate(speeds)]
    codes = {r["receiver_ts"]: r["event"] for r in flights.detect_takeoffs(positions(spark, rows)).collect()}
    assert naive(at(4)) not in codes


def test_aircraft_type_zero_or_null_is_ignored(spark):
    rows = [fix("FLR0F0F0F", 2 * i, s, 10.0 + 0.0002 * i, 48.0, aircraft_type=t)
            for i, (s, t) in enumerate([(0, 0), (0, None), (40, 0), (40, None)])]
    assert flights.detect_takeoffs(positions(spark, rows)).collect() == []


def test_fix_heard_twice_counts_once(spark):
    rows = [fix("FLR0A1A1A", 2 * i, s, 10.0 + 0.0002 * i, 48.0) for i, s in enumerate([0, 40])]
    rows.append(fix("FLR0A1A1A", 2, 40, 10.0002, 48.0, receiver="Rxbeta", error=3))
    out = flights.detect_takeoffs(positions(spark, rows)).collect()
    assert [(r["receiver_ts"], r["event"]) for r in out] == [(naive(at(2)), 0)]
    best = flights.best_reception(positions(spark, rows)).collect()
    assert sorted((r["receiver_ts"], r["receiver"]) for r in best) == [(naive(at(0)), "Rxalpha"), (naive(at(2)), "Rxalpha")]

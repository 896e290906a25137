"""Report on completed flights: where they went, how far and high, and which stations heard them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import predicates as P
from beaconlake.functions.geo import FEET_TO_METRES, great_circle_m
from beaconlake.operators.flights import best_reception, logbook, match_takeoffs
from beaconlake.operators.sequence import neighbours
from beaconlake.operators.spatial import assign_timezone
from beaconlake.operators.terrain import ground_heights
from beaconlake.session import materialize

SLICE_SECONDS = 3600
FLIGHT = ["src_call", "ts_takeoff"]


def completed_flights(events: DataFrame, airports: DataFrame, zones: DataFrame) -> DataFrame:
    """Flights with takeoff and landing at an airport: src_call, ts_takeoff, ts_landing, both airports' names, and the time
    zone (``tzid``) that contains or touches the takeoff airport."""
    located = materialize(match_takeoffs(events, airports, place=True))
    starts = located.select("src_call", F.col("receiver_ts").alias("ts_takeoff"), F.col("airport_lon").alias("lon"), F.col("airport_lat").alias("lat"))
    places = assign_timezone(starts.select("lon", "lat").distinct(), zones)
    flights = logbook(located).where("check_state = 'OK'").select(
        "src_call", F.col("receiver_ts_takeoff").alias("ts_takeoff"), F.col("receiver_ts_landing").alias("ts_landing"),
        F.col("airport_name_takeoff").alias("airport_takeoff"), F.col("airport_name_landing").alias("airport_landing"))
    return flights.join(starts, FLIGHT).join(places, ["lon", "lat"]).drop("lon", "lat")


def in_flight(positions: DataFrame, flights: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Sender fixes from takeoff to landing, both included, as every station heard them, with the flight's ``ts_takeoff``.

    Fixes meet flights by call sign and time slice, so a long flight or a busy sender spreads over many tasks.
    A sender's flights never overlap.
    """
    place = lambda ts: F.floor(F.unix_micros(ts) / (slice_seconds * 1_000_000))
    slices = flights.select("src_call", "ts_takeoff", "ts_landing", F.explode(F.sequence(place("ts_takeoff"), place("ts_landing"))).alias("slice"))
    heard = positions.where(P.sender() & F.col("receiver_ts").isNotNull()).select(
        "src_call", "receiver_ts", "dst_call", "receiver", "ts", "error", "course", "speed", "altitude", "aircraft_type", "location")
    return (heard.withColumn("slice", place("receiver_ts")).join(slices, ["src_call", "slice"])
            .where("receiver_ts between ts_takeoff and ts_landing").drop("slice", "ts_landing"))


def flight_reports(positions: DataFrame, events: DataFrame, airports: DataFrame, zones: DataFrame, terrain: DataFrame) -> DataFrame:
    """One row per completed flight.

    ``distance`` sums the great-circle metres between consecutive fixes that have a location, ``altitude_max`` is in feet,
    ``height_max`` in metres above the ground under the fix (NULL where no ground height is known), and
    ``receivers`` counts the stations that heard the flight. Of a fix heard several times only the best copy
    counts, except for ``receivers``. ``events`` are detected takeoffs and landings, ``zones`` polygon parts by ``tzid``.
    """
    flights = materialize(completed_flights(events, airports, zones))
    heard = materialize(in_flight(positions, flights))
    fixes = materialize(best_reception(heard, also=("ts_takeoff",)).select(*FLIGHT, "receiver_ts", "altitude", "lon", "lat"))
    located = fixes.where("lon is not null and lat is not null")
    steps = neighbours(located, FLIGHT, ["receiver_ts"], ["lon", "lat"], lags=1, leads=0, chunk_seconds=SLICE_SECONDS)
    step = F.when(F.col("_p1").isNotNull(), great_circle_m("_p1.lon", "_p1.lat", "lon", "lat")).otherwise(0.0)
    distance = steps.groupBy(*FLIGHT).agg(F.sum(step).alias("distance"))
    above = located.join(ground_heights(located.where("altitude is not null"), terrain), ["lon", "lat"])
    height = above.groupBy(*FLIGHT).agg(F.max(F.col("altitude") * FEET_TO_METRES - F.col("ground")).alias("height_max"))
    highest = fixes.groupBy(*FLIGHT).agg(F.max("altitude").alias("altitude_max"))
    stations = heard.groupBy(*FLIGHT).agg(F.countDistinct("receiver").alias("receivers"))
    for part in (distance, highest, height, stations):
        flights = flights.join(part, FLIGHT, "left")
    return flights.select("src_call", "ts_takeoff", "ts_landing", "airport_takeoff", "airport_landing", "tzid",
                          "distance", "altitude_max", "height_max", "receivers")

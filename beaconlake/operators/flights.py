"""Takeoff and landing detection, airport matching and the flight logbook.

A fix heard by several receivers arrives once per receiver; detection first
keeps one copy per (src_call, receiver_ts), then looks at each fix ``c`` with
its two predecessors and successors in event time (``pp, p, c, n, nn``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import predicates as P
from beaconlake.functions.geo import FEET_TO_METRES, great_circle_sql
from beaconlake.operators.sequence import neighbours, neighbours_within, running_index
from beaconlake.operators.spatial import nearest_airport, point_in_polygons
from beaconlake.operators.terrain import ground_heights
from beaconlake.session import materialize

# Detection thresholds in km/h (the same for all aircraft types), compared in knots.
TAKEOFF_KMH = 55.0
LANDING_KMH = 40.0
KNOT_KMH = 1.852
# Two consecutive fixes are linked when closer than this in time (s) and space (m).
LINK_SECONDS = 30
LINK_METRES = 500.0
# Airport match: altitude band around the airport elevation (m) and maximum distance (m).
AIRPORT_BELOW_M = 100.0
AIRPORT_ABOVE_M = 200.0
AIRPORT_RADIUS_M = 2500.0

FIX_COLUMNS = ["src_call", "receiver_ts", "receiver", "ts", "error", "course", "speed", "altitude", "aircraft_type",
               "lon", "lat"]


def best_reception(positions: DataFrame, condition: Column | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """One copy per (src_call, receiver_ts) of sender fixes: fewest errors, then lowest receiver,
    then earliest arrival. Columns in ``also`` must be the same in all copies of a fix, and are kept."""
    cond = P.sender() & F.col("receiver_ts").isNotNull()
    if condition is not None:
        cond = cond & condition
    rows = positions.filter(cond).select(
        *also, *[c for c in FIX_COLUMNS if c not in ("lon", "lat")],
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))
    payload = [c for c in FIX_COLUMNS if c not in ("src_call", "receiver_ts")]
    rank = F.struct(F.coalesce(F.col("error"), F.lit(0)).alias("e"), F.col("receiver").alias("r"), F.col("ts").alias("t"))
    return (
        rows.groupBy("src_call", "receiver_ts", *also)
        .agg(F.min_by(F.struct(*payload), rank).alias("_b"))
        .select("src_call", "receiver_ts", *also, *[F.col("_b")[c].alias(c) for c in payload])
    )


def _linked_sql(a: str, b: str) -> str:
    """Two fixes (structs with receiver_ts, lon, lat) are under LINK_SECONDS and LINK_METRES apart."""
    gap = f"unix_micros({b}.receiver_ts) - unix_micros({a}.receiver_ts)"
    near = great_circle_sql(f"{a}.lon", f"{a}.lat", f"{b}.lon", f"{b}.lat")
    return (f"coalesce({a} IS NOT NULL AND {b} IS NOT NULL AND {gap} < {LINK_SECONDS * 1_000_000}"
            f" AND {near} < {LINK_METRES}, false)")


def _event_sql(up: float, down: float) -> str:
    """The graded event code of fix ``_c`` from its neighbours ``_p2, _p1, _n1, _n2``."""
    l1, l2, l3, l4 = (_linked_sql("_p2", "_p1"), _linked_sql("_p1", "_c"), _linked_sql("_c", "_n1"),
                      _linked_sql("_n1", "_n2"))

    def graded(before: list[str], after: list[str], takeoff: int) -> str:
        rise = " AND ".join([f"{s}.speed < {up}" for s in before] + [f"{s}.speed > {up}" for s in after])
        fall = " AND ".join([f"{s}.speed > {down}" for s in before] + [f"{s}.speed < {down}" for s in after])
        return f"CASE WHEN {rise} THEN {takeoff} WHEN {fall} THEN {takeoff + 1} END"

    return (f"CAST(CASE WHEN {l1} AND {l2} AND {l3} AND {l4} THEN {graded(['_p2', '_p1'], ['_c', '_n1', '_n2'], 6)}"
            f" WHEN {l1} AND {l2} AND {l3} THEN {graded(['_p2', '_p1'], ['_c', '_n1'], 4)}"
            f" WHEN {l1} AND {l2} THEN {graded(['_p2', '_p1'], ['_c'], 2)}"
            f" WHEN {l2} THEN {graded(['_p1'], ['_c'], 0)} END AS SMALLINT)")


def detect_takeoffs(positions: DataFrame, lo=None, hi=None, takeoff_kmh: float = TAKEOFF_KMH,
                    landing_kmh: float = LANDING_KMH, chunk_seconds: int = 3600) -> DataFrame:
    """Graded takeoff (6, 4, 2, 0) and landing (7, 5, 3, 1) events.

    The tier is the longest fully linked run among ``pp..nn``, ``pp..n``,
    ``pp..c`` and ``p..c``; a takeoff has every speed before ``c`` below the
    takeoff threshold and every speed from ``c`` on above it, a landing the
    mirror image around the landing threshold. A failing pattern gives no
    event (shorter tiers are not tried). ``lo``/``hi`` bound the arrival time.
    """
    cond = F.col("aircraft_type").between(1, 15)
    if lo is not None:
        cond = cond & (F.col("ts") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("ts") <= F.lit(hi))
    fixes = best_reception(positions, cond).select("src_call", "receiver_ts", "course", "speed", "altitude", "lon", "lat")
    # Only fixes within two links (under 2 x LINK_SECONDS) of a fix can change its code.
    fixes = neighbours_within(fixes, ["src_call"], ["receiver_ts"], ["receiver_ts", "speed", "lon", "lat"],
                              reach_seconds=2 * LINK_SECONDS, lags=2, leads=2, chunk_seconds=chunk_seconds)
    event = _event_sql(takeoff_kmh / KNOT_KMH, landing_kmh / KNOT_KMH)
    fixes = fixes.withColumn("_c", F.expr("named_struct('receiver_ts', receiver_ts, 'speed', speed, 'lon', lon, "
                                          "'lat', lat)"))
    return fixes.selectExpr("src_call", "receiver_ts", "course", "altitude", "lon", "lat", f"{event} AS event") \
        .filter("event IS NOT NULL")


def match_takeoffs(events: DataFrame, airports: DataFrame, place: bool = False) -> DataFrame:
    """Locates events at their nearest airport (planar), kept only within the altitude band and
    ``AIRPORT_RADIUS_M``; only the nearest airport is tried. ``place`` adds the airport's position."""
    near = nearest_airport(events, airports, place=place)
    keep = (f"altitude * {FEET_TO_METRES} BETWEEN airport_altitude - {AIRPORT_BELOW_M} "
            f"AND airport_altitude + {AIRPORT_ABOVE_M} AND distance < {AIRPORT_RADIUS_M}")
    return (events.join(near, ["lon", "lat"]).filter(keep)
            .selectExpr("src_call", "receiver_ts", "course", "event", "airport_name", "airport_iso2",
                        *(["airport_lon", "airport_lat"] if place else [])))


def off_field_landings(events: DataFrame, airports: DataFrame, terrain: DataFrame, countries: DataFrame) -> DataFrame:
    """Landings at ground height whose nearest airport is ``AIRPORT_RADIUS_M`` or more away, with that airport and
    the country (smallest code if several contain the point).

    ``countries`` are polygon parts (see ``load_country_shapes``). Landings without location, altitude or known
    ground height are left out.
    """
    landings = events.filter("event % 2 = 1 AND altitude IS NOT NULL")
    low = (f"altitude * {FEET_TO_METRES} BETWEEN ground - {AIRPORT_BELOW_M} AND ground + {AIRPORT_ABOVE_M}")
    landings = materialize(landings.join(ground_heights(landings, terrain), ["lon", "lat"]).filter(low))
    near = nearest_airport(landings, airports).select("lon", "lat", "airport_name", F.col("distance").alias("airport_distance"))
    away = landings.join(near, ["lon", "lat"], "left").filter(f"coalesce(airport_distance >= {AIRPORT_RADIUS_M}, true)")
    country = point_in_polygons(landings, countries).groupBy("lon", "lat").agg(F.min("iso_a2_eh").alias("iso_a2_eh"))
    return away.join(country, ["lon", "lat"], "left").select(
        "src_call", "receiver_ts", "lon", "lat", "event", "ground", "airport_name", "airport_distance", "iso_a2_eh")


def _hh_mm(minutes: Column) -> Column:
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def logbook(located: DataFrame) -> DataFrame:
    """Pairs each located event with the sender's next one: takeoff -> landing OK, takeoff -> nothing
    NOT LANDED YET, takeoff -> takeoff NO LANDING FOUND, landing -> landing NO TAKEOFF FOUND."""
    ev = located.select("src_call", "receiver_ts", "event", "airport_name", "airport_iso2")
    ev = neighbours(ev, ["src_call"], ["receiver_ts"], ["receiver_ts", "event", "airport_name", "airport_iso2"],
                    lags=0, leads=1, chunk_seconds=86400)
    n = F.col("_n1")
    takeoff = (F.col("event") % 2) == 0
    next_landing = n.isNotNull() & ((n["event"] % 2) == 1)
    state = (
        F.when(takeoff & next_landing, F.lit("OK"))
        .when(takeoff & n.isNull(), F.lit("WARNING: NOT LANDED YET"))
        .when(takeoff, F.lit("ERROR: NO LANDING FOUND"))
        .when(next_landing, F.lit("ERROR: NO TAKEOFF FOUND"))
    )
    rows = ev.withColumn("check_state", state).filter(F.col("check_state").isNotNull())
    has_landing = next_landing
    t_ts = F.when(takeoff, F.col("receiver_ts"))
    out = rows.select(
        "src_call",
        t_ts.alias("receiver_ts_takeoff"),
        F.when(takeoff, F.col("airport_name")).alias("airport_name_takeoff"),
        F.when(takeoff, F.col("airport_iso2")).alias("airport_iso2_takeoff"),
        F.when(has_landing, n["receiver_ts"]).alias("receiver_ts_landing"),
        F.when(has_landing, n["airport_name"]).alias("airport_name_landing"),
        F.when(has_landing, n["airport_iso2"]).alias("airport_iso2_landing"),
        "check_state",
    )
    minutes = (F.unix_seconds(F.date_trunc("minute", "receiver_ts_landing"))
               - F.unix_seconds(F.date_trunc("minute", "receiver_ts_takeoff"))) / 60
    return out.select(
        "*",
        F.date_format(F.coalesce("receiver_ts_takeoff", "receiver_ts_landing"), "yyyy-MM-dd").alias("str_date"),
        F.date_format("receiver_ts_takeoff", "HH:mm").alias("str_takeoff"),
        F.date_format("receiver_ts_landing", "HH:mm").alias("str_landing"),
        F.when(minutes.isNotNull(), _hh_mm(minutes.cast("long"))).alias("str_duration"),
    )


def sender_track(positions: DataFrame, lo=None, hi=None, chunk_seconds: int = 3600) -> DataFrame:
    """Each sender's fixes in event-time order, numbered from 1; copies from several receivers
    appear once unless their values differ."""
    cond = P.sender_plus() & F.col("receiver_ts").isNotNull() & F.col("location").isNotNull()
    if lo is not None:
        cond = cond & (F.col("receiver_ts") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("receiver_ts") <= F.lit(hi))
    rows = positions.filter(cond).select("src_call", "receiver_ts", F.col("location.lon").alias("lon"),
                                         F.col("location.lat").alias("lat"), "altitude").distinct()
    rows = running_index(rows, ["src_call"], ["receiver_ts", "lon", "lat", "altitude"], "seq", chunk_seconds)
    return rows.select("src_call", "seq", "receiver_ts", "lon", "lat", "altitude")

"""Composite per-entity figures: confirmations, duplicate call signs, activity, weekly health,
grades, and the full sender and receiver profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import labels as L
from beaconlake.functions import predicates as P
from beaconlake.operators import registry
from beaconlake.operators.rollups import IDENTITY_FIELDS, last
from beaconlake.operators.spatial import nearest_airport

# Distance (m) below which a receiver's nearest airport is shown in its profile.
NEAR_AIRPORT_M = 2500.0


def _iso(value) -> str:
    """A timestamp literal's text (UTC)."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return str(value)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if not isinstance(value, Column) else value


def confirmations_1d(positions: DataFrame, day=None) -> DataFrame:
    """Per (day of receiver_ts, receiver1, receiver2, altitude delta): how often ``receiver1``
    reports exactly the location that the fix's anchor ``receiver2`` (its smallest receiver)
    reports. Star pairs only. ``day`` restricts arrivals to that UTC day +- 5 minutes."""
    cond = (P.stable() & P.sender() & (F.coalesce(F.col("error"), F.lit(0)) == 0) & F.col("altitude").isNotNull()
            & F.col("location").isNotNull() & F.col("receiver_ts").isNotNull())
    if day is not None:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        cond = cond & F.col("ts").between(F.lit(start - dt.timedelta(minutes=5)),
                                          F.lit(start + dt.timedelta(days=1, minutes=5)))
    rows = positions.filter(cond).select("src_call", "receiver_ts", "receiver", "altitude",
                                         F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))
    w = Window.partitionBy("src_call", "receiver_ts").orderBy("receiver", "altitude", "lon", "lat")
    anchored = rows.withColumn("_a", F.first(F.struct("receiver", "altitude", "lon", "lat")).over(w))
    a = F.col("_a")
    return (
        anchored.filter((F.col("receiver") != a["receiver"]) & (F.col("lon") == a["lon"]) & (F.col("lat") == a["lat"]))
        .groupBy(F.to_date("receiver_ts").alias("ts"), F.col("receiver").alias("receiver1"),
                 a["receiver"].alias("receiver2"),
                 (a["altitude"] - F.col("altitude")).cast("double").alias("altitude_delta"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def duplicate_ids(identity_1d: DataFrame, firmware: DataFrame, airports: DataFrame) -> DataFrame:
    """Call signs used by several devices: (src_call, original_address) groups seen on at least
    three days with known, unexpired firmware and at least three messages."""
    fw = firmware.select(F.col("version").alias("_v"), "expiry_date")
    days = (identity_1d.filter(F.col("original_address").isNotNull())
            .join(fw, F.col("software_version") == F.col("_v"))
            .filter(F.to_timestamp(F.col("expiry_date")) >= F.col("ts_last")))
    state = ["lon", "lat", "altitude", *IDENTITY_FIELDS, "software_version", "hardware_version"]
    groups = (days.groupBy("src_call", "original_address")
              .agg(F.max("ts_last").alias("ts_last"), *[last(c, "ts_last").alias(c) for c in state],
                   F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("buckets_15m"))
              .filter((F.col("messages") >= 3) & (F.col("buckets_15m") >= 3)))
    counts = groups.groupBy("src_call").agg(F.count(F.lit(1)).alias("duplicates")).filter(F.col("duplicates") > 1)
    kept = groups.join(counts, "src_call")
    near = nearest_airport(kept, airports).select("lon", "lat", "airport_name", "airport_iso2",
                                                  F.col("distance").alias("airport_distance"))
    return kept.join(near, ["lon", "lat"], "left").select(
        "src_call", "original_address", "ts_last", "lon", "lat", "altitude", *IDENTITY_FIELDS, "software_version",
        "hardware_version", "messages", "buckets_15m", "duplicates", "airport_name", "airport_iso2",
        "airport_distance")


def sender_activity(located: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Airport of each sender's last takeoff, and 30-day record extremes of ICAO and FLARM call signs."""
    last_takeoff = (located.filter(F.col("event") % 2 == 0).groupBy("src_call")
                    .agg(F.max_by(F.struct("airport_name", "airport_iso2"), "receiver_ts").alias("_a"))
                    .select("src_call", F.col("_a.airport_name").alias("last_airport_name"),
                            F.col("_a.airport_iso2").alias("last_airport_iso2")))
    end = F.to_date(_ts(as_of))
    recent = records.filter(F.to_date("ts").between(F.date_sub(end, 30), end)
                            & (F.col("src_call").startswith("ICA") | F.col("src_call").startswith("FLR")))
    extremes = recent.groupBy("src_call").agg(
        F.min("distance_min").alias("distance_min"), F.max("distance_max").alias("distance_max"),
        F.min("normalized_quality_min").alias("normalized_quality_min"),
        F.max("normalized_quality_max").alias("normalized_quality_max"))
    return last_takeoff.join(extremes, "src_call", "full_outer")


def receiver_week(stats_receiver_15m: DataFrame, statuses: DataFrame, status_events: DataFrame,
                  position_events: DataFrame, as_of) -> DataFrame:
    """Last seven days per station: best confirmed distance, hottest CPU, mean automatic RF
    correction, and counts of each status and position change."""
    end = _ts(as_of)
    start = end - F.expr("INTERVAL 7 DAYS")

    def window(df: DataFrame) -> DataFrame:
        return df.filter((F.col("ts") >= start) & (F.col("ts") < end))

    dist = window(stats_receiver_15m).groupBy(F.col("receiver").alias("src_call")).agg(
        F.max("distance_confirmed").alias("distance_confirmed_max"))
    health = window(statuses).groupBy("src_call").agg(
        F.max("cpu_temperature").alias("cpu_temperature_max"),
        F.avg("rf_correction_automatic").alias("rf_correction_automatic_avg"))

    def bits(df: DataFrame, names: list[str]) -> DataFrame:
        return window(df).groupBy("src_call").agg(
            *[F.count(F.when(F.col("event").bitwiseAND(1 << i) != 0, 1)).alias(n) for i, n in enumerate(names)])

    st = bits(status_events, ["reboots", "server_changes", "version_changes", "platform_changes"])
    po = bits(position_events, ["altitude_changes", "location_changes"])
    return (dist.join(health, "src_call", "full_outer").join(st, "src_call", "full_outer")
            .join(po, "src_call", "full_outer"))


def _grade(value: Column, cuts: list[tuple[float, str]], last_label: str, absolute: bool = False) -> Column:
    v = F.abs(value) if absolute else value
    out = None
    for bound, label in cuts:
        out = F.when(v < bound, F.lit(label)) if out is None else out.when(v < bound, F.lit(label))
    return F.when(value.isNull(), F.lit("")).otherwise(out.otherwise(F.lit(last_label)))


def grade_receivers(receivers: DataFrame, week: DataFrame, as_of) -> DataFrame:
    """Health grades per station: online, sighted, range, CPU temperature, RF correction, reboots,
    server changes, altitude and location changes ('' where the figure is missing)."""
    end = _ts(as_of)
    r = receivers.select("src_call", "ts_last_position", "ts_last_sender").join(week, "src_call", "left")
    online = F.when(F.col("ts_last_position") > end - F.expr("INTERVAL 1 HOUR"), "ONLINE").otherwise("OFFLINE")
    sighted = (F.when(F.col("ts_last_sender") > end - F.expr("INTERVAL 3 DAYS"), "GOOD")
               .when(F.col("ts_last_sender") > end - F.expr("INTERVAL 7 DAYS"), "WARNING").otherwise("BLIND"))

    def ok3(c: str, a: float, b: float) -> Column:
        return _grade(F.col(c), [(a, "OK"), (b, "WARNING")], "ERROR")

    return r.select(
        "src_call", online.alias("online"), sighted.alias("sighted"),
        F.col("distance_confirmed_max").alias("range_distance"),
        _grade(F.col("distance_confirmed_max"), [(10000, "BLIND"), (25000, "WARNING")], "GOOD").alias("range_check"),
        F.col("cpu_temperature_max").alias("cpu_temp"), ok3("cpu_temperature_max", 70, 80).alias("cpu_temp_check"),
        F.col("rf_correction_automatic_avg").alias("rf_corr"),
        _grade(F.col("rf_correction_automatic_avg"), [(10, "OK"), (20, "WARNING")], "ERROR", absolute=True)
        .alias("rf_corr_check"),
        "reboots", ok3("reboots", 14, 28).alias("reboots_check"),
        "server_changes", ok3("server_changes", 28, 56).alias("server_changes_check"),
        "altitude_changes",
        F.when(F.col("altitude_changes").isNull(), "").when(F.col("altitude_changes") == 0, "OK")
        .otherwise("WARNING").alias("altitude_changes_check"),
        "location_changes",
        F.when(F.col("location_changes").isNull(), "").when(F.col("location_changes") == 0, "OK")
        .otherwise("ERROR").alias("location_changes_check"),
    )


def _with_check_inputs(senders: DataFrame, joined_registry: DataFrame, aircraft: DataFrame, pilots: DataFrame,
                       hexfile: DataFrame, firmware: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Senders with what their verdicts compare: the four registries, firmware expiry and duplicate use."""
    fw = firmware.select(F.col("version").alias("_fw"), F.col("expiry_date").alias("flarm_expiry_date"))
    dup = duplicates.select(F.col("address").alias("_dup_address")).filter(F.col("_dup_address").isNotNull()).distinct()
    return (registry.with_registries(senders, joined_registry, aircraft, pilots, hexfile)
            .join(fw, F.col("software_version") == F.col("_fw"), "left")
            .join(dup, F.col("address") == F.col("_dup_address"), "left")
            .withColumn("_duplicate", F.col("_dup_address").isNotNull()))


def check_senders(senders: DataFrame, joined_registry: DataFrame, aircraft: DataFrame, pilots: DataFrame,
                  hexfile: DataFrame, firmware: DataFrame, duplicates: DataFrame, as_of) -> DataFrame:
    """The plausibility verdicts of each sender, without the rest of its profile."""
    judged = _with_check_inputs(senders, joined_registry, aircraft, pilots, hexfile, firmware, duplicates)
    return judged.selectExpr("src_call", "address", "check_ddb_registration_aircraft_type",
                             *registry.sender_verdicts_sql(f"to_date(TIMESTAMP '{_iso(as_of)}')"))


def sender_profile(senders: DataFrame, joined_registry: DataFrame, aircraft: DataFrame, pilots: DataFrame,
                   hexfile: DataFrame, hardware: DataFrame, firmware: DataFrame, duplicates: DataFrame,
                   activity: DataFrame, airports: DataFrame, as_of) -> DataFrame:
    """One row per sender: snapshot, four registries, hardware and firmware, last takeoff airport,
    30-day records, nearest airport, resolved identity, ten verdicts and the privacy class."""
    base = _with_check_inputs(senders, joined_registry, aircraft, pilots, hexfile, firmware, duplicates)
    hw = hardware.select(F.col("hwver").alias("hardware_version_key"), F.col("devtype").alias("flarm_hardware_devtype"),
                         F.col("manufacturer").alias("flarm_hardware_manufacturer"),
                         F.col("model").alias("flarm_hardware_model"))
    near = nearest_airport(senders, airports).select(
        "lon", "lat", "airport_name", "airport_code", "airport_iso2", F.col("distance").alias("airport_distance"),
        F.col("azimuth").alias("airport_radial"))
    out = (base.join(hw, F.col("hardware_version").cast("int") == F.col("hardware_version_key"), "left")
           .join(activity.select("src_call", F.col("last_airport_name").alias("takeoff_airport_name"),
                                 F.col("last_airport_iso2").alias("takeoff_airport_iso2"),
                                 F.col("distance_min").alias("records_distance_min"),
                                 F.col("distance_max").alias("records_distance_max"),
                                 F.col("normalized_quality_min").alias("records_normalized_quality_min"),
                                 F.col("normalized_quality_max").alias("records_normalized_quality_max")),
                 "src_call", "left")
           .join(near, ["lon", "lat"], "left"))
    as_of_date = f"to_date(TIMESTAMP '{_iso(as_of)}')"
    return out.selectExpr(
        "src_call", "ts_first", "ts_last", "lon", "lat", "altitude", "address_type", "aircraft_type", "is_stealth",
        "is_notrack", "address", "software_version", "hardware_version", "original_addresses",
        "ddb_address_type", "ddb_model", "ddb_model_type", "ddb_registration", "ddb_cn", "ddb_is_notrack",
        "ddb_is_noident", "registration_addresses", "registration_iso2", "registration_regex",
        "registration_description", "registration_aircraft_types", "icao24bit_iso2", "ddb_aircraft_types",
        "check_registration_valid", "check_registration_icao24bit_iso2", "check_ddb_registration_aircraft_type",
        "flarm_hardware_devtype", "flarm_hardware_manufacturer", "flarm_hardware_model", "flarm_expiry_date",
        "airport_name", "airport_code", "airport_iso2", f"{L.flag_sql('airport_iso2')} AS airport_flag",
        "airport_distance", "airport_radial", "takeoff_airport_name", "takeoff_airport_iso2",
        "opensky_registration", "opensky_manufacturer", "opensky_model", "weglide_registration", "weglide_cn",
        "weglide_model", "weglide_until", "weglide_pilot", "flarmnet_registration", "flarmnet_cn", "flarmnet_model",
        "flarmnet_radio", "records_distance_min", "records_distance_max", "records_normalized_quality_min",
        "records_normalized_quality_max", f"{L.flag_sql('icao24bit_iso2')} AS icao24bit_flag",
        *registry.IDENTITY_SQL,
        *registry.sender_verdicts_sql(as_of_date),
        f"{registry.PRIVACY_SQL} AS privacy",
    )


SETUP_FIELDS = ["antenna", "filter", "amplifier", "dongle"]
SETUP_EXTRA = ["club", "email", "website", "note"]


def station_setups(stations: DataFrame, setup_1h: DataFrame, static_setups: DataFrame) -> DataFrame:
    """(src_call, setup fields) of each station: its latest beaconed setup as a whole, else the static list's
    antenna, filter, amplifier and dongle."""
    beacon = setup_1h.groupBy("src_call").agg(F.max_by(F.struct(*SETUP_FIELDS, *SETUP_EXTRA), "ts").alias("beacon"))
    static = static_setups.select(F.col("receiver").alias("src_call"), F.struct(
        *SETUP_FIELDS, *[F.lit(None).cast("string").alias(c) for c in SETUP_EXTRA]).alias("static"))
    return (stations.select("src_call").join(beacon, "src_call", "left").join(static, "src_call", "left")
            .select("src_call", F.coalesce("beacon", "static").alias("setup")).select("src_call", "setup.*"))


def receiver_profile(receivers: DataFrame, countries: DataFrame, week: DataFrame, grades: DataFrame,
                     setup_1h: DataFrame, airports: DataFrame, static_setups: DataFrame) -> DataFrame:
    """One row per station with version and platform: snapshot, country, nearest airport (shown
    within 2.5 km), seven-day figures, grades and the latest setup. A beaconed setup (latest hour
    with any setup line) replaces all four static setup fields."""
    r = receivers.filter(F.col("version").isNotNull() & F.col("platform").isNotNull())
    near = nearest_airport(r, airports)
    close = F.col("distance") < NEAR_AIRPORT_M
    near = near.select("lon", "lat", F.when(close, F.col("airport_name")).alias("airport_name"),
                       F.when(close, F.col("airport_iso2")).alias("airport_iso2"),
                       F.when(close, F.col("distance")).alias("airport_distance"))
    out = (r.join(countries.select("src_call", "iso_a2_eh"), "src_call", "left")
           .join(week, "src_call", "left")
           .join(grades.drop("range_distance", "cpu_temp", "rf_corr", "reboots", "server_changes", "altitude_changes",
                             "location_changes"), "src_call", "left")
           .join(near, ["lon", "lat"], "left")
           .join(station_setups(r, setup_1h, static_setups), "src_call", "left"))
    return out.withColumn("flag", L.flag("iso_a2_eh"))

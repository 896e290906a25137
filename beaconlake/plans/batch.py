"""Batch queries over a folder of Parquet tables.

Every function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns the (lazy) result. Derived inputs
(airports, typed registries, rollups) are built from the raw tables inside
the same plan, so Catalyst sees one plan per query and prunes and pushes
filters down to the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import labels as L
from beaconlake.functions import predicates as P
from beaconlake.operators import changes, coverage, flights, profiles, ranking, registry, reports, rollups, snapshots, spatial, terrain
from beaconlake.sources import files, loaders, uploads
from beaconlake.session import materialize
from beaconlake.sources.tables import Tables

# Report time ("now") of the time-relative reports over the shipped tables.
AS_OF = dt.datetime(2026, 6, 22, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def airports_of(t: Tables) -> DataFrame:
    return loaders.load_airports(t.waypoints)


# ---- rollups ------------------------------------------------------------------------


def positions_5m(spark, folder):
    return rollups.positions_5m(_t(spark, folder).positions)


def positions_sender_1d(spark, folder):
    return rollups.positions_sender_1d(rollups.positions_5m(_t(spark, folder).positions))


def positions_receiver_1d(spark, folder):
    return rollups.positions_receiver_1d(_t(spark, folder).positions)


def statistics_sender_15m(spark, folder):
    return rollups.statistics_sender_15m(rollups.positions_5m(_t(spark, folder).positions))


def statistics_receiver_15m(spark, folder):
    return rollups.statistics_receiver_15m(rollups.positions_5m(_t(spark, folder).positions))


def radial_15m(spark, folder):
    return rollups.radial_15m(_t(spark, folder).positions)


def relative_bearing_15m(spark, folder):
    return rollups.relative_bearing_15m(_t(spark, folder).positions)


def sender_identity_15m(spark, folder):
    return rollups.sender_identity_15m(_t(spark, folder).positions)


def sender_identity_1d(spark, folder):
    return rollups.sender_identity_1d(rollups.sender_identity_15m(_t(spark, folder).positions))


def statistics_dst_call_15m(spark, folder):
    return rollups.statistics_dst_call_15m(_t(spark, folder).positions)


def receiver_setup_1h(spark, folder):
    return rollups.receiver_setup_1h(_t(spark, folder).positions)


def statuses_15m(spark, folder):
    return rollups.statuses_15m(_t(spark, folder).statuses)


def statuses_1d(spark, folder):
    return rollups.statuses_1d(rollups.statuses_15m(_t(spark, folder).statuses))


def statuses_sender_1d(spark, folder):
    return rollups.statuses_sender_1d(rollups.statuses_15m(_t(spark, folder).statuses))


def statuses_receiver_1d(spark, folder):
    return rollups.statuses_receiver_1d(rollups.statuses_15m(_t(spark, folder).statuses))


def online_receiver_1d(spark, folder):
    return rollups.online_receiver_1d(_t(spark, folder).statuses)


def receiver_uptime(spark, folder):
    return rollups.receiver_uptime(rollups.online_receiver_1d(_t(spark, folder).statuses))


def classify_messages(spark, folder):
    """Every position row with its six message-class flags (stable, sender, extended sender, station,
    extended station, legacy sender)."""
    pos = _t(spark, folder).positions
    return pos.select("ts", "src_call", "dst_call", "receiver", "receiver_ts",
                      P.stable().alias("stable"), P.sender().alias("sender"), P.sender_plus().alias("sender_plus"),
                      P.station().alias("station"), P.station_x().alias("station_x"),
                      P.legacy_sender().alias("legacy_sender"))


# ---- change logs --------------------------------------------------------------------


def receiver_status_events(spark, folder):
    return changes.receiver_status_events(_t(spark, folder).statuses)


def receiver_position_events(spark, folder):
    return changes.receiver_position_events(_t(spark, folder).positions)


def sender_config_events(spark, folder):
    return changes.sender_config_events(_t(spark, folder).positions)


def latest_per_station(spark, folder):
    t = _t(spark, folder)
    return changes.latest_per_station(changes.receiver_status_events(t.statuses),
                                      changes.receiver_position_events(t.positions),
                                      changes.sender_config_events(t.positions))


# ---- flights ------------------------------------------------------------------------


def best_reception(spark, folder):
    return flights.best_reception(_t(spark, folder).positions)


def detect_takeoffs(spark, folder):
    return flights.detect_takeoffs(_t(spark, folder).positions)


def events_of(t: Tables) -> DataFrame:
    """Detected events, stored once: every later step reads them several times."""
    return materialize(flights.detect_takeoffs(t.positions))


def located_of(t: Tables) -> DataFrame:
    return materialize(flights.match_takeoffs(events_of(t), airports_of(t)))


def match_takeoffs(spark, folder):
    t = _t(spark, folder)
    return flights.match_takeoffs(events_of(t), airports_of(t))


def logbook(spark, folder):
    return flights.logbook(located_of(_t(spark, folder)))


def sender_track(spark, folder):
    return flights.sender_track(_t(spark, folder).positions)


def nearest_airport(spark, folder):
    t = _t(spark, folder)
    stations = t.positions.filter(F.col("dst_call") == "OGNSDR").select(
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))
    return spatial.nearest_airport(stations, airports_of(t))


# ---- loaders ------------------------------------------------------------------------


def load_device_registry(spark, folder):
    return loaders.load_device_registry(_t(spark, folder).device_registry)


def load_aircraft_registry(spark, folder):
    return loaders.load_aircraft_registry(_t(spark, folder).aircraft_registry)


def load_pilot_devices(spark, folder):
    return loaders.load_pilot_devices(_t(spark, folder).pilot_devices)


def load_hex_registry(spark, folder):
    return loaders.load_hex_registry(_t(spark, folder).device_file_lines)


def load_airports(spark, folder):
    return airports_of(_t(spark, folder))


def load_address_blocks(spark, folder):
    return loaders.load_address_blocks(_t(spark, folder).address_blocks)


def load_registration_rules(spark, folder):
    return loaders.load_registration_rules(_t(spark, folder).registration_rules)


def load_firmware_releases(spark, folder):
    return loaders.load_firmware_releases(_t(spark, folder).firmware_releases)


def load_hardware_models(spark, folder):
    return loaders.load_hardware_models(_t(spark, folder).hardware_models)


def load_country_shapes(spark, folder):
    return loaders.load_country_shapes(_t(spark, folder).country_shapes)


# ---- registries ---------------------------------------------------------------------


class Registries:
    """Typed registries of a folder, built once per query plan."""

    def __init__(self, t: Tables):
        self.devices = loaders.load_device_registry(t.device_registry)
        self.aircraft = loaders.load_aircraft_registry(t.aircraft_registry)
        self.pilots = loaders.load_pilot_devices(t.pilot_devices)
        self.hexfile = loaders.load_hex_registry(t.device_file_lines)
        self.rules = loaders.load_registration_rules(t.registration_rules)
        self.blocks = loaders.load_address_blocks(t.address_blocks)
        self.firmware = loaders.load_firmware_releases(t.firmware_releases)
        self.hardware = loaders.load_hardware_models(t.hardware_models)

    def joined(self) -> DataFrame:
        return registry.device_registry_joined(self.devices, self.rules, self.blocks)


def match_registration_rule(spark, folder):
    r = Registries(_t(spark, folder))
    return registry.match_registration_rule(r.devices.select("address", "registration"), r.rules).select(
        "address", "registration", "registration_iso2", "registration_regex", "registration_aircraft_types")


def match_address_block(spark, folder):
    r = Registries(_t(spark, folder))
    return registry.match_address_block(r.devices.select("address"), r.blocks)


def device_registry_joined(spark, folder):
    return Registries(_t(spark, folder)).joined().drop("registration_regex", "registration_description")


def check_registry(spark, folder):
    return registry.check_registry(Registries(_t(spark, folder)).joined())


def all_registrations(spark, folder):
    r = Registries(_t(spark, folder))
    return registry.all_registrations(r.devices, r.aircraft, r.pilots, r.hexfile)


def senders_of(t: Tables) -> DataFrame:
    return snapshots.senders(rollups.sender_identity_1d(rollups.sender_identity_15m(t.positions)))


def senders(spark, folder):
    return senders_of(_t(spark, folder))


def receivers_of(t: Tables) -> DataFrame:
    return snapshots.receivers(t.positions, t.statuses)


def receivers(spark, folder):
    return receivers_of(_t(spark, folder))


def label_devices(spark, folder):
    t = _t(spark, folder)
    return registry.label_devices(senders_of(t), loaders.load_address_blocks(t.address_blocks))


def label_bearings(spark, folder):
    """The 16-point compass name of every distinct reception bearing (NULL gives N)."""
    pos = _t(spark, folder).positions
    return pos.select("bearing").distinct().select("bearing", L.compass("bearing").alias("direction"))


def resolve_identity(spark, folder):
    t = _t(spark, folder)
    r = Registries(t)
    enriched = registry.with_registries(senders_of(t), r.joined(), r.aircraft, r.pilots, r.hexfile)
    return registry.resolve_identity(enriched)


def classify_privacy(spark, folder):
    t = _t(spark, folder)
    return registry.classify_privacy(senders_of(t), loaders.load_device_registry(t.device_registry))


def station_countries_of(t: Tables) -> DataFrame:
    return spatial.assign_country(receivers_of(t).select("src_call", "lon", "lat"),
                                  loaders.load_country_shapes(t.country_shapes))


def assign_country(spark, folder):
    return station_countries_of(_t(spark, folder))


# ---- rankings and qualities ---------------------------------------------------------


def records_of(t: Tables) -> DataFrame:
    return ranking.records_1d(rollups.positions_5m(t.positions))


def records_1d(spark, folder):
    return records_of(_t(spark, folder))


def rankings_of(t: Tables) -> DataFrame:
    uptime = rollups.receiver_uptime(rollups.online_receiver_1d(t.statuses))
    return ranking.rankings_1d(records_of(t), uptime, changes.receiver_position_events(t.positions))


def rankings_1d(spark, folder):
    return rankings_of(_t(spark, folder))


def receiver_ranking(spark, folder):
    t = _t(spark, folder)
    return ranking.receiver_ranking(rankings_of(t), station_countries_of(t))


def sender_relative_quality(spark, folder):
    return ranking.sender_relative_quality(records_of(_t(spark, folder)))


def receiver_relative_quality(spark, folder):
    return ranking.receiver_relative_quality(records_of(_t(spark, folder)))


def confirmations_1d(spark, folder):
    return profiles.confirmations_1d(_t(spark, folder).positions)


def duplicate_ids_of(t: Tables) -> DataFrame:
    identity = rollups.sender_identity_1d(rollups.sender_identity_15m(t.positions))
    return profiles.duplicate_ids(identity, loaders.load_firmware_releases(t.firmware_releases), airports_of(t))


def duplicate_ids(spark, folder):
    return duplicate_ids_of(_t(spark, folder))


def activity_of(t: Tables) -> DataFrame:
    located = flights.match_takeoffs(flights.detect_takeoffs(t.positions), airports_of(t))
    return profiles.sender_activity(located, records_of(t), AS_OF)


def sender_activity(spark, folder):
    return activity_of(_t(spark, folder))


def week_of(t: Tables) -> DataFrame:
    stats = rollups.statistics_receiver_15m(rollups.positions_5m(t.positions))
    return profiles.receiver_week(stats, t.statuses, changes.receiver_status_events(t.statuses),
                                  changes.receiver_position_events(t.positions), AS_OF)


def receiver_week(spark, folder):
    return week_of(_t(spark, folder))


def grade_receivers(spark, folder):
    t = _t(spark, folder)
    return profiles.grade_receivers(receivers_of(t), week_of(t), AS_OF)


def sender_profile_of(t: Tables) -> DataFrame:
    r = Registries(t)
    return profiles.sender_profile(senders_of(t), r.joined(), r.aircraft, r.pilots, r.hexfile, r.hardware,
                                   r.firmware, duplicate_ids_of(t), activity_of(t), airports_of(t), AS_OF)


def sender_profile(spark, folder):
    return sender_profile_of(_t(spark, folder))


def check_senders(spark, folder):
    """The ten plausibility verdicts of each sender: aircraft types against registry and
    rule, address type, duplicate use, firmware validity and expiry, and registration agreement."""
    t = _t(spark, folder)
    r = Registries(t)
    return profiles.check_senders(senders_of(t), r.joined(), r.aircraft, r.pilots, r.hexfile, r.firmware, duplicate_ids_of(t), AS_OF)


def receiver_profile_of(t: Tables) -> DataFrame:
    recv = receivers_of(t)
    week = week_of(t)
    return profiles.receiver_profile(recv, station_countries_of(t), week, profiles.grade_receivers(recv, week, AS_OF),
                                     rollups.receiver_setup_1h(t.positions), airports_of(t),
                                     loaders.load_receiver_setups(t.receiver_setups))


def receiver_profile(spark, folder):
    return receiver_profile_of(_t(spark, folder))


# ---- reports ------------------------------------------------------------------------


def receiver_annotations(spark, folder):
    return reports.receiver_annotations(_t(spark, folder).statuses)


def receiver_gauges(spark, folder):
    return reports.receiver_gauges(_t(spark, folder).statuses)


def receiver_quality_series(spark, folder):
    return reports.receiver_quality_series(rollups.positions_sender_1d(rollups.positions_5m(_t(spark, folder).positions)))


def sender_visibility(spark, folder):
    t = _t(spark, folder)
    return reports.sender_visibility(senders_of(t), loaders.load_device_registry(t.device_registry),
                                     loaders.load_firmware_releases(t.firmware_releases), AS_OF)


def registration_matrix(spark, folder):
    t = _t(spark, folder)
    return reports.registration_matrix(senders_of(t), Registries(t).joined())


def selector_values(spark, folder):
    t = _t(spark, folder)
    return reports.selector_values(senders_of(t), loaders.load_device_registry(t.device_registry),
                                   station_countries_of(t).select("src_call", "iso_a2_eh")
                                   .unionByName(receivers_of(t).filter(F.col("lon").isNull() | F.col("lat").isNull())
                                                .select("src_call", F.lit(None).cast("string").alias("iso_a2_eh"))))


def receiver_overview(spark, folder):
    t = _t(spark, folder)
    stats = rollups.statistics_receiver_15m(rollups.positions_5m(t.positions))
    return reports.receiver_overview(receivers_of(t), station_countries_of(t), stats, AS_OF)


def airport_fleet(spark, folder):
    return reports.airport_fleet(sender_profile_of(_t(spark, folder)))


def registry_report(spark, folder):
    return reports.registry_report(sender_profile_of(_t(spark, folder)))


def airport_traffic_1d(spark, folder):
    return reports.airport_traffic_1d(located_of(_t(spark, folder)))


# ---- receivers: coverage and outages ---------------------------------------------------


def receiver_coverage_grid(spark, folder):
    return coverage.receiver_coverage_grid(_t(spark, folder).positions)


def receiver_outages(spark, folder):
    return coverage.receiver_outages(_t(spark, folder).statuses, AS_OF)


# ---- terrain --------------------------------------------------------------------------


def terrain_of(t: Tables) -> DataFrame:
    return t.map_data.where("kind = 'terrain'")


def load_elevation_tiles(spark, folder):
    return files.load_elevation_tiles(terrain_of(_t(spark, folder)).withColumnRenamed("name", "path"))


def fill_elevation(spark, folder):
    t = _t(spark, folder)
    return terrain.fill_elevation(t.positions, terrain_of(t)).select(
        "ts", "src_call", "receiver", "receiver_ts", "location.lon", "location.lat", "elevation")


def assign_timezone(spark, folder):
    t = _t(spark, folder)
    zones = t.map_data.where("kind = 'timezone'").withColumnRenamed("name", "tzid")
    return spatial.assign_timezone(airports_of(t), loaders.load_country_shapes(zones, "tzid"))


def enrich_service_logs(spark, folder):
    """Typed rows of the web access log and the database log; ``source`` tells which."""
    lines = _t(spark, folder).service_log_lines
    access, database = (files.enrich_service_logs(lines.where(F.col("source") == kind), kind).withColumn("source", F.lit(kind))
                        for kind in ("access", "database"))
    return access.unionByName(database, allowMissingColumns=True)


def off_field_landings(spark, folder):
    t = _t(spark, folder)
    return flights.off_field_landings(flights.detect_takeoffs(t.positions), airports_of(t), terrain_of(t),
                                      loaders.load_country_shapes(t.country_shapes))


def ingest_spectrum_scans(spark, folder):
    return uploads.ingest_spectrum_scans(_t(spark, folder).uploads)[0]


def ingest_screenshots(spark, folder):
    return uploads.ingest_screenshots(_t(spark, folder).uploads)[0]

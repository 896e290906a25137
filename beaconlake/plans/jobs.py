"""Refresh jobs: build derived tables, store them, and return the table a reader sees.

Each job writes its tables under ``store`` (a folder on shared storage) and
reads the stored versions back for the next step, so every stage is
materialised once and a lost executor never recomputes the whole chain.
Merged tables follow the upsert rules of
:func:`beaconlake.sources.sinks.merge_rows`. Rerunning a job on the same
input leaves its tables with the same contents.

The ``*_job(spark, folder)`` functions run a job into a new folder inside the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators import backfill, changes, flights, profiles, ranking, registry, rollups, snapshots, spatial, terrain
from beaconlake.operators.flight_report import flight_reports
from beaconlake.plans.batch import AS_OF, Registries, station_countries_of, terrain_of
from beaconlake.session import materialize, scratch_dir
from beaconlake.sources import history, loaders, service_logs, uploads
from beaconlake.sources.sinks import (finish_batches, log_batch, merge_partitions, pending_batches, read_partitioned, read_table,
                                      replace_table, replace_times, store_partitions)
from beaconlake.sources.tables import Tables


def _day_partitioned(df: DataFrame, table: str) -> DataFrame:
    replace_table(df.withColumn("day", F.to_date("ts")), table, partition_by=["day"])
    return read_table(df.sparkSession, table).drop("day")


def _stored(df: DataFrame, table: str) -> DataFrame:
    replace_table(df, table)
    return read_table(df.sparkSession, table)


def _merge_daily(updates: DataFrame, table: str, keys: list[str], policy: str, score: str | None = None,
                 time_col: str = "ts") -> DataFrame:
    """Merges into a table partitioned by the UTC day of ``time_col`` (rewriting touched days only)
    and returns the whole merged table."""
    merge_partitions(updates.withColumn("day", F.to_date(time_col)), table, keys, "day", policy, score)
    merged = read_partitioned(updates.sparkSession, table, "day")
    return updates.limit(0) if merged is None else merged.drop("day")


def flight_logbook_refresh(spark: SparkSession, folder: str, store: str, lo=None, hi=None) -> DataFrame:
    """Positions -> detected events (merged keeping the greater code) -> events located at airports
    (overwritten by key) -> rebuilt logbook."""
    t = Tables(spark, folder)
    airports = _stored(loaders.load_airports(t.waypoints), f"{store}/airports")
    detected = flights.detect_takeoffs(t.positions, lo, hi)
    events = _merge_daily(detected, f"{store}/events_takeoff", ["src_call", "receiver_ts"], "greater", "event",
                          time_col="receiver_ts")
    located = _merge_daily(flights.match_takeoffs(events, airports), f"{store}/takeoffs", ["src_call", "receiver_ts"],
                           "overwrite", time_col="receiver_ts")
    return _stored(flights.logbook(located), f"{store}/logbook")


def flight_report(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Terrain files of another name or shape listed in ``<store>/rejected_terrain`` -> located takeoffs and landings ->
    report on every completed flight, stored by day of takeoff."""
    t = Tables(spark, folder)
    ground = terrain_of(t)
    replace_table(terrain.rejected_files(ground), f"{store}/rejected_terrain")
    zones = loaders.load_country_shapes(t.map_data.where("kind = 'timezone'").withColumnRenamed("name", "tzid"), "tzid")
    events = flights.detect_takeoffs(t.positions)
    report = flight_reports(t.positions, events, loaders.load_airports(t.waypoints), zones, ground)
    replace_table(report.withColumn("day", F.to_date("ts_takeoff")), f"{store}/flights", partition_by=["day"])
    return read_table(spark, f"{store}/flights").drop("day")


def registry_refresh(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Full replace of the typed registries, then the enriched device registry and the registry union."""
    t = Tables(spark, folder)
    r = Registries(t)
    devices = _stored(r.devices, f"{store}/ddb")
    aircraft = _stored(r.aircraft, f"{store}/opensky")
    pilots = _stored(r.pilots, f"{store}/weglide")
    hexfile = _stored(r.hexfile, f"{store}/flarmnet")
    rules = _stored(r.rules, f"{store}/registrations")
    blocks = _stored(r.blocks, f"{store}/icao24bit")
    joined = _stored(registry.device_registry_joined(devices, rules, blocks), f"{store}/ddb_joined")
    _stored(registry.all_registrations(devices, aircraft, pilots, hexfile), f"{store}/registration_joined")
    return joined


def sender_profile_refresh(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Identity rollups -> sender snapshot -> sender profile (replaced as a whole)."""
    t = Tables(spark, folder)
    r = Registries(t)
    i15 = _day_partitioned(rollups.sender_identity_15m(t.positions), f"{store}/sender_identity_15m")
    i1d = _day_partitioned(rollups.sender_identity_1d(i15), f"{store}/sender_identity_1d")
    senders = _stored(snapshots.senders(i1d), f"{store}/senders")
    airports = _stored(loaders.load_airports(t.waypoints), f"{store}/airports")
    duplicates = profiles.duplicate_ids(i1d, r.firmware, airports)
    located = flights.match_takeoffs(flights.detect_takeoffs(t.positions), airports)
    records = ranking.records_1d(rollups.positions_5m(t.positions))
    activity = profiles.sender_activity(located, records, AS_OF)
    profile = profiles.sender_profile(senders, r.joined(), r.aircraft, r.pilots, r.hexfile, r.hardware, r.firmware,
                                      duplicates, activity, airports, AS_OF)
    replace_table(profile, f"{store}/senders_joined")
    return senders


def receiver_profile_refresh(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Daily station rollups -> receivers snapshot -> receiver profile (replaced as a whole)."""
    t = Tables(spark, folder)
    p5m = rollups.positions_5m(t.positions)
    _day_partitioned(rollups.positions_sender_1d(p5m), f"{store}/positions_sender_1d")
    _day_partitioned(rollups.positions_receiver_1d(t.positions), f"{store}/positions_receiver_1d")
    _day_partitioned(rollups.statuses_receiver_1d(rollups.statuses_15m(t.statuses)), f"{store}/statuses_receiver_1d")
    recv = _stored(snapshots.receivers(t.positions, t.statuses), f"{store}/receivers")
    week = profiles.receiver_week(rollups.statistics_receiver_15m(p5m), t.statuses,
                                  changes.receiver_status_events(t.statuses),
                                  changes.receiver_position_events(t.positions), AS_OF)
    countries = spatial.assign_country(recv.select("src_call", "lon", "lat"),
                                       loaders.load_country_shapes(t.country_shapes))
    profile = profiles.receiver_profile(recv, countries, week, profiles.grade_receivers(recv, week, AS_OF),
                                        rollups.receiver_setup_1h(t.positions), loaders.load_airports(t.waypoints),
                                        loaders.load_receiver_setups(t.receiver_setups))
    replace_table(profile, f"{store}/receivers_joined")
    return recv.select("src_call", "ts_last_sender", "messages_sender", "ts_last_position", "lon", "lat",
                       "ts_last_status", "version", "platform")


def daily_ranking_refresh(spark: SparkSession, folder: str, store: str, lo=None, hi=None) -> DataFrame:
    """5-minute rollup -> daily records (replaced only on a greater distance) -> daily rankings
    (overwritten) -> rolling receiver ranking (rebuilt)."""
    t = Tables(spark, folder)
    p5m = _day_partitioned(rollups.positions_5m(t.positions), f"{store}/positions_5m")
    records = _merge_daily(ranking.records_1d(p5m, lo, hi), f"{store}/records_1d", ["ts", "src_call", "receiver"],
                           "replace_if_greater", "distance_max")
    uptime = rollups.receiver_uptime(rollups.online_receiver_1d(t.statuses))
    daily = ranking.rankings_1d(records, uptime, changes.receiver_position_events(t.positions))
    if lo is not None:
        daily = daily.filter(F.col("ts") >= F.lit(lo))
    if hi is not None:
        daily = daily.filter(F.col("ts") <= F.lit(hi))
    rankings = _merge_daily(daily, f"{store}/rankings_1d", ["ts", "receiver"], "overwrite")
    ranked = _stored(ranking.receiver_ranking(rankings, station_countries_of(t)), f"{store}/ranking")
    return ranked.select("ts", "receiver", "iso_a2_eh", "distance_avg", "points", "ranking_global", "ranking_country")


def store_rollups(positions: DataFrame, store: str) -> None:
    """Stores all rollups that :func:`repair_rollups` keeps right, by day."""
    spark = positions.sparkSession
    for name, (_, on_5m, rollup) in backfill.REPAIRABLE.items():
        source = read_partitioned(spark, f"{store}/positions_5m", "day").drop("day") if on_5m else positions
        store_partitions(rollup(source).withColumn("day", F.to_date("ts")), f"{store}/{name}")


def log_late_rows(late: DataFrame, store: str) -> None:
    """Notes which buckets of the stored rollups the ``late`` positions belong to; run it when they are loaded."""
    log_batch(backfill.touched_buckets(late), f"{store}/late")


def repair_rollups(positions: DataFrame, store: str) -> DataFrame:
    """Recomputes the buckets noted by :func:`log_late_rows` from all ``positions``, and those only, in every stored rollup.

    Per repaired (rollup, ts): the bucket's rows and messages before and after. The 5-minute rollup comes first,
    as others are built on it. Noted buckets count as done once all rollups are stored, so after a failure
    the next run repairs them again, with the same result.
    """
    spark, log, parts = positions.sparkSession, f"{store}/late", []
    batches = pending_batches(spark, log)
    if not batches:
        return spark.createDataFrame([], "rollup string, ts timestamp, rows_before long, rows_after long, messages_before long, messages_after long")
    noted = spark.read.parquet(*[f"{log}/batches/{name}" for name in batches]).distinct()
    count = lambda rows, when: rows.groupBy("ts").agg(F.count("*").alias(f"rows_{when}"), F.sum("messages").alias(f"messages_{when}"))
    for name, (_, on_5m, _) in backfill.REPAIRABLE.items():
        table, touched = f"{store}/{name}", noted.where(F.col("rollup") == name).select("ts")
        days = [r[0] for r in touched.select(F.to_date("ts")).distinct().collect()]
        before = read_partitioned(spark, table, "day", days)
        source = read_partitioned(spark, f"{store}/positions_5m", "day", days) if on_5m else backfill.within_days(positions, days)
        if days and source is not None:
            replace_times(backfill.recompute_buckets(name, source, touched), touched, table, days)
        after = read_partitioned(spark, table, "day", days)
        if after is not None:
            before = after.limit(0) if before is None else before
            parts.append(touched.join(count(before, "before"), "ts", "left").join(count(after, "after"), "ts", "left")
                         .select(F.lit(name).alias("rollup"), "ts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
                             "rows_before", "rows_after", "messages_before", "messages_after")]))
    finish_batches(spark, log, batches)
    return reduce(DataFrame.unionByName, parts)


def receiver_setup_refresh(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Static setup list (replaced as a whole) -> current setup of each station with version and platform."""
    t = Tables(spark, folder)
    static = _stored(loaders.load_receiver_setups(t.receiver_setups), f"{store}/receiver_setups")
    stations = snapshots.receivers(t.positions, t.statuses).where("version is not null and platform is not null")
    setups = profiles.station_setups(stations, rollups.receiver_setup_1h(t.positions), static)
    return setups.select("src_call", *[F.col(c).alias(f"setup_{c}") for c in rollups.SETUP_KEYS])


def service_log_report(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Log lines -> unreadable ones set aside in ``<store>/unreadable`` -> hourly report."""
    typed = service_logs.typed_lines(Tables(spark, folder).service_log_lines)
    replace_table(typed.where("ts is null").select("source", "line"), f"{store}/unreadable")
    return service_logs.service_log_1h(typed)


def cluster_history(spark: SparkSession, folder: str, store: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Messages stored by day -> days that ended a day or more before ``as_of`` clustered by station -> what is stored."""
    parts = []
    for kind in ("positions", "statuses"):
        table = f"{store}/{kind}"
        history.append_messages(Tables(spark, folder).read(kind), table)
        history.cluster_days(spark, table, (as_of - dt.timedelta(days=1)).date())
        stored = history.stored_history(spark, table)
        if stored is None:
            stored = Tables(spark, folder).read(kind).selectExpr("*", "to_date(ts) AS day", "false AS clustered")
        parts.append(history.describe_history(stored).select(F.lit(kind).alias("kind"), "day", "src_call", "clustered",
                                                              "messages", "ts_first", "ts_last"))
    return parts[0].unionByName(parts[1])


def upload_intake(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Uploads judged in order -> accepted measurements with their spectra and accepted screenshots with their bytes,
    both stored by day -> every upload's verdict with the stored spectrum."""
    t = Tables(spark, folder)
    judged = materialize(uploads.judge_uploads(t.uploads, snapshots.receivers(t.positions, t.statuses)))
    accepted = t.uploads.select("upload_id", "content").join(judged.where("verdict = 'OK'"), "upload_id")
    spectra = [uploads.spectrum_values(field).alias(name) for name, field in (("frequencies", 2), ("powers", 6))]
    facts = ["upload_id", "ts", "receiver", "ts_event", "gain"]
    scans = _day_partitioned(accepted.where("kind = 'measurement'").select(*facts, *spectra), f"{store}/measurements")
    _day_partitioned(accepted.where("kind = 'screenshot'").select(*facts, "content"), f"{store}/screenshots")
    return judged.join(scans.select("upload_id", "frequencies", "powers"), "upload_id", "left").select(
        "upload_id", "verdict", "receiver", "ts_event", "gain", "frequencies", "powers")


def spectrum_report(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Upload intake -> interference report from the stored measurements."""
    upload_intake(spark, folder, store)
    return uploads.spectrum_report(read_table(spark, f"{store}/measurements"))


def upload_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    return upload_intake(spark, folder, scratch_dir(spark, "uploads"))


def spectrum_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return spectrum_report(spark, folder, scratch_dir(spark, "uploads"))


def receiver_setup_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return receiver_setup_refresh(spark, folder, scratch_dir(spark, "receiver-setups"))


def service_log_1h_job(spark: SparkSession, folder: str) -> DataFrame:
    return service_log_report(spark, folder, scratch_dir(spark, "service-logs"))


def cluster_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_history(spark, folder, scratch_dir(spark, "history"))


def flight_logbook_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_logbook_refresh(spark, folder, scratch_dir(spark, "flight-logbook"))


def flight_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_report(spark, folder, scratch_dir(spark, "flight-report"))


def registry_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return registry_refresh(spark, folder, scratch_dir(spark, "registry")).select(
        "address", "registration", "registration_addresses", "registration_iso2", "icao24bit_iso2",
        "check_registration_valid", "check_registration_icao24bit_iso2", "check_ddb_registration_aircraft_type")


def sender_profile_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return sender_profile_refresh(spark, folder, scratch_dir(spark, "sender-profile")).select(
        "src_call", "original_addresses", "ts_first", "ts_last", "address", "aircraft_type", "software_version",
        "messages")


def receiver_profile_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return receiver_profile_refresh(spark, folder, scratch_dir(spark, "receiver-profile"))


def daily_ranking_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_ranking_refresh(spark, folder, scratch_dir(spark, "ranking"))

"""Layered time rollups of position and status messages.

Buckets are tumbling windows on the arrival time ``ts``, aligned to UTC
midnight; each output's ``ts`` is the bucket start. Coarser rollups are
computed from finer ones (5 min -> 15 min -> 1 day), so every aggregation
after the first reads an already reduced table, and each ``groupBy`` runs as
partial (map-side) plus final aggregation, which keeps hot call signs and
busy receivers from landing whole in one task.

"Last" values (location at the greatest ``ts`` and so on) use ``max_by`` and
keep a NULL value when the last row has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import predicates as P

POSITION_KEYS = ["src_call", "dst_call", "receiver", "original_address", "plausibility"]


def bucket(width: str, col: str = "ts") -> Column:
    """Start of the tumbling UTC window of ``width`` holding ``col``."""
    return F.expr(f"window({col}, '{width}').start")


def last(value: str, order: str = "ts") -> Column:
    """Value at the greatest ``order`` (NULL values included)."""
    return F.expr(f"max_by({value}, {order})")


def first(value: str, order: str = "ts") -> Column:
    return F.expr(f"min_by({value}, {order})")


def last_where(value: str, cond: str, order: str = "ts") -> Column:
    """Value at the greatest ``order`` among rows where the SQL condition ``cond`` holds."""
    return F.expr(f"max_by({value}, CASE WHEN {cond} THEN {order} END)")


def last_known(value: str, order: str = "ts") -> Column:
    """The latest non-NULL value."""
    return last_where(value, f"{value} IS NOT NULL", order)


def agg(expr: str) -> Column:
    return F.expr(expr)


# --------------------------------------------------------------------------------------
# Positions


def base_position_rows(positions: DataFrame) -> DataFrame:
    """Rows of the base rollup: stable sender fixes with an address, and station beacons."""
    return positions.filter(f"{P.STABLE_SQL} AND (({P.SENDER_SQL} AND address IS NOT NULL) OR {P.STATION_SQL})")


def _five_minute_groups(rows: DataFrame, with_first: bool = False) -> DataFrame:
    extra = []
    if with_first:
        extra = [first("location.lon").alias("lon_first"), first("location.lat").alias("lat_first"),
                 first("altitude").alias("altitude_first")]
    return (
        rows.groupBy(bucket("5 minutes").alias("ts"), *POSITION_KEYS)
        .agg(
            F.min("ts").alias("ts_first"),
            F.max("ts").alias("ts_last"),
            last("location.lon").alias("lon"),
            last("location.lat").alias("lat"),
            last("altitude").alias("altitude"),
            F.min("distance").alias("distance_min"),
            F.max("distance").alias("distance_max"),
            F.min("altitude").alias("altitude_min"),
            F.max("altitude").alias("altitude_max"),
            F.min("normalized_quality").alias("normalized_quality_min"),
            F.max("normalized_quality").alias("normalized_quality_max"),
            F.count(F.lit(1)).alias("messages"),
            *extra,
        )
    )


def positions_5m(positions: DataFrame) -> DataFrame:
    """Base 5-minute rollup per (bucket, src_call, dst_call, receiver, original_address, plausibility)."""
    return _five_minute_groups(base_position_rows(positions))


def confirmed() -> Column:
    """A 5-minute group whose fixes are plausible and carry distance and quality."""
    return F.expr("(plausibility = 0 AND distance_max IS NOT NULL AND normalized_quality_max IS NOT NULL)")


def positions_sender_1d(p5m: DataFrame) -> DataFrame:
    """Daily sender rollup per (day, src_call, receiver), re-aggregated from :func:`positions_5m`."""
    return (
        p5m.filter(P.sender())
        .groupBy(bucket("1 day").alias("day"), "src_call", "receiver")
        .agg(
            F.min("ts_first").alias("ts_first"),
            F.max("ts_last").alias("ts_last"),
            last("lon", "ts_last").alias("lon"),
            last("lat", "ts_last").alias("lat"),
            last("altitude", "ts_last").alias("altitude"),
            F.min("distance_min").alias("distance_min"),
            F.max("distance_max").alias("distance_max"),
            F.min("altitude_min").alias("altitude_min"),
            F.max("altitude_max").alias("altitude_max"),
            F.min("normalized_quality_min").alias("normalized_quality_min"),
            F.max("normalized_quality_max").alias("normalized_quality_max"),
            F.sum("messages").alias("messages"),
            F.count(F.lit(1)).alias("buckets_5m"),
        )
        .withColumnRenamed("day", "ts")
    )


def positions_receiver_1d(positions: DataFrame) -> DataFrame:
    """Daily rollup of stations' own OGNSDR beacons with first-versus-last change flags."""
    return station_positions_1d(station_positions_5m(positions))


def station_positions_5m(positions: DataFrame) -> DataFrame:
    """Stations' own OGNSDR beacons by five minutes, with the first and last place of each group."""
    return _five_minute_groups(positions.filter(P.stable() & (F.col("dst_call") == "OGNSDR")), with_first=True)


def station_positions_1d(groups: DataFrame) -> DataFrame:
    """:func:`positions_receiver_1d` from :func:`station_positions_5m`."""
    return (
        groups.groupBy(bucket("1 day").alias("day"), "src_call", "receiver")
        .agg(
            F.min("ts_first").alias("ts_first"),
            F.max("ts_last").alias("ts_last"),
            last("lon", "ts_last").alias("lon"),
            last("lat", "ts_last").alias("lat"),
            last("altitude", "ts_last").alias("altitude"),
            F.sum("messages").alias("messages"),
            F.count(F.lit(1)).alias("buckets_5m"),
            first("lon_first", "ts_first").alias("_lon0"),
            first("lat_first", "ts_first").alias("_lat0"),
            first("altitude_first", "ts_first").alias("_alt0"),
        )
        .withColumn("location_changed", (F.col("_lon0") != F.col("lon")) | (F.col("_lat0") != F.col("lat")))
        # NULL if either end has no location, as an equality of two points would be.
        .withColumn("location_changed", F.when(
            F.col("_lon0").isNull() | F.col("_lat0").isNull() | F.col("lon").isNull() | F.col("lat").isNull(),
            F.lit(None).cast("boolean")).otherwise(F.col("location_changed")))
        .withColumn("altitude_changed", F.col("_alt0") != F.col("altitude"))
        .drop("_lon0", "_lat0", "_alt0")
        .withColumnRenamed("day", "ts")
    )


CONFIRMED_SQL = "(plausibility = 0 AND distance_max IS NOT NULL AND normalized_quality_max IS NOT NULL)"


def _protocol_stats(p5m: DataFrame, key: str, other: str, other_label: str) -> DataFrame:
    rows = p5m.filter(P.SENDER_SQL)
    protos = [(p, p.lower()) for p in P.SENDER_PROTOCOLS]
    exprs = [f"sum(CASE WHEN dst_call = '{p}' THEN messages END) AS messages_{n}" for p, n in protos]
    exprs += [f"count(DISTINCT CASE WHEN dst_call = '{p}' THEN {other} END) AS {other_label}_{n}" for p, n in protos]
    exprs.append("max(distance_max) AS distance")
    exprs += [f"max(CASE WHEN dst_call = '{p}' THEN distance_max END) AS distance_{n}" for p, n in protos]
    exprs.append(f"max(CASE WHEN {CONFIRMED_SQL} THEN distance_max END) AS distance_confirmed")
    exprs.append("max(normalized_quality_max) AS normalized_quality")
    exprs += [f"max(CASE WHEN dst_call = '{p}' THEN normalized_quality_max END) AS normalized_quality_{n}"
              for p, n in protos]
    exprs.append(f"max(CASE WHEN {CONFIRMED_SQL} THEN normalized_quality_max END) AS normalized_quality_confirmed")
    exprs += ["sum(messages) AS messages", "count(1) AS buckets_5m"]
    return (rows.groupBy(bucket("15 minutes").alias("bucket"), key).agg(*[F.expr(e) for e in exprs])
            .withColumnRenamed("bucket", "ts"))


def statistics_sender_15m(p5m: DataFrame) -> DataFrame:
    """15-minute reception statistics per sender, by protocol, overall and confirmed."""
    return _protocol_stats(p5m, "src_call", "receiver", "receivers")


def statistics_receiver_15m(p5m: DataFrame) -> DataFrame:
    """15-minute reception statistics per receiver, by protocol, overall and confirmed."""
    return _protocol_stats(p5m, "receiver", "src_call", "senders")


def _sector_rows(positions: DataFrame) -> DataFrame:
    return positions.filter(
        f"{P.STABLE_SQL} AND {P.SENDER_PLUS_SQL} AND plausibility = 0 AND address IS NOT NULL "
        "AND bearing IS NOT NULL AND distance IS NOT NULL AND normalized_quality IS NOT NULL")


def _sector_rollup(rows: DataFrame, sector: Column) -> DataFrame:
    return (
        rows.groupBy(bucket("15 minutes").alias("bucket"), "src_call", "receiver", sector.alias("sector"))
        .agg(F.max("distance").alias("distance"), F.max("normalized_quality").alias("normalized_quality"),
             F.count(F.lit(1)).alias("messages"))
        .withColumnRenamed("bucket", "ts")
    )


def radial_15m(positions: DataFrame) -> DataFrame:
    """Antenna polar diagram: best distance and quality per 30-degree bearing sector."""
    sector = F.expr("(((CAST(rint(bearing) AS INT) + 195) % 360) div 30) * 30").cast("int")
    return _sector_rollup(_sector_rows(positions), sector)


def relative_bearing_15m(positions: DataFrame) -> DataFrame:
    """Reception per 30-degree sector of bearing relative to the sender's course."""
    sector = F.expr("(pmod(CAST(rint(bearing) AS INT) + 15 - CAST(course AS INT) + 360, 360) div 30) * 30").cast("int")
    return _sector_rollup(_sector_rows(positions), sector)


def sender_identity_15m(positions: DataFrame, with_times: bool = False) -> DataFrame:
    """15-minute identity per (src_call, original_address): last position and device configuration.

    ``with_times`` adds ``version_at``, the time of the last version, which merging buckets needs.
    """
    rows = positions.filter(P.tracked_sender())
    has_sw = "software_version IS NOT NULL"
    return (
        rows.groupBy(bucket("15 minutes").alias("bucket"), "src_call", "original_address")
        .agg(
            F.min("ts").alias("ts_first"),
            F.max("ts").alias("ts_last"),
            last("location.lon").alias("lon"),
            last("location.lat").alias("lat"),
            last("altitude").alias("altitude"),
            last("address_type").alias("address_type"),
            last("aircraft_type").alias("aircraft_type"),
            last("is_stealth").alias("is_stealth"),
            last("is_notrack").alias("is_notrack"),
            last("address").alias("address"),
            last_where("software_version", has_sw).alias("software_version"),
            last_where("hardware_version", has_sw).alias("hardware_version"),
            F.count(F.lit(1)).alias("messages"),
            *([F.expr(f"max(CASE WHEN {has_sw} THEN ts END)").alias("version_at")] if with_times else []),
        )
        .withColumnRenamed("bucket", "ts")
    )


IDENTITY_FIELDS = ["address_type", "aircraft_type", "is_stealth", "is_notrack", "address"]


def sender_identity_1d(identity_15m: DataFrame) -> DataFrame:
    """Daily identity per (src_call, original_address) from :func:`sender_identity_15m`."""
    return (
        identity_15m.groupBy(bucket("1 day").alias("day"), "src_call", "original_address")
        .agg(
            F.min("ts_first").alias("ts_first"),
            F.max("ts_last").alias("ts_last"),
            last("lon", "ts_last").alias("lon"),
            last("lat", "ts_last").alias("lat"),
            last("altitude", "ts_last").alias("altitude"),
            *[last(c, "ts_last").alias(c) for c in IDENTITY_FIELDS],
            last_known("software_version", "ts_last").alias("software_version"),
            last_known("hardware_version", "ts_last").alias("hardware_version"),
            F.sum("messages").alias("messages"),
            F.count(F.lit(1)).alias("buckets_15m"),
        )
        .withColumnRenamed("day", "ts")
    )


def statistics_dst_call_15m(positions: DataFrame) -> DataFrame:
    """Unfiltered 15-minute message counts per protocol and receiver."""
    return (
        positions.groupBy(bucket("15 minutes").alias("bucket"), "dst_call", "receiver")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumnRenamed("bucket", "ts")
    )


SETUP_KEYS = ["antenna", "filter", "amplifier", "dongle", "club", "email", "website", "note"]


def receiver_setup_1h(positions: DataFrame, with_times: bool = False) -> DataFrame:
    """Hourly pivot of the ``key: value`` setup lines stations announce in their beacons.

    ``with_times`` adds the time of each value as ``<key>_at``, which merging buckets needs.
    """
    prefixes = [f"{k}: " for k in SETUP_KEYS]
    any_key = " OR ".join(f"startswith(unparsed, '{p}')" for p in prefixes)
    rows = positions.filter(f"{P.STATION_X_SQL} AND unparsed IS NOT NULL AND ({any_key})")
    aggs = []
    for key, prefix in zip(SETUP_KEYS, prefixes):
        aggs.append(last_where(f"substring(unparsed, {len(prefix) + 1})", f"startswith(unparsed, '{prefix}')")
                    .alias(key))
        if with_times:
            aggs.append(F.expr(f"max(CASE WHEN startswith(unparsed, '{prefix}') THEN ts END)").alias(f"{key}_at"))
    return rows.groupBy(bucket("1 hour").alias("bucket"), "src_call").agg(*aggs).withColumnRenamed("bucket", "ts")


# --------------------------------------------------------------------------------------
# Statuses


def _status_rows(statuses: DataFrame) -> DataFrame:
    return statuses.filter(P.stable() & (P.sender() | F.col("dst_call").isin("OGNSDR", "APRS")))


def statuses_15m(statuses: DataFrame) -> DataFrame:
    """15-minute status rollup per (src_call, dst_call, receiver) with last version and platform."""
    return (
        _status_rows(statuses)
        .groupBy(bucket("15 minutes").alias("bucket"), "src_call", "dst_call", "receiver")
        .agg(F.min("ts").alias("ts_first"), F.max("ts").alias("ts_last"),
             last("version").alias("version"), last("platform").alias("platform"),
             F.count(F.lit(1)).alias("messages"))
        .withColumnRenamed("bucket", "ts")
    )


def _daily_statuses(s15m: DataFrame, true_times: bool) -> DataFrame:
    first_col, last_col = ("ts_first", "ts_last") if true_times else ("ts", "ts")
    return (
        s15m.groupBy(bucket("1 day").alias("day"), "src_call", "dst_call", "receiver")
        .agg(F.min(first_col).alias("ts_first"), F.max(last_col).alias("ts_last"),
             last("version", "ts_last").alias("version"), last("platform", "ts_last").alias("platform"),
             F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("buckets_15m"))
        .withColumnRenamed("day", "ts")
    )


def statuses_1d(s15m: DataFrame) -> DataFrame:
    """Daily status rollup; ``ts_first``/``ts_last`` are 15-minute bucket starts."""
    return _daily_statuses(s15m, true_times=False)


def statuses_sender_1d(s15m: DataFrame) -> DataFrame:
    """Daily status rollup of senders and legacy APRS senders."""
    return _daily_statuses(s15m.filter(P.sender() | P.legacy_sender()), true_times=False)


def statuses_receiver_1d(s15m: DataFrame) -> DataFrame:
    """Daily status rollup of receiver stations, with true first and last message times."""
    return _daily_statuses(s15m.filter(P.station()), true_times=True)


def online_5m(statuses: DataFrame) -> DataFrame:
    """Per station and 5 minutes: status messages, and the sum (microseconds) and number of delivery latencies."""
    latency = F.unix_micros("ts") - F.unix_micros("receiver_ts")
    return (statuses.filter(P.station()).groupBy(bucket("5 minutes").alias("bucket"), "src_call")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(latency).alias("latency_sum"),
                 F.count(latency).alias("latency_n"))
            .withColumnRenamed("bucket", "ts"))


def online_1d(per_5m: DataFrame) -> DataFrame:
    """Daily totals of :func:`online_5m`: messages, buckets with messages, and mean latency (s)."""
    return (
        per_5m.groupBy(bucket("1 day").alias("day"), "src_call")
        .agg(F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("buckets_5m"),
             (F.sum("latency_sum") / F.sum("latency_n") / F.lit(1e6)).alias("latency"))
        .withColumnRenamed("day", "ts")
    )


def online_receiver_1d(statuses: DataFrame) -> DataFrame:
    """Per station and day: status messages, distinct 5-minute buckets and mean delivery latency (s)."""
    return online_1d(online_5m(statuses))


def receiver_uptime(online_1d: DataFrame) -> DataFrame:
    """Uptime relative to the day's best station: ``buckets_5m / max(buckets_5m)`` per day."""
    best = online_1d.groupBy("ts").agg(F.max("buckets_5m").alias("_best"))
    return (
        online_1d.join(best, "ts")
        .select("ts", "src_call", "buckets_5m", (F.col("buckets_5m") / F.col("_best")).alias("online"))
    )

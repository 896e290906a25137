"""Entity snapshots: one row per sender and one per receiver station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import predicates as P
from beaconlake.operators.rollups import IDENTITY_FIELDS, last, last_known


def senders(identity_1d: DataFrame, faithful: bool = False) -> DataFrame:
    """Sender snapshot per call sign from the daily identity rollup.

    Device fields are the non-NULL value of the latest (day, original address)
    group that has one; ``ts_first`` is the true first time (``faithful=True`` repeats
    ``ts_last`` there, as the original view did).
    """
    return (
        identity_1d.groupBy("src_call")
        .agg(
            F.sort_array(F.collect_set("original_address")).alias("_oa"),
            F.min("ts_first").alias("ts_first"),
            F.max("ts_last").alias("ts_last"),
            last("lon", "ts_last").alias("lon"),
            last("lat", "ts_last").alias("lat"),
            last("altitude", "ts_last").alias("altitude"),
            *[last_known(c, "ts_last").alias(c) for c in IDENTITY_FIELDS],
            last_known("software_version", "ts_last").alias("software_version"),
            last_known("hardware_version", "ts_last").alias("hardware_version"),
            F.sum("messages").alias("messages"),
            F.sum("buckets_15m").alias("buckets_15m"),
            F.count(F.lit(1)).alias("buckets_1d"),
        )
        .select(
            "src_call",
            F.when(F.size("_oa") > 0, F.col("_oa")).alias("original_addresses"),
            F.col("ts_last" if faithful else "ts_first").alias("ts_first"), "ts_last", "lon", "lat", "altitude", *IDENTITY_FIELDS, "software_version", "hardware_version",
            F.lit(0).alias("changed"), "messages", F.lit(0).alias("buckets_5m"), "buckets_15m", "buckets_1d",
        )
    )


def receivers(positions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per station: traffic heard, own position beacons and own statuses (first, last, count)."""
    heard = positions.filter(P.tracked_sender()).groupBy(F.col("receiver").alias("src_call")).agg(
        F.min("ts").alias("ts_first_sender"), F.max("ts").alias("ts_last_sender"),
        F.count(F.lit(1)).alias("messages_sender"))
    own = positions.filter(P.stable() & (F.col("dst_call") == "OGNSDR")).groupBy("src_call").agg(
        F.min("ts").alias("ts_first_position"), F.max("ts").alias("ts_last_position"),
        last("location.lon").alias("lon"), last("location.lat").alias("lat"),
        last("altitude").alias("altitude"), F.count(F.lit(1)).alias("messages_position"))
    status = statuses.filter(P.stable() & P.station()).groupBy("src_call").agg(
        F.min("ts").alias("ts_first_status"), F.max("ts").alias("ts_last_status"),
        last("version").alias("version"), last("platform").alias("platform"),
        F.count(F.lit(1)).alias("messages_status"))
    return heard.join(own, "src_call", "full_outer").join(status, "src_call", "full_outer").select(
        "src_call", "ts_first_sender", "ts_last_sender", "messages_sender", "ts_first_position", "ts_last_position",
        "lon", "lat", "altitude", "messages_position", "ts_first_status", "ts_last_status", "version", "platform",
        "messages_status")

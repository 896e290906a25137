"""Streaming and ingestion jobs over a folder of tables, run to completion on the files present.

Each function takes ``(spark, folder)``, streams the message tables of the
folder through its job into a new folder inside the session's checkpoint
folder (with its own stream checkpoint), and returns the resulting table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.session import scratch_dir
from beaconlake.sources import loaders, messages
from beaconlake.sources.tables import Tables
from beaconlake.streaming import buckets, changes, logbook, rollups

ROLLUP_COLUMNS = ["ts", "src_call", "dst_call", "receiver", "original_address", "plausibility", "ts_first", "ts_last",
                  "messages", "distance_max"]


def _ingest(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    t = Tables(spark, folder)
    run = scratch_dir(spark, f"ingest-{kind}")
    messages.ingest(spark, t.path(kind), kind, f"{run}/store", f"{run}/checkpoint")
    return messages.stored_messages(spark, f"{run}/store", kind).select(*messages.SCHEMAS[kind].fieldNames())


def ingest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Streams position messages into a date-partitioned store, quarantining rows that lack a
    required message field; returns the stored valid rows."""
    return _ingest(spark, folder, "positions")


def ingest_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Streams status messages into a date-partitioned store, quarantining invalid rows."""
    return _ingest(spark, folder, "statuses")


def stream_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the 5-minute, 15-minute, hourly and daily rollups current from the position stream under
    their look-back watermarks; returns the stored 5-minute rollup."""
    t = Tables(spark, folder)
    run = scratch_dir(spark, "stream-rollup")
    rollups.stream_rollups(spark, t.path("positions"), f"{run}/store", f"{run}/checkpoint")
    return rollups.stored_rollup(spark, f"{run}/store", "positions_5m").select(*ROLLUP_COLUMNS)


def stream_change_events(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    run = scratch_dir(spark, "stream-changes")
    return changes.stream_change_events(spark, t.path("positions"), t.path("statuses"), f"{run}/store",
                                        f"{run}/checkpoint")


def stream_logbook(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    run = scratch_dir(spark, "stream-logbook")
    return logbook.stream_logbook(spark, t.path("positions"), loaders.load_airports(t.waypoints), f"{run}/store",
                                  f"{run}/checkpoint")


RECEPTION_COLUMNS = {
    "ts": "timestamp", "src_call": "string", "dst_call": "string", "receiver": "string", "sector": "int",
    "stations_ogflr": "bigint", "stations_ognfnt": "bigint", "stations_ogntrk": "bigint", "distance": "double",
    "distance_confirmed": "double", "normalized_quality": "double", "normalized_quality_confirmed": "double",
    "messages": "bigint"}
STATUS_COLUMNS = {
    "ts": "timestamp", "src_call": "string", "dst_call": "string", "receiver": "string", "ts_first": "timestamp",
    "ts_last": "timestamp", "version": "string", "platform": "string", "messages": "bigint", "buckets": "bigint",
    "latency": "double"}


def _one_table(rollups_: dict[str, DataFrame], columns: dict[str, str], renamed: dict[str, str]) -> DataFrame:
    """The rollups' rows under common columns, with the rollup's name; columns that one lacks are NULL."""
    parts = []
    for name, df in rollups_.items():
        df = df.withColumnsRenamed(renamed)
        parts.append(df.select(F.lit(name).alias("rollup"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()]))
    return reduce(DataFrame.unionByName, parts)


def stream_reception_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps reception statistics, antenna diagrams, protocol counts, sender identities and station setups current
    from the position stream; returns the 15-minute reception rollups."""
    t = Tables(spark, folder)
    run = scratch_dir(spark, "stream-reception")
    buckets.stream_buckets(spark, t.path("positions"), "positions", buckets.POSITION_BUCKETS, f"{run}/store", f"{run}/checkpoint")
    kept = buckets.reception_rollups(t.positions, f"{run}/store")
    names = ["statistics_sender_15m", "statistics_receiver_15m", "radial_15m", "relative_bearing_15m", "statistics_dst_call_15m"]
    return _one_table({name: kept[name] for name in names}, RECEPTION_COLUMNS, {
        f"{others}_{p}": f"stations_{p}" for others in ("receivers", "senders") for p in ("ogflr", "ognfnt", "ogntrk")})


def stream_status_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps all status rollups and the daily online measure current from the status stream, and returns them."""
    t = Tables(spark, folder)
    run = scratch_dir(spark, "stream-statuses")
    buckets.stream_buckets(spark, t.path("statuses"), "statuses", buckets.STATUS_BUCKETS, f"{run}/store", f"{run}/checkpoint")
    return _one_table(buckets.status_rollups(t.statuses, f"{run}/store"), STATUS_COLUMNS,
                      {"buckets_5m": "buckets", "buckets_15m": "buckets"})

"""Rollup buckets kept current from a message stream that may bring rows in any order.

Each trigger aggregates its own messages, merges them with the stored state of the buckets they touch, and
stores the merged buckets under the trigger's batch number. The current state is each bucket's newest row.
A trigger that runs again after a failure reads only earlier batches and replaces its own, so no message
counts twice and none is lost. Only the touched days are read.

Coarser rollups and distinct counts are derived from these buckets on reading.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators import rollups
from beaconlake.session import materialize
from beaconlake.sources.messages import read_messages
from beaconlake.streaming.store import latest_per_key, read_batches, write_batch


@dataclass(frozen=True)
class Buckets:
    """A rollup whose buckets can be merged: ``merge`` gives the SQL for each column that isn't a key.

    ``reads`` are the message columns it needs.
    """

    rollup: Callable[[DataFrame], DataFrame]
    keys: list[str]
    merge: dict[str, str]
    reads: list[str]

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.expr(sql).alias(name) for name, sql in self.merge.items()])


def _each(function: str, *names: str) -> dict[str, str]:
    return {name: f"{function}({name})" for name in names}


def _latest(by: str, *names: str) -> dict[str, str]:
    return {name: f"max_by({name}, {by})" for name in names}


SPAN = {**_each("min", "ts_first"), **_each("max", "ts_last"), **_each("sum", "messages")}
SECTOR_KEYS = ["ts", "src_call", "receiver", "sector"]
SECTOR = {**_each("max", "distance", "normalized_quality"), **_each("sum", "messages")}
_FIX = ["ts", "src_call", "dst_call", "receiver", "address", "plausibility", "distance", "normalized_quality"]

POSITION_BUCKETS = {
    "positions_5m": Buckets(
        rollups.positions_5m, ["ts", *rollups.POSITION_KEYS],
        {**SPAN, **_latest("ts_last", "lon", "lat", "altitude"),
         **_each("min", "distance_min", "altitude_min", "normalized_quality_min"),
         **_each("max", "distance_max", "altitude_max", "normalized_quality_max")},
        [*_FIX, "original_address", "location", "altitude"]),
    "station_positions_5m": Buckets(
        rollups.station_positions_5m, ["ts", *rollups.POSITION_KEYS],
        {**SPAN, **_latest("ts_last", "lon", "lat", "altitude"),
         **{name: f"min_by({name}, ts_first)" for name in ("lon_first", "lat_first", "altitude_first")},
         **_each("min", "distance_min", "altitude_min", "normalized_quality_min"),
         **_each("max", "distance_max", "altitude_max", "normalized_quality_max")},
        [*_FIX, "original_address", "location", "altitude"]),
    "radial_15m": Buckets(rollups.radial_15m, SECTOR_KEYS, SECTOR, [*_FIX, "bearing"]),
    "relative_bearing_15m": Buckets(rollups.relative_bearing_15m, SECTOR_KEYS, SECTOR, [*_FIX, "bearing", "course"]),
    "statistics_dst_call_15m": Buckets(rollups.statistics_dst_call_15m, ["ts", "dst_call", "receiver"],
                                       _each("sum", "messages"), ["ts", "dst_call", "receiver"]),
    "sender_identity_15m": Buckets(
        lambda rows: rollups.sender_identity_15m(rows, with_times=True), ["ts", "src_call", "original_address"],
        {**SPAN, **_latest("ts_last", "lon", "lat", "altitude", *rollups.IDENTITY_FIELDS),
         **_latest("version_at", "software_version", "hardware_version"), **_each("max", "version_at")},
        ["ts", "src_call", "dst_call", "original_address", "location", "altitude", *rollups.IDENTITY_FIELDS,
         "software_version", "hardware_version"]),
    "receiver_setup_1h": Buckets(
        lambda rows: rollups.receiver_setup_1h(rows, with_times=True), ["ts", "src_call"],
        {k: v for c in rollups.SETUP_KEYS for k, v in {**_latest(f"{c}_at", c), **_each("max", f"{c}_at")}.items()},
        ["ts", "src_call", "dst_call", "unparsed"]),
}
STATUS_BUCKETS = {
    "statuses_15m": Buckets(rollups.statuses_15m, ["ts", "src_call", "dst_call", "receiver"],
                            {**SPAN, **_latest("ts_last", "version", "platform")},
                            ["ts", "src_call", "dst_call", "receiver", "version", "platform"]),
    "online_5m": Buckets(rollups.online_5m, ["ts", "src_call"], _each("sum", "messages", "latency_sum", "latency_n"),
                         ["ts", "src_call", "dst_call", "receiver", "receiver_ts"]),
}


def update_buckets(batch: DataFrame, batch_id: int, buckets: Buckets, path: str) -> None:
    """Merges one micro-batch into the buckets stored in ``path``."""
    new = materialize(buckets.rollup(batch).withColumn("day", F.to_date("ts")))
    days = [row.day for row in new.select("day").distinct().collect()]
    if not days:
        return
    stored = read_batches(batch.sparkSession, path, before=batch_id)
    if stored is not None:
        same = " AND ".join(f"stored.{k} <=> new.{k}" for k in buckets.keys)
        touched = latest_per_key(stored.where(F.col("day").isin(days)), buckets.keys).alias("stored").join(
            new.alias("new"), F.expr(same), "left_semi")
        new = buckets.merged(new.unionByName(touched)).withColumn("day", F.to_date("ts"))
    write_batch(new, path, batch_id, ["day"])


def stream_buckets(spark: SparkSession, source: str, kind: str, rollups_: dict[str, Buckets], store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Merges the messages now in ``source`` that earlier runs haven't seen; each rollup is a query of its own."""
    running = []
    for name, buckets in rollups_.items():
        rows = read_messages(spark, source, kind, True, max_files_per_trigger).select(*buckets.reads)
        running.append(rows.writeStream.foreachBatch(
            lambda batch, i, buckets=buckets, path=f"{store}/{name}": update_buckets(batch, i, buckets, path))
            .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
    for query in running:
        query.awaitTermination()


def stored_buckets(messages: DataFrame, name: str, buckets: Buckets, store: str) -> DataFrame:
    """The current buckets; ``messages`` gives the columns where nothing is stored yet."""
    rows = read_batches(messages.sparkSession, f"{store}/{name}")
    if rows is None:
        return buckets.rollup(messages.where("false"))
    return latest_per_key(rows.drop("day"), buckets.keys)


def reception_rollups(messages: DataFrame, store: str) -> dict[str, DataFrame]:
    """All reception rollups from the stored buckets of the position stream."""
    kept = {name: stored_buckets(messages, name, b, store) for name, b in POSITION_BUCKETS.items()}
    stations = kept.pop("station_positions_5m")
    return {**kept, "statistics_sender_15m": rollups.statistics_sender_15m(kept["positions_5m"]),
            "statistics_receiver_15m": rollups.statistics_receiver_15m(kept["positions_5m"]),
            "positions_receiver_1d": rollups.station_positions_1d(stations),
            "sender_identity_1d": rollups.sender_identity_1d(kept["sender_identity_15m"])}


def status_rollups(messages: DataFrame, store: str) -> dict[str, DataFrame]:
    """All status rollups and the daily online measure from the stored buckets of the status stream."""
    kept = {name: stored_buckets(messages, name, b, store) for name, b in STATUS_BUCKETS.items()}
    s15m = kept["statuses_15m"]
    return {"statuses_15m": s15m, "statuses_1d": rollups.statuses_1d(s15m), "statuses_sender_1d": rollups.statuses_sender_1d(s15m),
            "statuses_receiver_1d": rollups.statuses_receiver_1d(s15m), "online_receiver_1d": rollups.online_1d(kept["online_5m"])}

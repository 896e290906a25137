"""Streaming rollups under the lateness bounds of the refresh schedule.

Each rollup is a watermarked streaming aggregation in update mode: every
trigger emits the complete current values of the buckets it touched, and a
bucket's state is dropped once the watermark (the look-back) has passed it.
The stored rollup is the newest emitted row per bucket key, so open buckets
are visible right away and the final table equals the batch rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import predicates as P
from beaconlake.operators import rollups
from beaconlake.sources.messages import read_messages
from beaconlake.streaming.store import FOLD_AFTER, fold_batches, latest_per_key, read_batches, write_batch

# Look-back (watermark delay) of each rollup grain.
LATENESS = {"5 minutes": "1 hour", "15 minutes": "2 hours", "1 hour": "8 hours", "1 day": "8 days"}

KEYS = {
    "positions_5m": ["ts", *rollups.POSITION_KEYS],
    "statistics_dst_call_15m": ["ts", "dst_call", "receiver"],
    "sender_identity_15m": ["ts", "src_call", "original_address"],
    "receiver_setup_1h": ["ts", "src_call"],
    "positions_sender_1d": ["ts", "src_call", "receiver"],
}


def _sender_1d_stream(stream: DataFrame) -> DataFrame:
    """The daily sender rollup straight from rows; streaming rejects distinct counts, so the
    5-minute groups are counted as the size of their set."""
    rows = stream.filter(P.TRACKED_SENDER_SQL)
    group = "named_struct('b', floor(unix_micros(ts) / 300000000), 'd', dst_call, 'o', original_address, 'p', plausibility)"
    return (rows.groupBy(rollups.bucket("1 day").alias("day"), "src_call", "receiver")
            .agg(F.expr("min(ts) AS ts_first"), F.expr("max(ts) AS ts_last"),
                 F.expr("max_by(location.lon, ts) AS lon"), F.expr("max_by(location.lat, ts) AS lat"),
                 F.expr("max_by(altitude, ts) AS altitude"), F.expr("min(distance) AS distance_min"),
                 F.expr("max(distance) AS distance_max"), F.expr("min(altitude) AS altitude_min"),
                 F.expr("max(altitude) AS altitude_max"), F.expr("min(normalized_quality) AS normalized_quality_min"),
                 F.expr("max(normalized_quality) AS normalized_quality_max"), F.expr("count(1) AS messages"),
                 F.expr(f"CAST(size(collect_set({group})) AS BIGINT) AS buckets_5m"))
            .withColumnRenamed("day", "ts"))


def _aggregations(stream: DataFrame) -> dict[str, DataFrame]:
    def wm(df: DataFrame, grain: str) -> DataFrame:
        return df.withWatermark("ts", LATENESS[grain])

    return {
        "positions_5m": rollups.positions_5m(wm(stream, "5 minutes")),
        "statistics_dst_call_15m": rollups.statistics_dst_call_15m(wm(stream, "15 minutes")),
        "sender_identity_15m": rollups.sender_identity_15m(wm(stream, "15 minutes")),
        "receiver_setup_1h": rollups.receiver_setup_1h(wm(stream, "1 hour")),
        "positions_sender_1d": _sender_1d_stream(wm(stream, "1 day")),
    }


def stream_rollups(spark: SparkSession, source: str, store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, names: list[str] | None = None,
                   fold_after: int = FOLD_AFTER) -> None:
    """Runs the streaming rollups over the files now in ``source`` (available-now trigger), then folds old batches."""
    running = []
    for name, agg in _aggregations(read_messages(spark, source, "positions", True, max_files_per_trigger)).items():
        if names is not None and name not in names:
            continue
        path = f"{store}/{name}"
        running.append(agg.writeStream.outputMode("update")
                       .foreachBatch(lambda b, i, path=path: write_batch(b, path, i))
                       .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
    # The rollups are independent streaming queries over the same source: run them side by side.
    for query in running:
        query.awaitTermination()
    for name in names or KEYS:
        fold_batches(spark, f"{store}/{name}", KEYS[name], after=fold_after)


def stored_rollup(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """The current rollup: the newest emitted row of each bucket."""
    rows = read_batches(spark, f"{store}/{name}")
    return None if rows is None else latest_per_key(rows, KEYS[name])


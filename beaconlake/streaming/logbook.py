"""Keeps takeoff and landing events current from the position stream.

Detection at a fix depends only on fixes within 60 s of event time (two
links of under 30 s each way). Each trigger therefore stores the batch's
sender fixes (partitioned by event date) and re-detects, for every sender in
the batch, the stored fixes within 120 s of the batch's event-time span; the
events within 60 s of that span are exactly those the new fixes can change.
Late bursts (fixes minutes or days old in event time) are handled the same
way. Events merge keeping the greater code and are never withdrawn; after
each trigger the events are located at airports and the logbook is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import predicates as P
from beaconlake.operators import flights
from beaconlake.sources.messages import read_messages
from beaconlake.sources.sinks import read_table, replace_table
from beaconlake.streaming.store import read_batches, write_batch

# Event-time reach of one detection (two links) and the context it needs (four links), in seconds.
REACH_S = 60
HALO_S = 120


def _secs(n: int):
    return F.expr(f"INTERVAL {n} SECONDS")


def resolved_events(spark: SparkSession, store: str) -> DataFrame | None:
    """Stored events, one per (src_call, receiver_ts), each with its greatest code."""
    rows = read_batches(spark, f"{store}/events")
    if rows is None:
        return None
    payload = ["course", "altitude", "lon", "lat", "event"]
    return (rows.groupBy("src_call", "receiver_ts")
            .agg(F.max_by(F.struct(*payload), F.struct("event", "batch")).alias("_r"))
            .select("src_call", "receiver_ts", *[F.col("_r")[c].alias(c) for c in payload]))


def _trigger(batch: DataFrame, batch_id: int, store: str, airports: DataFrame) -> None:
    spark = batch.sparkSession
    fixes = batch.filter(P.sender() & F.col("receiver_ts").isNotNull())
    write_batch(fixes.withColumn("rdate", F.to_date("receiver_ts")), f"{store}/fixes", batch_id, ["rdate"])
    spans = fixes.groupBy("src_call").agg(F.min("receiver_ts").alias("_lo"), F.max("receiver_ts").alias("_hi"))
    span_days = spans.agg(F.to_date(F.min("_lo") - _secs(HALO_S)).alias("a"),
                          F.to_date(F.max("_hi") + _secs(HALO_S)).alias("b")).first()
    if span_days is None or span_days["a"] is None:
        return
    history = read_batches(spark, f"{store}/fixes").filter(
        (F.col("batch") <= batch_id) & F.col("rdate").between(F.lit(span_days["a"]), F.lit(span_days["b"])))
    context = (history.join(spans, "src_call")
               .filter(F.col("receiver_ts").between(F.col("_lo") - _secs(HALO_S), F.col("_hi") + _secs(HALO_S))))
    touched = context.select("src_call", "_lo", "_hi").distinct()
    events = flights.detect_takeoffs(context.drop("_lo", "_hi", "batch", "rdate"))
    events = (events.join(touched, "src_call")
              .filter(F.col("receiver_ts").between(F.col("_lo") - _secs(REACH_S), F.col("_hi") + _secs(REACH_S)))
              .drop("_lo", "_hi"))
    write_batch(events, f"{store}/events", batch_id)
    current = resolved_events(spark, store)
    if current is None:
        return
    located = flights.match_takeoffs(current, airports)
    replace_table(located, f"{store}/takeoffs")
    replace_table(flights.logbook(read_table(spark, f"{store}/takeoffs")), f"{store}/logbook")


def stream_logbook(spark: SparkSession, source: str, airports: DataFrame, store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs over the files now in ``source``; returns the stored events (src_call, receiver_ts, event)."""
    stream = read_messages(spark, source, "positions", True, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda b, i: _trigger(b, i, store, airports))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    events = resolved_events(spark, store)
    if events is None:
        return spark.createDataFrame([], "src_call string, receiver_ts timestamp, event smallint")
    return events.select("src_call", "receiver_ts", "event")

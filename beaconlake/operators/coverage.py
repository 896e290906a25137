"""Where and when receivers hear: coverage cells per day, and outages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import predicates as P
from beaconlake.operators.rollups import bucket

OUTAGE_SECONDS = 3600


def cell(degrees: str) -> Column:
    """The integer n with n / 10 <= ``degrees`` < (n + 1) / 10."""
    near = f"CAST(floor({degrees} * 10) AS INT)"  # the product may be rounded across an edge
    return F.expr(f"{near} + CASE WHEN {degrees} < {near} / 10D THEN -1 WHEN {degrees} >= ({near} + 1) / 10D THEN 1 ELSE 0 END")


def receiver_coverage_grid(positions: DataFrame) -> DataFrame:
    """Per day, receiver and 0.1-degree cell: confirmed fixes heard, distinct senders, best quality and distance."""
    rows = positions.filter(
        f"{P.STABLE_SQL} AND {P.SENDER_PLUS_SQL} AND plausibility = 0 AND address IS NOT NULL AND distance IS NOT NULL "
        "AND normalized_quality IS NOT NULL AND location.lon IS NOT NULL AND location.lat IS NOT NULL")
    return (rows.groupBy(bucket("1 day").alias("day"), "receiver", cell("location.lon").alias("lon_cell"),
                         cell("location.lat").alias("lat_cell"))
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("src_call").alias("senders"),
                 F.max("normalized_quality").alias("normalized_quality"), F.max("distance").alias("distance"))
            .withColumnRenamed("day", "ts"))


def receiver_outages(statuses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silences of an hour or more between a station's status messages, and whether it restarted meanwhile.

    Messages within one clock hour are never an hour apart, so only the first and last one of each hour are
    compared: the ordered step sees a station's hours, not its messages. Of messages at the same time the one
    with the greatest counter counts. A station silent since an hour or more before ``as_of`` has an open
    outage without end.
    """
    at = F.unix_micros("ts")
    # Ascending by time, then descending by counter (NULL last).
    first = F.min(F.struct(at.alias("at"), F.coalesce(-F.col("senders_messages").cast("long"), F.lit(2**40)).alias("down")))
    hours = (statuses.filter(P.station())
             .groupBy("src_call", F.floor(at / (OUTAGE_SECONDS * 1_000_000)).alias("hour"))
             .agg(first.alias("first"), F.max(F.struct(at.alias("at"), F.col("senders_messages").alias("count"))).alias("last")))
    following = F.lead("first").over(Window.partitionBy("src_call").orderBy("hour"))
    now = F.unix_micros(F.lit(as_of))
    silence = (F.coalesce(F.col("next.at"), now) - F.col("last.at")) / F.lit(1e6)
    count = F.when(F.col("next.down") < 2**40, -F.col("next.down"))
    return (hours.withColumn("next", following).withColumn("duration", silence).where(F.col("duration") >= OUTAGE_SECONDS)
            .select("src_call", F.timestamp_micros("last.at").alias("ts_start"), F.timestamp_micros("next.at").alias("ts_end"),
                    "duration", (count < F.col("last.count")).alias("rebooted")))

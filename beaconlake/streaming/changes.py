"""Station change logs kept current from message streams that may bring rows in any order.

A station's history is cut into days. Each trigger stores the compared values of its new rows and sums up
anew the station days that they touch: of each stretch of rows without a change, only the rows at its ends are
kept. These are the ones that other rows are compared with, so the batch operators give the same log
from the summaries of all days as from all rows, in whatever order the days came. A restarted trigger
reads earlier batches only and replaces its own, and rows read again are recognised as repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators import changes as C
from beaconlake.operators.sequence import neighbours
from beaconlake.session import materialize
from beaconlake.sources.messages import read_messages
from beaconlake.streaming.store import read_batches, write_batch

SLICE = ["src_call", "day"]
EVENTS = "kind string, src_call string, ts timestamp, event smallint"


def _ends(rows: DataFrame, order: list[str], compared: list[str], reach: int = 1, falls: str | None = None) -> DataFrame:
    """Rows up to ``reach`` places from an end of a stretch with the same ``compared`` values, or where ``falls`` decreases.

    Each station day is taken by itself.
    """
    columns = rows.columns
    rows = neighbours(rows, SLICE, order, [*compared, *([falls] if falls else [])], lags=reach, leads=reach)
    own = F.struct(*[F.col(c) for c in (*compared, *([falls] if falls else []))])
    line = [*[F.col(f"_p{k}") for k in range(reach, 0, -1)], own, *[F.col(f"_n{k}") for k in range(1, reach + 1)]]

    def broken(a: Column, b: Column) -> Column:
        """A stretch ends between two neighbours, or the day does."""
        differs = reduce(lambda x, y: x | y, [~a[c].eqNullSafe(b[c]) for c in compared])
        return a.isNull() | b.isNull() | differs | (F.coalesce(a[falls] > b[falls], F.lit(False)) if falls else F.lit(False))

    return rows.where(reduce(lambda x, y: x | y, map(broken, line, line[1:]))).select(*columns)


def _config_ends(rows: DataFrame) -> DataFrame:
    """Configuration changes look two rows back and one ahead; after an unknown address type every row counts."""
    rows = C.fill_versions(rows, key=SLICE)
    unknown = neighbours(rows, SLICE, C.CONFIG_ORDER, ["address_type"], lags=1, leads=0)
    unknown = unknown.where("_p1 is not null and _p1.address_type is null").select(*rows.columns)
    return _ends(rows, C.CONFIG_ORDER, [*C.CONFIG_FIELDS, *C.VERSION_FIELDS], reach=2).unionByName(unknown).distinct()


@dataclass(frozen=True)
class ChangeLog:
    """A change log: the ``rows`` it compares, what is kept of a station day (``ends``), and its ``events`` from such rows."""

    messages: str
    rows: Callable[[DataFrame], DataFrame]
    ends: Callable[[DataFrame], DataFrame]
    events: Callable[[DataFrame], DataFrame]


LOGS = {
    "receiver_status": ChangeLog(
        "statuses", C.status_rows,
        lambda rows: _ends(rows, C.STATUS_ORDER, ["receiver", "version", "platform"], falls="senders_messages"),
        lambda rows: C.runs_of(C.status_runs(rows))),
    "receiver_position": ChangeLog(
        "positions", C.station_position_rows, lambda rows: _ends(rows, C.POSITION_ORDER, ["altitude", "lon", "lat"]),
        lambda rows: C.position_changes(rows).where("_p1 is null or event <> 0")),
    "sender_config": ChangeLog(
        "positions", C.config_rows, _config_ends, lambda rows: C.config_changes(C.fill_versions(rows)).where("_emit")),
}


def update_log(batch: DataFrame, batch_id: int, log: ChangeLog, path: str) -> None:
    """Stores one micro-batch's rows and sums up the station days that they touch."""
    new = materialize(log.rows(batch).withColumn("day", F.to_date("ts")))
    days = [r.day for r in new.select("day").distinct().collect()]
    if not days:
        return
    write_batch(new, f"{path}/rows", batch_id, ["day"])
    stored, rows = read_batches(batch.sparkSession, f"{path}/rows", before=batch_id), new
    if stored is not None:
        earlier = stored.where(F.col("day").isin(days)).join(new.select(*SLICE).distinct(), SLICE, "left_semi")
        rows = new.unionByName(earlier.select(*new.columns)).distinct()
    write_batch(log.ends(rows), f"{path}/ends", batch_id, ["day"])


def stream_change_events(spark: SparkSession, positions_source: str, statuses_source: str, store: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Adds the messages now in the sources to the three change logs; returns (kind, src_call, ts, event)."""
    sources, running = {"positions": positions_source, "statuses": statuses_source}, []
    # The three logs are independent streams: run them side by side.
    for kind, log in LOGS.items():
        stream = read_messages(spark, sources[log.messages], log.messages, True, max_files_per_trigger)
        running.append(stream.writeStream.foreachBatch(
            lambda batch, i, log=log, path=f"{store}/{kind}": update_log(batch, i, log, path))
            .option("checkpointLocation", f"{checkpoint}/{kind}").trigger(availableNow=True).start())
    for query in running:
        query.awaitTermination()
    return stored_change_events(spark, store)


def stored_change_events(spark: SparkSession, store: str) -> DataFrame:
    """The three logs from the newest summary of each station day."""
    parts = [spark.createDataFrame([], EVENTS)]
    for kind, log in LOGS.items():
        ends = read_batches(spark, f"{store}/{kind}/ends")
        if ends is not None:
            newest = ends.groupBy(*SLICE).agg(F.max("batch").alias("batch"))
            events = log.events(ends.join(newest, [*SLICE, "batch"], "left_semi").drop("day", "batch"))
            parts.append(events.select(F.lit(kind).alias("kind"), "src_call", "ts", "event"))
    return reduce(DataFrame.unionByName, parts)

"""Backfill, late-data repair and real-time reads of stored rollups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.operators import rollups


def refresh_rollup(source: DataFrame, stored: DataFrame, rollup: Callable[[DataFrame], DataFrame], lo, hi,
                   grain_seconds: int = 300) -> DataFrame:
    """Recomputes the whole buckets with start in [lo, hi) from source rows and replaces them in ``stored``.

    Stored buckets outside the range are kept unchanged; stored buckets inside it
    that no longer exist are dropped. ``lo`` and ``hi`` should be bucket boundaries;
    the source is read only for the arrival times those buckets cover.
    """
    lo_ts, hi_ts = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    in_range = (F.col("ts") >= lo_ts) & (F.col("ts") < hi_ts)
    fresh = rollup(source.filter(in_range)).filter(in_range)
    return stored.filter(~in_range).unionByName(fresh.select(*stored.columns))


def read_rollup_live(stored: DataFrame, source: DataFrame, rollup: Callable[[DataFrame], DataFrame], cut) -> DataFrame:
    """Stored buckets before ``cut`` plus buckets computed from source rows at or after it.

    ``cut`` must be a bucket boundary of the rollup, so no bucket is split between the two parts.
    """
    cut_ts = F.lit(cut).cast("timestamp")
    live = rollup(source.filter(F.col("ts") >= cut_ts))
    return stored.filter(F.col("ts") < cut_ts).unionByName(live.select(*stored.columns))


# Rollups kept right for late rows: bucket width, whether built on the stored 5-minute rollup, and how.
REPAIRABLE = {
    "positions_5m": ("5 minutes", False, rollups.positions_5m),
    "positions_receiver_1d": ("1 day", False, rollups.positions_receiver_1d),
    "positions_sender_1d": ("1 day", True, rollups.positions_sender_1d),
    "statistics_sender_15m": ("15 minutes", True, rollups.statistics_sender_15m),
    "statistics_receiver_15m": ("15 minutes", True, rollups.statistics_receiver_15m),
}


def touched_buckets(late: DataFrame) -> DataFrame:
    """(rollup, ts, ts_end): the buckets of each rollup in which at least one of the ``late`` positions counts."""
    late_5m, parts = rollups.positions_5m(late), []
    for name, (width, on_5m, rollup) in REPAIRABLE.items():
        buckets = rollup(late_5m if on_5m else late).select("ts").distinct()
        parts.append(buckets.select(F.lit(name).alias("rollup"), "ts", F.expr(f"ts + INTERVAL {width}").alias("ts_end")))
    return reduce(DataFrame.unionByName, parts)


def within_days(df: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows whose ``ts`` lies on one of the UTC ``days``, by ranges of days that a scan can use to skip files."""
    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    start = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    return df.where(reduce(lambda a, b: a | b, [(F.col("ts") >= start(a)) & (F.col("ts") < start(b)) for a, b in ranges], F.lit(False)))


def recompute_buckets(name: str, source: DataFrame, touched: DataFrame) -> DataFrame:
    """The rollup ``name`` for the buckets (``ts``) of ``touched`` only, from positions or the 5-minute rollup."""
    width, _, rollup = REPAIRABLE[name]
    wanted = touched.select(F.col("ts").alias("_bucket"))
    return rollup(source.withColumn("_bucket", rollups.bucket(width)).join(wanted, "_bucket", "left_semi").drop("_bucket"))

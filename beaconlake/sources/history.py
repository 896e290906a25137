"""Message history by day, where old days are rewritten with each station's messages together.

New files of messages are appended as they arrive, each time as a run ``<table>/arrived/r=<n>/day=<day>``.
Clustering writes a day anew under ``<table>/clustered`` and commits it with a marker once all its files
are complete, with a note of the arrived runs it holds. Readers take a day's clustered files and the runs
that they don't hold yet, so every message is there once at any time.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.sources.sinks import commit_partitions, list_folder, live_partitions, mark, new_run, read_partitioned


def append_messages(messages: DataFrame, table: str) -> None:
    """Adds the messages of input files that weren't appended before to the days of their ``ts``.

    Files are known by their path, so appending a folder again adds its new files only.
    """
    spark, done = messages.sparkSession, _complete(messages.sparkSession, table)
    known = {r.path for r in spark.read.parquet(*[f"{table}/files/{run}" for run in done]).collect()} if done else set()
    files = sorted(set(messages.inputFiles()) - known)
    if not files:
        return
    run = f"r={max((int(n[2:]) for n in list_folder(spark, f'{table}/arrived')), default=-1) + 1}"
    fresh = spark.read.schema(messages.schema).parquet(*files)
    fresh.withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(f"{table}/arrived/{run}")
    spark.createDataFrame([(f,) for f in files], "path string").write.parquet(f"{table}/files/{run}")
    mark(spark, f"{table}/complete/{run}")


def _complete(spark: SparkSession, table: str) -> list[str]:
    return sorted(list_folder(spark, f"{table}/complete"))


def _waiting(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """Day folder name -> the arrived runs that its clustered files don't hold yet."""
    held = defaultdict(set)
    for day, run in live_partitions(spark, f"{table}/clustered").items():
        held[day] = {name.partition("+")[2] for name in list_folder(spark, f"{table}/holds/r={run}") if name.startswith(f"{day}+")}
    waiting = defaultdict(list)
    for run in _complete(spark, table):
        for day in list_folder(spark, f"{table}/arrived/{run}"):
            if day.startswith("day=") and run not in held[day]:
                waiting[day].append(run)
    return waiting


def _read_arrived(spark: SparkSession, table: str, days: dict[str, list[str]]) -> DataFrame:
    paths = [f"{table}/arrived/{run}/{day}" for day, runs in sorted(days.items()) for run in runs]
    return spark.read.option("basePath", f"{table}/arrived").parquet(*paths).drop("r")


def cluster_days(spark: SparkSession, table: str, before: dt.date) -> list[str]:
    """Rewrites the days earlier than ``before`` that have messages not clustered yet; returns their folder names.

    Messages that arrived late for a clustered day are merged into it. Rows are range-partitioned by day, station
    and time, so a busy station is spread over several files that follow one another.
    """
    old = {day: runs for day, runs in _waiting(spark, table).items() if day[4:] < before.isoformat()}
    if not old:
        return []
    days, done = _read_arrived(spark, table, old), read_partitioned(spark, f"{table}/clustered", "day", [d[4:] for d in old])
    if done is not None:
        days = days.unionByName(done)
    was_live = live_partitions(spark, f"{table}/clustered")
    run, path = new_run(spark, f"{table}/clustered")
    (days.repartitionByRange("day", "src_call", "ts").sortWithinPartitions("day", "src_call", "ts")
     .write.partitionBy("day").parquet(path))
    for day, runs in old.items():
        earlier = list_folder(spark, f"{table}/holds/r={was_live[day]}") if day in was_live else []
        for name in [*(n for n in earlier if n.startswith(f"{day}+")), *(f"{day}+{r}" for r in runs)]:
            mark(spark, f"{table}/holds/r={run}/{name}")
    return commit_partitions(spark, f"{table}/clustered", run, "day")


def stored_history(spark: SparkSession, table: str) -> DataFrame | None:
    """All stored messages with ``day`` and whether they are ``clustered``; None if nothing is stored."""
    done, waiting, parts = read_partitioned(spark, f"{table}/clustered", "day"), _waiting(spark, table), []
    if done is not None:
        parts.append(done.withColumn("clustered", F.lit(True)))
    if waiting:
        parts.append(_read_arrived(spark, table, waiting).withColumn("clustered", F.lit(False)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def describe_history(history: DataFrame) -> DataFrame:
    """Per day and station: whether the day is clustered, the number of messages, and the first and last time."""
    return history.groupBy("day", "src_call", "clustered").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("ts_first"), F.max("ts").alias("ts_last"))

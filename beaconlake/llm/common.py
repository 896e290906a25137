"""Helpers shared by the text operators: stored intermediate tables, running offsets and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet into the session's shared scratch folder and reads it back.

    Later steps then read finished files: nothing upstream runs twice, and a lost
    executor costs only its own tasks.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, megabytes: int = 32) -> None:
    """Bounds the bytes sent to Python at once, so that very long texts don't add up in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def task_offsets(sizes: DataFrame, part: str, size: str, name: str) -> DataFrame:
    """(part, name): the sum of ``size`` over all earlier parts; ``sizes`` has one row for each task."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(part, F.coalesce(F.sum(size).over(before), F.lit(0)).cast("long").alias(name))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node of ``links``; component is the smallest node that links reach.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Long chains shrink in a logarithmic number of
    rounds, and the links never outnumber those given. Links with a NULL end are left out.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(edges.where(f"{a} is not null and {b} is not null and u <> v").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u")
        edges = stored(down.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least).distinct(), "links")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.selectExpr("u as node", "v as component").union(roots.selectExpr("node", "node as component"))


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` links that connect what the links i-j among nodes 0..n-1 connect."""
    if len(i) < n:
        return i, j
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    node = np.nonzero(label != np.arange(n))[0]
    return node, label[node]

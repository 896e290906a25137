"""Ordered per-key operations that stay parallel when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
static beacon that sends a tenth (or a third) of all rows would then be one
task. These helpers split each key's rows into time chunks and partition by
``(key, chunk)``. Only the few rows at chunk edges (two per side) are then
windowed per key to stitch the chunks together, so the per-key work is bounded
by the number of chunks, not by the key's row count. Results equal those of a
single window over the whole key.

All helpers need a total order per key: ``order`` must start with the
timestamp column that defines the chunk and be unique within the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.session import materialize

CHUNK = "_chunk"
DEFAULT_CHUNK_SECONDS = 3600


def with_chunk(df: DataFrame, ts_col: str, seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Adds the chunk number of ``ts_col`` (whole ``seconds``-wide UTC slices)."""
    return df.withColumn(CHUNK, F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)))


def _ordered(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    lags: int = 2,
    leads: int = 2,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Adds ``_p1.._p{lags}`` and ``_n1.._n{leads}``: structs of ``fields`` of the k-th previous and
    next row of the same key in ``order`` (NULL where there is none)."""
    key, order = list(key), list(order)
    x = with_chunk(df, order[0], chunk_seconds).withColumn("_s", F.struct(*[F.col(f) for f in fields]))
    local = Window.partitionBy(*key, CHUNK).orderBy(*_ordered(order))
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = x.withColumn("_rn", F.row_number().over(local)).withColumn("_cnt", F.count(F.lit(1)).over(whole))
    for k in range(1, lags + 1):
        x = x.withColumn(f"_p{k}", F.lag("_s", k).over(local))
    for k in range(1, leads + 1):
        x = x.withColumn(f"_n{k}", F.lead("_s", k).over(local))
    # Rows within `reach` of either chunk end are context for the neighbouring chunks.
    reach = max(lags, leads)
    at_edge = (F.col("_rn") <= reach) | (F.col("_rn") > F.col("_cnt") - reach)
    at_start = F.col("_rn") <= lags
    at_end = F.col("_rn") > F.col("_cnt") - leads
    interior = x.filter(~at_edge)
    edge = x.filter(at_edge)
    stitched = Window.partitionBy(*key).orderBy(F.col(CHUNK).asc(), *_ordered(order))
    for k in range(1, lags + 1):
        edge = edge.withColumn(f"_p{k}", F.when(at_start, F.lag("_s", k).over(stitched)).otherwise(F.col(f"_p{k}")))
    for k in range(1, leads + 1):
        edge = edge.withColumn(f"_n{k}", F.when(at_end, F.lead("_s", k).over(stitched)).otherwise(F.col(f"_n{k}")))
    return interior.unionByName(edge).drop("_s", "_rn", "_cnt", CHUNK)


def carry_forward(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Adds ``name``: the latest non-NULL ``value`` at or before each row of the key (forward fill)."""
    key, order = list(key), list(order)
    x = with_chunk(df, order[0], chunk_seconds).withColumn("_v", value)
    order_key = F.struct(*[F.col(c) for c in order])
    # Last non-NULL value of each chunk, then carried across the key's chunks.
    per_chunk = x.groupBy(*key, CHUNK).agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), order_key)).alias("_cv"))
    prior = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*key, CHUNK, F.last("_cv", ignorenulls=True).over(prior).alias("_carry"))
    local = Window.partitionBy(*key, CHUNK).orderBy(*_ordered(order)).rowsBetween(Window.unboundedPreceding, 0)
    return (
        x.join(carry, [*key, CHUNK], "left")
        .withColumn(name, F.coalesce(F.last("_v", ignorenulls=True).over(local), F.col("_carry")))
        .drop("_v", "_carry", CHUNK)
    )


def running_index(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its key in ``order``."""
    key, order = list(key), list(order)
    x = with_chunk(df, order[0], chunk_seconds)
    counts = x.groupBy(*key, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, CHUNK, F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*key, CHUNK).orderBy(*_ordered(order))
    return (
        x.join(offsets, [*key, CHUNK], "left")
        .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("bigint"))
        .drop("_offset", CHUNK)
    )


def ordered_positions(df: DataFrame, group: Sequence[str], order: Column, name: str,
                      partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within ``group`` by ``order`` (rows unique).

    A window over a whole group would sort it in one task. Here the rows are range-partitioned
    and sorted across tasks, each task's row count gives its offset, and a row's global rank
    minus its group's first rank gives the position; only one small row per task and per group
    is ever combined. Range bounds are sampled anew for each plan that contains them, so the
    ranked rows are stored once and everything else is derived from the stored copy.
    """
    group = list(group)
    by = [*[F.col(c).asc_nulls_first() for c in group], F.col("_o").asc()]
    keyed = df.withColumn("_o", order)
    ranged = keyed.repartitionByRange(partitions, *by) if partitions else keyed.repartitionByRange(*by)
    first_id = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ranked = materialize(ranged.sortWithinPartitions(*by).withColumn("_pid", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id() - first_id))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per task: ordering them needs no partitioning.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = ranked.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_off") + F.col("_row"))
    # Group keys may be NULL (a pick list without parent), so join on NULL-safe copies.
    safe = [F.struct(F.col(c)).alias(f"_k{i}") for i, c in enumerate(group)]
    keys = [f"_k{i}" for i in range(len(group))]
    ranked = ranked.select("*", *safe)
    if keys:
        firsts = ranked.groupBy(*keys).agg(F.min("_g").alias("_g0"))
        ranked = ranked.join(firsts, keys)
    else:
        ranked = ranked.withColumn("_g0", F.lit(0))
    return (ranked.withColumn(name, F.col("_g") - F.col("_g0") + 1)
            .drop("_o", "_pid", "_row", "_off", "_g", "_g0", *keys))


def neighbours_within(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    reach_seconds: int,
    lags: int = 2,
    leads: int = 2,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Like :func:`neighbours`, for operators that only use neighbours closer than ``reach_seconds``.

    Rows within ``reach_seconds`` of a chunk edge are copied into the neighbouring chunk as
    context, so one window per (key, chunk) suffices. A neighbour the window misses lies beyond
    the reach, as does every row between, so callers that ignore such neighbours get the same
    results as from :func:`neighbours` with one shuffle less.
    """
    key, order = list(key), list(order)
    ts = order[0]
    width, reach = chunk_seconds * 1_000_000, reach_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    own = F.floor(micros / F.lit(width))
    # Every chunk within the reach, so chunks narrower than the reach also work.
    copies = F.sequence(F.floor((micros - F.lit(reach)) / F.lit(width)), F.floor((micros + F.lit(reach)) / F.lit(width)))
    x = (df.withColumn("_own", own).withColumn("_s", F.struct(*[F.col(f) for f in fields]))
         .withColumn(CHUNK, F.explode(copies)))
    w = Window.partitionBy(*key, CHUNK).orderBy(*_ordered(order))
    for k in range(1, lags + 1):
        x = x.withColumn(f"_p{k}", F.lag("_s", k).over(w))
    for k in range(1, leads + 1):
        x = x.withColumn(f"_n{k}", F.lead("_s", k).over(w))
    return x.filter(F.col(CHUNK) == F.col("_own")).drop("_s", "_own", CHUNK)

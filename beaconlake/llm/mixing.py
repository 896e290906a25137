"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from beaconlake.llm.common import limit_batches, stored
from beaconlake.operators.sequence import ordered_positions

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    """Words of a text, ended by ASCII white space; 0 for NULL."""

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.split()) if t else 0 for t in texts], dtype="int64")

    return count(text.cast("binary"))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in the order of their names, NULL last, take ``weights`` in turn and share the sum of all
    sizes by weight. No target exceeds ``max_copies`` times its source's size; what is cut off is
    shared out again by weight among the others. So all sources below their limit stand at one
    level (target per weight), which is found from running sums over the sources ordered by the
    level at which each reaches its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    rows = sources.withColumn("_w", F.element_at(turn, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    rows = rows.withColumn("_cap", F.lit(float(max_copies)) * F.col("source_size"))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (F.sum("source_size").over(whole) - spent) / open_weight)
    level = F.max("_level").over(whole)
    return rows.withColumn("target", F.least("_cap", level * F.col("_w"))).drop("_w", "_cap", "_level")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 11,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``.

    A document's expected copies are its source's target by its source's size. They are summed up
    along the source's documents, rising and falling in size so that every size takes its share, a random offset
    of the source is added, and a document is taken once for each whole number its sum crosses.
    The words taken from a source thus miss its target by little more than its longest document.
    The result depends only on the rows and ``seed``. NULL and blank texts have size 0; a NULL
    source is a source of its own; an empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    sized = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                               word_count(F.col(text_column)).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    targets = source_targets(sources, weights, max_copies).withColumn(
        "_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    placed = ordered_positions(sized, ["source"], F.struct("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"), "_place")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    mixed = placed.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    # Every other document up to the longest, then the rest back down: what one half takes too much, the other lacks.
    place = F.expr("case when _place % 2 = 1 then (_place + 1) div 2 else _n + 1 - _place div 2 end")
    upto, before = F.floor(place * F.col("_rate") + offset), F.floor((place - 1) * F.col("_rate") + offset)
    return (mixed.withColumn("copies", upto - before).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "size", "source_size", "target", "copies", "taken"))

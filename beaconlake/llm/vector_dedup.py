"""Embedding near-duplicates by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.common import connected_components, limit_batches, spanning_links, stored
from beaconlake.operators.sequence import ordered_positions

KEY_BITS = 62
TILE_ROWS = 2048
ROWS_AT_ONCE = 1024
TILES_A_TASK = 16
QUERIES = 1000  # vectors that measure whether the search is complete
COMPLETE = 0.998  # share of them whose links must all be found
_USABLE = ("size(v) > 0 and exists(v, x -> x <> 0) and not exists(v, x -> x is null or isnan(x) or "
           "abs(x) = double('infinity'))")


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _sort_keys(vectors: DataFrame, passes: int, seed: list[int], sample: dict[int, np.ndarray]) -> DataFrame:
    """(id, dim, keys): for each pass the sides of random planes a vector lies on, concatenated to one number.

    Each plane is moved to the middle of ``sample`` vectors, so it halves them even if all point the same way.
    """

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = {}
        for frame in frames:
            for dim, rows in frame.groupby(frame.v.str.len()):
                if dim not in planes:
                    normals = np.random.default_rng([*seed, dim]).standard_normal((dim, passes * KEY_BITS))
                    planes[dim] = normals, np.median(sample[dim] @ normals, axis=0) if dim in sample else 0.0
                normals, middle = planes[dim]
                signs = (_unit(rows.v) @ normals > middle).reshape(-1, passes, KEY_BITS)
                packed = signs @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                yield pd.DataFrame({"id": rows.id, "dim": dim, "keys": list(packed)})

    return vectors.select("id", "v").mapInPandas(keys, "id long, dim int, keys array<long>")


def _window_links(vectors: DataFrame, keys: DataFrame, cosine: float, window: int, tiles: int) -> DataFrame:
    """Links (a, b) that connect vectors found within ``window`` places of each other in any pass."""
    keys = keys.select("id", "dim", F.posexplode("keys").alias("pass", "key"))
    placed = ordered_positions(keys, ["pass", "dim"], F.struct("key", "id"), "place")
    # A tile holds ``window`` consecutive vectors and, as context, the ``window`` that follow.
    tile = F.floor((F.col("place") - 1) / window)
    tiled = placed.select("id", "dim", "pass", "place", F.explode(F.array(tile, tile - 1)).alias("tile"))
    tiled = tiled.where("tile >= 0").join(vectors.select("id", "v"), "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        x, place, ids = _unit(rows.v), rows.place.to_numpy(), rows.id.to_numpy()
        own, found = int(np.searchsorted(place, (rows.tile.iloc[0] + 1) * window, "right")), []
        for at in range(0, own, ROWS_AT_ONCE):
            gap = place - place[at:min(at + ROWS_AT_ONCE, own), None]
            i, j = np.nonzero((x[at:at + len(gap)] @ x.T >= cosine) & (gap > 0) & (gap <= window))
            found.append((i + at, j))
        i, j = spanning_links(*map(np.concatenate, zip(*found, strict=True)), len(ids)) if found else ([], [])
        return pd.DataFrame({"a": ids[i], "b": ids[j]}, dtype=np.int64)

    # Tiles cost the same however few bytes they have, so they are dealt out by number.
    dealt = tiled.repartition(max(1, tiles // TILES_A_TASK), "dim", "pass", "tile")
    return dealt.groupBy("dim", "pass", "tile").applyInPandas(compare, "a long, b long")


def _tile_pairs(vectors: DataFrame, group: str) -> DataFrame:
    """Rows of each ``group``, cut into parts of about ``TILE_ROWS`` vectors, once for each pair (i, j) of parts."""
    cuts = vectors.groupBy(group).agg(F.ceil(F.count("*") / TILE_ROWS).alias("cuts"))
    cut = vectors.join(cuts, group).withColumn("cut", F.expr("pmod(hash(id), cuts)"))
    pairs = cut.withColumn("other", F.explode(F.expr("sequence(0, int(cuts) - 1)")))
    return pairs.selectExpr(group, "least(cut, other) as i", "greatest(cut, other) as j", "cut", "id", "copies", "v")


def _complete_share(vectors: DataFrame, linked: DataFrame, cosine: float, queries: pd.DataFrame) -> float:
    """The share of those ``queries`` that have links at all whose every link ``linked`` puts into their own component.

    The queries are compared with all vectors.
    """
    grouped = vectors.select("id", "v").join(linked.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    own = {r.id: r.component for r in grouped.where(F.col("id").isin(queries.id.tolist())).select("id", "component").collect()}
    asked = {dim: (_unit(q.v), q.id.to_numpy(), q.id.map(own).to_numpy()) for dim, q in queries.groupby(queries.v.str.len())}

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, rows in frame.groupby(frame.v.str.len()):
                if dim in asked:
                    q, ids, component = asked[dim]
                    near = (_unit(rows.v) @ q.T >= cosine) & (rows.id.to_numpy()[:, None] != ids)
                    lost = near & (rows.component.to_numpy()[:, None] != component)
                    yield pd.DataFrame({"id": ids, "near": near.any(0), "lost": lost.any(0)})[near.any(0)]

    found = grouped.mapInPandas(check, "id long, near boolean, lost boolean").groupBy("id").agg(F.max("lost").alias("lost"))
    share = found.agg(F.avg((~F.col("lost")).cast("int"))).first()[0]
    return 1.0 if share is None else share


def _linked(vectors: DataFrame, cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """(node, component) of all vectors that link with others.

    Up to ``QUERIES`` vectors, drawn by hash, are compared with all others after each round. Until the passes have
    found what they link with, another round follows with windows and passes doubled, so the search ends
    at the latest when a window holds all vectors.
    """
    total = vectors.count()
    queries = vectors.select("id", "v").orderBy(F.xxhash64("id", F.lit(seed))).limit(QUERIES).toPandas()
    sample = {dim: _unit(q.v) for dim, q in queries.groupby(queries.v.str.len())} if len(queries) else {}
    linked, done = None, 0
    while True:
        keys = _sort_keys(vectors, passes, [seed, done], sample)
        links = _window_links(vectors, keys, cosine, window, passes * total // window)
        links = links if linked is None else links.union(linked.select("node", "component"))
        linked = stored(connected_components(links), "linked")
        if window >= total or _complete_share(vectors, linked, cosine, queries) >= COMPLETE:
            return linked
        done, passes, window = done + passes, 2 * passes, 2 * window


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, others): how many rows each vector of a component links with, by comparing the whole component."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        x, copies, first = _unit(rows.v), rows.copies.to_numpy(), (rows.cut == rows.i).to_numpy()
        if rows.i.iloc[0] == rows.j.iloc[0]:
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            others = near @ copies
        else:
            near, others = x[first] @ x[~first].T >= cosine, np.zeros(len(x), np.int64)
            others[first], others[~first] = near @ copies[~first], copies[first] @ near
        return pd.DataFrame({"id": rows.id, "others": others})

    return (_tile_pairs(members, "component").groupBy("component", "i", "j").applyInPandas(count, "id long, others long")
            .groupBy("id").agg(F.sum("others").alias("others")))


def vector_groups(vectors: DataFrame, cosine: float = 0.95, passes: int = 16, window: int = 512, seed: int = 7,
                  id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link if their cosine, in double precision, is at least ``cosine``. Each pass sorts
    the distinct vectors by concatenated random hashes and compares each one with the next
    ``window``; pairs that pass the check are united over all passes. Links are then counted within
    whole components, so groups larger than the window lose none.

    Where many vectors point the same way, a pass finds fewer pairs. So up to 1,000 vectors are compared with all
    others, and rounds with more passes and wider windows follow until the links of at least 99.8% of them are found
    (:func:`_linked`). This works alike at every size. Vectors that are NULL, empty, zero or hold NULL
    or non-finite numbers link with nothing, nor do vectors of different length. Equal vectors link
    with each other. An empty table gives no rows.
    """
    limit_batches(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("v"))
    rows = rows.withColumn("v", F.expr(f"case when {_USABLE} then v end"))
    distinct = stored(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"),
                                                                   F.count("*").alias("copies")), "vectors")
    linked = _linked(distinct, cosine, passes, window, seed)
    members = stored(linked.join(distinct, F.col("node") == F.col("id")).drop("node"), "members")
    found = members.select("id", "component").join(_count_links(members, cosine), "id")
    named = (distinct.join(found, "id", "left")
             .select("v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    columns = "vec_id", F.col("n_links").cast("long").alias("n_links"), "component_id"
    alone = rows.where("v is null").select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    out = rows.where("v is not null").join(named, "v").select(*columns).union(alone.select(*columns))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))

"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from beaconlake.llm.common import connected_components, limit_batches, spanning_links, stored

HASH_SEED = 42
PARTS = 4  # quarters of a fingerprint whose set bits are counted
TILE_ROWS = 1024
_STRIP = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is set if more than
    half of the word shingles' hashes have it; repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, join, k = xxhash.xxh64_intdigest, b" ".join, min(shingle_words, len(words))
    n = len(words) - k + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _STRIP):
        part = words[at: at + _STRIP + k - 1]
        hashes = np.fromiter((digest(join(s), HASH_SEED) for s in zip(*(part[i:] for i in range(k)), strict=False)),
                             "<u8", min(_STRIP, n - at))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Column form of :func:`fingerprint`."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def close_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (column ``print``) within ``distance`` bits.

    Fingerprints are put into tiles by the number of set bits in each quarter. Two fingerprints
    within the distance have counts that differ by no more in all, so only such tile pairs are
    compared, each pair exactly (exclusive or, then bit counts). Tiles are cut to about
    ``TILE_ROWS`` rows. Of a tile pair with many links, only enough to connect the same
    fingerprints are returned.
    """
    width = 64 // PARTS
    cell = "+".join(f"(bit_count(shiftrightunsigned(print, {width * i}) & {(1 << width) - 1}) * {32 ** i}L)"
                    for i in range(PARTS))
    rows = prints.withColumn("cell", F.expr(cell))
    cuts = rows.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("cuts"))
    tiles = stored(rows.join(cuts, "cell").withColumn("cut", F.expr("pmod(hash(print), cuts)"))
                   .groupBy("cell", "cut").agg(F.collect_list("print").alias("prints")), "tiles")
    steps = {sum(d * 32 ** i for i, d in enumerate(by)) for by in product(range(-distance, distance + 1), repeat=PARTS)
             if sum(map(abs, by)) <= distance}
    steps = F.array(*[F.lit(s).cast("long") for s in sorted(steps) if s >= 0])
    left = tiles.select(F.explode(F.transform(steps, lambda s: F.col("cell") + s)).alias("cell"),
                        F.col("cell").alias("own"), F.col("cut").alias("own_cut"), F.col("prints").alias("own_prints"))
    pairs = left.join(tiles, "cell").where("cell <> own or cut >= own_cut")
    pairs = pairs.selectExpr("own_prints", "prints", "cell = own and cut = own_cut as same")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.empty((0, 2), np.int64)]
            for a, b, same in zip(frame.own_prints, frame.prints, frame.same, strict=True):
                near = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)) <= distance
                i, j = np.nonzero(np.triu(near, 1) if same else near)
                if len(i):
                    both = a if same else np.concatenate([a, b])
                    i, j = spanning_links(i, j if same else j + len(a), len(both))
                    found.append(np.stack([both[i], both[j]], 1))
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return pairs.mapInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``print`` (signed 64-bit) and ``component_id``.

    Fingerprints within ``distance`` bits are linked, and ``component_id`` is the smallest id that
    links reach. NULL, empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows stay rows of their own with the same component. An empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    own = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprints(F.col(text_column), shingle_words)
                             .alias("print")), "prints")
    distinct = stored(own.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    joined = connected_components(close_fingerprints(distinct.select("print"), distance))
    joined = joined.join(distinct, F.col("node") == F.col("print"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = distinct.join(joined.join(least, "component").select("print", "component_id"), "print", "left")
    named = named.select("print", F.coalesce("component_id", "first").alias("component_id"))
    return own.join(named, "print").select("doc_id", "print", "component_id")

"""Token ids of a collection as compact files: patched frame-of-reference blocks with an index.

A store is a folder of Parquet files in document order. Each row is a segment, whose ids lie in
blocks of ``BLOCK`` ids. A block keeps its ids less the block's smallest one, packed at a width that
fits ``SHARE`` of them; the bits that stick out of that width stand in an exception list. A block is

    smallest id (4 bytes), number of exceptions (2), width in bits (1), packed ids,
    places of the exceptions (2 bytes each), their upper bits (4 bytes each)

with the lowest byte first. ``block_starts`` tells where in ``payload`` each block begins, so any range
of ids can be read without unpacking the rest; ``doc_ids`` and ``doc_sizes`` tell whose ids they are.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.llm.common import limit_batches, task_offsets
from beaconlake.llm.tokenizers import WordEncoder, once

BLOCK = 4096
SHARE = 0.95
_HEAD = struct.Struct("<IHB")
SEGMENTS = ("part int, segment int, n_ids long, doc_ids array<long>, doc_sizes array<long>, block_starts array<long>, "
            "payload binary")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 65,536 unsigned 32-bit ids."""
    least = ids.min()
    rest = (ids - least).astype(">u4")
    width = int(np.partition(rest, int(SHARE * (len(rest) - 1)))[int(SHARE * (len(rest) - 1))]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    high = rest.astype(np.uint64) >> np.uint64(width)
    places = np.nonzero(high)[0]
    return (_HEAD.pack(least, len(places), width) + np.packbits(bits).tobytes() + places.astype("<u2").tobytes()
            + high[places].astype("<u4").tobytes())


def unpack_block(payload: bytes, start: int, n: int) -> np.ndarray:
    """The ``n`` ids of the block that begins at ``start``."""
    least, exceptions, width = _HEAD.unpack_from(payload, start)
    at, size = start + _HEAD.size, (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    if width:
        packed = np.frombuffer(payload, np.uint8, size, at)
        bits[:, 32 - width:] = np.unpackbits(packed, count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint64)
    places = np.frombuffer(payload, "<u2", exceptions, at + size)
    ids[places] += np.frombuffer(payload, "<u4", exceptions, at + size + 2 * exceptions).astype(np.uint64) << np.uint64(width)
    return (ids + np.uint64(least)).astype(np.uint32)


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Blocks of ``ids`` in a row, and where each begins."""
    blocks = [pack_block(ids[at: at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    return b"".join(blocks), [0, *np.cumsum([len(b) for b in blocks[:-1]]).tolist()] if blocks else []


def unpack(payload: bytes, starts: np.ndarray, n: int) -> np.ndarray:
    """All ``n`` ids of a segment."""
    blocks = [unpack_block(payload, int(s), min(BLOCK, n - i * BLOCK)) for i, s in enumerate(starts)]
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint32)


def write_tokens(docs: DataFrame, path: str, model: bytes, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Encodes every whole text with the ``tokenizers`` file ``model``, ends it with ``end_id`` and writes a store.

    Documents are written in ascending order of their id, NULL first; repeated ids stay repeated. NULL
    texts are written as empty ones, which hold the end id only. Extra columns are ignored.
    """
    limit_batches(docs.sparkSession, 16)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), once(WordEncoder, shared.value)
        for segment, batch in enumerate(b for b in batches if len(b)):
            ids, ends = encoder.encode(batch["text"])
            payload, starts = pack(np.insert(ids, ends, end_id))
            sizes = np.diff(ends, prepend=0) + 1
            row = [part, segment, int(sizes.sum()), batch["doc_id"].to_pylist(), sizes.tolist(), starts, payload]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], names)

    names = ["part", "segment", "n_ids", "doc_ids", "doc_sizes", "block_starts", "payload"]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), longs, longs, longs, pa.binary()]
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text")
    rows.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int] = zlib.crc32) -> DataFrame:
    """One row per document of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. ``digest`` gets a document's ids as little-endian
    unsigned 32-bit numbers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = task_offsets(segments.groupBy("part").agg(F.sum("n_ids").alias("n")), "part", "n", "part_start")
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    within = segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    starts = within.join(parts, "part").selectExpr("part", "segment", "part_start + before as start")

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = unpack(row.payload, row.block_starts, row.n_ids).astype("<u4", copy=False)
                ends = np.cumsum(row.doc_sizes)
                first = ends - row.doc_sizes
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + first,
                                    "n_tokens": row.doc_sizes,
                                    "ids_crc32": [digest(ids[a:b]) for a, b in zip(first, ends, strict=True)]})

    return segments.join(starts, ["part", "segment"]).mapInPandas(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")

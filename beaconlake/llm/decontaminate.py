"""Finding benchmark passages in documents by a prefix-filtered join of word windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from beaconlake.llm.common import limit_batches, stored

WINDOW = 10
PREFIX = 3  # rarest words of a window that a document must have at the same places
RANKS = 1 << 20  # size of the table of word counts
FILTER_BITS = 1 << 27  # size of the table of keys that benchmark windows have
SALTS = 16  # parts into which the documents that hold one window are split
CHUNK = 1 << 16  # windows looked at together
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEPT else 32 for c in range(256))
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _ODD[3]
    return h ^ (h >> np.uint64(32))


class Words:
    """The lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""

    def __init__(self, text: bytes | None):
        self.text = b" " * 8 + (text or b"").translate(_FOLD) + b" " * 8
        inside = np.frombuffer(self.text, np.uint8) != 32
        borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = borders[::2], borders[1::2]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A hash of each word's length and its first and last eight bytes. Long words may share one."""
        eight = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))
        size = self.ends - self.starts
        rest = ((8 - np.minimum(size, 8)) * 8).astype(np.uint64)
        return _mixed((eight[self.starts] << rest) * _ODD[0] + (eight[self.ends - 8] >> rest) * _ODD[1] + size.astype(np.uint64) * _ODD[2])

    def window(self, at: int, size: int) -> bytes:
        return b" ".join(self.text[self.starts[at]: self.ends[at + size - 1]].split())


def _keys(words: Words, size: int, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and keys of all windows of ``size`` words that occur in the benchmark.

    The key is made of the window's rarest words, their places in it and its length, so equal
    windows have equal keys.
    """
    if len(words) < size:
        return
    hashes = words.hashes()
    counts = ranks[(hashes & np.uint64(RANKS - 1)).astype(np.int64)]
    unknown = np.concatenate([[0], np.cumsum(counts == 0)])
    places = np.flatnonzero(unknown[size:] == unknown[:-size])
    rarity = (counts.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32))
    for first in range(0, len(places), CHUNK):
        at = places[first: first + CHUNK]
        rarest = np.argsort(rarity[at[:, None] + np.arange(size)], axis=1, kind="stable")[:, :PREFIX]
        key = np.full(len(at), size, np.uint64)
        for place in rarest.T:
            key = _mixed(key * _ODD[0] + hashes[at + place] + place.astype(np.uint64))
        yield at, key


def _word_counts(benchmark: DataFrame) -> np.ndarray:
    """How often words occur in the benchmark, by hash; the table has a fixed size."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RANKS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, (Words(text.as_py()).hashes() & np.uint64(RANKS - 1)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"word": used, "n": counts[used]})

    rows = benchmark.select("text").mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    ranks = np.zeros(RANKS, np.uint32)
    ranks[rows.word.to_numpy(np.int64)] = np.minimum(rows.n.to_numpy(np.int64), 2**32 - 1)
    return ranks


def _benchmark_windows(benchmark: DataFrame, ranks, window: int) -> DataFrame:
    """(key, size, words, items) of all different windows of the benchmark."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item"), batch.column("text"), strict=True):
                words = Words(text.as_py())
                size = min(window, len(words))
                for at, key in _keys(words, size, ranks.value) if size else ():
                    yield pa.RecordBatch.from_pydict({
                        "key": key.view(np.int64), "size": pa.array([size] * len(at), pa.int32()),
                        "words": pa.array([words.window(i, size) for i in at], pa.binary()),
                        "item": pa.array([item.as_py()] * len(at), pa.string())})

    rows = benchmark.mapInArrow(cut, "key long, size int, words binary, item string")
    return stored(rows.groupBy("key", "size", "words").agg(F.collect_set("item").alias("items")), "windows")


def _key_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each key that some window has; keys share bits, and the table has a fixed size."""
    bit = (F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("bit")
    parts = windows.select(bit).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        own = np.frombuffer(bytes(row.bits), np.uint8)
        bits[(row.part - 1) * len(own): row.part * len(own)] = own
    return bits


def _candidates(sizes: list[int], ranks, bits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document a row with its number of words, and one for each window that the benchmark may have."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n_words = batch.column("id"), []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                words = Words(text.as_py())
                n_words.append(len(words))
                for size in sizes:
                    for at, key in _keys(words, size, ranks.value):
                        bit = (key & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                        may = np.flatnonzero(bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                        if len(may):
                            yield pa.RecordBatch.from_arrays([
                                pa.array([row] * len(may), pa.int64()), pa.nulls(len(may), ids.type), pa.nulls(len(may), pa.int64()),
                                pa.array(at[may], pa.int64()), pa.array([size] * len(may), pa.int32()), pa.array(key[may].view(np.int64)),
                                pa.array([words.window(i, size) for i in at[may]], pa.binary())],
                                ["row", "id", "n_words", "start", "size", "key", "words"])
            none = [pa.nulls(len(n_words), t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids, pa.array(n_words, pa.int64()), *none],
                                             ["row", "id", "n_words", "start", "size", "key", "words"])

    return scan


def _merged(spans: pd.Series) -> pd.DataFrame:
    """The runs that overlapping or touching spans make together; a span is its start * 65536 + its length."""
    rows = []
    for own in spans:
        own = np.sort(own)
        start = own >> 16
        end = np.maximum.accumulate(start + (own & 65535))
        new = start[1:] > end[:-1]
        rows.append((start[np.append(True, new)], end[np.append(new, True)]))
    return pd.DataFrame(rows, columns=["starts", "ends"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the covered word runs ``starts``/``ends`` and ``items``.

    A window is ``window`` consecutive words of an item (below 65,536); a shorter item is one window. Words are
    ordered by how often they occur in the benchmark. A document can only hold a window if it has the
    window's rarest words at the same distances, so these are joined, and then all words of both are
    compared. Tables of fixed size tell each task which words and keys the benchmark has, so that few
    other windows are shuffled; neither the benchmark nor the documents have to fit into a task.
    ``items`` lists the ids, as strings in order, of the items that have an occurring window.

    NULL and blank texts have no words and no hits, an item without words has no window, and items
    with a NULL id count for the runs but aren't listed. Repeated items count once; repeated
    documents and NULL ids keep their rows. Without documents there are no rows.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("binary").alias("text"))
    ranks = spark.sparkContext.broadcast(_word_counts(items))
    windows = _benchmark_windows(items, ranks, window)
    bits = spark.sparkContext.broadcast(_key_filter(windows))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    rows = stored(texts.mapInArrow(_candidates(sizes, ranks, bits), f"row long, id {kind}, n_words long, start long, size int, key long, words binary"),
                  "candidates")
    split = windows.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = (rows.where("start is not null").withColumn("salt", F.expr(f"int(pmod(row, {SALTS}))"))
             .join(split, ["key", "size", "words", "salt"]).groupBy("row")
             .agg(F.collect_list(F.expr("shiftleft(start, 16) | size")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    merged = pandas_udf(_merged, "struct<starts: array<long>, ends: array<long>>")
    found = found.select("row", merged("spans").alias("runs"), "items")
    none = F.expr("cast(array() as array<long>)")
    return rows.where("start is null").join(found, "row", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("runs.starts", none).alias("starts"), F.coalesce("runs.ends", none).alias("ends"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))

"""Removal of passages that occur earlier in the collection, found by sorting hashed suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.llm.common import limit_batches

PIECE = 28  # bytes of the pieces that bring equal passages together
CHUNK = 1 << 20
SAMPLED = 256  # one piece of so many is counted to find the common ones
_TABLE_BITS = 24
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2 to the 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK + 1024), base % 2**64, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of ``data``, from the empty one on."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])


def substring_hashes(prefixes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from each of ``starts`` on; equal strings have equal ones wherever they stand."""
    own = (prefixes[starts + size] - prefixes[starts]) * _power(pow(_BASE, -1, 2**64), len(prefixes))[starts]
    own = (own ^ (own >> np.uint64(32))) * _MIX
    return own ^ (own >> np.uint64(29))


def common_pieces(texts: DataFrame, least: int = 16) -> np.ndarray:
    """A table over the first bits of piece hashes, true for pieces that occur some thousand times in ``texts``.

    Pieces at random places are counted. At most the million commonest are marked, so the table stays small and sparse.
    """

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(7)
        for frame in frames:
            data = np.frombuffer(b"".join(frame.text), np.uint8)
            if n := len(data) // SAMPLED:
                pieces = data[random.integers(0, len(data) - PIECE + 1, n)[:, None] + np.arange(PIECE)].ravel()
                hashes = substring_hashes(prefix_hashes(pieces), np.arange(n) * PIECE, PIECE)
                yield pd.DataFrame({"piece": hashes.view(np.int64)})

    counts = texts.select("text").mapInPandas(sample, "piece long").groupBy("piece").agg(F.count("*").alias("n"))
    found = counts.where(F.col("n") >= least).orderBy(F.desc("n")).limit(1 << 20).select("piece").toPandas()
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[found.piece.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - _TABLE_BITS)] = True
    return table


def anchors(text: bytes, length: int, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(piece hash, first start, number of starts) of runs of ``length``-byte strings that share an anchor.

    A string's anchor is its piece of ``PIECE`` bytes with the least hash, the first one among equals. Pieces
    marked in ``common`` (:func:`common_pieces`) come last, so a line that many documents hold doesn't bring
    all its surroundings together. The anchor depends on nothing but the string and that table, so equal
    strings have equal anchors.
    """
    for at in range(0, max(0, len(text) - length + 1), CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - at), at)
        hashes = substring_hashes(prefix_hashes(data), np.arange(len(data) - PIECE + 1), PIECE)
        low = np.uint64((1 << 21) - 1)
        late = common[hashes >> np.uint64(64 - _TABLE_BITS)].astype(np.uint64) << np.uint64(63)
        least, span, width = ((hashes >> np.uint64(1) | late) & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, length - PIECE + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span:])
        place = (least & low).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        yield hashes[place[first]].view(np.int64), first + at, np.diff(first, append=len(place))


def repeated_strings(records: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of ``records`` (in document order) covered by strings that an earlier record holds, too.

    All strings are sorted by hash with a stable mergesort, so the earliest of equal ones comes first.
    Strings with equal hashes are then compared byte by byte.
    """
    data = np.frombuffer(b"".join(records.passage), np.uint8)
    sizes = records.passage.str.len().to_numpy()
    n = sizes - length + 1
    record = np.repeat(np.arange(len(records)), n)
    within = np.arange(len(record)) - np.repeat(np.cumsum(n) - n, n)
    starts = (np.cumsum(sizes) - sizes)[record] + within
    hashes = substring_hashes(prefix_hashes(data), starts, length)
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    repeat = np.zeros(len(order), bool)
    again = np.flatnonzero(~new)
    for at in range(0, len(again), 1 << 15):
        part = again[at: at + (1 << 15)]
        equal = (strings[starts[order[part]]] == strings[starts[first[part]]]).all(axis=1)
        repeat[order[part[equal]]] = True
        for i in part[~equal]:  # different strings with one hash: look for an equal one among all earlier ones
            same = order[:i][hashes[order[:i]] == hashes[order[i]]]
            repeat[order[i]] = (strings[starts[same]] == strings[starts[order[i]]]).all(axis=1).any()
    hit = np.flatnonzero(repeat)
    cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(record[hit]) != 0))
    head, tail = hit[np.concatenate([[0], cut + 1])] if len(hit) else hit, hit[np.append(cut, len(hit) - 1)] if len(hit) else hit
    base = records.start.to_numpy()
    return pd.DataFrame({"doc_id": records.doc_id.to_numpy()[record[head]], "start": base[record[head]] + within[head],
                         "end": base[record[tail]] + within[tail] + length})


def _merged(spans: np.ndarray | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` (byte offsets) and the ``kept`` bytes.

    Removed is each byte covered by a string of ``length`` bytes that also starts earlier: in a document
    with a smaller id, or further ahead in the same one. Strings end with their document and are judged on
    the whole input.

    1. Runs of strings are keyed by their anchor (:func:`anchors`); only anchors that occur twice can
       hold repeats.
    2. Their passages are dealt out by anchor, and each task sorts the strings of its anchors
       (:func:`repeated_strings`).
    3. The spans found go back to their documents.

    NULL texts are empty ones. Documents without an id have no place in the order: they keep all bytes and
    take none from others. Rows that repeat an id count as one document.
    """
    limit_batches(docs.sparkSession, 16)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))

    common = docs.sparkSession.sparkContext.broadcast(common_pieces(texts.where("doc_id is not null")))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(doc_id, *run) for doc_id, text in zip(frame.doc_id, frame.text, strict=True)
                     for run in anchors(text, length, common.value)]
            if found:
                ids, anchor, start, _ = zip(*found, strict=True)
                yield pd.DataFrame({"anchor": np.concatenate(anchor), "doc_id": np.repeat(ids, [len(a) for a in anchor]),
                                    "start": np.concatenate(start)})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, starts in zip(frame.doc_id, frame.text, frame.starts, strict=True):
                for anchor, start, n in anchors(text, length, common.value) if starts is not None else ():
                    shared = np.isin(start, starts)
                    rows += [(a, doc_id, s, text[s: s + m + length - 1])
                             for a, s, m in zip(anchor[shared].tolist(), start[shared].tolist(), n[shared].tolist(), strict=True)]
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "passage"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:  # an anchor's passages may go on in the next frame
            frame = frame if held is None else pd.concat([held, frame])
            # A passage that an earlier one equals repeats as a whole, so only different ones are held and sorted.
            again = frame.passage.duplicated()
            whole = frame[again]
            yield pd.DataFrame({"doc_id": whole.doc_id, "start": whole.start, "end": whole.start + whole.passage.str.len()})
            frame = frame[~again]
            last = int(np.searchsorted(frame.anchor, frame.anchor.iloc[-1])) if len(frame) else 0
            if last:
                yield repeated_strings(frame[:last], length)
            held = frame[last:]
        if held is not None and len(held):
            yield repeated_strings(held, length)

    runs = texts.where("doc_id is not null").mapInPandas(find, "anchor long, doc_id long, start int")
    runs = runs.withColumn("found", F.count("*").over(Window.partitionBy("anchor"))).where("found > 1")
    runs = runs.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    # Both joins deal the texts out alike, so Spark writes them to a shuffle once.
    passages = texts.join(runs.hint("merge"), "doc_id", "left").mapInPandas(
        cut, "anchor long, doc_id long, start long, passage binary")
    spans = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInPandas(
        compare, "doc_id long, start long, end long")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, spans in zip(frame.doc_id, frame.text, frame.spans, strict=True):
                merged = _merged(spans)
                edges = [0, *(min(e, len(text)) for s in merged for e in s), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(text), [{"start": a, "end": b} for a, b in merged], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    return texts.join(spans.hint("merge"), "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")

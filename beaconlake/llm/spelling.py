"""Spelling variants: words one letter apart, and the commoner word that each one stands for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 6
KEYS_AT_ONCE = 1 << 20
LONG_WORD = 64  # letters; longer words aren't copied for each of their keys
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers never vanish


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5, text_column: str = "text") -> DataFrame:
    """(word, n): maximal runs of Latin letters in whole texts, A-Z lower-cased, with at least ``min_count`` occurrences."""
    run = F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_column), run, F.lit(0))).alias("run"))
    counted = runs.groupBy("run").agg(F.count("*").alias("n"))
    return (counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def reduce_letters(codes: np.ndarray, symbols: int) -> np.ndarray:
    """A symbol 0 to ``symbols`` - 1 for each code point, by hash."""
    return (codes.astype(np.uint64) * np.uint64(2654435761) % np.uint64(1 << 32) * np.uint64(symbols)) >> np.uint64(32)


def edit_keys(reduced: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of reduced words of one length, and of all strings up to one edit from each.

    ``reduced`` holds one word in a row. Returns the words' own hashes, and as (row, key) every
    different string that equals a word or has one symbol deleted, replaced or inserted, once.
    """
    rows, length = reduced.shape
    s = reduced.astype(np.uint64) + np.uint64(1)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length + 1, _BASE)]), dtype=np.uint64)
    # head[i] hashes the first i symbols, tail[i] those from i on; a string's hash is sum(symbol * base ** places after it).
    head, tail = np.zeros((rows, length + 1), np.uint64), np.zeros((rows, length + 1), np.uint64)
    for i in range(length):
        head[:, i + 1] = head[:, i] * _BASE + s[:, i]
        tail[:, length - 1 - i] = tail[:, length - i] + s[:, length - 1 - i] * power[i]
    own, after = head[:, -1], power[length - 1::-1][:length] if length else power[:0]
    row = np.arange(rows)
    found = [(row, own)]
    # Deleting any symbol of a run of equal ones gives the same string, so only the first is deleted.
    first = np.ones((rows, length), bool)
    first[:, 1:] = s[:, 1:] != s[:, :-1]
    i, at = np.nonzero(first)
    found.append((i, head[i, at] * after[at] + tail[i, at + 1]))
    for symbol in range(1, symbols + 1):
        new = np.uint64(symbol)
        i, at = np.nonzero(s != new)
        found.append((i, own[i] + (new - s[i, at]) * after[at]))
        # Before an equal symbol the insertion gives the same string as behind it.
        found.append((i, head[i, at] * (after[at] * _BASE * _BASE) + new * (after[at] * _BASE) + tail[i, at]))
        found.append((row, own * _BASE + new))
    return own, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _keys(words: DataFrame, symbols: int, near: bool, name: str = "word") -> DataFrame:
    """(key, ``name``): the hash of each reduced word, or with ``near`` those of all strings up to one edit from it."""

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, same in frame.groupby(frame.word.str.len()):
                step = max(1, KEYS_AT_ONCE // (2 * symbols * (length + 1)))
                for at in range(0, len(same), step):
                    part, named = same.word.to_numpy()[at:at + step], same.named.to_numpy()[at:at + step]
                    codes = np.frombuffer("".join(part).encode("utf-32-le"), "<u4").reshape(len(part), length)
                    own, row, key = edit_keys(reduce_letters(codes, symbols), symbols)
                    yield pd.DataFrame({"key": (key if near else own).view(np.int64), name: named[row] if near else named})

    return words.select("word", F.col(name).alias("named")).mapInPandas(keys, f"key long, {name} string")


def _near_words(words: DataFrame, symbols: int) -> DataFrame:
    """(word, other, other_n) for all pairs of words that are one edit apart, in both directions.

    Spark takes the keys for as small as the file of words they are made from, though there are about a
    hundred for each word. Merge joins keep it from sending them all through the driver.
    """
    other = _keys(words, symbols, near=False).withColumnRenamed("word", "other").join(
        words.select(F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge"), "other")
    is_long = F.length("word") > LONG_WORD
    short = _keys(words.where(~is_long), symbols, near=True).hint("merge").join(other, "key")
    long = words.where(is_long).select("word", F.sha2("word", 256).alias("digest"))
    long = _keys(long, symbols, near=True, name="digest").hint("merge").join(other, "key").join(long.hint("merge"), "digest")
    columns = "word", "other", "other_n"
    return short.select(*columns).union(long.select(*columns)).where(F.levenshtein("word", "other", 1) == 1)


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that following ``form`` from word to word leads to.

    Each round doubles the steps taken. Every step leads to a commoner word, so chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further.hint("merge"), "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, ratio: float = 5, symbols: int = SYMBOLS) -> DataFrame:
    """One row per word of ``words`` (distinct ``word`` with count ``n``): ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Two words are near if one inserted, deleted or replaced code point turns one into the other.
    Letters are hashed to a few symbols, and each word is looked up by every string within one edit of
    its reduced form: an edit changes at most one symbol, so no near word is missed. The few words found
    are then compared as they are written. ``form`` is the commonest near word (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, and ``root`` the end of the chain
    of forms, or the word itself.

    Words without near words, the empty word included, have ``n_near`` 0. NULL words and counts are
    left out; an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, so that forms lead to commoner words only")
    words = stored(words.select("word", "n").dropna(), "words")
    best = _near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    judged = words.join(best, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) as n_near", "best.other as best", "-best.col1 as best_n")
    common = F.col("best_n") >= ratio * F.col("n")
    judged = stored(judged.select("word", "n", "n_near", F.when(common, F.col("best")).alias("form"),
                                  F.when(common, F.col("best_n")).alias("form_n")), "forms")
    roots = _follow(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

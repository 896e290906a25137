"""Quality classifier by co-training: one view of a document's text, one of its metadata."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from beaconlake.llm.common import limit_batches, stored

SAMPLE_ROWS = 8000  # labelled documents used; all others take part without label
VOCABULARY = 256
SIGNIFICANT = 15.0  # chi-square of the words that the content view may use
LAYOUT = 10  # figures on the make-up of a text
SLOTS = (32, 160, 32)  # features for languages and sources, by hash, and for length classes
PENALTY = 0.1  # on the squared weights
ROUNDS, STEPS = 3, 2  # rounds of co-training, and steps of the fit in each
CONFIDENT = 3.5  # log-odds from which a view labels a document for the other (97 %)
EVIDENCE = 1.0  # by how much these must differ from the log-odds of any document
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_UPPER, _DIGITS = bytes(range(65, 91)), b"0123456789"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_CLAUSE = b".,"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def _layout(text: bytes, words: list[bytes], different: int) -> list[float]:
    """Length and make-up of a text, each about between 0 and 5."""
    size, lines = max(1, len(text)), text.split(b"\n")
    share = [10 * (len(text) - len(text.translate(None, chars))) / size for chars in (_UPPER, _DIGITS, _SYMBOLS, _CLAUSE)]
    return [np.log1p(size) / 3, np.log1p(len(lines)) / 2, *(min(5, s) for s in share), min(5, size / (len(words) + 1) / 4),
            3 * different / (len(words) + 1), 3 * different / (len(words) + 1) ** 0.8, 3 * len(set(lines)) / len(lines)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _ridge(size: int, penalty: float = PENALTY) -> np.ndarray:
    return np.append(np.full(size - 1, penalty), 1e-6)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column of ``x`` is constant."""
    w, ridge = np.zeros(x.shape[1]), _ridge(x.shape[1], penalty)
    for _ in range(steps):
        slope, curve = _terms(x, y, w)
        w -= np.linalg.solve(curve + np.diag(ridge), slope + ridge * w)
    return w


def _views(rows: pd.DataFrame, vocabulary: int) -> list[np.ndarray]:
    """The features of both views, a row for each document and a constant last."""
    n = len(rows)
    content, metadata = np.zeros((n, vocabulary + LAYOUT + 1)), np.zeros((n, sum(SLOTS) + 1))
    content[:, -1] = metadata[:, -1] = 1
    if n:
        content[np.repeat(np.arange(n), [len(own) for own in rows.words]), np.concatenate(rows.words.tolist()).astype(int)] = 1
        content[:, vocabulary:-1] = np.stack(rows.layout.tolist())
        metadata[np.arange(n)[:, None], np.stack(rows.slots.tolist())] = 1
    return [content, metadata]


def _terms(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of a logistic regression's loss."""
    p = _sigmoid(x @ w)
    return x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x


def _confident_terms(others: DataFrame, vocabulary: int, teachers: list[np.ndarray], pupils: list[np.ndarray],
                     base: float) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each view: how many documents the other view is sure of, and their terms in this view's fit.

    Every task adds up its own documents, so that only sums of fixed size are shuffled.
    """
    sizes = [len(w) for w in pupils]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [[0, np.zeros(n), np.zeros((n, n))] for n in sizes]
        for frame in frames:
            for first in range(0, len(frame), 4096):
                views = _views(frame.iloc[first: first + 4096], vocabulary)
                for i, total in enumerate(sums):
                    by_other = views[1 - i] @ teachers[1 - i]
                    sure = (np.abs(by_other) >= CONFIDENT) & (np.abs(by_other - base) >= EVIDENCE)
                    if sure.any():
                        slope, curve = _terms(views[i][sure], (by_other[sure] > 0).astype(float), pupils[i])
                        total[0] += sure.sum()
                        total[1] += slope
                        total[2] += curve
        values = np.concatenate([np.concatenate([[n], slope, curve.ravel()]) for n, slope, curve in sums])
        place = np.flatnonzero(values)
        yield pd.DataFrame({"place": place, "value": values[place]})

    rows = others.mapInPandas(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    values = np.zeros(sum(1 + n + n * n for n in sizes))
    values[rows.place.to_numpy(int)] = rows.value
    result = []
    for n in sizes:
        own, values = values[: 1 + n + n * n], values[1 + n + n * n:]
        result.append((int(own[0]), own[1: n + 1], own[n + 1:].reshape(n, n)))
    return result


def co_train(views: list[np.ndarray], y: np.ndarray, others: DataFrame, vocabulary: int) -> list[np.ndarray]:
    """One model per view, from labelled documents and all ``others``.

    In each round every model labels those of the others that it is sure of, for the other view's model.
    Together these weigh no more than the labelled ones.
    """
    models = [fit_logistic(x, y) for x in views]
    share = np.clip(y.mean(), 0.001, 0.999)
    for _ in range(ROUNDS):
        teachers = [w.copy() for w in models]
        for _ in range(STEPS):
            for i, (n, slope, curve) in enumerate(_confident_terms(others, vocabulary, teachers, models, np.log(share / (1 - share)))):
                weight, ridge = min(1.0, len(y) / max(1, n)), _ridge(len(models[i]))
                own_slope, own_curve = _terms(views[i], y, models[i])
                models[i] = models[i] - np.linalg.solve(own_curve + weight * curve + np.diag(ridge),
                                                        own_slope + weight * slope + ridge * models[i])
    return models


def _slots(lang: str | None, source: str | None, size: int) -> list[int]:
    """Places of a document's language, source and length class among the features of the metadata view."""
    return [zlib.crc32((lang or "").encode()) % SLOTS[0], SLOTS[0] + zlib.crc32((source or "").encode()) % SLOTS[1],
            SLOTS[0] + SLOTS[1] + min(SLOTS[2] - 1, size.bit_length())]


@dataclass
class QualityModel:
    """Weights of both views, and how their scores are combined."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    content: np.ndarray | None = None
    metadata: np.ndarray | None = None
    combine: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 20.0]))

    def features(self, texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        """``words`` of the vocabulary, ``layout`` and metadata ``slots`` of each document."""
        rows = []
        for text, lang, source in zip(texts, langs, sources, strict=True):
            text = text or b""
            words = _words(text)
            different = set(words)
            rows.append((sorted(self.vocabulary[w] for w in different & self.vocabulary.keys()), _layout(text, words, len(different)),
                         _slots(lang, source, len(text))))
        return pd.DataFrame(rows, columns=["words", "layout", "slots"])

    def score(self, texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        """Chance that each document is good: by both views, by its content, by its metadata."""
        by_view = np.zeros((len(texts), 2))
        if self.content is not None:
            views = _views(self.features(texts, langs, sources), len(self.vocabulary))
            by_view = np.column_stack([x @ w for x, w in zip(views, (self.content, self.metadata), strict=True)])
        both = by_view @ self.combine[:2] + self.combine[2]
        return pd.DataFrame(_sigmoid(np.column_stack([both, by_view])), columns=["score", "content_score", "metadata_score"])


def _labelled(labels: DataFrame) -> DataFrame:
    """(doc_id, y) of the labelled documents; y is 1 for good ones. If labels of one document differ, the bad one counts."""
    good = F.when(F.coalesce("quality", "toxic").isNotNull(), F.when(F.expr("quality = 0 or toxic = 1"), 0.0).otherwise(1.0))
    return labels.groupBy("doc_id").agg(F.min(good).alias("y")).where("doc_id is not null and y is not null")


def _sample(docs: DataFrame, labelled: DataFrame, rows: int, seed: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang", "source")
    return stored(texts.join(F.broadcast(chosen), "doc_id").drop("doc_id"), "sample")


def _vocabulary(sample: DataFrame, size: int) -> list[bytes]:
    """The words that most clearly mark bad documents, by the chi-square measure."""

    @pandas_udf("array<binary>")
    def different(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(_words(t or b""))) for t in texts])

    total, good = sample.where("y is not null").agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    counts = (sample.where("y is not null").select(F.explode(different("text")).alias("word"), "y")
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("y").alias("good")).where("n >= 5"))
    share = good / max(1, total)
    off = F.pow(F.col("good") - F.col("n") * F.lit(share), F.lit(2)) / (F.col("n") * F.lit(max(1e-9, share * (1 - share))))
    counts = counts.where(F.col("good") < F.col("n") * F.lit(share))  # a short text isn't bad for lack of common words
    best = counts.withColumn("off", off).where(F.col("off") >= SIGNIFICANT).orderBy(F.desc("off"), "word").limit(size)
    return [bytes(r.word) for r in best.collect()]


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> QualityModel:
    """Fits the classifier on at most ``sample_rows`` labelled documents and all unlabelled ones.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good if its quality isn't 0 and it isn't
    toxic. The content view has words that mark bad documents and the make-up of the text, the metadata view
    language, source and length. A fifth of the labelled rows is kept from both views and used to weigh them
    against each other. Without labels of both kinds the model takes every document for good.
    """
    limit_batches(docs.sparkSession)
    labelled = _labelled(labels)
    sample = _sample(docs, labelled, sample_rows, seed)
    model = QualityModel(vocabulary={w: i for i, w in enumerate(_vocabulary(sample, VOCABULARY))})
    features = pandas_udf(model.features, "struct<words: array<int>, layout: array<double>, slots: array<int>>")
    rows = sample.select("y", features("text", "lang", "source").alias("f")).select("y", "f.*").toPandas()
    y = rows.y.to_numpy(float)
    held = np.random.default_rng(seed).random(len(y)) < 0.2
    if len(y) < 20 or len(np.unique(y[~held])) < 2:
        return model
    # Marked as not repeatable so that the texts aren't shuffled for the join, only their features.
    own = features.asNondeterministic()(F.col("text").cast("binary"), "lang", "source")
    others = stored(docs.select("doc_id", own.alias("f")).join(labelled, "doc_id", "left_anti").select("f.*"), "features")
    views = _views(rows, len(model.vocabulary))
    model.content, model.metadata = co_train([x[~held] for x in views], y[~held], others, len(model.vocabulary))
    scores = np.column_stack([x[held] @ w for x, w in zip(views, (model.content, model.metadata), strict=True)] + [np.ones(held.sum())])
    model.combine = fit_logistic(scores, y[held])
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> Column:
    """A column for ``docs``: struct of ``score``, ``content_score`` and ``metadata_score``, each from 0 to 1."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        return shared.value.score(texts, langs, sources)

    score = pandas_udf(score, "struct<score: double, content_score: double, metadata_score: double>")
    return score(F.col("text").cast("binary"), F.col("lang"), F.col("source"))


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, the three scores and ``keep`` (score at least ``threshold``).

    NULL texts are scored as empty ones; NULL languages and sources count as a value of their own.
    Repeated rows stay. An empty table gives no rows.
    """
    scored = docs.select("doc_id", quality_scores(docs, train_quality(docs, labels)).alias("q")).select("doc_id", "q.*")
    return scored.withColumn("keep", F.col("score") >= threshold)

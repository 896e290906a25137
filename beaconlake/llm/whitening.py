"""Whitening of embeddings: projections on the main components of all vectors, each with variance one."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.common import limit_batches

_USABLE = "size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
_LARGEST = 2.0**61
_LONG = 2**63
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _grid(vectors: pd.Series, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(scale * entry)``."""
    x = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)
    return np.clip(x, -_LARGEST, _LARGEST).astype(np.int64)


def _roomy(x: np.ndarray, power: int, terms: int) -> np.ndarray:
    """``x``, as Python's unbounded numbers where a sum of ``terms`` powers might not fit into 64 bits."""
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    return x if largest**power * terms < _LONG else x.astype(object)


def _total(vectors: DataFrame, scale: int, places: int, sums) -> list[int]:
    """The sum over all vectors of ``sums(rows)``, a list of ``places`` whole numbers; exact at any size.

    Each task adds up its own vectors and sends one row for each place.
    """

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(places, object)
        for frame in frames:
            if len(frame):
                total += sums(_grid(frame.v, scale)).astype(object)
        yield pd.DataFrame({"place": np.arange(places, dtype=np.int32), "total": [Decimal(int(t)) for t in total]})

    rows = vectors.select("v").mapInPandas(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total")).collect()
    return [int(total) for _, total in sorted(rows)]


def _pair_squares(d: np.ndarray) -> np.ndarray:
    """Sums of the squares of each dimension i, followed by those of its sums with each later dimension."""
    d, found = _roomy(d, 2, 4 * len(d)), []
    for i in range(d.shape[1]):
        both = d[:, i:] + d[:, i:i + 1]
        both[:, 0] = d[:, i]
        found.append((both * both).sum(0))
    return np.concatenate(found)


def covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from variances alone, each entry rounded once.

    ``squares`` are those of :func:`_pair_squares` over all ``n`` vectors, whose entries were centred up
    to sums ``rest``. As var(a + b) = var(a) + var(b) + 2 cov(a, b), the variances of the dimensions
    and of their pairwise sums give every covariance.
    """
    dim = len(rest)
    place = lambda i, j: i * dim - i * (i - 1) // 2 + j - i
    own = [n * squares[place(i, i)] - rest[i] ** 2 for i in range(dim)]  # variances times n * n
    out = np.empty((dim, dim))
    for i in range(dim):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, dim):
            out[i, j] = out[j, i] = (n * squares[place(i, j)] - (rest[i] + rest[j]) ** 2 - own[i] - own[j]) / (2 * n**2)
    return out


def _identity_error(vectors: DataFrame, project, n: int, size: int) -> float:
    """How far the covariance matrix of the whitened vectors is from the identity, at its worst entry."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size))
        for frame in frames:
            if len(frame):
                w = project(frame.v)[1]
                total += np.vstack([w.T @ w, w.sum(0)])
        yield pd.DataFrame({"place": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

    rows = vectors.select("v").mapInPandas(add, "place int, total double").groupBy("place").agg(F.sum("total")).collect()
    total = np.array([t for _, t in sorted(rows)]).reshape(size + 1, size) / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component: its whitened coordinate, with figures on the fit.

    Entries are first put on a grid of 1 / ``scale``, so that all sums are exact and the fit doesn't
    depend on how the rows are spread. The covariance matrix over all vectors comes from sums of squares
    of each dimension and each pair of dimensions. ``whitened`` is the centred vector projected on the
    component's unit eigenvector, over the square root of its eigenvalue; components are numbered from 1
    by falling eigenvalue. Also given: ``n`` vectors of the fit, ``deviation`` (squared distance from
    the mean on the grid, times n * n; NULL beyond 64 bits), ``explained`` (the component's share of
    the variance), and ``identity_error`` (largest error of the covariance of all ``whitened``).

    Vectors that are NULL, empty or hold NULL or non-finite entries are left out, and so are those whose
    length isn't the commonest one (ties: the greatest). Entries beyond 2**61 on the grid count as that.
    Along a component without variance, as where all vectors are equal, ``whitened`` is NULL. An
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    limit_batches(spark)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("v")).where(_USABLE)
    lengths = rows.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n"))
    dim, n = lengths.orderBy(F.desc("n"), F.desc("dim")).first() or (0, 0)
    if not n:
        return spark.createDataFrame([], SCHEMA)
    rows = rows.where(F.size("v") == dim)

    sums = _total(rows, scale, dim, lambda x: _roomy(x, 1, len(x)).sum(0))
    middle, rest = np.array([s // n for s in sums]), [s % n for s in sums]
    squares = _total(rows, scale, dim * (dim + 1) // 2, lambda x: _pair_squares(x - middle))
    matrix = covariance(n, rest, squares)
    values, axes = np.linalg.eigh(matrix)
    trace, size = float(np.trace(matrix)), min(components, dim)
    values, axes = values[::-1][:size], axes[:, ::-1][:, :size]
    size_used = int((values > trace * dim * np.finfo(float).eps).sum())
    onto = axes[:, :size_used] / np.sqrt(values[:size_used])

    def project(v: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        d = _grid(v, scale) - middle
        return d, (d - np.array(rest) / n) @ onto

    def deviations(d: np.ndarray) -> list[int | None]:
        largest = n * (max(int(d.max()), -int(d.min())) + 1)
        off = (d if largest**2 * dim < _LONG else d.astype(object)) * n - np.array(rest)
        return [int(t) if t < _LONG else None for t in (off * off).sum(1)]

    def output(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                d, w = project(frame.v)
                yield pd.DataFrame({"vec_id": frame.vec_id, "deviation": pd.array(deviations(d), "Int64"), "w": list(w)})

    error = _identity_error(rows, project, n, size_used) if size_used else 0.0
    explained = F.array(*[F.lit(float(e) / trace if trace else None).cast("double") for e in np.maximum(values, 0)])
    id_type = rows.schema["vec_id"].dataType.simpleString()
    return (rows.mapInPandas(output, f"vec_id {id_type}, deviation long, w array<double>")
            .select("*", F.posexplode(explained).alias("at", "explained"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("w", F.col("at")).alias("whitened"), "explained", F.lit(error).alias("identity_error")))

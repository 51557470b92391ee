"""Whitens embeddings with exact covariances, from variances alone.

Entries become whole numbers (64 steps to a unit), so that all sums are exact and do not depend on how
rows are spread over tasks. The covariance of two dimensions follows from variances by polarisation:

    2 cov(i, j) = var(i + j) - var(i) - var(j)

So each task only adds up squared centred values, for every dimension and for every sum of two
dimensions. The sums that reach the driver depend on the number of dimensions, not of rows. The
covariance matrix built from them is decomposed there, and every vector is projected on its components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Steps of a unit, and the offset that makes common values positive.
STEPS, OFFSET = 64, 1_000_000
#: Components returned for each vector, at most.
COMPONENTS = 32
#: Entries whose whole number would lie beyond this take no part: sums of squares must fit a 38-digit decimal.
LARGEST = float(1 << 42)
#: Vectors handled at a time within a task.
_ROWS = 512


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors fitted on, exact ``sums`` of each dimension, the ``covariance`` of whole-number entries,
    its largest ``eigenvalues`` with unit eigenvectors in ``components`` (one a column), and its ``trace``."""

    n: int
    sums: tuple[int, ...]
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float


def usable(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not empty and has only finite entries, none too large, and the most common length."""
    small = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST / STEPS, F.lit(False)))
    sound = table.where((F.size(vector) > 0) & small)
    length = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size(vector) == length["length"]) if length else sound


def _whole(column: pa.Array) -> np.ndarray:
    """Entries as whole numbers, a row for each vector."""
    values = np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)
    return np.floor(STEPS * values).astype(np.int64) + OFFSET


def _exact_sums(table: DataFrame, vector: str, add: Callable[[np.ndarray], list[int]]) -> list[int]:
    """Adds exact sums of blocks of vectors up over all tasks, position by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                found = add(_whole(batch.column(0).slice(start, _ROWS)))
                total = found if total is None else [a + b for a, b in zip(total, found, strict=True)]
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([str(t) for t in total])], names=["position", "total"]
            )

    sums = table.select(vector).mapInArrow(run, "position int, total string")
    found = sums.groupBy("position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r.total) for r in sorted(found, key=lambda r: r.position)]


def _squares(rows: np.ndarray) -> list[int]:
    """Exact sum of squares of each line of whole numbers."""
    if int(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] < 1 << 62:
        return np.einsum("dn,dn->d", rows, rows).tolist()
    return [sum(v * v for v in row) for row in rows.tolist()]


def fit_whitening(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fits on all rows of ``vectors``, which are :func:`usable`; None for an empty table."""
    first = _exact_sums(vectors, vector, lambda x: [len(x), *_column_sums(x)])
    if not first:
        return None
    n, sums = first[0], first[1:]
    # Centred on the whole number next to the mean; the exact rest is taken off the sums afterwards.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    d = len(sums)

    def squared(x: np.ndarray) -> list[int]:
        y = np.ascontiguousarray((x - centre).T)
        found = _squares(y)
        for i in range(d - 1):
            found += _squares(y[i + 1 :] + y[i])
        return found

    squares = _exact_sums(vectors, vector, squared)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    # n * n times each variance, as a whole number.
    single = [n * q - r * r for q, r in zip(squares, rest, strict=False)]
    covariance = np.diag([v / n**2 for v in single])
    pair = iter(squares[d:])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * next(pair) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    largest = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, tuple(sums), covariance, values[largest], axes[:, largest], sum(single) / n**2)


def _column_sums(x: np.ndarray) -> list[int]:
    if int(np.abs(x).max(initial=0)) * len(x) < 1 << 62:
        return x.sum(axis=0).tolist()
    return [sum(column) for column in x.T.tolist()]


def whiten(vectors: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """Replaces ``vector`` by ``whitened`` (its whitened value on each component; null on one without variance)
    and ``deviation`` (exact sum of (n x - S)^2 over the dimensions; null beyond a long)."""
    kept = [f for f in vectors.schema if f.name not in (vector, "whitened", "deviation")]
    n, names = fitted.n, [f.name for f in kept]
    sums = np.array([s % n for s in fitted.sums], np.int64)
    whole = np.array([s // n for s in fitted.sums], np.int64)
    flat = fitted.eigenvalues <= len(fitted.sums) * np.finfo(float).eps * max(fitted.trace, 1e-300)
    scaled = fitted.components / np.sqrt(np.where(flat, 1.0, fitted.eigenvalues))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                centred = _whole(part.column(vector)) - whole  # x - S/n is this less sums/n
                projected = (centred - sums / n) @ scaled
                projected[:, flat] = np.nan
                if (int(np.abs(centred).max()) + 1) ** 2 * n**2 * len(whole) < 1 << 62:
                    deviation = ((n * centred - sums) ** 2).sum(axis=1).tolist()
                else:
                    exact = [sum((n * c - s) ** 2 for c, s in zip(row, sums.tolist(), strict=True)) for row in centred.tolist()]
                    deviation = [e if e < 1 << 63 else None for e in exact]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(projected) + 1) * projected.shape[1], pa.int32()), pa.array(projected.ravel(), from_pandas=True)
                )
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names), lists, pa.array(deviation, pa.int64())], names=[*names, "whitened", "deviation"]
                )

    schema = vectors.select(*names).schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.LongType())
    return vectors.select(*names, vector).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured on all of them.

    Components without variance are left out."""
    k = len(fitted.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            if batch.num_rows:
                rows = np.asarray(batch.column(0).flatten().fill_null(0.0)).reshape(batch.num_rows, -1)
                total[:-1] += rows.T @ rows
                total[-1] += rows.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["position", "total"])

    sums = whitened.select("whitened").mapInArrow(run, "position int, total double").groupBy("position").agg(F.sum("total").alias("total"))
    total = np.array([r.total for r in sorted(sums.collect(), key=lambda r: r.position)]).reshape(-1, k)
    mean = total[-1] / fitted.n
    covariance = total[:-1] / fitted.n - np.outer(mean, mean)
    varied = np.diag(covariance) > 0
    return float(np.abs(covariance - np.eye(k))[np.ix_(varied, varied)].max(initial=0.0))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the components that explain most of their variance, one row for each.

    Vectors that are null or empty, hold null, non-finite or enormous entries (2^36 and more), or have not
    the most common length take no part. Repeated rows count each time. An empty table gives an empty one.
    On components without variance, where all vectors are alike, ``whitened`` is null.
    """
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    fitted = fit_whitening(vectors, "embedding")
    if fitted is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    whitened = whiten(vectors, "embedding", fitted)
    error = identity_error(whitened, fitted)
    explained = F.array(*[F.lit(float(max(e, 0.0) / fitted.trace) if fitted.trace else 0.0) for e in fitted.eigenvalues])
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

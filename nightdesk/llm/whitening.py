"""Whiten embeddings: their leading principal components, each scaled to variance 1.

Sums and the centred covariance come from all tasks; only matrices as large as a vector is long reach the
driver.  There the covariance is brought to tridiagonal form by Householder reflections, its leading
eigenvalues are found by bisection on Sturm counts, and the components by inverse iteration, which keeps
those of close eigenvalues at right angles.  Every row is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.tables import read_table, stored

#: Components whose variance is below this share of the largest count as none: they hold rounding errors alone.
LEAST_VARIANCE = 1e-11
#: Eigenvalues nearer than this share of the largest are one cluster.
CLUSTER = 1e-3


class Whitening(NamedTuple):
    """What was learnt: number of vectors, sums for each dimension, components by row, variances, their total."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def stepped(rows: DataFrame, vector: str, steps: int = 256) -> DataFrame:
    """Usable rows with their vector as whole numbers of steps of 1/``steps``, so that sums are exact.

    Rows go whose vector is null, holds a null or non-finite entry, or has another length than most (the
    greater length if two are equally common).
    """
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & ~bad)
    length = usable.groupBy(F.size(vector).alias("d")).count().agg(F.max_by("d", F.struct("count", "d"))).first()[0]
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
    return usable.where(F.size(vector) == F.lit(length)).withColumn(vector, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(vectors: DataFrame, kind: str, part) -> np.ndarray:
    """The sum over all tasks of the matrix that ``part`` makes of each batch of vectors, row by row.

    Tasks add up their own batches first; equal rows of their matrices then meet in one place each.
    """
    schema = f"row int, entries array<{kind}>"

    def rows_of(total: dict) -> Iterator[pa.RecordBatch]:
        if total:
            entries = pa.array(list(total.values()))
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), entries], ["row", "entries"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)))
        yield from rows_of({} if np.isscalar(total) else dict(enumerate(total)))

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for batch in batches:
            for row, entries in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if batch.num_rows else ()):
                total[row] = total.get(row, 0) + entries
        yield from rows_of(total)

    rows = vectors.mapInArrow(partial, schema).repartition("row").mapInArrow(combined, schema).collect()
    return np.array([r["entries"] for r in sorted(rows)])


def moments(vectors: DataFrame, kind: str = "bigint") -> tuple[int, np.ndarray]:
    """Number of vectors and their sum; ``vectors`` has one column."""
    sums = _added(vectors, kind, lambda x: np.hstack([[len(x)], x.sum(axis=0)])[None, :])
    return (int(sums[0, 0]), sums[0, 1:]) if len(sums) else (0, np.zeros(0))


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n``; entries are centred before they are multiplied."""
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    return _added(vectors, "double", products) / n


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a symmetric matrix after Householder reflections, and their unit normals."""
    a, normals = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(v), v[0])
        v[0] += length
        v /= np.linalg.norm(v) or 1.0
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = -length
        normals.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues of a tridiagonal matrix in falling order, to the last bit that bisection can tell."""
    radius = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    reach = np.abs(diagonal).max() + radius.max()
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * reach
    wanted = len(diagonal) - np.arange(count)  # an eigenvalue lies below x if so many do
    low, high = np.full(count, -reach), np.full(count, reach * (1 + 1e-12) + tiny)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below, q = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.append(0, beside)):
            q = d - middle - e * e / q
            q = np.where(np.abs(q) < tiny, -tiny, q)
            below += q < 0
        enough = below >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, beside, normals = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(matrix)))
    size = np.abs(values).max() or 1.0
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    rng, found = np.random.default_rng(1), []
    for k, value in enumerate(values):
        near = [z for z, other in zip(found, values) if abs(other - value) <= CLUSTER * size]
        # A shift just beside the eigenvalue keeps the system solvable.
        shifted = band - (value + (k + 1) * 4 * np.finfo(float).eps * size) * np.eye(len(band))
        z = rng.standard_normal(len(band))
        for _ in range(5):
            z = np.linalg.solve(shifted, z / np.linalg.norm(z))
            for _ in range(2):
                for other in near:
                    z -= (other @ z) * other
        found.append(z / np.linalg.norm(z))
    vectors = np.array(found)
    for k in reversed(range(len(normals))):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ normals[k], normals[k])
    return values, vectors


def fit_whitening(vectors: DataFrame, count: int = 4) -> Whitening | None:
    """Learn up to ``count`` components from a one-column table of equally long whole vectors; None without variance."""
    n, sums = moments(vectors)
    if not n or not len(sums):
        return None
    spread = covariance(vectors, n, sums)
    values, components = leading_components(spread, count)
    kept = values > LEAST_VARIANCE * values.max()
    if values.max() <= 0:
        return None
    return Whitening(n, sums, components[kept], values[kept], float(np.trace(spread)))


def projected(rows: DataFrame, model: Whitening, id_col: str, vector: str) -> DataFrame:
    """``(id, deviation, whitened)`` for each row: its whitened coordinates, one for each component.

    ``deviation`` is its squared distance from the mean times n squared, a whole number; an OverflowError tells
    if that does not fit a long.  The model travels with the tasks: its size depends on the vectors' length alone.
    """
    scaled = model.components / np.sqrt(model.variances)[:, None]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            if (((x - model.sums / model.n) * model.n) ** 2).sum(axis=1).max() > 9e18:
                raise OverflowError("deviations exceed 64 bits")
            deviation = ((model.n * x - model.sums) ** 2).sum(axis=1)
            whitened = (x - model.sums / model.n) @ scaled.T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation), pa.array(list(whitened))], [id_col, "deviation", "whitened"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(id_col, vector).mapInArrow(project, f"`{id_col}` {kind}, deviation bigint, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, at its worst entry."""
    whitened = projected(vectors.select(F.lit(0).alias("id"), F.col(vectors.columns[0]).alias("x")), model, "id", "x")
    n, sums = moments(whitened.select("whitened"), "double")
    return float(np.abs(covariance(whitened.select("whitened"), n, sums) - np.eye(len(sums))).max())


def whiten(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", count: int = 4) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    Columns: ``id_col``; ``component``; ``n``, the different vectors learnt from; ``deviation`` (see ``projected``);
    ``whitened``; ``explained``, the component's share of all variance; ``identity_error`` (see above).  Equal
    vectors count once in learning, so copies carry no weight, but each gets its rows; null ids are kept; other
    columns are ignored.  Tables without rows or without variance give an empty result.
    """
    whole = stepped(rows.select(id_col, vector), vector)
    fit = stored(whole.select(vector).distinct(), "distinct_vectors")
    model = fit_whitening(fit, count)
    kind = rows.schema[id_col].dataType.simpleString()
    if model is None:
        return rows.sparkSession.createDataFrame([], f"`{id_col}` {kind}, component int, n bigint, deviation bigint, "
                                                 "whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    each = projected(whole, model, id_col, vector).select(
        id_col, "deviation", F.posexplode("whitened").alias("at", "value"))
    return each.select(
        id_col, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(fit, model)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))

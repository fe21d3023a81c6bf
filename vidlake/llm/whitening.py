"""Whitened embeddings: uncorrelated components of variance 1, strongest first.

Spark sums the vectors, then the products of their centred entries.  The covariance matrix that comes out has a row for
each dimension, so the driver can solve it: Householder reflections make it tridiagonal, Sturm counts and bisection find
its largest eigenvalues, and inverse iteration their vectors.  Tasks then project every vector.

Entries are put on a whole-number grid first, which makes sums and deviations exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps
_LARGEST = 2.0**53


# ---- leading eigenvectors of a symmetric matrix ---------------------------------------------------
def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, and the reflections that lead to it."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror /= np.linalg.norm(mirror) or 1
        mirrors.append(mirror)
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix in falling order, by bisection on Sturm counts."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = _EPS * max(np.abs(low[0]), np.abs(high[0])) + np.finfo(float).tiny
    low, high, wanted = low - tiny, high + tiny, len(diagonal) - np.arange(count)
    while (high - low).max() > tiny:
        middle = (low + high) / 2
        if np.all((middle == low) | (middle == high)):
            break
        pivot, below = diagonal[0] - middle, np.zeros(count, int)
        for d, b in zip([*diagonal[1:], 0.0], [*beside**2, 0.0]):
            pivot = np.where(np.abs(pivot) < tiny * _EPS, -tiny * _EPS, pivot)
            below += pivot < 0
            pivot = d - middle - b / pivot
        enough = below >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)
    return (low + high) / 2


def _solve(diagonal: list[float], beside: list[float], right: list[float], tiny: float) -> np.ndarray:
    """x of (tridiagonal matrix) x = right, by elimination with row exchanges."""
    n = len(diagonal)
    upper, above, rows, y = [*beside, 0.0], [0.0] * n, [*diagonal], [*right]
    for i in range(n - 1):
        below, here, after = beside[i], rows[i + 1], upper[i + 1]
        if abs(below) > abs(rows[i]):
            factor = rows[i] / below
            rows[i], rows[i + 1] = below, upper[i] - factor * here
            upper[i], above[i], upper[i + 1] = here, after, -factor * after
            y[i], y[i + 1] = y[i + 1], y[i] - factor * y[i + 1]
        else:
            rows[i] = rows[i] if abs(rows[i]) > tiny else tiny
            factor = below / rows[i]
            rows[i + 1] = here - factor * upper[i]
            y[i + 1] -= factor * y[i]
    rows[-1] = rows[-1] if abs(rows[-1]) > tiny else tiny
    x = [0.0] * (n + 2)
    for i in reversed(range(n)):
        x[i] = (y[i] - upper[i] * x[i + 1] - above[i] * x[i + 2]) / rows[i]
    return np.array(x[:n])


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order, and their unit vectors as rows.

    Vectors of nearly equal eigenvalues are kept at right angles while they are found.
    """
    size = np.abs(matrix).max(initial=0) or 1
    diagonal, beside, mirrors = tridiagonal(matrix / size)
    values, found, r, cluster = largest_eigenvalues(diagonal, beside, count), [], np.random.default_rng(0), 0
    for n, value in enumerate(values):
        if n and values[n - 1] - value > 1e-3:
            cluster = n
        x, near = r.normal(size=len(diagonal)), np.array(found[cluster:]).reshape(-1, len(diagonal))
        for _ in range(5):
            x = _solve((diagonal - value).tolist(), beside.tolist(), (x / np.linalg.norm(x)).tolist(), _EPS)
            for _ in range(2):
                x -= near.T @ (near @ x)
            x /= np.linalg.norm(x)
        found.append(x)
    vectors = np.array(found).reshape(count, len(diagonal))
    for k, mirror in reversed([*enumerate(mirrors)]):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ mirror, mirror)
    return values * size, vectors


# ---- sums over all vectors -----------------------------------------------------------------------
def on_grid(vector: Column, scale: int, shift: int) -> Column:
    """Entries as floor(scale * x) + shift; null for vectors that are null, empty or hold a null, non-finite or huge entry."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False)) & ~F.isnan(x))
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exactly: as Python's own whole numbers where 64 bits could overflow."""
    reach = n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0))
    return n * x - sums.astype(np.int64) if reach < 2**62 else n * x.astype(object) - sums


def _products(vectors: DataFrame, width: int, place, size: int) -> np.ndarray:
    """Sum over all rows of p p', where ``place`` turns a block of vectors into a row p for each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            p = place(_matrix(batch.column(0), width))
            total += p.T @ p
        yield pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array([*total], pa.list_(pa.float64()))], ["row", "entries"])

    rows = vectors.select("x").mapInArrow(add, "row int, entries array<double>").select("row", F.posexplode("entries").alias("col", "entry"))
    total = np.zeros((size, size))
    for r in rows.groupBy("row", "col").agg(F.sum("entry").alias("entry")).collect():
        total[r.row, r.col] = r.entry
    return (total + total.T) / 2


def whiten(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(key, n, deviation, whitened, explained, identity_error) for each row with a usable vector.

    An entry c counts as x = floor(scale * c) + shift.  ``whitened`` holds up to ``components`` entries, strongest component
    first; ``explained`` their shares of the total variance.  ``n`` is the number of vectors, and ``deviation`` a vector's
    squared distance from their mean, times n squared, as a whole number.  ``identity_error`` is the largest difference
    between the covariance of all whitened vectors and the identity.

    Left out are vectors that are null, empty or hold a null, non-finite or huge entry (2**53 / scale), and vectors whose
    length isn't the table's most frequent one (the longer of two).  Null and repeated keys keep their rows.  Directions in
    which the vectors don't differ have no component, so equal vectors get empty arrays.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    usable = vectors.select(F.col(key).alias("own"), on_grid(F.col(vector), scale, shift).alias("x")).where("x is not null")
    length = usable.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width, n = (length.width, length.n) if length else (0, 0)
    usable = usable.where(F.size("x") == width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            exact = x if np.abs(x).max(initial=0) * float(len(x)) < 2**62 else x.astype(object)
            yield pa.record_batch([pa.array(np.arange(width, dtype=np.int32)), pa.array([str(s) for s in exact.sum(axis=0)], pa.string())], ["at", "sum"])

    sums, wide = np.zeros(width, object), "decimal(38,0)"
    for r in usable.select("x").mapInArrow(add, "at int, sum string").groupBy("at").agg(F.sum(F.col("sum").cast(wide)).cast("string").alias("sum")).collect():
        sums[r.at] = int(r.sum)
    centred = lambda x: _deviations(x, n, sums).astype(float) / n
    covariance = _products(usable, width, centred, width) / max(n, 1)
    values, directions = leading_eigenvectors(covariance, min(components, width)) if width else (np.zeros(0), np.zeros((0, 0)))
    varies = values > max(values.max(initial=0), 1e-300) * width * _EPS * 8
    values, directions = values[varies], directions[varies]
    projection = directions.T / np.sqrt(values) if len(values) else np.zeros((width, 0))
    error = np.abs(_products(usable, width, lambda x: centred(x) @ projection, len(values)) / max(n, 1) - np.eye(len(values))).max(initial=0)
    explained = (values / (np.trace(covariance) or 1)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _deviations(_matrix(batch.column(1), width), n, sums)
            exact = apart if float(np.abs(apart).max(initial=0)) ** 2 * width < 2**62 else apart.astype(object)
            white = pa.array([*(apart.astype(float) / n @ projection)], pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), pa.array([str(d) for d in (exact**2).sum(axis=1)], pa.string()), white], ["own", "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return usable.mapInArrow(project, f"own {kind}, deviation string, whitened array<double>").select(
        F.col("own").alias(key),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast(wide).alias("deviation"),
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )

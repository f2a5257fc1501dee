"""Whitening of embeddings: project them on their leading principal components, each scaled to variance one.

The covariance is added up by the tasks from centred vectors.  It is small (dimensions squared), so its
leading eigenvectors are found in one place: Householder reflections make it tridiagonal, bisection on
Sturm counts finds the eigenvalues, and inverse iteration finds the vectors, kept orthogonal where
eigenvalues lie close together.  All tasks then project their vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.llm.arrays import is_finite_list, lists, matrix, sum_cells, whole_numbers
from citeweave.operators.frames import RoundStore

SCALE, SHIFT = 1024, 100_000
BOUND = 2**30             # larger components count as this
SMALLEST = 1e-12          # components with less than this share of the variance are rounding noise
_TINY = np.finfo(float).tiny


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and Q of the tridiagonal matrix Q'AQ, by Householder reflections."""
    a, q = a.astype(float).copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value of ``at``: the negative terms of the Sturm sequence."""
    pivot, below = np.ones(len(at)), np.zeros(len(at), int)
    floor = np.finfo(float).eps * (np.abs(off).max(initial=0) + _TINY)
    for d, e in zip(diagonal, [0.0, *off]):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < floor, -floor, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, by bisection to the last bit."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max()) + _TINY
    rank = len(diagonal) - 1 - np.arange(count)         # eigenvalues below the one looked for
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        over = count_below(diagonal, off, middle) > rank
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = b by elimination with row exchanges; zero pivots count as tiny ones."""
    n, tiny = len(diagonal), np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + _TINY
    rows = np.zeros((n, 3))                             # the pivot and the two places right of it
    rows[:, 0], rows[:-1, 1] = diagonal - shift, off
    b = b.copy()
    for k in range(n - 1):
        below = np.array([off[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            b[k], b[k + 1] = b[k + 1], b[k]
        if rows[k, 0] == 0:
            rows[k, 0] = tiny
        factor = below[0] / rows[k, 0]
        rows[k + 1, :2] = below[1:] - factor * rows[k, 1:]
        b[k + 1] -= factor * b[k]
    x = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        x[k] = (b[k] - rows[k, 1] * x[k + 1] - rows[k, 2] * x[k + 2]) / (rows[k, 0] or tiny)
    return x[:n]


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit eigenvectors as rows.

    A vector's sign is such that its largest entry is positive.  Eigenvalues closer than a thousandth
    of the matrix's size form a cluster, whose vectors are made orthogonal in every step.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    scale, found = np.abs(values).max(initial=0), np.zeros((len(values), len(diagonal)))
    start = np.random.default_rng(0).normal(size=found.shape)
    for i, value in enumerate(values):
        cluster = i
        while cluster and values[cluster - 1] - values[cluster] < 1e-3 * scale:
            cluster -= 1
        x = start[i]
        for _ in range(5):
            x = _solve(diagonal, off, value, x)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= found[cluster:i].T @ (found[cluster:i] @ x)
            x /= np.linalg.norm(x)
        found[i] = x
    vectors = found @ q.T
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return values, vectors * signs[:, None]


def _total(rows: DataFrame, column: str, width: int, kind: type, measure, cell: str = "double") -> np.ndarray:
    """Add up ``measure(matrix)`` over all of a column's batches: in each task first, then over the tasks."""

    def run(batches):
        total = sum(measure(matrix(batch, column, width, kind)) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([lists(total.reshape(1, -1), pa.from_numpy_dtype(total.dtype))], names=["cells"])

    parts = rows.select(column).mapInArrow(run, f"cells array<{cell}>")
    cells = {row["cell"]: row["value"] for row in sum_cells(parts).collect()}      # as many as the measure has entries
    return np.array([cells[k] for k in range(len(cells))])


def _sums(x: np.ndarray) -> np.ndarray:
    return x.sum(axis=0)


def _covariance(rows: DataFrame, column: str, width: int, kind: type, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor n, from vectors that are centred before they are multiplied."""

    def products(x: np.ndarray) -> np.ndarray:
        y = (n * x - sums) / n if kind is np.int64 else x - sums / n
        return y.T @ y

    return _total(rows, column, width, kind, products).reshape(width, width) / n


def _project(sums: np.ndarray, n: int, weights: np.ndarray):
    """Every vector's exact distance from the mean and its whitened coordinates."""

    def run(batches):
        for batch in batches:
            y = n * matrix(batch, "x", len(sums)) - sums
            exact = y if float(np.abs(y).max(initial=0))**2 * len(sums) < 2**63 else y.astype(object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(map(str, (exact * exact).sum(axis=1).tolist()), pa.string()),
                 lists((y / n) @ weights.T, pa.float64())], names=["vec_id", "deviation", "whitened"])

    return run


def whiten_vectors(spark: SparkSession, vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten vectors (vec_id, embedding) on their ``components`` leading principal components.

    Entries are scaled by 1024, rounded down and shifted by 100,000, which keeps sums exact.  Returns one
    row per vector kept: vec_id; n, the number of those vectors; deviation, the exact sum over dimensions
    of (n x - sum of x)^2 as decimal text, as it may exceed 64 bits; whitened and explained, lists with
    one entry per component (the coordinate, and the component's share of the variance); identity_error,
    by how much the covariance of the whitened vectors differs from the identity matrix at most.

    Vectors that are null or empty or hold a null or non-finite entry are left out, and so are those of
    another length than the most frequent one (the longer of equally frequent ones).  Repeated rows count
    each.  Components without variance are left out, so that equal vectors have none at all; an empty
    table gives an empty result.
    """
    store = RoundStore(spark, "whitening")
    kind = "vec_id long, deviation string, whitened array<double>"
    rows = vectors.where((F.size("embedding") > 0) & is_finite_list("embedding"))
    lengths = rows.groupBy(F.size("embedding").alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], "vec_id long, n long, deviation string, whitened array<double>, explained array<double>, identity_error double")
    dims, n = lengths
    rows = store.put(rows.where(F.size("embedding") == dims).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(whole_numbers("embedding", SCALE, BOUND), lambda v: v + SHIFT).alias("x")), pin=True)
    sums = _total(rows, "x", dims, np.int64, _sums, "long")
    covariance = _covariance(rows, "x", dims, np.int64, n, sums)
    values, axes = leading_components(covariance, components)
    used = values > SMALLEST * np.trace(covariance)
    explained = (values / np.trace(covariance))[used].tolist() if used.any() else []
    weights = axes[used] / np.sqrt(values[used])[:, None]
    found = store.put(rows.mapInArrow(_project(sums, n, weights), kind), pin=True)
    error = 0.0
    if explained:
        width = len(explained)
        again = _covariance(found, "whitened", width, float, n, _total(found, "whitened", width, float, _sums))
        error = float(np.abs(again - np.eye(width)).max())
    return store.finish(found.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The whitened embeddings table, one row per vector and component."""
    found = whiten_vectors(spark, spark.read.parquet(f"{tables}/embeddings.parquet"))
    each = found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")

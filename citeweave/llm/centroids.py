"""Centroid clustering with a distance matrix that is kept up to date instead of computed anew.

Vectors are whole numbers, so dot products with the centroids are exact.  Every vector keeps its dot
product with every centroid.  When a centroid moves, only its components that changed are multiplied
again: the stored dot product grows by the vector times the change.  The nearest centroid then follows
from |x|^2 - 2 x.c + |c|^2.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.llm.arrays import is_finite_list, lists, matrix, sum_cells, whole_numbers
from citeweave.operators.frames import RoundStore

SCALE = 1024
BOUND = 2**27             # larger components are cut to this, so that squared distances fit 64 bits
_STATE = "vec_id long, x array<int>, dots array<long>, cluster int, distance long"


def _reassign(centroids: np.ndarray, change: np.ndarray):
    """Bring the dot products up to date with the centroids' changes and find the nearest centroid."""
    k, dims = centroids.shape
    moved = [(c, np.flatnonzero(change[c])) for c in range(k) if change[c].any()]
    norms = (centroids**2).sum(axis=1)

    def run(batches):
        for batch in batches:
            x, dots = matrix(batch, "x", dims), matrix(batch, "dots", k).copy()
            for c, at in moved:
                dots[:, c] += x[:, at] @ change[c, at]
            apart = (x**2).sum(axis=1)[:, None] - 2 * dots + norms
            nearest = apart.argmin(axis=1)              # the first of equal ones
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), lists(dots, pa.int64()), pa.array(nearest, pa.int32()),
                 pa.array(apart[np.arange(len(x)), nearest], pa.int64())], names=["vec_id", "x", "dots", "cluster", "distance"])

    return run


def _partial_sums(k: int, dims: int):
    """Per task and cluster: the sum of its vectors and their number."""

    def run(batches):
        sums = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            x, cluster = matrix(batch, "x", dims), batch.column("cluster").to_numpy()
            for c in np.unique(cluster):
                sums[c] += [*x[cluster == c].sum(axis=0), (cluster == c).sum()]
        filled = np.flatnonzero(sums[:, -1])
        if len(filled):
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), lists(sums[filled], pa.int64())], names=["cluster", "cells"])

    return run


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's exact mean, rounded down; an empty cluster keeps its centroid."""
    k, dims = centroids.shape
    sums = np.zeros((k, dims + 1), np.int64)
    parts = state.select("cluster", "x").mapInArrow(_partial_sums(k, dims), "cluster int, cells array<long>")
    for row in sum_cells(parts, "cluster").collect():   # one number per centroid and dimension
        sums[row["cluster"], row["cell"]] = row["value"]
    return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = rows.select(order.alias("order"), "x").orderBy(F.col("order").asc_nulls_last(), "x").limit(k).collect()
    return np.array([r["x"] for r in found], np.int64)


def cluster_vectors(spark: SparkSession, vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors (vec_id, embedding) around ``k`` centroids; returns the rows and the centroids.

    Components are scaled by 1024 and rounded down, so that every step is exact and reruns agree.  Each
    round assigns all vectors to the nearest centroid (the smaller number of equal ones) and moves the
    centroids to their vectors' mean; a last assignment follows.  It stops earlier if nothing changes.

    The rows have vec_id, cluster and distance (squared), one per vector kept.  Vectors that are null,
    have another length than ``dims`` or hold a null or non-finite entry are left out.  Components over
    2**27 after scaling count as that.  Repeated rows count each.  With fewer than ``k`` vectors there
    are as many centroids as vectors; an empty table gives an empty result.
    """
    store = RoundStore(spark, "centroids")
    rows = vectors.where((F.size("embedding") == dims) & is_finite_list("embedding")) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding", SCALE, BOUND).alias("x"))
    change = centroids = first_centroids(rows, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, dims), np.int64)
    state = rows.select("vec_id", "x", F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("dots"))
    for _ in range(rounds):
        state = store.put(state.select("vec_id", "x", "dots").mapInArrow(_reassign(centroids, change), _STATE))
        moved = _means(state, centroids)
        change, centroids = moved - centroids, moved
        if not change.any():
            break
    last = state.select("vec_id", "x", "dots").mapInArrow(_reassign(centroids, change), _STATE)
    return store.finish(last.select("vec_id", "cluster", "distance")), centroids


def clustered_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings table in eight clusters, with the distances added up per cluster and over all."""
    found, centroids = cluster_vectors(spark, spark.read.parquet(f"{tables}/embeddings.parquet"))
    inertia = dict(found.groupBy("cluster").agg(F.try_sum("distance")).collect())       # one row per cluster
    total = None if None in inertia.values() else sum(inertia.values())
    rows = [(c, inertia.get(c), total, sha256(",".join(map(str, centroid)).encode()).hexdigest()) for c, centroid in enumerate(centroids.tolist())]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", *[c for c in found.columns if c != "vec_id"], *totals.columns[1:])

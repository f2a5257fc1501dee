"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from citeweave.operators.frames import RoundStore
from citeweave.operators.joins import MIN_HOT_ROWS, heavy_keys, join_heavy


def _with_smallest(edges: DataFrame, hot_rows: int) -> DataFrame:
    """Each edge (u, v) with m, the smallest of u and all its neighbours.

    The minimum is combined before the shuffle.  In the join back, the edges of a node that has
    more than ``hot_rows`` of them are spread over tasks.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return join_heavy(edges, smallest, "u", heavy_keys(edges, ["u"], hot_rows)).withColumn("m", F.least("m", "u"))


def _large_star(edges: DataFrame, hot_rows: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both, hot_rows).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, hot_rows: int) -> DataFrame:
    near = _with_smallest(edges, hot_rows)
    return (near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(near.select("u", F.col("m").alias("v"))).distinct())


def connected_components(links: DataFrame, store: RoundStore, hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Label every node of ``links`` (columns a and b) with the smallest node it can reach.

    Returns node and component, one row per node that has a link to another node; null ends and
    links from a node to itself are ignored, and an empty table gives an empty result.  The
    steps repeat until the edges stop changing.  Every step is a table in ``store``, so a lost
    executor costs one step; the caller closes the store after using the result.
    """
    edges = store.put(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                   F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = store.put(_large_star(edges, hot_rows))
        edges = store.put(_small_star(edges, hot_rows))
    labels = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return store.put(labels.unionByName(roots), pin=True)

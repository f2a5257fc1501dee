"""Join helpers for fact rows keyed by ids that may be very hot.

A few cited papers receive a large share of all citations, so a plain shuffle join on the cited
id sends all of their rows to one task.  These joins mark the rows of the heaviest keys with a
broadcast of those keys (a bounded list), spread them over as many parts as a shuffle has, and repeat
only the heavy keys' lookup rows for each of those parts.  Both inputs are read once by a single join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from citeweave.session import shuffle_partitions

MAX_HOT_KEYS = 1000


def hot_keys(rows: DataFrame, key: str, max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """The ``max_hot`` most frequent keys of ``rows`` (fewer if there are fewer keys).

    Counting is a partial aggregate, so hot keys collapse map-side; the top list is taken per
    task and merged, never by a global sort.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(key)).limit(max_hot).select(key)


def join_split_hot(rows: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_hot: int = MAX_HOT_KEYS, hot: DataFrame | None = None) -> DataFrame:
    """Join fact ``rows`` to ``dim`` on ``key`` with the rows of hot keys spread over tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  ``hot`` may name the hot keys
    (distinct, in column ``key``) when a cheaper source than ``rows`` knows them, such as raw
    export row counts; otherwise ``rows`` is counted first.
    """
    top = hot_keys(rows, key, max_hot) if hot is None else hot.orderBy(key).limit(max_hot)
    salts = shuffle_partitions(rows.sparkSession)
    marks = F.broadcast(top.select(key, F.lit(True).alias("_hot")))
    spread = F.when(F.col("_hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")).otherwise(F.lit(0))
    salted = rows.join(marks, key, "left").withColumn("_salt", spread).drop("_hot")
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    repeated = dim.join(marks, key, "left").withColumn("_salt", F.explode(every)).drop("_hot")
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


def semi_join_split_hot(rows: DataFrame, keys: DataFrame, key: str,
                        max_hot: int = MAX_HOT_KEYS, anti: bool = False,
                        hot: DataFrame | None = None) -> DataFrame:
    """``rows`` whose ``key`` is (or with ``anti``, is not) among ``keys``, hot keys spread."""
    return join_split_hot(rows, keys.select(key), key, "left_anti" if anti else "left_semi", max_hot, hot)


def hot_targets(links: DataFrame, dst: str = "cited_uid", max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """The most cited ids by raw export rows: one column scanned, counts combined map-side.

    Any edge table derived from these rows has the same hot targets, so this stands in for
    counting the derived table again.
    """
    return hot_keys(links.select(dst), dst, max_hot)


# A key is only worth splitting out when one task would otherwise hold this many of its rows.
MIN_HOT_ROWS = 1_000_000


def heavy_keys(rows: DataFrame, keys: Sequence[str], min_rows: int = MIN_HOT_ROWS) -> list | None:
    """The values that more than ``min_rows`` rows share in one of the columns ``keys``; None if there are none.

    ``rows`` should be a written table, as it is counted first.  At most (rows / min_rows) values per
    column can be that frequent.
    """
    if rows.count() <= min_rows:
        return None
    found = [rows.groupBy(F.col(k).alias("key")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_rows).select("key") for k in keys]
    return [r["key"] for r in reduce(DataFrame.unionByName, found).distinct().collect()] or None


def join_heavy(rows: DataFrame, dim: DataFrame, key: str, heavy: list | None, how: str = "inner") -> DataFrame:
    """Join rows to ``dim`` on ``key``, with the rows of the ``heavy`` keys spread over tasks."""
    if not heavy:
        return rows.join(dim, key, how)
    hot = rows.sparkSession.createDataFrame([(k,) for k in heavy], dim.select(key).schema)
    return join_split_hot(rows, dim, key, how, max_hot=len(heavy), hot=hot)

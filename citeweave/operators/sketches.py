"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches and quantiles use Spark's approximate percentile, both as
ordinary aggregates that merge across tasks.  Heavy hitters use Misra-Gries summaries: each
task keeps at most ``k`` counters whatever its input size, and summing the per-task summaries
undercounts any id by at most n/(k+1) overall.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def approx_distinct(col, lg_k: int = 16):
    """HyperLogLog estimate (Apache DataSketches, 2^lg_k buckets).

    lg_k = 16 gives a relative standard error of about 0.4%, so a 2% bound is five standard
    errors.  The sketch is a compact binary buffer that merges across tasks.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def misra_gries_summaries(values: DataFrame, col: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``col``: at most ``k`` (value, count) rows per task."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            for key, c in batch[col].value_counts(dropna=True).items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                # subtract the (k+1)-th largest count from every counter, keep positive ones
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        yield pd.DataFrame({col: list(counters.keys()), "n": list(counters.values())},
                           columns=[col, "n"])

    return values.select(col).mapInPandas(summarise, schema=f"{col} string, n long")


def heavy_hitters(values: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Values occurring at least ``support * n`` times, with counts within ``error * n``.

    Summaries hold about ``1/error`` counters per task and their sum undercounts any value by
    at most ``error * n``, so reporting estimates of at least ``(support - error) * n`` keeps
    every value at the support and none below ``support - error``.
    """
    k = int(1.0 / error) + 1
    total = values.count()
    summed = misra_gries_summaries(values, col, k).groupBy(col).agg(F.sum("n").alias("n_citations"))
    threshold = (support - error) * total
    return summed.where(F.col("n_citations") >= F.lit(threshold)) \
        .withColumn("n_citations", F.col("n_citations").cast("long"))

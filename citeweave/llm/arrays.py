"""Helpers for tables of fixed-length number lists, read batch by batch as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def whole_numbers(column: str, scale: int, bound: int) -> Column:
    """The list's entries as doubles, scaled and rounded down; entries beyond ``bound`` become the bound."""
    return F.transform(F.col(column).cast("array<double>"), lambda v: F.floor(
        F.least(F.greatest(v * scale, F.lit(-float(bound))), F.lit(float(bound)))).cast("int"))


def is_finite_list(column: str) -> Column:
    """Whether a list is there and all its entries are finite numbers."""
    return F.coalesce(F.col(column).isNotNull() & F.forall(
        column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def matrix(batch: pa.RecordBatch, column: str, width: int, kind: type = np.int64) -> np.ndarray:
    """A batch's lists of ``width`` numbers as rows of one array."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(rows.ravel(), kind))


def sum_cells(parts: DataFrame, key: str | None = None) -> DataFrame:
    """Add up lists (column ``cells``) position by position, per ``key`` if given.

    Returns [key,] cell and value; the sums are combined in each task before the shuffle.
    """
    keys = [key] if key else []
    return parts.select(*keys, F.posexplode("cells").alias("cell", "value")).groupBy(*keys, "cell").agg(F.sum("value").alias("value"))

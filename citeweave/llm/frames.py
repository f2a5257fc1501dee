"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Rows of ids or short lists that a join may broadcast; more of them take the shuffle join.
BROADCAST_ROWS = 1_000_000


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide ``rows`` to a narrow table, without moving the rows if that table is short.

    ``few`` should be a written table: it is counted first.
    """
    short = few.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(few) if short else few, key, how)


def row_identity(doc_id: Column | str = "doc_id", text_id: Column | str = "text_id") -> Column:
    """What tells documents apart that share an id or have none: the id, if there is one, and a hash of the text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    text_id = F.col(text_id) if isinstance(text_id, str) else text_id
    return F.struct(doc_id.isNull().alias("no_id"), F.coalesce(doc_id.cast("long"), F.lit(0)).alias("doc_id"), text_id.alias("text_id"))


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``rows`` has such a column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup a partition sorted by ``key`` so that no key spans two frames.

    Yields each frame with the positions at which its keys start.
    """
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        values = batch[key].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])
        if len(starts) > 1:
            yield batch.iloc[: starts[-1]], starts[:-1]
        rest = batch.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest, np.array([0])


def sorted_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Split a partition sorted by ``key`` into one frame per key."""
    for frame, starts in whole_groups(batches, key):
        for i, j in zip(starts, [*starts[1:], len(frame)]):
            yield frame.iloc[i:j]

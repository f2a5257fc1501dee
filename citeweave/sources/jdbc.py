"""Extraction from the source databases over JDBC, in parallel key-range reads.

Each database table is read by several tasks at once, one per range of the text key.  The
ranges exclude one another and cover the key space under any collation, with one more range for
null keys, so no row is lost or read twice whatever the number of ranges.  Column selection is pushed to the
database: only the selected columns appear in the generated SELECT.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def key_range_predicates(key: str, bounds: Sequence[str]) -> list[str]:
    """WHERE clauses splitting ``key`` at ``bounds``, plus one for null keys.

    The database's collation may order the bounds in another way than Python does, so each range
    takes the keys below its own bound that no earlier range has taken.
    """
    bounds = sorted(set(bounds))
    if not bounds:
        return [f"{key} IS NOT NULL", f"{key} IS NULL"]
    beyond = [f"{key} >= {_literal(b)}" for b in bounds]
    ranges = [" AND ".join([*beyond[:i], f"{key} < {_literal(b)}"]) for i, b in enumerate(bounds)]
    return [*ranges, " AND ".join(beyond), f"{key} IS NULL"]


def read_table_ranges(spark: SparkSession, url: str, table: str, key: str, bounds: Sequence[str],
                      properties: dict | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``table`` with one task per key range; optionally only ``columns``."""
    df = spark.read.jdbc(url, table, predicates=key_range_predicates(key, bounds),
                         properties=dict(properties or {}))
    return df.select(*columns) if columns else df


def extract_shards(spark: SparkSession, sources: Sequence[dict], key: str, bounds: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Union of one table per source database, tagged with the source's position as ``shard``.

    Each source is ``{"url": ..., "table": ..., "properties": {...}}``.
    """
    frames = []
    for i, src in enumerate(sources):
        df = read_table_ranges(spark, src["url"], src["table"], key, bounds, src.get("properties"), columns)
        frames.append(df.withColumn("shard", F.lit(i)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Mix sources to target weights by pivotal dependent rounding.

A source's target, divided by its size, is the number of copies each of its documents should
have.  The whole part is certain; the fractions are rounded jointly.  Two fractions at a time
exchange words in a random direction until one of them is 0 or 1, which keeps every document's
expected copies and the source's total.  Documents are dealt into groups, each leaves at most
one fraction, and these leftovers meet in ever fewer groups until a source has one left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.llm.frames import whole_groups
from citeweave.operators.frames import RoundStore
from citeweave.operators.numbering import dense_index

GROUP_ROWS = 20_000        # documents rounded together at the first level
FAN_IN = 64                # leftover groups that meet at each later level
_ROW = "doc_id long, source_key string, size long, fraction double, slot long, extra int"


def source_targets(spark: SparkSession, sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: float, store: RoundStore) -> DataFrame:
    """source_key, source_size and target per source.

    Sources in code point order, null last, take the weights in turn.  Targets add up to
    ``share`` times all sizes, and what exceeds ``max_repeats`` times a source's size is shared
    among the others by weight, until no target is above its limit.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    numbered, _ = dense_index(sources.withColumn("last", F.col("source_key") == ""), ["last", "source_key"])
    turn = F.pmod(F.col("idx") - 1, len(weights)) + 1
    table = store.put(numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
                      .select("source_key", "source_size", "weight"), pin=True)
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    limit = max_repeats * F.col("source_size")
    per_weight, capped = 0.0, None
    while True:
        above = F.col("weight") * per_weight > limit
        full, n, weight = table.agg(F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.count(F.when(above, 1)),
                                    F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if n == capped or not weight:
            break
        capped, per_weight = n, max(per_weight, (total - full) / weight)
    return table.select("source_key", "source_size",
                        F.least(limit, F.col("weight") * per_weight).cast("double").alias("target"))


def _pivot(doc_ids: list, sizes: list[int], fractions: list[float], seed: int) -> tuple[list[int], int | None, float]:
    """Round the fractions of one group; returns the extra copies, and the position and value
    of the fraction that is left, if any."""
    extra = [0] * len(sizes)
    at, left = None, 0.0
    for j, (size, p) in enumerate(zip(sizes, fractions)):
        if p <= 0 or size == 0:
            continue
        if at is None:
            at, left = j, p
            continue
        up = min((1 - left) * sizes[at], p * size)          # words the leftover may gain
        down = min(left * sizes[at], (1 - p) * size)        # or lose
        draw = xxhash.xxh3_64_intdigest(f"{doc_ids[at]},{doc_ids[j]},{sizes[at]},{size}".encode(), seed) / 2**64
        moved = up if draw * (up + down) < down else -down
        a, b = left + moved / sizes[at], p - moved / size
        open_a, open_b = 1e-9 < a < 1 - 1e-9, 1e-9 < b < 1 - 1e-9
        if not open_a:
            extra[at] = round(a)
        if not open_b:
            extra[j] = round(b)
        at, left = (at, a) if open_a else (j, b) if open_b else (None, 0.0)
    return extra, at, left


def _round_groups(seed: int):
    def run(batches):
        for frame, starts in whole_groups(batches, "slot"):
            extra, fraction = np.zeros(len(frame), np.int32), np.full(len(frame), np.nan)
            ids, sizes, parts = (frame[c].tolist() for c in ("doc_id", "size", "fraction"))
            for i, j in zip(starts, [*starts[1:], len(frame)]):
                extra[i:j], at, left = _pivot(ids[i:j], sizes[i:j], parts[i:j], seed)
                if at is not None:
                    fraction[i + at] = left
            yield frame.assign(extra=extra, fraction=pd.Series(fraction, frame.index).astype("Float64")
                               .mask(np.isnan(fraction)))

    return run


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2, seed: int = 11) -> DataFrame:
    """How often the mix takes each document so that sources meet their target weights.

    Sizes are words: runs of characters other than ASCII white space.  Returns one row per input
    row: doc_id, source, size, source_size, target (its source's), copies, and taken (size times
    copies).  A source's taken words miss its target by less than one document.  Documents
    without words have size 0 and no copies.  A null source is a source of its own.  Equal input
    gives equal output, however it is partitioned; repeated rows may differ in their copies.
    """
    store = RoundStore(spark, "mixing", keep=2)
    sizes = store.put(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), pin=True)
    targets = store.put(source_targets(spark, sizes, weights, share, max_repeats, store), pin=True)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sizes.join(targets, "source_key").withColumn("share", copies)
    groups = max(1, math.ceil(sizes.count() / GROUP_ROWS))
    level = planned.select("doc_id", "source_key", "size", (F.col("share") - F.floor("share")).alias("fraction"))
    rounded = []
    while True:
        slot = F.xxhash64("source_key", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)))
        done = store.put(level.withColumn("slot", slot).withColumn("extra", F.lit(0)).repartition("slot")
                         .sortWithinPartitions("slot", F.desc("size"), "doc_id", "fraction")
                         .mapInPandas(_round_groups(seed), _ROW), pin=True)
        open_rows = F.col("fraction").isNotNull()
        if groups == 1:
            # one fraction is left in a source: the nearer end keeps the total closest
            rounded.append(done.withColumn("extra", F.when(open_rows, F.round("fraction").cast("int")).otherwise(F.col("extra"))))
            break
        rounded.append(done.where(~open_rows))
        level = done.where(open_rows).select("doc_id", "source_key", "size", "fraction")
        groups = math.ceil(groups / FAN_IN)
    every = rounded[0]
    for part in rounded[1:]:
        every = every.unionByName(part)
    taken = F.when(F.col("size") > 0, F.floor("share") + F.col("extra")).otherwise(0).cast("long")
    return store.finish(
        every.select("doc_id", "source_key", "size", "extra").join(targets, "source_key").withColumn("share", copies)
        .select("doc_id", F.when(F.col("source_key") != "", F.substring("source_key", 2, 2**31 - 1)).alias("source"),
                "size", "source_size", "target", taken.alias("copies"), (F.col("size") * taken).alias("taken")))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all ``documents``: sources weigh 5, 2, 1 in turn and share 150% of all words."""
    mix = mix_sources(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")

"""Dense numbering of rows without a global window."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from citeweave.session import checkpoint_dir, shuffle_partitions


def dense_index(rows: DataFrame, order: Sequence[str], out: str = "idx",
                n_parts: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows 1..N in ascending ``order`` (distinct keys assumed); returns (rows, N).

    Partition contents are fixed by a checkpoint before counting, since range boundaries
    come from sampling and could differ between two evaluations.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    parts = n_parts or shuffle_partitions(spark)
    ranged = rows.repartitionByRange(parts, *[F.col(c) for c in order]) \
        .sortWithinPartitions(*order).checkpoint()
    counts = dict((r["p"], r["n"]) for r in
                  ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    n_total = ranged.rdd.getNumPartitions()
    offsets, acc = [], 0
    for p in range(n_total):
        offsets.append(acc)
        acc += counts.get(p, 0)
    pid = F.spark_partition_id()
    within = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), pid + 1)
    return ranged.select(*rows.columns, (offset + within + 1).alias(out)), acc

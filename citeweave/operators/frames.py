"""Small frame utilities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row, without a join."""
    columns = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


class RoundStore:
    """Writes per-round state of an iterative job as tables under the checkpoint folder.

    Reading a written table back cuts the lineage in one job (a reliable ``checkpoint()``
    computes its input twice) and survives lost executors, since the folder is shared.  The
    store removes only tables it wrote itself, keeping the latest ``keep`` rounds.
    """

    def __init__(self, spark, label: str, keep: int = 2):
        from citeweave.session import scratch_path
        self.spark = spark
        self.root = scratch_path(spark, label)
        self.keep = keep
        self.written: list[str] = []
        self.pinned: list[str] = []
        self.rounds = 0

    def put(self, df: DataFrame, pin: bool = False) -> DataFrame:
        """Write ``df`` and read it back.  Pinned tables stay until ``close``; the others are
        rounds, of which only the latest ``keep`` are kept."""
        path = self.new_path(pin)
        df.write.mode("errorifexists").parquet(path)
        while len(self.written) > self.keep:
            self._remove(self.written.pop(0))
        return self.spark.read.parquet(path)

    def new_path(self, pin: bool = True) -> str:
        """An unused path for something else the job writes, which ``close`` removes too."""
        path = f"{self.root}/{'fixed' if pin else 'round'}-{self.rounds:05d}"
        self.rounds += 1
        (self.pinned if pin else self.written).append(path)
        return path

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the job's result, remove every other table this store wrote, and read it back."""
        path = f"{self.root}/result"
        result.write.mode("errorifexists").parquet(path)
        self.close()
        return self.spark.read.parquet(path)

    def close(self) -> None:
        """Remove every round table this store wrote (call once the result is materialised)."""
        for path in self.written + self.pinned:
            self._remove(path)
        self.written, self.pinned = [], []

"""Tab-separated exports with a header row.

Every column of an export is read as text: ids must be compared exactly as written, and the
export's ``NULL`` marker must survive to the cleaning step.  Several files are combined by
column name, so an export whose columns come in another order cannot reverse its edges.
The cluster file is the exception: it is bound by position to a fixed five-column schema,
whatever its header says.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

EDGE_COLUMNS = ["uid", "cited_uid"]
CLUSTER_SCHEMA = "node_id bigint, node_name string, cl string, cl_top bigint, flow float"


def read_tsv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
             quote: str | None = None) -> DataFrame:
    """Read one headered TSV with every column as a string.

    Columns are found by their header names; with ``columns`` the result is exactly those
    columns, as strings, in that order (a missing one fails the read).  ``quote=''`` turns
    quote handling off, for exports whose titles may open with an unbalanced double quote.
    """
    reader = spark.read.option("sep", "\t").option("header", "true").option("inferSchema", "false")
    if quote is not None:
        reader = reader.option("quote", quote)
    df = reader.csv(path)
    if columns:
        df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    return df


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_edge_tsv(spark: SparkSession, paths: Sequence[str], src: str = "uid",
                  dst: str = "cited_uid", quote: str | None = None) -> DataFrame:
    """Citation exports: two string columns, tagged with the position of their file."""
    frames = [read_tsv(spark, p, [src, dst], quote).select(src, dst, F.lit(i).alias("shard"))
              for i, p in enumerate(paths)]
    return union_by_name(frames)


def read_paper_tsv(spark: SparkSession, paths: Sequence[str], fields: Sequence[str],
                   quote: str | None = None) -> DataFrame:
    """Paper exports projected by name to ``fields``, tagged with the file position as shard."""
    frames = [read_tsv(spark, p, None, quote).select(*fields).withColumn("shard", F.lit(i))
              for i, p in enumerate(paths)]
    return union_by_name(frames)


def read_cluster_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The clustering tool's output, bound by position to (node_id, node_name, cl, cl_top, flow)."""
    return (spark.read.option("sep", "\t").option("header", "true").option("enforceSchema", "true")
            .schema(CLUSTER_SCHEMA).csv(path))


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headered TSV export (one part file per task).  Nulls are written as empty text."""
    df.write.mode(mode).option("sep", "\t").option("header", "true").csv(path)

"""Keeping tables current: appending new edges, upserting paper records, version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from citeweave.operators.frames import RoundStore
from citeweave.operators.papers import latest_paper_rows

CONTENT_FIELDS = ["title", "pub_date", "doi", "title_source", "subject_extended",
                  "subject_traditional", "doc_type"]


def new_edges(existing: DataFrame, incoming: DataFrame, src: str = "uid",
              dst: str = "cited_uid") -> DataFrame:
    """Distinct incoming edges not yet in ``existing``; the anti join hashes on the pair."""
    return incoming.select(src, dst).distinct().join(existing.select(src, dst), [src, dst], "left_anti")


def append_edges(spark: SparkSession, table_path: str, incoming: DataFrame,
                 src: str = "uid", dst: str = "cited_uid") -> int:
    """Append to an edge table only the edges it lacks, without rewriting it.

    A rerun after a failure or a success appends nothing twice: the job's file commit is
    all-or-nothing, and a rerun finds the committed edges and skips them.
    """
    existing = spark.read.parquet(table_path)
    added = new_edges(existing, incoming, src, dst).checkpoint()
    n = added.count()
    if n:
        added.write.mode("append").parquet(table_path)
    return n


def edges_to_add(stored: DataFrame, known: DataFrame, arriving: DataFrame, store: RoundStore, src: str = "uid",
                 dst: str = "cited_uid") -> DataFrame:
    """The edges that a stored pruned network lacks once more citations arrive: (src, dst, reason).

    ``stored`` is the network pruned from the clean edges ``known``; ``arriving`` are the clean edges of
    new exports.  ``reason`` is 'revived' for known edges that the prune had removed, else 'new'.

    Stored edges never have to leave, as citations are only added, and their ends need no counting: a
    cited paper in the stored network already cites something or is cited twice.  So only the edges
    outside it are counted.  One of them stays out if nothing else cites its target and that cites nothing.
    """
    pairs = (known.select(src, dst, F.lit(True).alias("_known")).unionByName(arriving.select(src, dst, F.lit(False).alias("_known")))
             .groupBy(src, dst).agg(F.max("_known").alias("_known")))
    outside = store.put(pairs.join(stored.select(src, dst), [src, dst], "left_anti"), pin=True)
    single = outside.groupBy(dst).agg(F.count(F.lit(1)).alias("_n"), F.min(src).alias(src)).where("_n = 1").drop("_n")
    safe = (outside.select(F.col(src).alias(dst)).unionByName(stored.select(F.explode(F.array(src, dst)).alias(dst)))).distinct()
    dead_ends = single.join(safe, dst, "left_anti")
    return outside.join(dead_ends, [src, dst], "left_anti") \
        .select(src, dst, F.when(F.col("_known"), "revived").otherwise("new").alias("reason"))


def refresh_network(spark: SparkSession, network_table: str, known: DataFrame, arriving: DataFrame) -> int:
    """Append to a stored pruned network the edges that arriving citations add or bring back.

    A rerun after a stop or a success adds no edge twice: the append commits as a whole, and edges
    already in the table are left out.  Returns the number of edges added.
    """
    stored = spark.read.parquet(network_table)
    store = RoundStore(spark, "network-refresh")
    added = store.put(edges_to_add(stored, known, arriving, store).select(*stored.columns), pin=True)
    n = added.count()
    if n:
        added.write.mode("append").parquet(network_table)
    store.close()
    return n


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of paper records into a table keyed by uid: the record with the greatest
    export time wins, ties go to the smallest text; applying a batch twice changes nothing."""
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_paper_rows(rows)


def record_versions(records: DataFrame) -> DataFrame:
    """Validity intervals of each paper's metadata: runs of equal content over export time.

    Runs are found with a window per uid ordered by export time; the rows of one paper are
    its export history, a few rows per uid.
    """
    order = [F.col("exported_at").asc()] + [F.col(c).asc_nulls_last() for c in CONTENT_FIELDS]
    w = Window.partitionBy("uid").orderBy(*order)
    same = F.lit(True)
    for c in CONTENT_FIELDS:
        same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    first_of_run = F.row_number().over(w) == 1
    first_of_run = first_of_run | ~same
    marked = records.select("uid", "exported_at", *CONTENT_FIELDS,
                            F.when(first_of_run, 1).otherwise(0).alias("_start"))
    # a run starts where the content differs from the previous row's (null-safe)
    numbered = marked.withColumn("version", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    versions = numbered.where(F.col("_start") == 1).drop("_start")
    wv = Window.partitionBy("uid").orderBy("version")
    nxt = F.lead("exported_at").over(wv)
    return versions.select(
        "uid", "version", F.col("exported_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), *CONTENT_FIELDS)

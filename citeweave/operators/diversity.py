"""How widely a paper's references spread over clusters that have little to do with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from citeweave.operators.frames import RoundStore
from citeweave.operators.joins import join_split_hot


def _profiles(papers: DataFrame, members: DataFrame, src: str) -> DataFrame:
    """(i, k, n): citations from ids of cluster i to ids of cluster k, from each paper's references by cluster."""
    return papers.join(members.toDF(src, "i"), src).select("i", F.inline("clusters").alias("k", "n")) \
        .groupBy("i", "k").agg(F.sum("n").cast("double").alias("n"))


def _likeness(pairs: DataFrame, profiles: DataFrame, store: RoundStore) -> DataFrame:
    """(i, j, s) with the cosine of the profiles of i and j, for the ``pairs`` (i, j) where it isn't zero.

    Only the shorter profile of a pair is listed and looked up in the longer one, so a cluster that cites
    everything costs each of its partners no more than their own profiles.
    """
    sizes = store.put(profiles.groupBy("i").agg(F.count(F.lit(1)).alias("size"), F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm")), pin=True)
    sized = pairs.join(sizes.toDF("i", "size_i", "norm_i"), "i").join(sizes.toDF("j", "size_j", "norm_j"), "j")
    i_short = F.col("size_i") <= F.col("size_j")
    turned = sized.select("i", "j", (F.col("norm_i") * F.col("norm_j")).alias("norms"), F.when(i_short, F.col("i")).otherwise(F.col("j")).alias("short"),
                          F.when(i_short, F.col("j")).otherwise(F.col("i")).alias("long"))
    listed = turned.join(profiles.toDF("short", "k", "n_short"), "short").join(profiles.toDF("long", "k", "n_long"), ["long", "k"])
    return listed.groupBy("i", "j").agg((F.sum(F.col("n_short") * F.col("n_long")) / F.first("norms")).alias("s"))


def reference_diversity(edges: DataFrame, members: DataFrame, hot: DataFrame | None = None, src: str = "uid", dst: str = "cited_uid") -> DataFrame:
    """(src, n_references, n_clusters, diversity) for every id that cites an id with a cluster.

    ``edges``: distinct citations without self-citations; ``members`` (node, cl_top): one row per clustered
    node.  Diversity is the chance that two references drawn at random, the first put back, lie in different
    clusters, where a pair of clusters counts less the more alike the clusters that they cite.  Only pairs
    of clusters that some paper cites together are compared, each once.
    """
    store = RoundStore(edges.sparkSession, "reference-diversity")
    cited = join_split_hot(edges, members.toDF(dst, "cluster"), dst, hot=hot)
    papers = store.put(cited.groupBy(src, "cluster").agg(F.count(F.lit(1)).alias("n")).groupBy(src)
                       .agg(F.sum("n").alias("n_references"), F.sort_array(F.collect_list(F.struct("cluster", "n"))).alias("clusters")), pin=True)
    later = lambda a, at: F.transform(F.slice("clusters", at + 2, F.size("clusters")), lambda b: F.struct(
        a["cluster"].alias("i"), b["cluster"].alias("j"), (a["n"] * b["n"]).alias("weight")))
    both = papers.select(src, F.explode(F.flatten(F.transform("clusters", later))).alias("pair")).select(src, "pair.*")
    profiles = store.put(_profiles(papers, members, src), pin=True)
    likeness = store.put(_likeness(both.select("i", "j").distinct(), profiles, store), pin=True)      # written, so that a frequent pair's rows can be split
    apart = 1 - F.least(F.coalesce("s", F.lit(0.0)), F.lit(1.0))
    spread = both.join(likeness, ["i", "j"], "left").groupBy(src).agg(F.sum(F.col("weight") * apart).alias("spread"))
    share = 2 * F.coalesce("spread", F.lit(0.0)) / (F.col("n_references") * F.col("n_references"))
    return store.finish(papers.join(spread, src, "left").select(
        src, "n_references", F.size("clusters").cast("long").alias("n_clusters"), F.round(share, 9).alias("diversity")))

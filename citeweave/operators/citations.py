"""Citation edge operators: cleaning, degrees, the dead-end prune and simple edge reports.

Scale notes.  A handful of cited papers receive a large share of all citations, so nothing
here shuffles whole edge rows by the cited id alone.  Edges are deduplicated by hashing the
(uid, cited_uid) pair, which spreads evenly; per-id counts use partial (map-side) aggregation,
which collapses a hot id to one row per task before the shuffle; and the prune identifies the
edges it drops from an aggregate, then removes them with an anti join on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from citeweave.functions.ids import has_target

SRC = "uid"
DST = "cited_uid"


def drop_missing_targets(links: DataFrame, dst: str = DST) -> DataFrame:
    """Drop rows whose target is null or the exact text NULL; ``null`` and '' stay as ids."""
    return links.where(has_target(dst))


def clean_edges(links: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Distinct (src, dst) pairs of rows that name a target.  Shard and export time are ignored."""
    return drop_missing_targets(links, dst).select(src, dst).distinct()


def citing_ids(edges: DataFrame, src: str = SRC) -> DataFrame:
    """Ids with at least one outgoing edge, once each (column ``id``)."""
    return edges.select(F.col(src).alias("id")).distinct()


def in_degree(edges: DataFrame, src: str = SRC, dst: str = DST,
              out_col: str = "n_citations") -> DataFrame:
    """Number of edges into each cited id.  ``edges`` must be distinct pairs, so this is the
    number of distinct citing ids; the count is combined map-side, so a hot id costs one row
    per task in the shuffle."""
    return edges.groupBy(dst).agg(F.count(F.lit(1)).alias(out_col))


def out_degree(links: DataFrame, src: str = SRC, dst: str = DST,
               out_col: str = "n_references") -> DataFrame:
    """Distinct cited ids per citing id over raw export rows; ids whose rows all lack a target
    get 0.  Pairs are deduplicated first (even hash spread), then counted per id."""
    pairs = links.select(src, F.when(has_target(dst), F.col(dst)).alias(dst)).distinct()
    return pairs.groupBy(src).agg(F.count(dst).alias(out_col))


def degree_distribution(edges: DataFrame, dst: str = DST) -> DataFrame:
    """How many cited ids receive exactly k citations, for each k that occurs."""
    deg = in_degree(edges, dst=dst, out_col="in_degree")
    return deg.groupBy("in_degree").agg(F.count(F.lit(1)).alias("n_ids"))


def pruned_edges_dropped(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """The edges one prune pass removes: those into an id cited exactly once that cites nothing.

    Such an id has a single incoming edge, so the per-id aggregate already names the edge
    (its only citing id); no edge row has to travel by the cited id.
    """
    per_target = (edges.groupBy(dst)
                  .agg(F.count(F.lit(1)).alias("_n"), F.min(src).alias("_only_src"))
                  .where(F.col("_n") == 1))
    citing = citing_ids(edges, src)
    lonely = per_target.join(citing, per_target[dst] == citing["id"], "left_anti")
    return lonely.select(F.col("_only_src").alias(src), F.col(dst))


def prune_once(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Keep edge (u, v) when v cites something or v is cited at least twice; one pass only.

    ``edges`` must be distinct pairs.  A self-loop counts as both citing and cited.
    """
    dropped = pruned_edges_dropped(edges, src, dst)
    return edges.join(dropped, [src, dst], "left_anti").select(*edges.columns)


def prune_to_fixpoint(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Repeat the prune until no edge is removed: the largest stable subset.

    Each round checkpoints the surviving edges to the session's checkpoint folder, so the
    lineage stays one round deep however many rounds it takes.
    """
    from citeweave.session import checkpoint_dir

    checkpoint_dir(edges.sparkSession)
    current = edges.checkpoint()
    while True:
        dropped = pruned_edges_dropped(current, src, dst).checkpoint()
        if dropped.isEmpty():
            return current
        current = current.join(dropped, [src, dst], "left_anti").select(*edges.columns).checkpoint()


def self_citations(links: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Ids with export rows citing themselves: rows counted with repeats, and distinct shards."""
    return (links.where(F.col(dst) == F.col(src))
            .groupBy(src)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("shard").cast("int").alias("n_shards")))


def reciprocal_pairs(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Unordered pairs of different ids citing each other, smaller id first.

    Both directions are keyed by the ordered pair, so the semi join hashes on two ids and a
    hot cited id does not concentrate in one task.
    """
    forward = edges.where(F.col(src) < F.col(dst)).select(F.col(src).alias("uid_a"),
                                                          F.col(dst).alias("uid_b"))
    backward = edges.where(F.col(src) > F.col(dst)).select(F.col(dst).alias("uid_a"),
                                                           F.col(src).alias("uid_b"))
    return forward.join(backward, ["uid_a", "uid_b"], "left_semi")


def shard_overlap(links: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Clean edges exported by both shards, only the first, only the second: three rows."""
    per_edge = (drop_missing_targets(links, dst)
                .groupBy(src, dst)
                .agg(F.min("shard").alias("lo"), F.max("shard").alias("hi")))
    counts = per_edge.agg(
        F.sum(F.when((F.col("lo") == 0) & (F.col("hi") == 1), 1).otherwise(0)).alias("both"),
        F.sum(F.when((F.col("lo") == 0) & (F.col("hi") == 0), 1).otherwise(0)).alias("first_only"),
        F.sum(F.when((F.col("lo") == 1) & (F.col("hi") == 1), 1).otherwise(0)).alias("second_only"))
    return counts.select(F.expr(
        "stack(3, 'both', coalesce(both, 0L), 'first_only', coalesce(first_only, 0L), "
        "'second_only', coalesce(second_only, 0L)) AS (source, n_edges)"))


def reference_lists(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Each citing id's distinct references as one sorted array.

    Grouping is by the citing id, whose list is bounded by that paper's own references; the
    hot cited ids are spread over many groups.
    """
    return (edges.groupBy(src)
            .agg(F.array_sort(F.collect_list(dst)).alias("cited_uids"))
            .withColumn("n_references", F.size("cited_uids")))


def unresolved_references(edges: DataFrame, paper_ids: DataFrame, src: str = SRC,
                          dst: str = DST) -> DataFrame:
    """Cited ids without a paper record, with citation counts and whether they cite anything."""
    deg = in_degree(edges, src, dst)
    missing = deg.join(paper_ids, deg[dst] == paper_ids["id"], "left_anti")
    citing = citing_ids(edges, src).withColumn("cites_anything", F.lit(True))
    return (missing.join(citing, missing[dst] == citing["id"], "left")
            .select(dst, "n_citations",
                    F.coalesce(F.col("cites_anything"), F.lit(False)).alias("cites_anything")))


def edge_nodes(edges: DataFrame, src: str = SRC, dst: str = DST, out: str = "node_name") -> DataFrame:
    """Distinct non-null ids occurring at either end of an edge."""
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(out))
    return ends.where(F.col(out).isNotNull()).distinct()

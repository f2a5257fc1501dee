"""Operators over the cluster table: membership, sizes, paths, checks and cluster-level maps.

A node's cluster row is the one whose node_name equals it (the smallest node_id when a name
repeats).  Paths in ``cl`` are colon-separated, top-level cluster first, the node's leaf last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from citeweave.operators.joins import join_split_hot
from citeweave.operators.papers import cluster_rows_by_name

# A valid path: two or more positive decimal integers without sign or leading zero.
VALID_PATH = r"^[1-9][0-9]*(:[1-9][0-9]*)+$"


def membership(clusters: DataFrame, node_col: str = "node") -> DataFrame:
    """(node, cl_top) with one row per node name."""
    return cluster_rows_by_name(clusters).select(F.col("node_name").alias(node_col), "cl_top")


def bottom_path(cl) -> F.Column:
    """The path without its last component and that component's colon: '412:3:17' -> '412:3'."""
    return F.regexp_replace(F.col(cl) if isinstance(cl, str) else cl, r"(^|:)[^:]*$", "")


def path_depth(cl) -> F.Column:
    return F.size(F.split(F.col(cl) if isinstance(cl, str) else cl, ":"))


def cluster_sizes(clusters: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """Rows, rows with a paper record, total and missing flow per top-level cluster."""
    has_paper = paper_ids.select(F.col("id").alias("node_name"), F.lit(1).alias("_p"))
    joined = join_split_hot(clusters, has_paper, "node_name", "left")
    return joined.groupBy("cl_top").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count("_p").alias("n_papers"),
        F.sum(F.col("flow").cast("double")).alias("total_flow"),
        F.count(F.when(F.col("flow").isNull(), 1)).alias("n_null_flow"))


def bottom_clusters(clusters: DataFrame) -> DataFrame:
    with_path = clusters.withColumn("path", bottom_path("cl"))
    return with_path.groupBy("path").agg(
        F.min("cl_top").alias("cl_top"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.sum(F.col("flow").cast("double")).alias("total_flow")) \
        .select("path", "cl_top", path_depth("path").cast("int").alias("depth"), "n_nodes", "total_flow")


def hierarchy_stats(clusters: DataFrame) -> DataFrame:
    d = path_depth("cl")
    return clusters.agg(
        F.count_distinct("cl_top").alias("n_top"),
        F.count_distinct(bottom_path("cl")).alias("n_bottom"),
        F.max(d).cast("int").alias("max_depth"),
        F.avg(d).cast("double").alias("mean_depth"),
        F.stddev_pop(d).cast("double").alias("std_depth"))


def validate_cluster_rows(clusters: DataFrame) -> DataFrame:
    """Every cluster row with an ``_issues`` array: bad_path, top_mismatch, null_flow,
    negative_flow, repeated_name."""
    names = clusters.groupBy("node_name").agg(F.count(F.lit(1)).alias("_rows"))
    with_rows = join_split_hot(clusters, names, "node_name", "left")
    bad_path = F.coalesce(~F.col("cl").rlike(VALID_PATH), F.lit(True))
    first = F.substring_index(F.col("cl"), ":", 1)
    mismatch = ~bad_path & F.coalesce(first != F.col("cl_top").cast("string"), F.lit(True))
    return with_rows.select(
        *clusters.columns,
        F.array_compact(F.array(
            F.when(bad_path, F.lit("bad_path")),
            F.when(mismatch, F.lit("top_mismatch")),
            F.when(F.col("flow").isNull(), F.lit("null_flow")),
            F.when((F.col("flow") < 0) | F.isnan("flow"), F.lit("negative_flow")),
            F.when(F.col("_rows") > 1, F.lit("repeated_name")))).alias("_issues"))


def edge_modules(edges: DataFrame, members: DataFrame, src: str = "uid", dst: str = "cited_uid",
                 inner: bool = True, hot: DataFrame | None = None) -> DataFrame:
    """Edges with the cl_top of both ends (``from_cl_top``, ``to_cl_top``).

    With ``inner`` only edges whose two ends have a cluster remain; otherwise a missing
    cluster is null.  The cited side is where the hot ids are, so it joins with hot keys split
    (``hot`` optionally names them, from a cheaper source than ``edges``).
    """
    how = "inner" if inner else "left"
    m_src = members.select(F.col("node").alias(src), F.col("cl_top").alias("from_cl_top"))
    m_dst = members.select(F.col("node").alias(dst), F.col("cl_top").alias("to_cl_top"))
    a = edges.join(m_src, src, how)
    return join_split_hot(a, m_dst, dst, how, hot=hot)


def place_by_neighbours(edges: DataFrame, members: DataFrame, paper_ids: DataFrame, hot: DataFrame | None = None,
                        src: str = "uid", dst: str = "cited_uid") -> DataFrame:
    """The top-level cluster that each paper without one is most linked to by citations.

    ``members``: (node, cl_top); ``paper_ids``: (id), distinct.  Every clustered paper that cites or is cited
    has one vote; equal clusters go to the smallest number.  Returns (uid, cl_top, n_in_cluster,
    n_neighbors) for every paper that isn't in ``members``, with null and zeros where nothing votes.
    Votes are added up per paper and cluster in each task, so a highly cited paper costs few rows.
    """
    left = paper_ids.join(members.select(F.col("node").alias("id")), "id", "left_anti")
    voters = members.where("cl_top is not null")
    cites = edges.join(left.select(F.col("id").alias(src)), src, "left_semi")
    cites = join_split_hot(cites, voters.select(F.col("node").alias(dst), "cl_top"), dst, hot=hot) \
        .select(F.col(src).alias("uid"), F.col(dst).alias("voter"), "cl_top")
    cited = edges.join(voters.select(F.col("node").alias(src), "cl_top"), src)
    cited = join_split_hot(cited, left.select(F.col("id").alias(dst)), dst, "left_semi", hot=hot) \
        .select(F.col(dst).alias("uid"), F.col(src).alias("voter"), "cl_top")
    votes = cites.unionByName(cited).distinct().groupBy("uid", "cl_top").agg(F.count(F.lit(1)).alias("n"))
    winner = votes.groupBy("uid").agg(F.sum("n").alias("n_neighbors"), F.max(F.struct("n", (-F.col("cl_top")).alias("neg"))).alias("best"))
    return left.withColumnRenamed("id", "uid").join(winner, "uid", "left").select(
        "uid", (-F.col("best.neg")).alias("cl_top"), F.coalesce("best.n", F.lit(0)).cast("long").alias("n_in_cluster"),
        F.coalesce("n_neighbors", F.lit(0)).cast("long").alias("n_neighbors"))


def top_by_flow(clusters: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The k highest-flow rows of every cl_top (ties by node_name), with their rank.

    Two stages keep a huge cluster from landing whole in one task: first the top k within
    each (cl_top, salt) bucket, then the top k of those at most k * salt_buckets rows.
    """
    rows = clusters.where(F.col("flow").isNotNull())
    salt = F.abs(F.xxhash64("node_name")) % salt_buckets
    order = [F.col("flow").desc(), F.col("node_name").asc()]
    w1 = Window.partitionBy("cl_top", "_salt").orderBy(*order)
    stage1 = rows.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)) \
        .where(F.col("_r") <= k)
    w2 = Window.partitionBy("cl_top").orderBy(*order)
    return stage1.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k) \
        .select("cl_top", "rank", "node_name", "flow")


def label_terms(papers: DataFrame, size: int = 10) -> DataFrame:
    """(cl_top, rank, term, n_papers, score): the title words that set a cluster's papers apart.

    ``papers``: one row per paper with cl_top and title, written, as it is read three times.  With a and b
    the share of the cluster's and of all papers that have a word, its score is a ln(a / b).  Words are
    lower-cased runs of letters and digits.  Papers are counted per cluster and word before they are
    shuffled, and each task keeps only its best ``size`` words of a cluster.
    """
    total = papers.count()
    sizes = papers.groupBy("cl_top").agg(F.count(F.lit(1)).alias("_size"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0))
    counts = papers.select("cl_top", F.explode(words).alias("term")).groupBy("cl_top", "term").agg(F.count(F.lit(1)).alias("n_papers"))
    everywhere = counts.groupBy("term").agg(F.sum("n_papers").alias("_all"))
    a, b = F.col("n_papers") / F.col("_size"), F.col("_all") / F.lit(total)
    scored = join_split_hot(counts, everywhere, "term").join(sizes, "cl_top").where(a > b).withColumn("score", a * F.ln(a / b))
    best = Window.partitionBy("cl_top").orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select("cl_top", "rank", "term", "n_papers", "score")


def related_papers(clusters: DataFrame, paper_ids: DataFrame, size: int = 10) -> DataFrame:
    """For each paper, the ``size`` others that share the most modules with it, then those with the highest flow.

    A paper's modules are the beginnings of its path ``cl`` without the whole path.  ``paper_ids``: distinct
    ids (id).  Returns (uid, rank, recommended_uid, level, flow), ties to the smaller id; level is the number of
    shared modules.  Papers without a finite flow get recommendations but aren't recommended.

    Papers of one bottom module share one list.  It needs only the best ``2 * size`` of each module around it:
    a deeper module with more than ``size`` papers fills the list itself, and a smaller one can't hide more.
    """
    papers = (cluster_rows_by_name(clusters).join(paper_ids.select(F.col("id").alias("node_name")), "node_name", "left_semi")
              .select(F.col("node_name").alias("uid"), F.split("cl", ":").alias("_parts"), "flow")
              .where(F.size("_parts") > 1).select("uid", "flow", F.slice("_parts", F.lit(1), F.size("_parts") - 1).alias("path")))
    modules = F.explode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda k: F.slice("path", F.lit(1), k))).alias("module")
    best = Window.partitionBy("module").orderBy(F.desc("flow"), "uid")
    tops = (papers.where("flow is not null and not isnan(flow) and abs(flow) < double('infinity')").select("uid", "flow", modules)
            .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= 2 * size)
            .select("module", F.struct((-F.size("module")).alias("depth"), (-F.col("flow")).alias("less"), F.col("uid").alias("id"), "flow").alias("entry")))
    nearest = (papers.select("path").distinct().select("path", modules).join(tops, "module")
               .groupBy("path", "entry.id").agg(F.min("entry").alias("entry"))                   # at its deepest shared module
               .groupBy("path").agg(F.slice(F.sort_array(F.collect_list("entry")), 1, size + 1).alias("entries")))
    others = F.slice(F.filter("entries", lambda e: e["id"] != F.col("uid")), 1, size)
    return (join_split_hot(papers.select("uid", "path"), nearest, "path").select("uid", F.posexplode(others).alias("_at", "_e"))
            .select("uid", (F.col("_at") + 1).alias("rank"), F.col("_e.id").alias("recommended_uid"), (-F.col("_e.depth")).alias("level"), "_e.flow"))

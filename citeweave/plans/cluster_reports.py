"""Reports over the clustering: sizes, hierarchy, checks and cluster-level maps of citations.

Members of a cluster are cluster rows whose node_name is a paper id; a member's paper data is
the record the merged paper table keeps for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.functions.dates import parse_pub_date
from citeweave.functions.text import is_review, subject_categories
from citeweave.operators import clusters as C
from citeweave.operators.frames import combine_one_row
from citeweave.operators.joins import hot_targets
from citeweave.operators.papers import kept_paper_rows, paper_ids
from citeweave.plans.build_citations import citation_network
from citeweave.plans.sql_parts import CLUSTER_BY_NAME, DATED_PAPERS, KEPT_PAPERS, PRUNED_EDGES
from citeweave.sources.tables import citation_links, cluster_assignments, paper_records


def _members(spark, tables_dir, *cols) -> DataFrame:
    """Cluster rows joined to the kept record of their paper (inner: papers only)."""
    kept = kept_paper_rows(paper_records(spark, tables_dir)).select("uid", *cols)
    rows = cluster_assignments(spark, tables_dir)
    return rows.join(kept, rows["node_name"] == kept["uid"]).drop("uid")


CLUSTER_SIZES_SQL = """SELECT cl_top, count(*) AS n_nodes,
  count(*) FILTER (WHERE node_name IN (SELECT uid FROM paper_records WHERE uid IS NOT NULL)) AS n_papers,
  sum(CAST(flow AS DOUBLE)) AS total_flow, count(*) FILTER (WHERE flow IS NULL) AS n_null_flow
FROM cluster_assignments GROUP BY cl_top"""


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, paper count and total flow of every top-level cluster."""
    return C.cluster_sizes(cluster_assignments(spark, tables_dir),
                           paper_ids(paper_records(spark, tables_dir)))


BOTTOM_CLUSTERS_SQL = """SELECT path, min(cl_top) AS cl_top, CAST(len(string_split(path, ':')) AS INTEGER) AS depth,
  count(*) AS n_nodes, sum(CAST(flow AS DOUBLE)) AS total_flow
FROM (SELECT *, regexp_replace(cl, '(^|:)[^:]*$', '') AS path FROM cluster_assignments) GROUP BY path"""


def bottom_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-level clusters (paths without the leaf) with size, depth and total flow."""
    return C.bottom_clusters(cluster_assignments(spark, tables_dir))


HIERARCHY_STATS_SQL = """SELECT count(DISTINCT cl_top) AS n_top,
  count(DISTINCT regexp_replace(cl, '(^|:)[^:]*$', '')) AS n_bottom,
  CAST(max(len(string_split(cl, ':'))) AS INTEGER) AS max_depth,
  avg(len(string_split(cl, ':'))) AS mean_depth, stddev_pop(len(string_split(cl, ':'))) AS std_depth
FROM cluster_assignments"""


def hierarchy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of top and bottom clusters and the depth distribution over nodes."""
    return C.hierarchy_stats(cluster_assignments(spark, tables_dir))


VALIDATE_CLUSTER_ASSIGNMENTS_SQL = """WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY node_name) AS nrows,
         NOT coalesce(regexp_matches(cl, '^[1-9][0-9]*(:[1-9][0-9]*)+$'), false) AS bad
  FROM cluster_assignments)
SELECT node_id, node_name, 'bad_path' AS issue FROM c WHERE bad
UNION ALL SELECT node_id, node_name, 'top_mismatch' FROM c
  WHERE NOT bad AND split_part(cl, ':', 1) <> CAST(cl_top AS VARCHAR)
UNION ALL SELECT node_id, node_name, 'null_flow' FROM c WHERE flow IS NULL
UNION ALL SELECT node_id, node_name, 'negative_flow' FROM c WHERE flow < 0 OR isnan(flow)
UNION ALL SELECT node_id, node_name, 'repeated_name' FROM c WHERE nrows > 1"""


def validate_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cluster row and issue found; rows without issues give nothing."""
    flagged = C.validate_cluster_rows(cluster_assignments(spark, tables_dir))
    return flagged.select("node_id", "node_name", F.explode("_issues").alias("issue"))


def write_validated_clusters(spark: SparkSession, clusters: DataFrame, clean_path: str,
                             quarantine_path: str) -> None:
    """Write rows without issues to a clean table and the others, with issues, to quarantine.

    The checks run once: the flagged rows are checkpointed and both outputs read from them.
    """
    flagged = C.validate_cluster_rows(clusters).checkpoint()
    flagged.where(F.size("_issues") == 0).drop("_issues").write.mode("errorifexists").parquet(clean_path)
    flagged.where(F.size("_issues") > 0).write.mode("errorifexists").parquet(quarantine_path)


CLUSTER_CITATION_MATRIX_SQL = f"""WITH {PRUNED_EDGES}, {CLUSTER_BY_NAME}
SELECT a.cl_top AS from_cl_top, b.cl_top AS to_cl_top, count(*) AS n_edges
FROM pruned p JOIN cl_rows a ON a.node_name = p.uid JOIN cl_rows b ON b.node_name = p.cited_uid
GROUP BY 1, 2"""


def _network_with_modules(spark, tables_dir, inner: bool) -> DataFrame:
    links = citation_links(spark, tables_dir)
    edges = citation_network(links)
    members = C.membership(cluster_assignments(spark, tables_dir))
    return C.edge_modules(edges, members, inner=inner, hot=hot_targets(links))


def cluster_citation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations between top-level clusters (pruned network, both ends clustered)."""
    e = _network_with_modules(spark, tables_dir, inner=True)
    return e.groupBy("from_cl_top", "to_cl_top").agg(F.count(F.lit(1)).alias("n_edges"))


CLUSTER_INTERNAL_SHARE_SQL = f"""WITH {PRUNED_EDGES}, {CLUSTER_BY_NAME}
SELECT a.cl_top, count(*) AS n_out, count(*) FILTER (WHERE b.cl_top = a.cl_top) AS n_internal,
  CAST(count(*) FILTER (WHERE b.cl_top = a.cl_top) AS DOUBLE) / count(*) AS share
FROM pruned p JOIN cl_rows a ON a.node_name = p.uid LEFT JOIN cl_rows b ON b.node_name = p.cited_uid
GROUP BY a.cl_top"""


def cluster_internal_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cluster's outgoing citations that stay inside it."""
    e = _network_with_modules(spark, tables_dir, inner=False).where(F.col("from_cl_top").isNotNull())
    out = e.groupBy(F.col("from_cl_top").alias("cl_top")).agg(
        F.count(F.lit(1)).alias("n_out"),
        F.count(F.when(F.col("to_cl_top") == F.col("from_cl_top"), 1)).alias("n_internal"))
    return out.withColumn("share", F.col("n_internal") / F.col("n_out"))


LARGE_CLUSTERS_SQL = f"""WITH {PRUNED_EDGES}, {CLUSTER_BY_NAME},
big AS (SELECT cl_top FROM cluster_assignments GROUP BY cl_top HAVING count(*) >= 100)
SELECT a.cl_top, p.uid, p.cited_uid FROM pruned p
JOIN cl_rows a ON a.node_name = p.uid JOIN cl_rows b ON b.node_name = p.cited_uid
WHERE a.cl_top = b.cl_top AND a.cl_top IN (SELECT cl_top FROM big)"""


def large_clusters(spark: SparkSession, tables_dir: str, min_size: int = 100) -> DataFrame:
    """Internal edges of top-level clusters with at least ``min_size`` rows."""
    clusters = cluster_assignments(spark, tables_dir)
    big = clusters.groupBy("cl_top").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= min_size).select("cl_top")
    members = C.membership(clusters).join(big, "cl_top", "left_semi")
    links = citation_links(spark, tables_dir)
    e = C.edge_modules(citation_network(links), members, inner=True, hot=hot_targets(links))
    return e.where(F.col("from_cl_top") == F.col("to_cl_top")) \
        .select(F.col("from_cl_top").alias("cl_top"), "uid", "cited_uid")


CLUSTER_MODULARITY_SQL = f"""WITH {PRUNED_EDGES}, {CLUSTER_BY_NAME},
e AS (SELECT coalesce('c' || CAST(a.cl_top AS VARCHAR), 'n' || p.uid) AS ma,
             coalesce('c' || CAST(b.cl_top AS VARCHAR), 'n' || p.cited_uid) AS mb
      FROM pruned p LEFT JOIN cl_rows a ON a.node_name = p.uid LEFT JOIN cl_rows b ON b.node_name = p.cited_uid),
outc AS (SELECT ma AS m, count(*) AS o FROM e GROUP BY ma),
inc AS (SELECT mb AS m, count(*) AS i FROM e GROUP BY mb)
SELECT (SELECT count(*) FROM e) AS n_edges,
  (SELECT count(*) FROM (SELECT ma FROM e UNION SELECT mb FROM e)) AS n_modules,
  CAST((SELECT count(*) FROM e WHERE ma = mb) AS DOUBLE) / (SELECT count(*) FROM e)
  - (SELECT sum(CAST(o AS DOUBLE) * i) FROM outc JOIN inc USING (m))
    / (CAST((SELECT count(*) FROM e) AS DOUBLE) * (SELECT count(*) FROM e)) AS modularity"""


def cluster_modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed modularity of the top-level clustering on the pruned network.

    Nodes without a cluster row are modules of their own.  Everything is an aggregate over
    edges keyed by module: no per-module data reaches the driver.
    """
    e = _network_with_modules(spark, tables_dir, inner=False)
    e = e.select(
        F.coalesce(F.concat(F.lit("c"), F.col("from_cl_top").cast("string")),
                   F.concat(F.lit("n"), F.col("uid"))).alias("ma"),
        F.coalesce(F.concat(F.lit("c"), F.col("to_cl_top").cast("string")),
                   F.concat(F.lit("n"), F.col("cited_uid"))).alias("mb"))
    ends = e.select(F.explode(F.array(
        F.struct(F.col("ma").alias("m"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("mb").alias("m"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("x"))
    per_module = ends.groupBy("x.m").agg(F.sum("x.o").alias("o"), F.sum("x.i").alias("i"))
    expected = per_module.agg(F.count(F.lit(1)).alias("n_modules"),
                              F.sum(F.col("o").cast("double") * F.col("i")).alias("oi"))
    observed = e.agg(F.count(F.lit(1)).alias("n_edges"),
                     F.count(F.when(F.col("ma") == F.col("mb"), 1)).alias("internal"))
    both = combine_one_row(observed, expected)
    m = F.col("n_edges").cast("double")
    return both.select("n_edges", "n_modules",
                       (F.col("internal") / m - F.col("oi") / (m * m)).alias("modularity"))


TOP_PAPERS_PER_CLUSTER_SQL = f"""WITH {KEPT_PAPERS},
r AS (SELECT cl_top, node_name, flow,
        row_number() OVER (PARTITION BY cl_top ORDER BY flow DESC, node_name) AS rn
      FROM cluster_assignments WHERE flow IS NOT NULL)
SELECT r.cl_top, CAST(rn AS INTEGER) AS rank, r.node_name, r.flow, kept.title
FROM r LEFT JOIN kept ON kept.uid = r.node_name WHERE rn <= 10"""


def top_papers_per_cluster(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-flow nodes of every top-level cluster with their titles."""
    top = C.top_by_flow(cluster_assignments(spark, tables_dir), k)
    kept = kept_paper_rows(paper_records(spark, tables_dir)).select(F.col("uid").alias("node_name"), "title")
    return top.join(kept, "node_name", "left").select("cl_top", "rank", "node_name", "flow", "title")


CLUSTER_SUBJECT_PROFILE_SQL = f"""WITH {KEPT_PAPERS},
m AS (SELECT c.cl_top, c.node_id, k.subject_extended FROM cluster_assignments c JOIN kept k ON k.uid = c.node_name),
pieces AS (SELECT cl_top, node_id, trim(unnest(string_split(subject_extended, ';'))) AS cat FROM m),
cats AS (SELECT DISTINCT cl_top, node_id, cat FROM pieces WHERE cat <> '' AND cat <> 'NULL'),
counts AS (SELECT cl_top, cat, count(*) AS n FROM cats GROUP BY 1, 2),
ncat AS (SELECT cl_top, count(DISTINCT node_id) AS n_categorised FROM cats GROUP BY 1),
best AS (SELECT cl_top, cat, n, row_number() OVER (PARTITION BY cl_top ORDER BY n DESC, cat) AS rn FROM counts)
SELECT ncat.cl_top, n_categorised, cat AS top_category, n AS top_count
FROM ncat JOIN best ON best.cl_top = ncat.cl_top AND rn = 1"""


def cluster_subject_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subject category listed by most members of each top-level cluster."""
    m = _members(spark, tables_dir, "subject_extended") \
        .select("cl_top", "node_id", subject_categories("subject_extended").alias("cats"))
    m = m.where(F.size("cats") > 0)
    n_cat = m.groupBy("cl_top").agg(F.count(F.lit(1)).alias("n_categorised"))
    counts = m.select("cl_top", F.explode("cats").alias("cat")).groupBy("cl_top", "cat") \
        .agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("cl_top").agg(F.min(F.struct((-F.col("n")).alias("neg"), "cat")).alias("b"))
    return n_cat.join(best, "cl_top").select(
        "cl_top", "n_categorised", F.col("b.cat").alias("top_category"),
        (-F.col("b.neg")).alias("top_count"))


CLUSTER_YEAR_PROFILE_SQL = f"""WITH {DATED_PAPERS},
m AS (SELECT c.cl_top, year(d.pdate) AS y FROM cluster_assignments c JOIN dated d ON d.uid = c.node_name
      WHERE d.pdate IS NOT NULL)
SELECT cl_top, count(*) AS n_dated, CAST(min(y) AS INTEGER) AS min_year, CAST(max(y) AS INTEGER) AS max_year,
  avg(y) AS mean_year FROM m GROUP BY cl_top"""


def cluster_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated members and their earliest, latest and mean publication year per cluster."""
    m = _members(spark, tables_dir, "pub_date").select(
        "cl_top", F.year(parse_pub_date("pub_date")).alias("y")).where(F.col("y").isNotNull())
    return m.groupBy("cl_top").agg(
        F.count(F.lit(1)).alias("n_dated"), F.min("y").cast("int").alias("min_year"),
        F.max("y").cast("int").alias("max_year"), F.avg("y").alias("mean_year"))


REVIEW_SHARE_PER_CLUSTER_SQL = f"""WITH {KEPT_PAPERS},
m AS (SELECT c.cl_top, coalesce(lower(trim(k.doc_type)) = 'review', false) AS r
      FROM cluster_assignments c JOIN kept k ON k.uid = c.node_name)
SELECT cl_top, count(*) AS n_papers, count(*) FILTER (WHERE r) AS n_reviews,
  CAST(count(*) FILTER (WHERE r) AS DOUBLE) / count(*) AS share FROM m GROUP BY cl_top"""


def review_share_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of review articles among each cluster's member papers."""
    m = _members(spark, tables_dir, "doc_type")
    out = m.groupBy("cl_top").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.count(F.when(F.coalesce(is_review("doc_type"), F.lit(False)), 1)).alias("n_reviews"))
    return out.withColumn("share", F.col("n_reviews") / F.col("n_papers"))


RECOMMEND_RELATED_PAPERS_SQL = f"""WITH {CLUSTER_BY_NAME},
p AS (SELECT node_name AS uid, flow, string_split(cl, ':') AS parts FROM cl_rows WHERE node_name IN (SELECT uid FROM paper_records)),
k AS (SELECT uid, flow, parts, unnest(range(1, len(parts))) AS depth FROM p),
m AS (SELECT uid, flow, array_to_string(parts[1:depth], ':') AS module FROM k),
s AS (SELECT a.uid, b.uid AS recommended_uid, CAST(count(*) AS INTEGER) AS level, b.flow FROM m a JOIN m b ON b.module = a.module AND b.uid <> a.uid
      WHERE isfinite(b.flow) GROUP BY a.uid, b.uid, b.flow),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY level DESC, flow DESC, recommended_uid) AS rank FROM s)
SELECT uid, rank, recommended_uid, level, flow FROM r WHERE rank <= 10"""


def recommend_related_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten papers closest to each clustered paper in the cluster hierarchy, highest flow first."""
    return C.related_papers(cluster_assignments(spark, tables_dir), paper_ids(paper_records(spark, tables_dir)))

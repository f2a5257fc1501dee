"""Reports over the citation exports: degrees, overlaps, repeats and sketches.

All of them start from the clean edges: distinct (uid, cited_uid) pairs of export rows whose
target is not null and not the text NULL, ids compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from citeweave.operators import citations as E
from citeweave.operators.frames import RoundStore
from citeweave.operators.papers import kept_paper_rows, paper_ids
from citeweave.operators.sketches import approx_distinct, heavy_hitters
from citeweave.plans.sql_parts import CLEAN_EDGES, KEPT_PAPERS, PRUNED_EDGES
from citeweave.sources.tables import citation_links, paper_records


def _clean(spark, tables_dir):
    return E.clean_edges(citation_links(spark, tables_dir))


# --- degrees -------------------------------------------------------------------------------

IN_DEGREE_SQL = f"""WITH {CLEAN_EDGES}
SELECT cited_uid, count(*) AS n_citations FROM clean GROUP BY cited_uid"""


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations received per cited id (distinct citing ids over clean edges)."""
    return E.in_degree(_clean(spark, tables_dir))


OUT_DEGREE_SQL = """SELECT uid, count(DISTINCT CASE WHEN cited_uid <> 'NULL' THEN cited_uid END)
  AS n_references FROM citation_links GROUP BY uid"""


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct references of every id that appears as a citing id in the exports."""
    return E.out_degree(citation_links(spark, tables_dir))


DEGREE_DISTRIBUTION_SQL = f"""WITH {CLEAN_EDGES},
deg AS (SELECT cited_uid, count(*) AS k FROM clean GROUP BY cited_uid)
SELECT k AS in_degree, count(*) AS n_ids FROM deg GROUP BY k"""


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of citation counts: how many cited ids receive exactly k citations."""
    return E.degree_distribution(_clean(spark, tables_dir))


TOP_CITED_PAPERS_SQL = f"""WITH {CLEAN_EDGES}, {KEPT_PAPERS},
deg AS (SELECT cited_uid, count(*) AS n_citations FROM clean GROUP BY cited_uid),
top AS (SELECT cited_uid, n_citations,
          CAST(row_number() OVER (ORDER BY n_citations DESC, cited_uid) AS INTEGER) AS rank
        FROM deg ORDER BY n_citations DESC, cited_uid LIMIT 100)
SELECT rank, cited_uid, n_citations, kept.title FROM top LEFT JOIN kept ON kept.uid = top.cited_uid"""


def top_cited_papers(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n most cited ids with their titles, ranked (ties by id)."""
    deg = E.in_degree(_clean(spark, tables_dir))
    # per-task top-n, then a merge of n rows per task: never a global sort of all ids
    top = deg.orderBy(F.col("n_citations").desc(), F.col("cited_uid").asc()).limit(n)
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_citations").desc(), F.col("cited_uid").asc())).cast("int"))
    kept = kept_paper_rows(paper_records(spark, tables_dir)).select("uid", "title")
    # the top list has at most n rows, a proven bound, so it is the broadcast side
    titles = kept.join(F.broadcast(top.select("cited_uid")), kept["uid"] == F.col("cited_uid"))
    return (top.join(titles.select("cited_uid", "title"), "cited_uid", "left")
            .select("rank", "cited_uid", "n_citations", "title"))


# --- pairs and repeats ---------------------------------------------------------------------

RECIPROCAL_CITATIONS_SQL = f"""WITH {CLEAN_EDGES}
SELECT a.uid AS uid_a, a.cited_uid AS uid_b FROM clean a JOIN clean b
  ON a.uid = b.cited_uid AND a.cited_uid = b.uid WHERE a.uid < a.cited_uid"""


def reciprocal_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different papers citing each other, smaller id first."""
    return E.reciprocal_pairs(_clean(spark, tables_dir))


SELF_CITATIONS_SQL = """SELECT uid, count(*) AS n_rows, CAST(count(DISTINCT shard) AS INTEGER) AS n_shards
FROM citation_links WHERE cited_uid = uid GROUP BY uid"""


def self_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers citing themselves, with how many export rows and shards carry it."""
    return E.self_citations(citation_links(spark, tables_dir))


UNRESOLVED_REFERENCES_SQL = f"""WITH {CLEAN_EDGES},
deg AS (SELECT cited_uid, count(*) AS n_citations FROM clean GROUP BY cited_uid)
SELECT cited_uid, n_citations, cited_uid IN (SELECT uid FROM clean) AS cites_anything
FROM deg WHERE cited_uid NOT IN (SELECT uid FROM paper_records WHERE uid IS NOT NULL)"""


def unresolved_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited ids without a paper record, with citation counts and whether they cite anything."""
    return E.unresolved_references(_clean(spark, tables_dir),
                                   paper_ids(paper_records(spark, tables_dir)))


SHARD_OVERLAP_SQL = """WITH e AS (
  SELECT uid, cited_uid, min(shard) lo, max(shard) hi FROM citation_links
  WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL' GROUP BY uid, cited_uid)
SELECT 'both' AS source, count(*) FILTER (WHERE lo = 0 AND hi = 1) AS n_edges FROM e
UNION ALL SELECT 'first_only', count(*) FILTER (WHERE lo = 0 AND hi = 0) FROM e
UNION ALL SELECT 'second_only', count(*) FILTER (WHERE lo = 1 AND hi = 1) FROM e"""


def shard_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean edges exported by both databases, only the first, or only the second."""
    return E.shard_overlap(citation_links(spark, tables_dir))


REFERENCE_LISTS_SQL = f"""WITH {CLEAN_EDGES}
SELECT uid, list_sort(list(cited_uid)) AS cited_uids, CAST(count(*) AS INTEGER) AS n_references
FROM clean GROUP BY uid"""


def reference_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each citing paper's sorted, distinct reference list."""
    return E.reference_lists(_clean(spark, tables_dir))


PAPERS_WITHOUT_CITATIONS_SQL = f"""WITH {CLEAN_EDGES}
SELECT DISTINCT uid FROM paper_records WHERE uid IS NOT NULL
  AND uid NOT IN (SELECT uid FROM clean) AND uid NOT IN (SELECT cited_uid FROM clean)"""


def papers_without_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper records that take part in no clean citation at all."""
    nodes = E.edge_nodes(_clean(spark, tables_dir), out="id")
    return paper_ids(paper_records(spark, tables_dir)).join(nodes, "id", "left_anti") \
        .select(F.col("id").alias("uid"))


# --- pruning -------------------------------------------------------------------------------

def prune_to_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat the dead-end prune until nothing changes: the stable core of the network."""
    return E.prune_to_fixpoint(_clean(spark, tables_dir))


STAGE_NETWORK_SUMMARY_SQL = f"""WITH {PRUNED_EDGES},
sentinel AS (SELECT uid, cited_uid FROM citation_links WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL'),
clustered_ids AS (SELECT DISTINCT uid AS id FROM paper_records
                  WHERE uid IN (SELECT node_name FROM cluster_assignments)),
clustered AS (SELECT uid, cited_uid FROM pruned WHERE uid IN (SELECT id FROM clustered_ids)
              AND cited_uid IN (SELECT id FROM clustered_ids)),
stages AS (
  SELECT 'raw' AS stage, uid, cited_uid FROM citation_links
  UNION ALL SELECT 'sentinel', uid, cited_uid FROM sentinel
  UNION ALL SELECT 'distinct', uid, cited_uid FROM clean
  UNION ALL SELECT 'pruned', uid, cited_uid FROM pruned
  UNION ALL SELECT 'clustered', uid, cited_uid FROM clustered),
edges AS (SELECT stage, count(*) AS n_edges FROM stages GROUP BY stage),
nodes AS (SELECT stage, count(DISTINCT id) AS n_nodes FROM (
  SELECT stage, uid AS id FROM stages UNION ALL SELECT stage, cited_uid FROM stages) GROUP BY stage)
SELECT s.stage, coalesce(n.n_nodes, 0) AS n_nodes, s.n_edges
FROM (SELECT * FROM (VALUES ('raw'), ('sentinel'), ('distinct'), ('pruned'), ('clustered')) v(stage)) st
JOIN edges s ON s.stage = st.stage LEFT JOIN nodes n ON n.stage = st.stage"""


def _stage_counts(name: str, edges: DataFrame) -> DataFrame:
    """Edge rows and distinct non-null ids of one stage, in a single aggregate."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("uid").alias("id"), F.lit(1).alias("edge")),
        F.struct(F.col("cited_uid").alias("id"), F.lit(0).alias("edge")))).alias("e"))
    return ends.agg(F.count_distinct("e.id").alias("n_nodes"),
                    F.coalesce(F.sum("e.edge"), F.lit(0)).cast("long").alias("n_edges")) \
        .select(F.lit(name).alias("stage"), "n_nodes", "n_edges")


def stage_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node and edge counts at each preparation stage: raw, sentinel, distinct, pruned, clustered."""
    from citeweave.plans.filter_citations import clustered_network
    links = citation_links(spark, tables_dir).select("uid", "cited_uid")
    sentinel = E.drop_missing_targets(links)
    distinct = sentinel.distinct()
    pruned = E.prune_once(distinct)
    clustered = clustered_network(spark, tables_dir)
    frames = [_stage_counts(n, df) for n, df in
              [("raw", links), ("sentinel", sentinel), ("distinct", distinct),
               ("pruned", pruned), ("clustered", clustered)]]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- incremental merge ---------------------------------------------------------------------

APPEND_CITATION_EXPORT_SQL = """WITH s AS (
  SELECT DISTINCT uid, cited_uid, shard FROM citation_links
  WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL')
SELECT uid, cited_uid FROM s WHERE shard = 1
EXCEPT SELECT uid, cited_uid FROM s WHERE shard = 0"""


def append_citation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the second export not already in a table built from the first."""
    from citeweave.operators.history import new_edges
    links = citation_links(spark, tables_dir)
    existing = E.clean_edges(links.where(F.col("shard") == 0))
    incoming = E.clean_edges(links.where(F.col("shard") == 1))
    return new_edges(existing, incoming)


REFRESH_PRUNED_NETWORK_SQL = """WITH s AS (SELECT DISTINCT uid, cited_uid, shard = 0 AS known FROM citation_links
  WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL'),
o AS (SELECT uid, cited_uid FROM s WHERE known), a AS (SELECT DISTINCT uid, cited_uid FROM s),
stored AS (SELECT * FROM o WHERE cited_uid IN (SELECT uid FROM o)
  OR cited_uid IN (SELECT cited_uid FROM o GROUP BY cited_uid HAVING count(*) >= 2)),
now AS (SELECT * FROM a WHERE cited_uid IN (SELECT uid FROM a)
  OR cited_uid IN (SELECT cited_uid FROM a GROUP BY cited_uid HAVING count(*) >= 2))
SELECT n.uid, n.cited_uid, CASE WHEN o.uid IS NULL THEN 'new' ELSE 'revived' END AS reason FROM now n
LEFT JOIN o USING (uid, cited_uid) WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.uid = n.uid AND t.cited_uid = n.cited_uid)"""


def refresh_pruned_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edges that the network of the first database's export lacks once the other rows arrive."""
    from citeweave.operators.history import edges_to_add
    store = RoundStore(spark, "refresh")
    links = citation_links(spark, tables_dir)
    known = E.clean_edges(links.where("shard = 0"))
    stored = store.put(E.prune_once(known), pin=True)
    return store.finish(edges_to_add(stored, known, E.clean_edges(links.where("shard <> 0")), store))


# --- sketches ------------------------------------------------------------------------------

def approx_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct nodes, citing ids and cited ids of the clean graph, one pass.

    HyperLogLog ignores repeats, so the raw rows need no deduplication first.
    """
    rows = E.drop_missing_targets(citation_links(spark, tables_dir))
    ends = rows.select("uid", "cited_uid", F.explode(F.array("uid", "cited_uid")).alias("node"))
    return ends.agg(approx_distinct("node").alias("n_nodes"),
                    approx_distinct("uid").alias("n_citing"),
                    approx_distinct("cited_uid").alias("n_cited"))


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of the citation-count distribution, rank error at most 0.1% of the ids."""
    deg = E.in_degree(_clean(spark, tables_dir), out_col="k")
    est = deg.agg(F.percentile_approx("k", QUANTILES, 10000).alias("q"))
    return est.select(F.posexplode("q").alias("i", "in_degree")).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"),
        F.col("in_degree").cast("long"))


def approx_top_cited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited ids receiving at least 0.1% of clean citations, counted with bounded memory."""
    clean = _clean(spark, tables_dir)
    return heavy_hitters(clean, "cited_uid", support=0.001, error=0.0001)

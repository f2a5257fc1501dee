"""The individual steps of the preparation jobs, each runnable on its own over the tables.

They are the same operators the jobs compose; running one alone shows what a single step
does to the data (for example how many edges the sentinel filter or the deduplication
removes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.functions.dates import parse_pub_date as parse_date
from citeweave.operators import citations as E
from citeweave.operators import graph as G
from citeweave.operators import papers as P
from citeweave.operators.frames import RoundStore
from citeweave.operators.joins import hot_targets, semi_join_split_hot
from citeweave.plans.build_citations import citation_network
from citeweave.plans.build_papers import build_papers
from citeweave.plans.filter_citations import FILTER_CITATIONS_SQL, clustered_network, restrict_to_ids
from citeweave.plans.sql_parts import (CLEAN_EDGES, CLUSTER_BY_NAME, DATED_PAPERS, KEPT_PAPERS,
                                       PRUNED_EDGES, parsed_date)
from citeweave.sources.tables import citation_links, cluster_assignments, paper_records

DROP_NULL_SENTINEL_SQL = """SELECT uid, cited_uid, shard, exported_at FROM citation_links
WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL'"""


def drop_null_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows that name a cited paper (the text NULL and null mean none)."""
    return E.drop_missing_targets(citation_links(spark, tables_dir))


DISTINCT_EDGES_SQL = f"WITH {CLEAN_EDGES} SELECT uid, cited_uid FROM clean"


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean edges: distinct pairs over both exports."""
    return E.clean_edges(citation_links(spark, tables_dir))


CITING_IDS_SQL = f"WITH {CLEAN_EDGES} SELECT DISTINCT uid FROM clean"


def citing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with at least one clean outgoing citation."""
    return E.citing_ids(distinct_edges(spark, tables_dir)).withColumnRenamed("id", "uid")


CITED_MORE_THAN_ONCE_SQL = f"""WITH {CLEAN_EDGES}
SELECT cited_uid FROM clean GROUP BY cited_uid HAVING count(*) >= 2"""


def cited_more_than_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited ids with at least two clean citations."""
    return E.in_degree(distinct_edges(spark, tables_dir)).where(F.col("n_citations") >= 2).select("cited_uid")


UNION_DISTINCT_IDS_SQL = f"""WITH {CLEAN_EDGES}
SELECT uid AS id FROM clean UNION SELECT cited_uid FROM clean GROUP BY cited_uid HAVING count(*) >= 2"""


def union_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids the prune keeps as targets: citing ids and ids cited at least twice."""
    return citing_ids(spark, tables_dir).select(F.col("uid").alias("id")) \
        .unionByName(cited_more_than_once(spark, tables_dir).select(F.col("cited_uid").alias("id"))).distinct()


DEDUPE_BY_KEY_SQL = f"""WITH {KEPT_PAPERS} SELECT uid, shard, title, pub_date, doi, title_source,
  subject_extended, subject_traditional, doc_type, exported_at FROM kept"""


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole raw record per paper id: smallest shard, then smallest text fields."""
    return P.kept_paper_rows(paper_records(spark, tables_dir))


RESTRICT_TO_KEYS_SQL = f"""WITH {CLEAN_EDGES}
SELECT uid, cited_uid FROM clean WHERE cited_uid IN (SELECT uid FROM paper_records)"""


def restrict_to_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean edges whose cited paper has a record of its own: the references that can be looked up."""
    links = citation_links(spark, tables_dir)
    keys = P.paper_ids(paper_records(spark, tables_dir)).withColumnRenamed("id", "cited_uid")
    return semi_join_split_hot(E.clean_edges(links), keys, "cited_uid", hot=hot_targets(links)).select("uid", "cited_uid")


INDUCED_SUBGRAPH_SQL = f"""WITH {CLEAN_EDGES}, nodes AS (SELECT node_name FROM cluster_assignments)
SELECT uid, cited_uid FROM clean WHERE uid IN (SELECT node_name FROM nodes) AND cited_uid IN (SELECT node_name FROM nodes)"""


def induced_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean edges between nodes of the clustering, whether or not they have a record or survive the prune."""
    links = citation_links(spark, tables_dir)
    nodes = cluster_assignments(spark, tables_dir).select(F.col("node_name").alias("id"))
    return restrict_to_ids(E.clean_edges(links), nodes, hot=hot_targets(links))


PRUNE_DANGLING_SQL = f"""WITH clustered AS ({FILTER_CITATIONS_SQL})
SELECT uid, cited_uid FROM clustered WHERE cited_uid IN (SELECT uid FROM clustered)
   OR cited_uid IN (SELECT cited_uid FROM clustered GROUP BY cited_uid HAVING count(*) >= 2)"""


def prune_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustered network without the papers that its restriction to clustered papers left dangling."""
    return E.prune_once(RoundStore(spark, "clustered").put(clustered_network(spark, tables_dir)))


ATTACH_CLUSTERS_SQL = f"""WITH {KEPT_PAPERS}, {CLUSTER_BY_NAME}
SELECT k.uid, k.shard, k.title, k.pub_date, k.doi, k.title_source, k.subject_extended, k.subject_traditional,
       k.doc_type, k.exported_at, c.node_id, c.cl, c.cl_top, c.flow
FROM kept k LEFT JOIN cl_rows c ON c.node_name = k.uid"""


def attach_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw record kept per paper id with its cluster columns, null for unclustered papers."""
    papers = P.kept_paper_rows(paper_records(spark, tables_dir))
    return P.attach_clusters(papers, cluster_assignments(spark, tables_dir)).select(*papers.columns, "node_id", "cl", "cl_top", "flow")


PARSE_PUB_DATE_SQL = f"SELECT uid, shard, pub_date, {parsed_date('pub_date')} AS parsed FROM paper_records"


def parse_pub_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row's raw publication date next to its lenient parse."""
    rows = paper_records(spark, tables_dir)
    return rows.select("uid", "shard", "pub_date", parse_date("pub_date").alias("parsed"))


DROP_UNCLUSTERED_SQL = f"""WITH {DATED_PAPERS}, {CLUSTER_BY_NAME}
SELECT d.uid, d.title, d.pdate AS pub_date, d.doi, d.title_source, d.subject_extended,
       d.subject_traditional, c.node_id, c.cl, c.cl_top, c.flow
FROM dated d JOIN cl_rows c ON c.node_name = d.uid"""


def drop_unclustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged papers that have cluster data."""
    return build_papers(spark, tables_dir).where(F.col("cl").isNotNull())


NETWORK_SUMMARY_SQL = f"""WITH {PRUNED_EDGES}
SELECT (SELECT count(*) FROM (SELECT uid FROM pruned UNION SELECT cited_uid FROM pruned)) AS n_nodes,
  (SELECT count(*) FROM pruned) AS n_edges"""


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct nodes and edges of the pruned network."""
    edges = citation_network(citation_links(spark, tables_dir))
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("uid").alias("id"), F.lit(1).alias("edge")),
        F.struct(F.col("cited_uid").alias("id"), F.lit(0).alias("edge")))).alias("e"))
    return ends.agg(F.count_distinct("e.id").alias("n_nodes"),
                    F.coalesce(F.sum("e.edge"), F.lit(0)).cast("long").alias("n_edges"))


ENCODE_ARCS_SQL = f"""WITH {PRUNED_EDGES},
n AS (SELECT uid AS node_name FROM pruned UNION SELECT cited_uid FROM pruned),
v AS (SELECT row_number() OVER (ORDER BY node_name) AS node_id, node_name FROM n)
SELECT s.node_id AS src_id, d.node_id AS dst_id FROM pruned p
JOIN v s ON s.node_name = p.uid JOIN v d ON d.node_name = p.cited_uid"""


def encode_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pruned network's edges as pairs of dense vertex numbers."""
    edges = RoundStore(spark, "arcs").put(citation_network(citation_links(spark, tables_dir)))
    vertices, _ = G.vertex_index(edges)
    return G.encode_arcs(edges, vertices)


SELECT_COLUMNS_SQL = """SELECT uid, title, pub_date, doi, title_source, subject_extended, subject_traditional
FROM paper_records"""


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper export rows projected by name to the seven fields the paper table keeps."""
    from citeweave.sources.tables import PAPER_FIELDS
    return paper_records(spark, tables_dir).select(*PAPER_FIELDS)


RENAME_COLUMN_SQL = "SELECT node_id, node_name AS uid, cl, cl_top, flow FROM cluster_assignments"


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster rows with the node name under the paper key's name, ready to join papers."""
    return cluster_assignments(spark, tables_dir).withColumnRenamed("node_name", "uid")


UNION_SHARDS_SQL = "SELECT uid, cited_uid, shard FROM citation_links"


def union_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports' edge rows in one table, each with its shard; the exports are read once."""
    return citation_links(spark, tables_dir).select("uid", "cited_uid", "shard")


ROW_COUNT_SQL = """SELECT 'citation_links' AS table_name, count(*) AS n_rows FROM citation_links
UNION ALL SELECT 'paper_records', count(*) FROM paper_records
UNION ALL SELECT 'cluster_assignments', count(*) FROM cluster_assignments
UNION ALL SELECT 'word_vectors', count(*) FROM word_vectors"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each input table, the first figure a preparation run logs."""
    from citeweave.sources.tables import CITATION_LINKS, CLUSTER_ASSIGNMENTS, PAPER_RECORDS, WORD_VECTORS, read_table
    from citeweave.sources.tsv import union_by_name
    return union_by_name([read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("n_rows"))
                          .select(F.lit(t).alias("table_name"), "n_rows")
                          for t in (CITATION_LINKS, PAPER_RECORDS, CLUSTER_ASSIGNMENTS, WORD_VECTORS)])

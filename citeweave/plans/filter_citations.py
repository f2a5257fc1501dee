"""Keep the citations between clustered papers and write them as Parquet.

A clustered paper has a record in the paper table and a cluster row.  The clustered ids are
deduplicated first, so repeated papers never multiply edges; each endpoint is then checked with
a semi join.  The cited side holds the hot ids, so that semi join goes through
``semi_join_split_hot``, which handles the heaviest ids with a size-bounded broadcast.

Command line::

    python -m citeweave.plans.filter_citations citations.parquet out.parquet --papers papers.parquet
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from citeweave.operators.joins import hot_targets, semi_join_split_hot
from citeweave.operators.papers import clustered_paper_ids
from citeweave.plans.build_citations import citation_network
from citeweave.plans.sql_parts import PRUNED_EDGES
from citeweave.sources.sinks import ensure_absent, write_new_parquet
from citeweave.sources.tables import citation_links, cluster_assignments, paper_records

log = logging.getLogger(__name__)

FILTER_CITATIONS_SQL = f"""WITH {PRUNED_EDGES},
ids AS (SELECT DISTINCT uid AS id FROM paper_records WHERE uid IN (SELECT node_name FROM cluster_assignments))
SELECT uid, cited_uid FROM pruned WHERE uid IN (SELECT id FROM ids) AND cited_uid IN (SELECT id FROM ids)"""


def restrict_to_ids(edges: DataFrame, ids: DataFrame, src: str = "uid",
                    dst: str = "cited_uid", hot: DataFrame | None = None) -> DataFrame:
    """Edges whose two ends are both in ``ids`` (column ``id``, deduplicated here).

    ``hot`` optionally names the hot cited ids (column ``dst``), known from the export rows.
    """
    keys = ids.select("id").distinct()
    by_src = edges.join(keys.withColumnRenamed("id", src), src, "left_semi")
    both = semi_join_split_hot(by_src, keys.withColumnRenamed("id", dst), dst, hot=hot)
    return both.select(*edges.columns)


def clustered_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pruned network restricted to papers with a record and cluster data."""
    links = citation_links(spark, tables_dir)
    edges = citation_network(links)
    ids = clustered_paper_ids(paper_records(spark, tables_dir), cluster_assignments(spark, tables_dir))
    return restrict_to_ids(edges, ids, hot=hot_targets(links)).select("uid", "cited_uid")


def filter_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustered_network(spark, tables_dir)


def run(spark: SparkSession, citations: str, papers: str, output: str,
        src: str = "uid", dst: str = "cited_uid") -> dict:
    """Read an edge table and a merged paper table (with ``cl``), write the clustered edges."""
    ensure_absent(spark, output)
    edges = spark.read.parquet(citations)
    paper_table = spark.read.parquet(papers).select(src, "cl")
    obs = {n: Observation(n) for n in ("papers", "clustered_papers", "input_edges", "output_edges")}
    paper_table = paper_table.observe(obs["papers"], F.count(F.lit(1)).alias("rows"))
    ids = (paper_table.where(F.col("cl").isNotNull())
           .observe(obs["clustered_papers"], F.count(F.lit(1)).alias("rows"))
           .select(F.col(src).alias("id")))
    edges = edges.observe(obs["input_edges"], F.count(F.lit(1)).alias("rows"))
    kept = restrict_to_ids(edges, ids, src, dst).observe(obs["output_edges"], F.count(F.lit(1)).alias("rows"))
    write_new_parquet(kept, output)
    counts = {n: o.get.get("rows") for n, o in obs.items()}
    for n, c in counts.items():
        log.info("%s: %s rows", n, c)
    return counts


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("citations", help="edge table (Parquet)")
    parser.add_argument("output", help="new Parquet table to write")
    parser.add_argument("--papers", required=True, help="merged paper table with a cl column")
    parser.add_argument("--id-colname", default="uid")
    parser.add_argument("--cited-colname", default="cited_uid")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    from citeweave.session import build_session
    spark = build_session("filter_citations")
    run(spark, args.citations, args.papers, args.output, args.id_colname, args.cited_colname)
    return 0


if __name__ == "__main__":
    sys.exit(main())

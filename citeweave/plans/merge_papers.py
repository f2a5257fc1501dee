"""Merge papers that are indexed under several ids and build the citation network on the merged ids.

Command line::

    python -m citeweave.plans.merge_papers --citations links.parquet --papers records.parquet \
        --ids replaced_ids.parquet -o network.parquet

Both outputs are new tables: the replaced ids with the id that each gives way to, and the network.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.duplicates import merged_network, replaced_ids
from citeweave.operators.frames import RoundStore
from citeweave.plans.sql_parts import CLEAN_EDGES
from citeweave.sources.sinks import ensure_absent, write_new_parquet
from citeweave.sources.tables import citation_links, paper_records

log = logging.getLogger(__name__)

MERGE_DUPLICATE_PAPERS_SQL = f"""WITH RECURSIVE {CLEAN_EDGES},
d AS (SELECT DISTINCT uid, lower(regexp_replace(doi, '^\\s+|\\s+$', '', 'g')) AS doi FROM paper_records),
pairs AS (SELECT DISTINCT x.uid AS a, y.uid AS b FROM d x JOIN d y USING (doi) WHERE doi NOT IN ('', 'null')),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b),
ids AS (SELECT a AS uid, min(b) AS merged FROM reach GROUP BY a),
e AS (SELECT DISTINCT coalesce(s.merged, c.uid) AS uid, coalesce(t.merged, c.cited_uid) AS cited_uid
      FROM clean c LEFT JOIN ids s ON s.uid = c.uid LEFT JOIN ids t ON t.uid = c.cited_uid
      WHERE c.uid = c.cited_uid OR coalesce(s.merged, c.uid) <> coalesce(t.merged, c.cited_uid))
SELECT uid, cited_uid FROM e WHERE cited_uid IN (SELECT uid FROM e)
   OR cited_uid IN (SELECT cited_uid FROM e GROUP BY cited_uid HAVING count(*) >= 2)"""


def merge_duplicate_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pruned network after papers with several ids were given one, by shared DOI."""
    store = RoundStore(spark, "merged-papers", keep=3)
    ids = replaced_ids(paper_records(spark, tables_dir), store)
    return store.finish(merged_network(citation_links(spark, tables_dir), ids).select("uid", "cited_uid"))


def run(spark: SparkSession, citations: DataFrame, papers: DataFrame, ids_table: str, network_table: str) -> None:
    """Write the table of replaced ids and the network on merged ids; fails if either exists."""
    for path in (ids_table, network_table):
        ensure_absent(spark, path)
    store = RoundStore(spark, "merged-papers", keep=3)
    write_new_parquet(replaced_ids(papers, store), ids_table)
    store.close()
    ids = spark.read.parquet(ids_table)
    write_new_parquet(merged_network(citations, ids).select("uid", "cited_uid"), network_table)
    log.info("%d ids replaced, listed in %s; network written to %s", ids.count(), ids_table, network_table)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--citations", nargs="+", required=True, help="citation export tables (Parquet)")
    parser.add_argument("--papers", nargs="+", required=True, help="paper record tables (Parquet)")
    parser.add_argument("--ids", required=True, help="new table of replaced ids")
    parser.add_argument("-o", "--output", required=True, help="new network table")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    from citeweave.session import build_session
    spark = build_session("merge_papers")
    run(spark, spark.read.parquet(*args.citations), spark.read.parquet(*args.papers), args.ids, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

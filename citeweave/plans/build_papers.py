"""Build the merged paper table: one record per paper, parsed dates, cluster data attached.

Each paper keeps one whole export record (smallest shard, then smallest text fields, nulls
last).  Publication dates are parsed leniently (see ``citeweave.functions.dates``).  Cluster
rows are matched on the paper id; papers without one get nulls, cluster rows naming no paper
are dropped.

Command line::

    python -m citeweave.plans.build_papers --papers export_0.tsv export_1.tsv \\
        --clusters clusters.tsv -o papers.parquet
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.operators import papers as P
from citeweave.plans.sql_parts import CLUSTER_BY_NAME, DATED_PAPERS
from citeweave.sources.sinks import ensure_absent, write_new_parquet
from citeweave.sources.tables import PAPER_FIELDS, cluster_assignments, paper_records
from citeweave.sources.tsv import read_cluster_tsv, read_paper_tsv

log = logging.getLogger(__name__)

BUILD_PAPERS_SQL = f"""WITH {DATED_PAPERS}, {CLUSTER_BY_NAME}
SELECT d.uid, d.title, d.pdate AS pub_date, d.doi, d.title_source, d.subject_extended,
       d.subject_traditional, c.node_id, c.cl, c.cl_top, c.flow
FROM dated d LEFT JOIN cl_rows c ON c.node_name = d.uid"""


def build_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged paper table from the paper_records and cluster_assignments tables."""
    return P.build_papers(paper_records(spark, tables_dir), cluster_assignments(spark, tables_dir))


CLUSTER_COVERAGE_SQL = """SELECT count(DISTINCT uid) AS n_papers,
  count(DISTINCT uid) FILTER (WHERE uid IN (SELECT node_name FROM cluster_assignments)) AS n_clustered
FROM paper_records"""


def cluster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers in the merged table and how many of them have cluster data."""
    ids = P.paper_ids(paper_records(spark, tables_dir))
    names = cluster_assignments(spark, tables_dir).select(F.col("node_name").alias("id"), F.lit(1).alias("_c")).distinct()
    joined = ids.join(names, "id", "left")
    return joined.agg(F.count(F.lit(1)).alias("n_papers"), F.count("_c").alias("n_clustered"))


DROP_MISSING_METADATA_SQL = f"""WITH {DATED_PAPERS},
blanked AS (
  SELECT uid,
    CASE WHEN title IS NULL OR title = 'NULL' OR regexp_replace(title, '\\s', '', 'g') = '' THEN NULL ELSE title END AS title,
    pdate AS pub_date,
    CASE WHEN doi IS NULL OR doi = 'NULL' OR regexp_replace(doi, '\\s', '', 'g') = '' THEN NULL ELSE doi END AS doi,
    CASE WHEN title_source IS NULL OR title_source = 'NULL' OR regexp_replace(title_source, '\\s', '', 'g') = '' THEN NULL ELSE title_source END AS title_source,
    CASE WHEN subject_extended IS NULL OR subject_extended = 'NULL' OR regexp_replace(subject_extended, '\\s', '', 'g') = '' THEN NULL ELSE subject_extended END AS subject_extended,
    CASE WHEN subject_traditional IS NULL OR subject_traditional = 'NULL' OR regexp_replace(subject_traditional, '\\s', '', 'g') = '' THEN NULL ELSE subject_traditional END AS subject_traditional
  FROM dated)
SELECT * FROM blanked WHERE NOT (title IS NULL AND pub_date IS NULL AND doi IS NULL
  AND title_source IS NULL AND subject_extended IS NULL AND subject_traditional IS NULL)"""


def drop_missing_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged papers without those that lack all metadata (after mapping NULL to null)."""
    kept = P.with_parsed_dates(P.kept_paper_rows(paper_records(spark, tables_dir)).select(*PAPER_FIELDS))
    return P.drop_missing_metadata(kept)


def run(spark: SparkSession, paper_paths: list[str], cluster_path: str, output: str,
        input_format: str = "tsv", quote: str | None = None) -> None:
    """Read paper exports and the cluster file, write the merged paper table."""
    ensure_absent(spark, output)
    fields = PAPER_FIELDS
    if input_format == "tsv":
        records = read_paper_tsv(spark, paper_paths, fields, quote)
        clusters = read_cluster_tsv(spark, cluster_path)
    else:
        records = P.union_parquet_exports(spark, paper_paths, fields)
        clusters = spark.read.parquet(cluster_path).select("node_id", "node_name", "cl", "cl_top", "flow")
    kept = P.with_parsed_dates(P.first_by_order(
        records, "uid", [c for c in P.PAPER_ORDER if c in records.columns]).select(*fields))
    result = P.attach_clusters(kept, clusters).select(*fields, "node_id", "cl", "cl_top", "flow")
    write_new_parquet(result, output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--papers", nargs="+", required=True, help="paper exports")
    parser.add_argument("--clusters", required=True, help="cluster file (TSV, five columns)")
    parser.add_argument("-o", "--output", required=True, help="new Parquet table to write")
    parser.add_argument("--input-format", choices=["tsv", "parquet"], default="tsv")
    parser.add_argument("--no-quotes", action="store_true",
                        help="read titles that open with an unbalanced double quote literally")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    from citeweave.session import build_session
    spark = build_session("build_papers")
    run(spark, args.papers, args.clusters, args.output, args.input_format,
        "" if args.no_quotes else None)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Recurring upkeep of the stored tables.

Command line::

    python -m citeweave.plans.maintain append-citations edges.parquet export0.tsv export1.tsv
    python -m citeweave.plans.maintain refresh-network network.parquet --known export0.tsv --arriving export1.tsv
    python -m citeweave.plans.maintain upsert-papers exports/ papers_log.parquet progress/ --snapshot papers.parquet
    python -m citeweave.plans.maintain check-papers records.parquet clean.parquet quarantine.parquet
    python -m citeweave.plans.maintain check-clusters clusters.tsv clean.parquet quarantine.parquet

``append-citations`` adds the citations that the edge table lacks; it can be run again after a
stop.  ``refresh-network`` does the same for a pruned network, and also brings back old citations that
the prune had removed.  ``upsert-papers`` merges the Parquet exports that arrived in a folder since its
last run into a keyed table of paper records and can write the result with one row per paper; after a
stop it goes on where it was.  The checks write rows without issues to one new table and the others, with their issues, to
another.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from citeweave.operators.citations import clean_edges
from citeweave.operators.history import append_edges, refresh_network
from citeweave.plans.cluster_reports import write_validated_clusters
from citeweave.plans.paper_reports import write_validated_records
from citeweave.sources.sinks import ensure_absent, write_new_parquet
from citeweave.sources.tables import PAPER_RECORDS
from citeweave.sources.tsv import read_cluster_tsv, read_edge_tsv
from citeweave.streaming.jobs import current_papers, read_stream, start_paper_upsert

log = logging.getLogger(__name__)


def append_exports(spark: SparkSession, edge_table: str, exports: Sequence[str]) -> int:
    """Append the clean citations of new exports to ``edge_table``; returns how many were new."""
    added = append_edges(spark, edge_table, clean_edges(read_edge_tsv(spark, exports)))
    log.info("%d new citations in %s", added, edge_table)
    return added


def refresh_exports(spark: SparkSession, network_table: str, known: Sequence[str], arriving: Sequence[str]) -> int:
    """Add to a pruned network what new exports add or bring back; returns how many edges that were."""
    added = refresh_network(spark, network_table, clean_edges(read_edge_tsv(spark, known)), clean_edges(read_edge_tsv(spark, arriving)))
    log.info("%d edges added to %s", added, network_table)
    return added


def upsert_papers(spark: SparkSession, exports: str, table: str, progress: str, snapshot: str | None = None) -> None:
    """Merge the paper exports that are new in a folder into ``table``; later records of a paper replace earlier ones."""
    if snapshot:
        ensure_absent(spark, snapshot)
    start_paper_upsert(spark, read_stream(spark, exports, PAPER_RECORDS), table, progress, available_now=True).awaitTermination()
    if snapshot:
        write_new_parquet(current_papers(spark, table), snapshot)


def check_papers(spark: SparkSession, records: str, clean: str, quarantine: str) -> None:
    write_validated_records(spark.read.parquet(records), clean, quarantine)


def check_clusters(spark: SparkSession, clusters: str, clean: str, quarantine: str) -> None:
    write_validated_clusters(spark, read_cluster_tsv(spark, clusters), clean, quarantine)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    append = jobs.add_parser("append-citations", help="add new citations to the edge table")
    append.add_argument("edge_table")
    append.add_argument("exports", nargs="+")
    refresh = jobs.add_parser("refresh-network", help="add new and returning citations to a pruned network")
    refresh.add_argument("network")
    refresh.add_argument("--known", nargs="+", required=True, help="exports that the network was built from")
    refresh.add_argument("--arriving", nargs="+", required=True, help="new exports")
    upsert = jobs.add_parser("upsert-papers", help="merge newly arrived paper exports into a keyed table")
    upsert.add_argument("exports", help="folder in which Parquet exports arrive")
    upsert.add_argument("table")
    upsert.add_argument("progress", help="folder that remembers which exports are merged")
    upsert.add_argument("--snapshot", help="new table to write with one row per paper")
    for name in ("check-papers", "check-clusters"):
        check = jobs.add_parser(name, help="split a table into clean and quarantined rows")
        check.add_argument("input")
        check.add_argument("clean")
        check.add_argument("quarantine")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    from citeweave.session import build_session
    spark = build_session("maintain")
    if args.job == "append-citations":
        append_exports(spark, args.edge_table, args.exports)
    elif args.job == "refresh-network":
        refresh_exports(spark, args.network, args.known, args.arriving)
    elif args.job == "upsert-papers":
        upsert_papers(spark, args.exports, args.table, args.progress, args.snapshot)
    else:
        (check_papers if args.job == "check-papers" else check_clusters)(spark, args.input, args.clean, args.quarantine)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Build the citation network: merge exports, clean, deduplicate, prune dead ends, write Parquet.

The prune removes papers that cite nothing and are cited only once (such ids are mostly
placeholder references), which shrinks the graph enough for flow clustering.  It is applied
once; ``prune_to_fixpoint`` gives the stable core.

Command line::

    python -m citeweave.plans.build_citations -i export_0.tsv export_1.tsv -o citations.parquet
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from citeweave.operators.citations import clean_edges, drop_missing_targets, prune_once
from citeweave.operators.frames import RoundStore
from citeweave.plans.sql_parts import PRUNED_EDGES
from citeweave.sources.sinks import ensure_absent, write_new_parquet
from citeweave.sources.tables import citation_links
from citeweave.sources.tsv import read_edge_tsv

log = logging.getLogger(__name__)

BUILD_CITATIONS_SQL = f"WITH {PRUNED_EDGES} SELECT uid, cited_uid FROM pruned"


def citation_network(links: DataFrame, src: str = "uid", dst: str = "cited_uid") -> DataFrame:
    """Clean, deduplicated, once-pruned edges from raw export rows."""
    return prune_once(clean_edges(links, src, dst), src, dst)


def stored_network(links: DataFrame) -> DataFrame:
    """The same edges as a written table, for jobs that read them more than once."""
    store = RoundStore(links.sparkSession, "network")
    return store.finish(prune_once(store.put(clean_edges(links), pin=True)))


def build_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pruned citation network built from the citation_links table."""
    return citation_network(citation_links(spark, tables_dir)).select("uid", "cited_uid")


def run(spark: SparkSession, inputs: list[str], output: str, input_format: str = "tsv",
        src: str = "uid", dst: str = "cited_uid") -> dict:
    """Read every export, build the network, write it as a new Parquet table.

    Row counts of each stage are collected as observed metrics of the single write job, so
    logging them costs no extra pass over the data.
    """
    ensure_absent(spark, output)
    if input_format == "tsv":
        links = read_edge_tsv(spark, inputs, src, dst)
    else:
        links = spark.read.parquet(*inputs).select(src, dst)
    stages = {name: Observation(name) for name in ("raw", "with_target", "distinct", "pruned")}
    raw = links.observe(stages["raw"], F.count(F.lit(1)).alias("rows"))
    targeted = drop_missing_targets(raw, dst).observe(stages["with_target"], F.count(F.lit(1)).alias("rows"))
    distinct = (targeted.select(src, dst).distinct()
                .observe(stages["distinct"], F.count(F.lit(1)).alias("rows")))
    pruned = prune_once(distinct, src, dst).observe(stages["pruned"], F.count(F.lit(1)).alias("rows"))
    write_new_parquet(pruned.select(src, dst), output)
    counts = {name: obs.get.get("rows") for name, obs in stages.items()}
    for name, n in counts.items():
        log.info("%s: %s rows", name, n)
    return counts


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("-i", "--input", nargs="+", required=True, help="citation exports")
    parser.add_argument("-o", "--output", required=True, help="new Parquet table to write")
    parser.add_argument("--input-format", choices=["tsv", "parquet"], default="tsv")
    parser.add_argument("--id-colname", default="uid")
    parser.add_argument("--cited-colname", default="cited_uid")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    from citeweave.session import build_session
    spark = build_session("build_citations")
    start = time.time()
    run(spark, args.input, args.output, args.input_format, args.id_colname, args.cited_colname)
    log.info("finished in %.1f s", time.time() - start)
    return 0


if __name__ == "__main__":
    sys.exit(main())

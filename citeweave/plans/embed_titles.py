"""Embed paper titles as mean word vectors and store id-to-vector pairs as Parquet.

Command line::

    python -m citeweave.plans.embed_titles papers.parquet word_vectors.parquet embeddings.parquet \\
        --id-colname uid --title-colname title

Both inputs are checked, and the output must not exist, before any work starts.  Only the id
and title columns of the paper table are read.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession, functions as F

from citeweave.operators.embeddings import embed_titles
from citeweave.sources.sinks import ensure_absent, ensure_present, write_new_parquet

log = logging.getLogger(__name__)


def run(spark: SparkSession, papers: str, vectors: str, output: str, id_col: str = "uid",
        title_col: str = "title") -> None:
    ensure_present(spark, papers)
    ensure_present(spark, vectors)
    ensure_absent(spark, output)
    titles = spark.read.parquet(papers).select(F.col(id_col).alias("uid"), F.col(title_col).alias("title"))
    table = spark.read.parquet(vectors).select("token", "vector")
    emb = embed_titles(titles, table).select(F.col("uid").alias(id_col), "embedding")
    write_new_parquet(emb, output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("papers", help="paper table (Parquet)")
    parser.add_argument("vectors", help="word-vector table (Parquet: token, vector)")
    parser.add_argument("output", help="new Parquet table to write")
    parser.add_argument("--id-colname", default="uid")
    parser.add_argument("--title-colname", default="title")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    from citeweave.session import build_session
    spark = build_session("embed_titles")
    run(spark, args.papers, args.vectors, args.output, args.id_colname, args.title_colname)
    return 0


if __name__ == "__main__":
    sys.exit(main())

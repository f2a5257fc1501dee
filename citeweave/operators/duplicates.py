"""One id per paper: merging ids that share a DOI, and carrying that through the citation network."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from citeweave.functions.text import present_key
from citeweave.operators.citations import clean_edges, prune_once
from citeweave.operators.components import connected_components
from citeweave.operators.frames import RoundStore
from citeweave.operators.joins import hot_targets, join_split_hot


def replaced_ids(records: DataFrame, store: RoundStore) -> DataFrame:
    """(uid, merged_uid) for every paper id that gives way to a smaller one of the same paper.

    Ids with the same DOI are one paper, also through a chain of others.  Every id is linked with the
    smallest one of its DOI only, so a DOI on very many records costs one link each.
    """
    rows = records.select("uid", present_key("doi").alias("doi")).where("uid is not null and doi is not null").distinct()
    first = rows.groupBy("doi").agg(F.min("uid").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = join_split_hot(rows, first, "doi").where("uid <> first").select(F.col("uid").alias("a"), F.col("first").alias("b"))
    found = connected_components(links, store)
    return found.where("node <> component").select(F.col("node").alias("uid"), F.col("component").alias("merged_uid"))


def merged_edges(edges: DataFrame, ids: DataFrame, hot: DataFrame | None = None, src: str = "uid", dst: str = "cited_uid") -> DataFrame:
    """Distinct edges between merged ids, without those that only the merge turned into self-citations."""
    by_src = edges.join(ids.select(F.col("uid").alias(src), F.col("merged_uid").alias("_src")), src, "left")
    both = join_split_hot(by_src, ids.select(F.col("uid").alias(dst), F.col("merged_uid").alias("_dst")), dst, "left", hot=hot)
    return (both.select(F.coalesce("_src", src).alias(src), F.coalesce("_dst", dst).alias(dst), (F.col(src) == F.col(dst)).alias("_own"))
            .where((F.col(src) != F.col(dst)) | F.col("_own")).select(src, dst).distinct())


def merged_network(links: DataFrame, ids: DataFrame) -> DataFrame:
    """The pruned citation network on merged ids."""
    return prune_once(merged_edges(clean_edges(links), ids, hot_targets(links)))

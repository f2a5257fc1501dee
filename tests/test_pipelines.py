"""The preparation jobs end to end: exports written as TSV, jobs run, outputs compared with
the same result computed in SQL from the tables."""

import os

import pytest
from pyspark.sql import functions as F

from citeweave.plans import build_citations, build_papers, filter_citations
from citeweave.sources.tables import citation_links, cluster_assignments, paper_records
from citeweave.sources.tsv import write_tsv
from tests.helpers import assert_matches_sql, duck, rows_of_spark


@pytest.fixture(scope="module")
def exports(spark, sf0001):
    import tempfile
    root = tempfile.mkdtemp(prefix="citeweave-exports-")
    links = citation_links(spark, sf0001)
    paths = []
    for shard in (0, 1):
        p = os.path.join(root, f"citations_{shard}")
        # a missing target written as an empty field reads back as null, which is dropped too
        write_tsv(links.where(F.col("shard") == shard).select("uid", "cited_uid").repartition(3), p)
        paths.append(p)
    return root, paths


def test_build_citations_from_tsv(spark, sf0001, exports):
    root, paths = exports
    out = os.path.join(root, "citations.parquet")
    counts = build_citations.run(spark, paths, out)
    result = spark.read.parquet(out)
    assert result.columns == ["uid", "cited_uid"]
    assert_matches_sql(result, duck(sf0001), build_citations.BUILD_CITATIONS_SQL)
    assert counts["pruned"] == result.count()
    assert counts["raw"] >= counts["with_target"] >= counts["distinct"] >= counts["pruned"]
    with pytest.raises(FileExistsError):
        build_citations.run(spark, paths, out)


def test_build_papers_and_filter(spark, sf0001, exports):
    root, _ = exports
    papers = paper_records(spark, sf0001)
    paper_paths = []
    for shard in (0, 1):
        p = os.path.join(root, f"papers_{shard}")
        write_tsv(papers.where(F.col("shard") == shard).drop("shard", "exported_at"), p)
        paper_paths.append(p)
    clusters_path = os.path.join(root, "clusters")
    write_tsv(cluster_assignments(spark, sf0001).coalesce(1), clusters_path)
    out = os.path.join(root, "papers.parquet")
    build_papers.run(spark, paper_paths, clusters_path, out)
    merged = spark.read.parquet(out)
    expected = build_papers.build_papers(spark, sf0001)
    # TSV turns empty text into null, so compare the uid set and the cluster columns
    assert sorted(r["uid"] for r in merged.collect()) == sorted(r["uid"] for r in expected.collect())
    key = ["uid", "node_id", "cl", "cl_top"]
    assert rows_of_spark(merged.select(*key)) == rows_of_spark(expected.select(*key))

    edges = os.path.join(root, "edges.parquet")
    build_citations.run(spark, [os.path.join(root, "citations_0"), os.path.join(root, "citations_1")], edges)
    clustered = os.path.join(root, "clustered.parquet")
    counts = filter_citations.run(spark, edges, out, clustered)
    assert_matches_sql(spark.read.parquet(clustered), duck(sf0001), filter_citations.FILTER_CITATIONS_SQL)
    assert counts["output_edges"] <= counts["input_edges"]

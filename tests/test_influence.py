"""Disruption, reading lists and cluster votes against plain Python, on a small network with one paper that most others cite."""

import random

import pytest
from pyspark.sql import functions as F

from citeweave.operators.clusters import place_by_neighbours, related_papers
from citeweave.operators.diversity import reference_diversity


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(11)
    papers = [f"p{k:04d}" for k in range(3000)]
    pairs = {(u, papers[rng.randrange(k)]) for k, u in enumerate(papers) if k for _ in range(4)}
    pairs |= {(u, "p0005") for u in papers[6:] if rng.random() < 0.8} | {("p0005", "p0000"), ("p0005", "p0001")}
    pairs = {(u, v) for u, v in pairs if u != v}
    return pairs, spark.createDataFrame(sorted(pairs), "uid string, cited_uid string").repartition(8).cache()


def _lists(pairs):
    cites, cited = {}, {}
    for u, v in pairs:
        cites.setdefault(u, set()).add(v)
        cited.setdefault(v, set()).add(u)
    return cites, cited


def test_votes_count_each_neighbour_once_and_ties_go_to_the_smaller_cluster(spark):
    edges = spark.createDataFrame([("x", "a"), ("a", "x"), ("x", "b"), ("c", "x"), ("y", "x"), ("x", "x"), ("d", "y")], "uid string, cited_uid string")
    members = spark.createDataFrame([("a", 9), ("b", 4), ("c", 9), ("d", 4), ("e", 1)], "node string, cl_top long")
    papers = spark.createDataFrame([(p,) for p in "abxyz"], "id string")
    assert sorted(map(tuple, place_by_neighbours(edges, members, papers).collect())) == [("x", 9, 2, 3), ("y", 4, 1, 1), ("z", None, 0, 0)]
    tie = place_by_neighbours(edges.where("uid <> 'c'"), members, papers).where(F.col("uid") == "x").first()
    assert tuple(tie) == ("x", 4, 1, 2)


def test_diversity_counts_unrelated_clusters_in_full_and_like_ones_less(spark):
    # clusters 1 and 2 both cite only cluster 3, which cites cluster 4; nothing in 4 cites anything
    edges = spark.createDataFrame([("a", "c"), ("b", "c"), ("c", "d"), ("x", "a"), ("x", "b"), ("y", "a"), ("y", "c"), ("z", "a"), ("z", "d"), ("w", "?")],
                                  "uid string, cited_uid string")
    members = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4)], "node string, cl_top long")
    assert {r["uid"]: tuple(r)[1:] for r in reference_diversity(edges, members).collect()} == {
        "a": (1, 1, 0.0), "b": (1, 1, 0.0), "c": (1, 1, 0.0), "x": (2, 2, 0.0), "y": (2, 2, 0.5), "z": (2, 2, 0.5)}


def test_related_papers_equal_a_direct_ranking_in_small_and_large_modules(spark):
    rng = random.Random(5)
    rows = [(k, f"p{k:03d}", ":".join(str(min(int(rng.expovariate(0.8)) + 1, 6)) for _ in range(rng.randint(1, 4))),
             rng.choice([None, float("nan"), 0.0, 0.25, 0.5, rng.random()])) for k in range(400)]
    clusters = spark.createDataFrame([(k, n, cl, int(cl[0]), flow) for k, n, cl, flow in rows], "node_id long, node_name string, cl string, cl_top long, flow double")
    papers = [r for r in rows if r[0] % 9]
    found = {}
    for r in related_papers(clusters, spark.createDataFrame([(r[1],) for r in papers], "id string")).orderBy("uid", "rank").collect():
        found.setdefault(r["uid"], []).append((r["recommended_uid"], r["level"]))

    def shared(a, b):
        n, (x, y) = 0, (c.split(":")[:-1] for c in (a, b))
        while n < min(len(x), len(y)) and x[n] == y[n]:
            n += 1
        return n

    want = {}
    for _, uid, cl, _ in papers:
        near = sorted((-shared(cl, c), -flow, other) for _, other, c, flow in papers if other != uid and flow is not None and flow == flow and shared(cl, c))
        if near:
            want[uid] = [(other, -level) for level, _, other in near[:10]]
    assert found == want

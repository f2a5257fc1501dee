"""Clustering and whitening of embeddings against direct computations on small vectors made up here."""

import hashlib
import math

import numpy as np
import pytest


def _vectors(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, cluster string, n int")


def _nearest(x, centroids):
    apart = [sum((a - b)**2 for a, b in zip(x, c)) for c in centroids]
    return apart.index(min(apart)), min(apart)


def test_clusters_equal_a_direct_computation(spark):
    from citeweave.llm.centroids import cluster_vectors
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(k, (centres[k % 5] + rng.normal(size=6) * 0.3).astype(np.float32).tolist()) for k in range(300)]
    rows += [(300, rows[0][1]), (0, rows[0][1]), (301, [-v for v in rows[1][1]])]
    odd = [(400, None), (401, [1.0] * 5), (402, [None] * 6), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, [])]
    whole = [(i, [math.floor(1024 * float(v)) for v in x]) for i, x in rows]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in order[:4]]
    for _ in range(10):
        groups = [[] for _ in centroids]
        for _, x in whole:
            groups[_nearest(x, centroids)[0]].append(x)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    found, last = cluster_vectors(spark, _vectors(spark, rows + odd).repartition(7), k=4, dims=6)
    assert last.tolist() == centroids
    assert sorted(map(tuple, found.collect())) == sorted((i, *_nearest(x, centroids)) for i, x in whole)


def test_few_huge_or_no_vectors_are_clustered(spark):
    from citeweave.llm.centroids import cluster_vectors
    rows = [(1, [1e30, 0.0]), (2, [0.0, -1e30]), (None, [0.0, 0.0])]
    found, centroids = cluster_vectors(spark, _vectors(spark, rows), dims=2)
    assert len(centroids) == 3 and sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
    assert cluster_vectors(spark, _vectors(spark, []), dims=2)[0].count() == 0


@pytest.mark.parametrize("case", ["random", "diagonal", "clustered", "equal", "low rank", "tiny"])
def test_components_of_symmetric_matrices(case):
    from citeweave.llm.whitening import leading_components
    rng = np.random.default_rng(7)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = {"random": rng.uniform(0, 9, 40), "diagonal": np.arange(40.0), "clustered": np.r_[5 + 1e-10 * np.arange(20), np.ones(20)],
              "equal": np.full(40, 3.0), "low rank": np.r_[7.0, 3.0, np.zeros(38)], "tiny": rng.uniform(0, 1e-9, 40)}[case]
    a = np.diag(values) if case == "diagonal" else (q * values) @ q.T
    a = (a + a.T) / 2
    found, vectors = leading_components(a, 8)
    scale = values.max()
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-13 * scale * 40)
    assert np.allclose(vectors @ vectors.T, np.eye(8), atol=1e-10)
    assert np.abs(a @ vectors.T - vectors.T * found).max() < 1e-12 * scale * 40


def test_whitened_vectors_equal_a_direct_computation(spark):
    from citeweave.llm.whitening import whiten_vectors
    rng = np.random.default_rng(9)
    mix = rng.normal(size=(12, 12))
    rows = [(k, (rng.normal(size=12) @ mix * 0.1).astype(np.float32).tolist()) for k in range(400)]
    rows += [(7, rows[7][1]), (None, rows[8][1])]
    odd = [(500, None), (501, [1.0] * 5), (502, [None] * 12), (503, [float("nan")] * 12), (504, [])]
    found = whiten_vectors(spark, _vectors(spark, rows + odd).repartition(5), 4).collect()
    x = np.array([[math.floor(1024 * float(v)) + 100_000 for v in row] for _, row in rows])
    n, sums = len(x), x.sum(axis=0)
    y = x - sums / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    white = y @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == n and found[0]["n"] == n and found[0]["identity_error"] < 1e-9
    assert found[0]["explained"] == pytest.approx((values[::-1][:4] / values.sum()).tolist(), rel=1e-9)
    want = {(i, str(sum(int(v)**2 for v in n * row - sums))): w for (i, _), row, w in zip(rows, x, white)}
    got = {(r["vec_id"], r["deviation"]): r["whitened"] for r in found}
    assert got.keys() == want.keys()
    signs = np.sign(np.array([got[k] for k in want])[0] * np.array(list(want.values()))[0])
    assert np.allclose(np.array([got[k] for k in want]), np.array(list(want.values())) * signs, atol=1e-8)


def test_vectors_without_variance_or_beyond_64_bits(spark):
    from citeweave.llm.whitening import whiten_vectors
    same = whiten_vectors(spark, _vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in same] == [("0", [], []), ("0", [], [])]
    huge = whiten_vectors(spark, _vectors(spark, [(k, [1e30 * (k % 2), 0.0]) for k in range(100)])).collect()
    assert {int(r["deviation"]) for r in huge} == {(50 * 2**30)**2} and len(huge[0]["whitened"]) == 1
    assert whiten_vectors(spark, _vectors(spark, [])).count() == 0

"""Reports whose answers are estimates or learned: checked against exact answers computed
here, within the error each promises."""

import os

import numpy as np
import pytest
from pyspark.sql import Observation, functions as F

from citeweave.plans import edge_reports, paper_reports
from tests.conftest import data_root
from tests.helpers import duck

CLEAN = """WITH clean AS (SELECT DISTINCT uid, cited_uid FROM citation_links
  WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL')"""


def test_distinct_node_estimates_within_two_percent(spark, sf001):
    con = duck(sf001)
    exact = con.execute(CLEAN + """ SELECT
      (SELECT count(*) FROM (SELECT uid FROM clean UNION SELECT cited_uid FROM clean)),
      (SELECT count(DISTINCT uid) FROM clean), (SELECT count(DISTINCT cited_uid) FROM clean)""").fetchone()
    est = edge_reports.approx_distinct_nodes(spark, sf001).first()
    for got, want in zip((est["n_nodes"], est["n_citing"], est["n_cited"]), exact):
        assert abs(got - want) <= 0.02 * want


def test_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    values = sorted(r[0] for r in con.execute(CLEAN + " SELECT count(*) FROM clean GROUP BY cited_uid").fetchall())
    n = len(values)
    rows = sorted(edge_reports.approx_in_degree_quantiles(spark, sf001).collect())
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["in_degree"]]
        assert ranks, "estimate must be a value of the list"
        assert min(abs(k - r["p"] * n) for k in ranks) <= 0.001 * n + 1


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    con = duck(sf001)
    counts = dict(con.execute(CLEAN + " SELECT cited_uid, count(*) FROM clean GROUP BY cited_uid").fetchall())
    total = sum(counts.values())
    got = {r["cited_uid"]: r["n_citations"] for r in edge_reports.approx_top_cited(spark, sf001).collect()}
    for k, c in counts.items():
        if c >= 0.001 * total:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.0005 * total
        assert abs(est - counts[k]) <= 0.0001 * total


def _auc(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return greater / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_review_classifier_generalises(spark, scale):
    # a session that has observed a metric must still be able to score
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).count()
    rows = paper_reports.review_classifier(spark, os.path.join(data_root(), scale)).collect()
    assert seen.get == {"n": 5}
    held = [r for r in rows if r["held_out"]]
    assert all(r["held_out"] == (r["uid"][-1] in "01") for r in rows)
    assert all(0.0 <= r["p_review"] <= 1.0 for r in rows)
    assert _auc([r["label"] for r in held], [r["p_review"] for r in held]) >= 0.8

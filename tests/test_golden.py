"""Hand-sized cases with known answers: the dead-end prune, Pajek text, dates, embeddings,
hierarchy statistics and edge cases of the readers."""

import datetime

import pytest
from pyspark.sql import functions as F

from citeweave.functions.dates import parse_pub_date
from citeweave.operators import citations as E
from citeweave.operators import clusters as C
from citeweave.operators import papers as P

# Made-up citation rows: 'A>B' means A cites B; 'NULL' is the export's marker, '' an empty id.
SHARD0 = [("A", "B"), ("A", "C"), ("A", "X"), ("A", "NULL"), ("B", "C"), ("B", "Y"), ("D", "NULL")]
SHARD1 = [("A", "B"), ("A", "X"), ("C", "Y"), ("C", "C"), ("E", "Z"), ("F", "E"), ("B", "D"), ("G", None)]


@pytest.fixture(scope="module")
def links(spark):
    rows = [(u, v, 0) for u, v in SHARD0] + [(u, v, 1) for u, v in SHARD1]
    return spark.createDataFrame(rows, "uid string, cited_uid string, shard int")


def pairs(df, a="uid", b="cited_uid"):
    return sorted((r[a], r[b]) for r in df.collect())


def test_clean_edges_drop_marker_and_repeats(links):
    assert pairs(E.clean_edges(links)) == sorted(
        [("A", "B"), ("A", "C"), ("A", "X"), ("B", "C"), ("B", "D"), ("B", "Y"), ("C", "C"),
         ("C", "Y"), ("E", "Z"), ("F", "E")])


def test_in_degree(links):
    got = {r["cited_uid"]: r["n_citations"] for r in E.in_degree(E.clean_edges(links)).collect()}
    assert got == {"B": 1, "C": 3, "D": 1, "E": 1, "X": 1, "Y": 2, "Z": 1}


def test_prune_once(links):
    assert pairs(E.prune_once(E.clean_edges(links))) == sorted(
        [("A", "B"), ("A", "C"), ("B", "C"), ("B", "Y"), ("C", "C"), ("C", "Y"), ("F", "E")])


def test_prune_to_fixpoint_removes_chains(links):
    core = pairs(E.prune_to_fixpoint(E.clean_edges(links)))
    assert ("F", "E") not in core
    assert set(core) <= set(pairs(E.prune_once(E.clean_edges(links))))


@pytest.mark.parametrize("text,expected", [
    ("2019-12-10", datetime.date(2019, 12, 10)), ("NULL", None), ("2019", datetime.date(2019, 1, 1)),
    ("0000-00-00", None), ("2019-02-30", None), ("2019-12", datetime.date(2019, 12, 1)),
    (" 2019-12-10 00:00:00 ", datetime.date(2019, 12, 10)), ("2019-12-10T08:30", datetime.date(2019, 12, 10)),
    ("2019 00:00:00", None), ("", None), (None, None), ("201912-01", None)])
def test_parse_pub_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_pub_date("d").alias("p")).first()["p"] == expected


def test_kept_record_prefers_first_shard_then_smallest_text(spark):
    recs = spark.createDataFrame(
        [("A", 1, "graph flow (rev)", "2019-12-11"), ("A", 0, "graph flow", "2019-12-10"),
         ("B", 0, None, "2019"), ("B", 0, "b", None)], "uid string, shard int, title string, pub_date string")
    got = {r["uid"]: (r["title"], r["pub_date"]) for r in P.kept_paper_rows(recs).collect()}
    assert got == {"A": ("graph flow", "2019-12-10"), "B": ("b", None)}


def test_hierarchy_stats(spark):
    clusters = spark.createDataFrame(
        [(1, "A", "1:1:1", 1, 0.25), (2, "B", "1:1:2", 1, 0.25), (3, "C", "1:2:1", 1, 0.125),
         (5, "F", "2:1", 2, 0.125), (6, "Y", "1:2:2", 1, 0.125)],
        "node_id bigint, node_name string, cl string, cl_top bigint, flow float")
    r = C.hierarchy_stats(clusters).first()
    assert (r["n_top"], r["n_bottom"], r["max_depth"]) == (2, 3, 3)
    assert r["mean_depth"] == pytest.approx(2.8)
    assert r["std_depth"] == pytest.approx(0.4)


def test_cluster_checks(spark):
    clusters = spark.createDataFrame(
        [(1, "A", "1:1", 1, 0.5), (2, "B", "01:2", 1, 0.1), (3, "C", "2:1", 1, None), (4, "C", "3", 3, -1.0),
         (5, "D", "4:1", 4, float("nan"))],
        "node_id bigint, node_name string, cl string, cl_top bigint, flow float")
    got = sorted((r["node_id"], i) for r in C.validate_cluster_rows(clusters).collect() for i in r["_issues"])
    assert got == [(2, "bad_path"), (3, "null_flow"), (3, "repeated_name"), (3, "top_mismatch"),
                   (4, "bad_path"), (4, "negative_flow"), (4, "repeated_name"), (5, "negative_flow")]

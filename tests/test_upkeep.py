"""Joins on hot ids, components, key ranges and the upkeep jobs, on small rows made for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from citeweave.operators.joins import join_split_hot, semi_join_split_hot
from citeweave.plans.maintain import append_exports, check_papers, refresh_exports, upsert_papers
from citeweave.sources.jdbc import key_range_predicates


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_join_equals_a_plain_join(spark, how):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, None).otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"), "id")
    dim = spark.createDataFrame([("hot", 1), ("k1", 2), ("k1", 3), ("k7", 4), ("unused", 5), (None, 6)], "k string, x int")
    got = join_split_hot(rows, dim, "k", how, max_hot=3)
    want = rows.join(dim, "k", how)
    assert got.columns == want.columns
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_hot_join_reads_its_input_once_when_hot_keys_are_given(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("k"), "id")
    hot = spark.createDataFrame([(0,)], "k long")
    plan = semi_join_split_hot(rows, hot, "k", hot=hot)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 100") == 1


def test_key_ranges_take_each_row_once_when_case_is_ignored(spark):
    keys = spark.createDataFrame([("a",), ("B",), ("b",), ("c",), ("Z",), (None,)], "k string") \
        .select(F.expr("k COLLATE UTF8_LCASE").alias("k"))
    assert sum(keys.where(p).count() for p in key_range_predicates("k", ["B", "a", "c"])) == 6


def test_appending_exports_twice_adds_nothing(spark, tmp_out):
    table, export = os.path.join(tmp_out, "edges"), os.path.join(tmp_out, "export.tsv")
    spark.createDataFrame([("p1", "p2")], "uid string, cited_uid string").write.parquet(table)
    with open(export, "w") as f:
        f.write("cited_uid\tuid\np2\tp1\np3\tp1\np3\tp1\nNULL\tp4\n")
    assert append_exports(spark, table, [export]) == 1
    assert append_exports(spark, table, [export]) == 0
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == [("p1", "p2"), ("p1", "p3")]


def test_checked_papers_are_clean_or_quarantined(spark, tmp_out, odd_dir):
    records = os.path.join(odd_dir, "paper_records.parquet")
    clean, quarantine = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "quarantine")
    check_papers(spark, records, clean, quarantine)
    good, bad = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert good.count() + bad.count() == spark.read.parquet(records).count()
    assert bad.count() and bad.where(F.size("_issues") == 0).isEmpty()


def test_refreshed_network_equals_a_full_build(spark, tmp_out):
    from citeweave.operators.citations import clean_edges, prune_once
    # b was cited once and cited nothing; it returns with its second citation, and c with its first reference
    known, arriving = [("a", "b"), ("x", "c"), ("x", "a"), ("x", "d")], [("e", "b"), ("c", "f"), ("a", "b"), ("x", "g"), ("y", None)]
    files = []
    for name, rows in (("known", known), ("arriving", arriving)):
        files.append(os.path.join(tmp_out, f"{name}.tsv"))
        with open(files[-1], "w") as f:
            f.write("uid\tcited_uid\n" + "".join(f"{u}\t{v or 'NULL'}\n" for u, v in rows))
    schema, table = "uid string, cited_uid string", os.path.join(tmp_out, "network")
    prune_once(spark.createDataFrame(known, schema)).write.parquet(table)
    assert refresh_exports(spark, table, files[:1], files[:1]) == 0
    assert refresh_exports(spark, table, files[:1], files[1:]) == 3
    assert refresh_exports(spark, table, files[:1], files[1:]) == 0
    full = prune_once(clean_edges(spark.createDataFrame(known + arriving, schema)))
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == sorted(map(tuple, full.collect()))


def test_papers_are_merged_through_a_chain_of_dois(spark, tmp_out):
    from citeweave.plans.merge_papers import run
    records = spark.createDataFrame([("p3", " 10.1/A "), ("p2", "10.1/a"), ("p2", "10.1/b"), ("p1", "10.1/B"), ("p9", "NULL"), ("p8", "null"),
                                     ("p7", ""), ("p6", None)], "uid string, doi string")
    # p2 cites p1: the same paper under two ids; p4 cites itself
    links = spark.createDataFrame([("p2", "p1"), ("p4", "p3"), ("p4", "p2"), ("p4", "p4"), ("p5", "p1"), ("p3", "p8"), ("p5", "p8")],
                                  "uid string, cited_uid string")
    ids, network = os.path.join(tmp_out, "ids"), os.path.join(tmp_out, "network")
    run(spark, links, records, ids, network)
    assert sorted(map(tuple, spark.read.parquet(ids).collect())) == [("p2", "p1"), ("p3", "p1")]
    assert sorted(map(tuple, spark.read.parquet(network).collect())) == [("p1", "p8"), ("p4", "p1"), ("p4", "p4"), ("p5", "p1"), ("p5", "p8")]
    with pytest.raises(FileExistsError):
        run(spark, links, records, ids, os.path.join(tmp_out, "other"))


def test_paper_exports_are_merged_as_they_arrive(spark, tmp_out, sf0001):
    from citeweave.plans.paper_reports import upsert_paper_metadata
    records = spark.read.parquet(os.path.join(sf0001, "paper_records.parquet"))
    exports, table, progress = (os.path.join(tmp_out, name) for name in ("exports", "table", "progress"))
    for k in range(2):
        records.where(F.col("shard") == k).write.mode("append").parquet(exports)
        upsert_papers(spark, exports, table, progress, os.path.join(tmp_out, f"papers{k}"))
    got, want = spark.read.parquet(os.path.join(tmp_out, "papers1")), upsert_paper_metadata(spark, sf0001)
    assert got.count() == want.count() and got.select(*want.columns).exceptAll(want).isEmpty()


def test_components_spread_the_edges_of_a_hot_node(spark, monkeypatch):
    """A star around the largest node and a chain: the star's edges share one key in both steps."""
    from citeweave.operators import components
    from citeweave.operators.frames import RoundStore
    spread = []
    join = components.join_heavy
    monkeypatch.setattr(components, "join_heavy", lambda rows, dim, key, heavy, **o: spread.append(heavy) or join(rows, dim, key, heavy, **o))
    star = [(1000, leaf) for leaf in range(100, 160)]
    links = spark.createDataFrame(star + [(1, 2), (2, 3), (5, 5), (None, 7)], "a long, b long")
    found = components.connected_components(links, RoundStore(spark, "star"), hot_rows=20)
    got = {r["node"]: r["component"] for r in found.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 1000: 100} | {leaf: 100 for leaf in range(100, 160)}
    assert [1000] in spread and [100] in spread

"""Readers and writers: TSV exports by name, the positional cluster file, key-range predicates,
refusing to overwrite."""

import os

import pytest

from citeweave.sources.jdbc import key_range_predicates
from citeweave.sources.tsv import read_cluster_tsv, read_edge_tsv, read_paper_tsv


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_key_ranges_cover_every_key_once():
    preds = key_range_predicates("uid", ["m", "c", "x"])
    assert preds == ["uid < 'c'", "uid >= 'c' AND uid < 'm'", "uid >= 'c' AND uid >= 'm' AND uid < 'x'",
                     "uid >= 'c' AND uid >= 'm' AND uid >= 'x'", "uid IS NULL"]
    assert key_range_predicates("uid", ["o'k"])[0] == "uid < 'o''k'"


def test_key_ranges_partition_rows(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "c", "cz", "m", "x", "zz", None]], "uid string")
    seen = []
    for p in key_range_predicates("uid", ["c", "m", "x"]):
        seen += [r["uid"] for r in df.where(p).collect()]
    assert sorted(seen, key=lambda v: (v is None, v)) == ["a", "c", "cz", "m", "x", "zz", None]


def test_edge_exports_combine_by_name(spark, tmp_out):
    a, b = os.path.join(tmp_out, "a.tsv"), os.path.join(tmp_out, "b.tsv")
    write(a, "uid\tcited_uid\nA\tB\nA\tNULL\n")
    write(b, "cited_uid\tuid\nC\tB\n\tD\n")  # columns swapped in the second export
    rows = sorted((r["uid"], r["cited_uid"], r["shard"]) for r in read_edge_tsv(spark, [a, b]).collect())
    assert rows == [("A", "B", 0), ("A", "NULL", 0), ("B", "C", 1), ("D", None, 1)]


def test_unbalanced_quote_title_reads_literally(spark, tmp_out):
    p = os.path.join(tmp_out, "p.tsv")
    # made-up paper rows; the first title opens a quote it never closes
    write(p, 'uid\ttitle\tpub_date\tdoi\ttitle_source\tsubject_extended\tsubject_traditional\textra\n'
             'A\t"Graph flow\t2019\tNULL\tJ\tS\tT\tx\nB\tplain\t2019-12-10\td\tJ\tS\tT\ty\n')
    fields = ["uid", "title", "pub_date", "doi", "title_source", "subject_extended", "subject_traditional"]
    rows = {r["uid"]: r["title"] for r in read_paper_tsv(spark, [p], fields, quote="").collect()}
    assert rows == {"A": '"Graph flow', "B": "plain"}


def test_cluster_file_is_bound_by_position(spark, tmp_out):
    p = os.path.join(tmp_out, "c.tsv")
    write(p, "a\tb\tc\td\te\n1\tA\t1:1\t1\t0.25\n")
    r = read_cluster_tsv(spark, p).first()
    assert (r["node_id"], r["node_name"], r["cl"], r["cl_top"], r["flow"]) == (1, "A", "1:1", 1, 0.25)

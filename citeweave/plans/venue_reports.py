"""Venue reports: two-year impact, h-index and self-citation rate.

A venue is the kept record's title_source, trimmed and lower-cased; null, empty and NULL (any
case) mean no venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from citeweave.functions.dates import parse_pub_date
from citeweave.functions.text import venue_key
from citeweave.operators import citations as E
from citeweave.operators.joins import hot_targets, join_split_hot
from citeweave.operators.papers import kept_paper_rows
from citeweave.plans.sql_parts import CLEAN_EDGES, DATED_PAPERS
from citeweave.sources.tables import citation_links, paper_records

VENUE_SQL = "CASE WHEN lower(trim(title_source)) NOT IN ('', 'null') THEN lower(trim(title_source)) END"


def paper_venues(records: DataFrame) -> DataFrame:
    """(uid, venue, year) per kept paper; venue or year may be null."""
    return kept_paper_rows(records).select(
        "uid", venue_key("title_source").alias("venue"),
        F.year(parse_pub_date("pub_date")).alias("year"))


VENUE_H_INDEX_SQL = f"""WITH {CLEAN_EDGES}, {DATED_PAPERS},
p AS (SELECT uid, {VENUE_SQL} AS venue FROM dated),
c AS (SELECT cited_uid AS uid, count(*) AS n FROM clean GROUP BY cited_uid),
pc AS (SELECT p.venue, coalesce(c.n, 0) AS n,
         row_number() OVER (PARTITION BY p.venue ORDER BY coalesce(c.n, 0) DESC) AS r
       FROM p LEFT JOIN c ON c.uid = p.uid WHERE p.venue IS NOT NULL)
SELECT venue, count(*) AS n_papers, sum(n) AS total_citations,
  CAST(coalesce(max(r) FILTER (WHERE n >= r), 0) AS INTEGER) AS h_index FROM pc GROUP BY venue"""


def venue_h_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """h-index, paper count and total citations of every venue.

    Instead of ranking each venue's papers (one task per venue, whatever its size), papers
    are counted per (venue, citation count); with N(c) the venue's papers cited at least c
    times, h = max over the occurring c of min(c, N(c)).  Only the small histogram is
    windowed.
    """
    papers = paper_venues(paper_records(spark, tables_dir)).where(F.col("venue").isNotNull())
    cites = E.in_degree(E.clean_edges(citation_links(spark, tables_dir))) \
        .withColumnRenamed("cited_uid", "uid")
    pc = papers.join(cites, "uid", "left").select(
        "venue", F.coalesce("n_citations", F.lit(0)).alias("c"))
    hist = pc.groupBy("venue", "c").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("venue").orderBy(F.col("c").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("at_least", F.sum("k").over(w))
    return cum.groupBy("venue").agg(
        F.sum("k").alias("n_papers"),
        F.sum(F.col("c") * F.col("k")).cast("long").alias("total_citations"),
        F.max(F.least(F.col("c"), F.col("at_least"))).cast("int").alias("h_index"))


VENUE_IMPACT_SQL = f"""WITH {CLEAN_EDGES}, {DATED_PAPERS},
p AS (SELECT uid, {VENUE_SQL} AS venue, year(pdate) AS y FROM dated WHERE pdate IS NOT NULL),
pv AS (SELECT * FROM p WHERE venue IS NOT NULL),
items AS (SELECT venue, y + k AS year, count(*) AS n_items FROM pv, (VALUES (1), (2)) t(k) GROUP BY 1, 2),
cites AS (SELECT c.venue, a.y AS year, count(*) AS n FROM clean e JOIN p a ON a.uid = e.uid
          JOIN pv c ON c.uid = e.cited_uid WHERE a.y - c.y IN (1, 2) GROUP BY 1, 2)
SELECT items.venue, CAST(items.year AS INTEGER) AS year, n_items, coalesce(n, 0) AS n_citations,
  CAST(coalesce(n, 0) AS DOUBLE) / n_items AS impact
FROM items LEFT JOIN cites ON cites.venue = items.venue AND cites.year = items.year"""


def venue_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-year impact per venue and year: citations in year Y to items of Y-1 and Y-2, per item."""
    papers = paper_venues(paper_records(spark, tables_dir)).where(F.col("year").isNotNull())
    with_venue = papers.where(F.col("venue").isNotNull())
    items = with_venue.select("venue", F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("y")) \
        .groupBy("venue", "y").agg(F.count(F.lit(1)).alias("n_items"))
    links = citation_links(spark, tables_dir)
    clean = E.clean_edges(links)
    a = clean.join(papers.select("uid", F.col("year").alias("y")), "uid")
    cited = with_venue.select(F.col("uid").alias("cited_uid"), "venue", F.col("year").alias("y_cited"))
    b = join_split_hot(a, cited, "cited_uid", hot=hot_targets(links)).where((F.col("y") - F.col("y_cited")).isin(1, 2))
    cites = b.groupBy("venue", "y").agg(F.count(F.lit(1)).alias("n_citations"))
    out = items.join(cites, ["venue", "y"], "left")
    n = F.coalesce("n_citations", F.lit(0)).cast("long")
    return out.select("venue", F.col("y").cast("int").alias("year"), "n_items", n.alias("n_citations"),
                      (n / F.col("n_items")).alias("impact"))


VENUE_SELF_CITATION_RATE_SQL = f"""WITH {CLEAN_EDGES}, {DATED_PAPERS},
p AS (SELECT uid, {VENUE_SQL} AS venue FROM dated),
e AS (SELECT a.venue AS va, b.venue AS vb FROM clean JOIN p a ON a.uid = clean.uid
      JOIN p b ON b.uid = clean.cited_uid WHERE a.venue IS NOT NULL AND b.venue IS NOT NULL)
SELECT va AS venue, count(*) AS n_out, count(*) FILTER (WHERE va = vb) AS n_same,
  CAST(count(*) FILTER (WHERE va = vb) AS DOUBLE) / count(*) AS rate FROM e GROUP BY va"""


def venue_self_citation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each venue's outgoing citations that go to papers of the same venue."""
    papers = paper_venues(paper_records(spark, tables_dir)).where(F.col("venue").isNotNull())
    links = citation_links(spark, tables_dir)
    clean = E.clean_edges(links)
    a = clean.join(papers.select("uid", F.col("venue").alias("va")), "uid")
    cited = papers.select(F.col("uid").alias("cited_uid"), F.col("venue").alias("vb"))
    b = join_split_hot(a, cited, "cited_uid", hot=hot_targets(links))
    out = b.groupBy(F.col("va").alias("venue")).agg(
        F.count(F.lit(1)).alias("n_out"), F.count(F.when(F.col("va") == F.col("vb"), 1)).alias("n_same"))
    return out.withColumn("rate", F.col("n_same") / F.col("n_out"))

"""Reports over the merged paper table and its export rows: years, subjects, duplicates,
conflicts between the two sources, record checks, and paper-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.functions.dates import parse_pub_date
from citeweave.functions.text import is_review, normalise_title, strip, subject_categories
from citeweave.operators import citations as E
from citeweave.operators.history import merge_latest, record_versions
from citeweave.operators.joins import hot_targets, join_split_hot
from citeweave.operators.papers import (cluster_rows_by_name, kept_paper_rows, quarantine_issues,
                                        validate_paper_records as flag_paper_records)
from citeweave.plans.sql_parts import CLEAN_EDGES, CLUSTER_BY_NAME, DATED_PAPERS, KEPT_PAPERS, parsed_date
from citeweave.sources.tables import citation_links, cluster_assignments, paper_records

TEXT_ORDER_SQL = ("title NULLS LAST, pub_date NULLS LAST, doi NULLS LAST, title_source NULLS LAST, "
                  "subject_extended NULLS LAST, subject_traditional NULLS LAST, doc_type NULLS LAST")


def paper_years(records: DataFrame) -> DataFrame:
    """(uid, year) of every kept paper; year is null when the date is unreadable."""
    return kept_paper_rows(records).select("uid", F.year(parse_pub_date("pub_date")).alias("year"))


PUBLICATION_YEAR_COUNTS_SQL = f"""WITH {DATED_PAPERS}
SELECT CAST(year(pdate) AS INTEGER) AS year, count(*) AS n_papers FROM dated GROUP BY 1"""


def publication_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged papers per publication year, with one row for unreadable dates (year null)."""
    return paper_years(paper_records(spark, tables_dir)).groupBy("year") \
        .agg(F.count(F.lit(1)).alias("n_papers")).select(F.col("year").cast("int"), "n_papers")


SUBJECT_CATEGORY_COUNTS_SQL = f"""WITH {KEPT_PAPERS},
p AS (SELECT uid, trim(unnest(string_split(subject_extended, ';'))) AS cat FROM kept)
SELECT cat AS category, count(DISTINCT uid) AS n_papers FROM p WHERE cat <> '' AND cat <> 'NULL' GROUP BY cat"""


def subject_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged papers per subject category of the extended subject list."""
    kept = kept_paper_rows(paper_records(spark, tables_dir))
    cats = kept.select(F.explode(subject_categories("subject_extended")).alias("category"))
    return cats.groupBy("category").agg(F.count(F.lit(1)).alias("n_papers"))


DOI_CONFLICTS_SQL = """WITH d AS (SELECT DISTINCT lower(trim(doi)) AS doi, uid FROM paper_records
  WHERE doi IS NOT NULL AND lower(trim(doi)) NOT IN ('', 'null') AND uid IS NOT NULL)
SELECT doi, count(*) AS n_uids, list_sort(list(uid)) AS uids FROM d GROUP BY doi HAVING count(*) >= 2"""


def doi_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs (trimmed, lower case) carried by two or more paper ids across all export rows."""
    rows = paper_records(spark, tables_dir)
    d = F.lower(F.trim("doi"))
    pairs = rows.where(F.col("uid").isNotNull()).select(d.alias("doi"), "uid") \
        .where(F.col("doi").isNotNull() & ~F.col("doi").isin("", "null")).distinct()
    return pairs.groupBy("doi").agg(F.count(F.lit(1)).alias("n_uids"),
                                    F.array_sort(F.collect_list("uid")).alias("uids")) \
        .where(F.col("n_uids") >= 2)


DUPLICATE_TITLES_SQL = f"""WITH {KEPT_PAPERS},
n AS (SELECT uid, trim(regexp_replace(lower(title), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) AS norm_title FROM kept
      WHERE title IS NOT NULL)
SELECT norm_title, count(*) AS n_uids, list_sort(list(uid)) AS uids FROM n
WHERE norm_title NOT IN ('', 'null') GROUP BY norm_title HAVING count(*) >= 2"""


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of paper ids whose kept titles are equal after normalisation."""
    kept = kept_paper_rows(paper_records(spark, tables_dir))
    n = kept.select("uid", normalise_title("title").alias("norm_title")) \
        .where(F.col("norm_title").isNotNull() & ~F.col("norm_title").isin("", "null"))
    return n.groupBy("norm_title").agg(F.count(F.lit(1)).alias("n_uids"),
                                       F.array_sort(F.collect_list("uid")).alias("uids")) \
        .where(F.col("n_uids") >= 2)


CONFLICT_FIELDS = ["title", "pub_date", "doi", "title_source", "subject_extended",
                   "subject_traditional", "doc_type"]

SHARD_METADATA_CONFLICTS_SQL = f"""WITH u AS (
  {' UNION ALL '.join(f"SELECT uid, shard, '{c}' AS field, {c} AS val FROM paper_records" for c in CONFLICT_FIELDS)}),
e AS (SELECT uid, field, shard, coalesce('v:' || val, 'n') AS enc,
             coalesce('v:' || lower(trim(val)), 'n') AS fold FROM u),
s AS (SELECT uid, field,
  list_sort(list(DISTINCT enc) FILTER (WHERE shard = 0)) AS a0, list_sort(list(DISTINCT enc) FILTER (WHERE shard = 1)) AS a1,
  list_sort(list(DISTINCT fold) FILTER (WHERE shard = 0)) AS f0, list_sort(list(DISTINCT fold) FILTER (WHERE shard = 1)) AS f1
  FROM e GROUP BY uid, field)
SELECT field, count(*) FILTER (WHERE a0 IS NOT NULL AND a1 IS NOT NULL) AS n_uids,
  count(*) FILTER (WHERE a0 IS NOT NULL AND a1 IS NOT NULL AND a0 <> a1) AS n_conflicts,
  count(*) FILTER (WHERE a0 IS NOT NULL AND a1 IS NOT NULL AND f0 <> f1) AS n_conflicts_folded
FROM s GROUP BY field"""


def shard_metadata_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, papers whose two sources disagree, exactly and ignoring case and spacing.

    Each field's values are compared as sets per shard, with null a value of its own.  The
    work is one aggregate keyed by (uid, field): a paper's export rows, a handful each.
    """
    rows = paper_records(spark, tables_dir)
    long = rows.select("uid", "shard", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("val")) for f in CONFLICT_FIELDS])).alias("x"))
    enc = F.coalesce(F.concat(F.lit("v:"), F.col("x.val")), F.lit("n"))
    fold = F.coalesce(F.concat(F.lit("v:"), F.lower(strip(F.col("x.val")))), F.lit("n"))
    s0, s1 = F.col("shard") == 0, F.col("shard") == 1
    sets = long.groupBy("uid", F.col("x.field").alias("field")).agg(
        F.array_sort(F.collect_set(F.when(s0, enc))).alias("a0"),
        F.array_sort(F.collect_set(F.when(s1, enc))).alias("a1"),
        F.array_sort(F.collect_set(F.when(s0, fold))).alias("f0"),
        F.array_sort(F.collect_set(F.when(s1, fold))).alias("f1"))
    both = (F.size("a0") > 0) & (F.size("a1") > 0)
    return sets.groupBy("field").agg(
        F.count(F.when(both, 1)).alias("n_uids"),
        F.count(F.when(both & (F.col("a0") != F.col("a1")), 1)).alias("n_conflicts"),
        F.count(F.when(both & (F.col("f0") != F.col("f1")), 1)).alias("n_conflicts_folded"))


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = 'NULL' OR regexp_replace({c}, '\\s', '', 'g') = '')"


VALIDATE_PAPER_RECORDS_SQL = f"""WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY uid, shard, title, pub_date, doi, title_source, subject_extended,
                           subject_traditional, doc_type, exported_at) AS copies,
         {parsed_date('pub_date')} AS pdate FROM paper_records)
SELECT uid, shard, exported_at, 'bad_date' AS issue FROM r
  WHERE pub_date IS NOT NULL AND pub_date <> 'NULL' AND pdate IS NULL
UNION ALL SELECT uid, shard, exported_at, 'no_title' FROM r WHERE {_blank_sql('title')}
UNION ALL SELECT uid, shard, exported_at, 'no_metadata' FROM r WHERE {' AND '.join(_blank_sql(c) for c in
  ['title', 'pub_date', 'doi', 'title_source', 'subject_extended', 'subject_traditional'])}
UNION ALL SELECT uid, shard, exported_at, 'repeated_row' FROM r WHERE copies > 1"""


def validate_paper_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw paper record and issue: bad_date, no_title, no_metadata, repeated_row."""
    return quarantine_issues(flag_paper_records(paper_records(spark, tables_dir)))


def write_validated_records(records: DataFrame, staging_path: str, quarantine_path: str) -> None:
    """Write clean records to a staging table and flagged ones, with issues, to quarantine."""
    flagged = flag_paper_records(records).checkpoint()
    flagged.where(F.size("_issues") == 0).drop("_issues").write.mode("errorifexists").parquet(staging_path)
    flagged.where(F.size("_issues") > 0).write.mode("errorifexists").parquet(quarantine_path)


UPSERT_PAPER_METADATA_SQL = f"""SELECT uid, title, pub_date, doi, title_source, subject_extended,
  subject_traditional, doc_type, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY exported_at DESC, {TEXT_ORDER_SQL}) AS rn
  FROM paper_records WHERE uid IS NOT NULL) WHERE rn = 1"""


def upsert_paper_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paper table after applying every export batch in time order: latest record wins."""
    rows = paper_records(spark, tables_dir).where(F.col("uid").isNotNull()).drop("shard")
    return merge_latest(None, rows).select(
        "uid", "title", "pub_date", "doi", "title_source", "subject_extended",
        "subject_traditional", "doc_type", "exported_at")


def _same(c: str) -> str:
    return f"p_{c} IS NOT DISTINCT FROM {c}"


PAPER_RECORD_VERSIONS_SQL = f"""WITH o AS (
  SELECT *, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in CONFLICT_FIELDS)},
         row_number() OVER w AS rn
  FROM paper_records WHERE uid IS NOT NULL
  WINDOW w AS (PARTITION BY uid ORDER BY exported_at, {TEXT_ORDER_SQL})),
s AS (SELECT * FROM o WHERE rn = 1 OR NOT ({' AND '.join(_same(c) for c in CONFLICT_FIELDS)})),
v AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY rn) AS version FROM s)
SELECT uid, CAST(version AS INTEGER) AS version, exported_at AS valid_from,
  lead(exported_at) OVER (PARTITION BY uid ORDER BY version) AS valid_to,
  lead(exported_at) OVER (PARTITION BY uid ORDER BY version) IS NULL AS is_current,
  {', '.join(CONFLICT_FIELDS)} FROM v"""


def paper_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each paper's metadata over export time, one row per version."""
    return record_versions(paper_records(spark, tables_dir).where(F.col("uid").isNotNull()))


PAPER_FEATURES_SQL = f"""WITH {CLEAN_EDGES}, {DATED_PAPERS}, {CLUSTER_BY_NAME},
o AS (SELECT uid, count(*) AS n FROM clean GROUP BY uid),
i AS (SELECT cited_uid AS uid, count(*) AS n FROM clean GROUP BY cited_uid)
SELECT d.uid, CAST(year(d.pdate) AS INTEGER) AS year, coalesce(o.n, 0) AS n_references,
  coalesce(i.n, 0) AS n_citations, c.cl_top, c.flow, lower(trim(d.doc_type)) = 'review' AS is_review
FROM dated d LEFT JOIN o ON o.uid = d.uid LEFT JOIN i ON i.uid = d.uid LEFT JOIN cl_rows c ON c.node_name = d.uid"""


def paper_features(records: DataFrame, links: DataFrame, clusters: DataFrame) -> DataFrame:
    """One feature row per merged paper: year, reference and citation counts, cluster, flow,
    review label.  All joins are on unique per-paper keys."""
    kept = kept_paper_rows(records)
    clean = E.clean_edges(links)
    outd = clean.groupBy(F.col("uid")).agg(F.count(F.lit(1)).alias("n_references"))
    ind = E.in_degree(clean).withColumnRenamed("cited_uid", "uid")
    cl = cluster_rows_by_name(clusters).select(F.col("node_name").alias("uid"), "cl_top", "flow")
    return (kept.select("uid", F.year(parse_pub_date("pub_date")).cast("int").alias("year"),
                        is_review("doc_type").alias("is_review"))
            .join(outd, "uid", "left").join(ind, "uid", "left").join(cl, "uid", "left")
            .select("uid", "year",
                    F.coalesce("n_references", F.lit(0)).cast("long").alias("n_references"),
                    F.coalesce("n_citations", F.lit(0)).cast("long").alias("n_citations"),
                    "cl_top", "flow", "is_review"))


def paper_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows for every merged paper, for analysis and learning."""
    return paper_features(paper_records(spark, tables_dir), citation_links(spark, tables_dir),
                          cluster_assignments(spark, tables_dir))


YEARLY_CITATION_COUNTS_SQL = f"""WITH {CLEAN_EDGES}, {DATED_PAPERS}
SELECT e.cited_uid, CAST(year(d.pdate) AS INTEGER) AS citing_year, count(*) AS n_citations
FROM clean e JOIN dated d ON d.uid = e.uid WHERE d.pdate IS NOT NULL GROUP BY 1, 2"""


def yearly_citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations each paper receives per citing year (citing paper needs a readable date)."""
    clean = E.clean_edges(citation_links(spark, tables_dir))
    years = paper_years(paper_records(spark, tables_dir)).where(F.col("year").isNotNull())
    return clean.join(years, "uid").groupBy("cited_uid", F.col("year").cast("int").alias("citing_year")) \
        .agg(F.count(F.lit(1)).alias("n_citations"))


CITATION_AGE_DISTRIBUTION_SQL = f"""WITH {CLEAN_EDGES}, {DATED_PAPERS}
SELECT CAST(year(a.pdate) - year(b.pdate) AS INTEGER) AS age, count(*) AS n_edges
FROM clean e JOIN dated a ON a.uid = e.uid JOIN dated b ON b.uid = e.cited_uid
WHERE a.pdate IS NOT NULL AND b.pdate IS NOT NULL GROUP BY 1"""


def citation_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years between citing and cited publication over clean edges with both dates known."""
    links = citation_links(spark, tables_dir)
    clean = E.clean_edges(links)
    years = paper_years(paper_records(spark, tables_dir)).where(F.col("year").isNotNull())
    a = clean.join(years.withColumnRenamed("year", "y_citing"), "uid")
    cited_years = years.select(F.col("uid").alias("cited_uid"), F.col("year").alias("y_cited"))
    b = join_split_hot(a, cited_years, "cited_uid", hot=hot_targets(links))
    return b.groupBy((F.col("y_citing") - F.col("y_cited")).cast("int").alias("age")) \
        .agg(F.count(F.lit(1)).alias("n_edges"))


def review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every labelled paper for being a Review, from its title embedding and citation counts.

    Papers whose id ends in 0 or 1 are held out of training, so the held-out scores measure how
    well the model generalises.
    """
    from citeweave.operators.embeddings import embed_titles
    from citeweave.operators.learn import train_and_score
    from citeweave.sources.tables import word_vectors
    records = paper_records(spark, tables_dir)
    kept = kept_paper_rows(records).where(F.col("doc_type").isNotNull())
    clean = E.clean_edges(citation_links(spark, tables_dir))
    references = clean.groupBy("uid").agg(F.count(F.lit(1)).alias("n_references"))
    citations = clean.groupBy(F.col("cited_uid").alias("uid")).agg(F.count(F.lit(1)).alias("n_citations"))
    emb = embed_titles(kept.select("uid", "title"), word_vectors(spark, tables_dir))
    held_out = F.substring(F.col("uid"), -1, 1).isin("0", "1")
    labelled = kept.select("uid", F.when(is_review("doc_type"), 1).otherwise(0).alias("label"),
                           held_out.alias("held_out")) \
        .join(references, "uid", "left").join(citations, "uid", "left").na.fill(0, ["n_references", "n_citations"]) \
        .join(emb, "uid") \
        .withColumn("in_training", ~F.col("held_out"))
    scored = train_and_score(labelled)
    return scored.select("uid", F.col("label").cast("int"), "p_review", "held_out")

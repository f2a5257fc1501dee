"""Paper table operators: choosing one record per paper, dates, clusters and metadata checks.

One record per paper is chosen with an aggregate (the minimum of an ordering struct), not a
window: the aggregate combines map-side, so a uid with very many export rows collapses before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from citeweave.functions.dates import parse_pub_date
from citeweave.functions.text import blank_to_null, is_blank
from citeweave.sources.tables import METADATA_FIELDS, PAPER_FIELDS

# Tie-break order for choosing a paper's record: smallest shard, then the text fields as raw
# text (code point order), nulls last; doc_type and export time only settle exact text ties.
PAPER_ORDER = ["shard", "title", "pub_date", "doi", "title_source", "subject_extended",
               "subject_traditional", "doc_type", "exported_at"]

# Order for the latest record of a paper: greatest export time first, then the text fields.
LATEST_ORDER_TEXT = ["title", "pub_date", "doi", "title_source", "subject_extended",
                     "subject_traditional", "doc_type"]


def _nulls_last_keys(cols: Sequence[str]) -> list[Column]:
    keys: list[Column] = []
    for c in cols:
        keys.append(F.col(c).isNull().alias(f"_null_{c}"))
        keys.append(F.col(c).alias(f"_key_{c}"))
    return keys


def first_by_order(rows: DataFrame, key: str, order: Sequence[str],
                   descending_first: Column | None = None) -> DataFrame:
    """One whole row per ``key``: the smallest by ``order`` (ascending, nulls last).

    ``descending_first`` is an optional leading numeric sort key (negate a value to prefer
    the largest).  Fields are never mixed between rows.
    """
    sort_keys = _nulls_last_keys(order)
    if descending_first is not None:
        sort_keys = [descending_first.alias("_lead")] + sort_keys
    payload = F.struct(*[F.col(c) for c in rows.columns if c != key]).alias("_row")
    best = rows.groupBy(key).agg(F.min(F.struct(*sort_keys, payload)).alias("_best"))
    return best.select(key, "_best._row.*").select(*rows.columns)


def kept_paper_rows(records: DataFrame) -> DataFrame:
    """The record kept for each distinct uid of the paper exports, all raw columns."""
    order = [c for c in PAPER_ORDER if c in records.columns]
    return first_by_order(records, "uid", order)


def latest_paper_rows(records: DataFrame) -> DataFrame:
    """Per uid, the record with the greatest export time; ties go to the smallest text."""
    lead = -F.unix_micros(F.col("exported_at"))
    return first_by_order(records, "uid", LATEST_ORDER_TEXT, descending_first=lead)


def with_parsed_dates(papers: DataFrame, col: str = "pub_date") -> DataFrame:
    return papers.withColumn(col, parse_pub_date(col))


def cluster_rows_by_name(clusters: DataFrame) -> DataFrame:
    """One cluster row per node_name: the smallest node_id when a name repeats."""
    return first_by_order(clusters, "node_name", ["node_id", "cl", "cl_top", "flow"])


def attach_clusters(papers: DataFrame, clusters: DataFrame, key: str = "uid") -> DataFrame:
    """Left join of papers to their cluster row: unmatched papers get nulls, cluster rows
    naming no paper vanish.  Both sides are unique on the key, so no key is hot."""
    c = cluster_rows_by_name(clusters).withColumnRenamed("node_name", key)
    return papers.join(c, key, "left")


def build_papers(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """The merged paper table: one row per uid, parsed date, cluster columns attached."""
    kept = with_parsed_dates(kept_paper_rows(records).select(*PAPER_FIELDS))
    return attach_clusters(kept, clusters).select(
        *PAPER_FIELDS, "node_id", "cl", "cl_top", "flow")


def merged_papers(records: DataFrame) -> DataFrame:
    """Kept record per uid with the date parsed; doc_type kept for labels."""
    return with_parsed_dates(kept_paper_rows(records))


def drop_unclustered(papers: DataFrame) -> DataFrame:
    return papers.where(F.col("cl").isNotNull())


def drop_missing_metadata(papers: DataFrame, fields: Sequence[str] = METADATA_FIELDS) -> DataFrame:
    """Map the NULL marker, empty and blank text to null in ``fields``; drop rows left with
    nothing in any of them."""
    cleaned = papers
    for f in fields:
        if dict(papers.dtypes)[f] == "string":
            cleaned = cleaned.withColumn(f, blank_to_null(f))
    return cleaned.dropna(how="all", subset=list(fields))


def paper_ids(records: DataFrame, key: str = "uid") -> DataFrame:
    """Distinct paper ids (column ``id``)."""
    return records.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct()


def clustered_paper_ids(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Ids that have a paper record and a cluster row, once each (column ``id``)."""
    names = clusters.select(F.col("node_name").alias("id")).distinct()
    return paper_ids(records).join(names, "id", "left_semi")


def validate_paper_records(records: DataFrame) -> DataFrame:
    """Every raw record with an ``_issues`` array: bad_date, no_title, no_metadata, repeated_row.

    Identical records are grouped first (copies collapse map-side, so a large group of copies
    is never shipped whole to one task) and then expanded back to one row per copy.
    """
    raw_date = F.col("pub_date")
    bad_date = (raw_date.isNotNull() & (raw_date != "NULL") & parse_pub_date(raw_date).isNull())
    no_title = is_blank("title")
    no_meta = F.lit(True)
    for f in METADATA_FIELDS:
        no_meta = no_meta & is_blank(f)
    distinct_rows = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = distinct_rows.select(
        *records.columns,
        F.array_compact(F.array(
            F.when(bad_date, F.lit("bad_date")),
            F.when(no_title, F.lit("no_title")),
            F.when(no_meta, F.lit("no_metadata")),
            F.when(F.col("_copies") > 1, F.lit("repeated_row")))).alias("_issues"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    return flagged.drop("_copy")


def quarantine_issues(flagged: DataFrame) -> DataFrame:
    return flagged.select("uid", "shard", "exported_at", F.explode("_issues").alias("issue"))


def clean_records(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("_issues") == 0).drop("_issues")


def union_parquet_exports(spark, paths: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Parquet exports projected by name, tagged with their position as shard."""
    frames = [spark.read.parquet(p).select(*fields).withColumn("shard", F.lit(i))
              for i, p in enumerate(paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

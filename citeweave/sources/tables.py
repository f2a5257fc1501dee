"""The project's tables and their fixed schemas.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.  Reading with
an explicit schema keeps the column types stable whatever the files say, and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITATION_LINKS = "citation_links"
PAPER_RECORDS = "paper_records"
CLUSTER_ASSIGNMENTS = "cluster_assignments"
WORD_VECTORS = "word_vectors"

SCHEMAS = {
    # raw citation export rows: citing paper, cited paper (or a missing-target marker)
    CITATION_LINKS: "uid string, cited_uid string, shard int, exported_at timestamp",
    # raw paper metadata export rows; later rows for a uid are corrections
    PAPER_RECORDS: ("uid string, shard int, title string, pub_date string, doi string, "
                    "title_source string, subject_extended string, subject_traditional string, "
                    "doc_type string, exported_at timestamp"),
    # one row per clustered node from the clustering tool
    CLUSTER_ASSIGNMENTS: "node_id bigint, node_name string, cl string, cl_top bigint, flow float",
    # token vectors for title embeddings
    WORD_VECTORS: "token string, vector array<float>",
}

# The seven paper fields the merged paper table keeps.
PAPER_FIELDS = ["uid", "title", "pub_date", "doi", "title_source", "subject_extended",
                "subject_traditional"]
# Metadata fields of a paper record (everything but the key and export bookkeeping).
METADATA_FIELDS = ["title", "pub_date", "doi", "title_source", "subject_extended",
                   "subject_traditional"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def citation_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CITATION_LINKS)


def paper_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAPER_RECORDS)


def cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLUSTER_ASSIGNMENTS)


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WORD_VECTORS)

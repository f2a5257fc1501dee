"""Readers and writers: Parquet tables, TSV exports, JDBC extracts and Pajek text."""

from citeweave.sources.tables import (CITATION_LINKS, PAPER_RECORDS, CLUSTER_ASSIGNMENTS,
                                      WORD_VECTORS, SCHEMAS, read_table, table_path)
from citeweave.sources.tsv import read_tsv, read_edge_tsv, read_paper_tsv, read_cluster_tsv, write_tsv

__all__ = ["CITATION_LINKS", "PAPER_RECORDS", "CLUSTER_ASSIGNMENTS", "WORD_VECTORS", "SCHEMAS",
           "read_table", "table_path", "read_tsv", "read_edge_tsv", "read_paper_tsv",
           "read_cluster_tsv", "write_tsv"]

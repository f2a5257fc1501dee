"""Reusable SQL fragments for the reference SQL beside each job.

They are written for an engine that has the project's tables registered as views under their
own names (the tests use DuckDB).
"""

# Clean citation edges: distinct pairs with a real target (not null, not the text NULL).
CLEAN_EDGES = """clean AS (
  SELECT DISTINCT uid, cited_uid FROM citation_links
  WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL')"""

# Clean edges pruned once: keep (u, v) when v cites something or is cited twice or more.
PRUNED_EDGES = CLEAN_EDGES + """,
pruned AS (
  SELECT uid, cited_uid FROM clean
  WHERE cited_uid IN (SELECT uid FROM clean)
     OR cited_uid IN (SELECT cited_uid FROM clean GROUP BY cited_uid HAVING count(*) >= 2))"""

# The record kept per paper id: smallest shard, then smallest text fields, nulls last.
KEPT_PAPERS = """kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY
      shard NULLS LAST, title NULLS LAST, pub_date NULLS LAST, doi NULLS LAST,
      title_source NULLS LAST, subject_extended NULLS LAST, subject_traditional NULLS LAST,
      doc_type NULLS LAST, exported_at NULLS LAST) AS rn
    FROM paper_records WHERE uid IS NOT NULL) WHERE rn = 1)"""


def parsed_date(expr: str) -> str:
    """SQL for the lenient date parse of ``expr``."""
    s = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    full = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"
    return (f"(CASE WHEN regexp_matches({s}, '{full}') "
            f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}$') "
            f"THEN CAST(try_strptime({s} || '-01', '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({s}, '^\\d{{4}}$') "
            f"THEN CAST(try_strptime({s} || '-01-01', '%Y-%m-%d') AS DATE) END)")


# Kept papers with the date parsed (column pdate).
DATED_PAPERS = KEPT_PAPERS + f""",
dated AS (SELECT *, {parsed_date('pub_date')} AS pdate FROM kept)"""

# One cluster row per node name: the smallest node_id.
CLUSTER_BY_NAME = """cl_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY node_name ORDER BY node_id, cl, cl_top, flow) AS rn
    FROM cluster_assignments) WHERE rn = 1)"""

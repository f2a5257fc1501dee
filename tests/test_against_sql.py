"""Each report compared with the same question asked in SQL (DuckDB) over the same tables.

Runs over the smallest scale and over the copy of the tables with nulls, repeated rows and
repeated keys.
"""

import importlib

import pytest

from tests.helpers import assert_matches_sql, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from tests.conftest import data_root
    import os
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


def test_prune_to_fixpoint_matches_repeated_sql_prune(spark, tables):
    from citeweave.plans import edge_reports
    path, con = tables
    con.execute("""CREATE OR REPLACE TEMP TABLE fixpoint_edges AS SELECT DISTINCT uid, cited_uid FROM citation_links
                   WHERE cited_uid IS NOT NULL AND cited_uid <> 'NULL'""")
    while True:
        before = con.execute("SELECT count(*) FROM fixpoint_edges").fetchone()[0]
        con.execute("""CREATE OR REPLACE TEMP TABLE fixpoint_edges AS SELECT * FROM fixpoint_edges
                       WHERE cited_uid IN (SELECT uid FROM fixpoint_edges)
                          OR cited_uid IN (SELECT cited_uid FROM fixpoint_edges GROUP BY cited_uid HAVING count(*) >= 2)""")
        if con.execute("SELECT count(*) FROM fixpoint_edges").fetchone()[0] == before:
            break
    assert_matches_sql(edge_reports.prune_to_fixpoint(spark, path), con, "SELECT uid, cited_uid FROM fixpoint_edges")

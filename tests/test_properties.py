"""Properties that hold for any citation export: checked on small random edge lists that
include the missing-target marker, repeats, self-loops and empty ids."""

from hypothesis import given, settings, HealthCheck, strategies as st

from citeweave.operators import citations as E
from citeweave.plans.filter_citations import restrict_to_ids

IDS = st.sampled_from(["A", "B", "C", "D", "E", "F", "G", "", "null"])
TARGETS = st.one_of(IDS, st.just("NULL"), st.none())
EDGE_LISTS = st.lists(st.tuples(IDS, TARGETS), min_size=1, max_size=30)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, parts=1):
    return spark.createDataFrame(rows, "uid string, cited_uid string").repartition(parts)


def _pairs(df):
    return sorted((r["uid"], r["cited_uid"]) for r in df.collect())


@SETTINGS
@given(EDGE_LISTS)
def test_prune_is_a_subset_and_partition_free(spark, rows):
    clean = _pairs(E.clean_edges(_frame(spark, rows)))
    once = _pairs(E.prune_once(E.clean_edges(_frame(spark, rows))))
    assert set(once) <= set(clean)
    assert len(once) == len(set(once))
    assert once == _pairs(E.prune_once(E.clean_edges(_frame(spark, rows, parts=5))))
    core = E.prune_to_fixpoint(E.clean_edges(_frame(spark, rows)))
    assert _pairs(E.prune_once(core)) == _pairs(core)
    assert set(_pairs(core)) <= set(once)


@SETTINGS
@given(EDGE_LISTS, st.sets(IDS, max_size=6))
def test_induced_subgraph_is_idempotent(spark, rows, keep):
    edges = E.clean_edges(_frame(spark, rows))
    ids = spark.createDataFrame([(k,) for k in sorted(keep)] + [(k,) for k in sorted(keep)], "id string")
    once = restrict_to_ids(edges, ids)
    assert _pairs(restrict_to_ids(once, ids)) == _pairs(once)
    assert all(u in keep and v in keep for u, v in _pairs(once))

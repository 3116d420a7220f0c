"""The append-only authorship store: reruns and restarts add nothing twice."""

from conftest import data_dir
from litgraph.functions import ids
from litgraph.plans import authorship as jobs


def test_stored_edges_are_the_entries_once(spark):
    d = data_dir("sf0.01")
    got = sorted(tuple(r) for r in jobs.ingest_authorship_store(spark, d).collect())
    want = sorted(tuple(r) for r in jobs.build_authorship_graph(spark, d).collect())
    assert got == want

"""Merging revised records into a stored graph, compared with a full build."""

import pytest

from litgraph import schema
from litgraph.operators import graph as g
from litgraph.plans import incremental
from litgraph.session import fresh_dir


def record(key, pmc, title, authors):
    return (key, "", pmc, "", title, "2001", title,
            [(sur, [given], None) for sur, given in authors], [])


# Made-up articles; the revision of PMC1 replaces an author and a keyword.
FIRST = [record("a1", "PMC1", "zebra stripes", [("Lee", "Ann"), ("Poe", "Max")]),
         record("a2", "PMC2", "stripes", [("Poe", "Max")])]
REVISION = [record("b1", "PMC1", "gnu stripes", [("Roy", "Ann"), ("Poe", "Max")]),
            record("b3", "PMC3", "gnu", [])]


def frame(spark, rows):
    return spark.createDataFrame(rows, schema.ARTICLE_RECORDS)


def lexicon(spark):
    return spark.createDataFrame(
        [("zebra", "NN", "NOUN", False), ("gnu", "NN", "NOUN", False),
         ("stripes", "NNS", "NOUN", False)], schema.TAG_LEXICON)


def content(graph):
    return {name: sorted(str(sorted(r.asDict().items())) for r in df.collect())
            for name, df in graph.tables().items()}


@pytest.fixture(scope="module")
def full_build(spark):
    return content(g.build_graph(frame(spark, FIRST + REVISION), lexicon(spark)))


def test_revision_clears_vertices_without_edges(spark, full_build):
    # With many buckets the replaced author and keyword are alone in theirs.
    store = incremental.GraphStore(spark, fresh_dir(spark, "store"), buckets=64)
    store.create(g.build_graph(frame(spark, FIRST), lexicon(spark)))
    assert incremental.merge_records(store, frame(spark, REVISION), lexicon(spark)) == 2
    names = {r.sur_name for r in store.table("authors").collect()}
    assert names == {"Roy", "Poe", ""}
    assert {r.keyword for r in store.table("keywords").collect()} == {"gnu", "stripes"}
    assert content(store.graph()) == full_build
    assert incremental.merge_records(store, frame(spark, REVISION), lexicon(spark)) == 0


@pytest.mark.parametrize("written", range(5))
def test_stopped_merge_is_completed_by_applying_it_again(spark, full_build, monkeypatch, written):
    store = incremental.create_store(spark, fresh_dir(spark, "store"), frame(spark, FIRST),
                                     lexicon(spark))
    replace, done = store.replace, []

    def stop_after(name, *args):
        if len(done) == written:
            raise InterruptedError(name)
        replace(name, *args)
        done.append(name)

    monkeypatch.setattr(store, "replace", stop_after)
    with pytest.raises(InterruptedError):
        incremental.merge_records(store, frame(spark, REVISION), lexicon(spark))
    monkeypatch.undo()
    assert incremental.merge_records(store, frame(spark, REVISION), lexicon(spark)) == 2
    assert content(store.graph()) == full_build


def keys(spark, *triples):
    return spark.createDataFrame(triples, "pmc string, pmid string, doi string")


@pytest.fixture(scope="module")
def without_second(spark):
    return content(g.build_graph(frame(spark, [FIRST[0], REVISION[1]]), lexicon(spark)))


def both_batches(spark, buckets=None):
    store = incremental.GraphStore(spark, fresh_dir(spark, "store"), buckets)
    store.create(g.build_graph(frame(spark, [*FIRST, REVISION[1]]), lexicon(spark)))
    return store


LOST = {("article", "PMC2", "", "", "removed", 2, 0), ("author", "Max", "Poe", "", "kept", 1, 1),
        ("keyword", "stripes", "NNS", "", "kept", 1, 1)}


def test_withdrawn_articles_take_what_only_they_supported(spark, without_second):
    store = both_batches(spark, 64)
    named = keys(spark, ("PMC2", None, ""), ("PMC2", "", ""), ("PMC9", "", ""), ("PMC1", "1", ""))
    assert set(map(tuple, incremental.withdraw_articles(store, named).collect())) == LOST
    assert content(store.graph()) == without_second
    assert incremental.withdraw_articles(store, named).count() == 0
    assert content(store.graph()) == without_second
    lost = incremental.withdraw_articles(store, keys(spark, ("PMC3", "", ""))).collect()
    assert ("author", "", "", "", "removed", 1, 0) in set(map(tuple, lost))
    incremental.withdraw_articles(store, keys(spark, ("PMC1", "", "")))
    assert not any(content(store.graph()).values())
    assert incremental.merge_records(store, frame(spark, FIRST[1:]), lexicon(spark)) == 1
    again = incremental.withdraw_articles(store, named).collect()
    assert set(map(tuple, again)) == {(*r[:4], "removed", r[5], 0) for r in LOST}


@pytest.mark.parametrize("written", range(5))
def test_stopped_withdrawal_is_completed_by_applying_it_again(spark, without_second, monkeypatch,
                                                              written):
    store = both_batches(spark)
    replace, done = store.replace, []

    def stop_after(name, *args):
        if len(done) == written:
            raise InterruptedError(name)
        replace(name, *args)
        done.append(name)

    named = keys(spark, ("PMC2", "", ""))
    monkeypatch.setattr(store, "replace", stop_after)
    with pytest.raises(InterruptedError):
        incremental.withdraw_articles(store, named)
    monkeypatch.undo()
    assert set(map(tuple, incremental.withdraw_articles(store, named).collect())) == LOST
    assert content(store.graph()) == without_second

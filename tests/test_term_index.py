"""The stored term index against counts made in Python, over updates and stops."""

import re
from collections import Counter

import pytest
from litgraph.operators import graph as g
from litgraph.plans import lookup
from litgraph.plans.term_index import TermIndex
from litgraph.session import fresh_dir
from test_incremental import FIRST, REVISION, frame, lexicon


def expected(graph):
    fields = {"articles": ("article", ["pmc", "pmid", "doi"], ["pmc", "pmid", "doi", "full_title"]),
              "authors": ("author", ["first_name", "sur_name"], ["sur_name", "first_name", "affiliation"]),
              "keywords": ("keyword", ["keyword", "tag"], ["keyword", "tag"])}
    out = Counter()
    for name, (label, keys, texts) in fields.items():
        for r in getattr(graph, name).collect():
            key = [*(r[k] for k in keys), "", ""][:3]
            for f in texts:
                for text in r.affiliations or [] if f == "affiliation" else [r[f]]:
                    for term in re.findall(r"[^\W_]+", (text or "").lower()):
                        out[label, *key, f, term] += 1
    return out


def content(postings):
    rows = [tuple(r) for r in postings.collect()]
    assert len({r[:6] for r in rows}) == len(rows)
    return {r[:6]: r[6] for r in rows}


def test_updates_leave_nothing_of_replaced_records(spark):
    before, after = (g.build_graph(frame(spark, rows), lexicon(spark))
                     for rows in (FIRST, FIRST + REVISION))
    index = TermIndex(spark, fresh_dir(spark, "index"))
    assert content(index.postings()) == {}
    index.update(before)
    assert content(index.postings()) == expected(before)
    # An update that stopped before its end: its tables are there, its mark is not.
    after.articles.write.parquet(f"{index.root}/1/postings")
    assert content(index.postings()) == expected(before)
    assert index.update(after) > 0
    assert content(index.postings()) == expected(after)
    assert index.update(after) == 0 and len(index.versions()) == 2
    index.update(before)
    assert content(index.postings()) == expected(before)
    index.update(g.build_graph(frame(spark, []), lexicon(spark)))
    assert content(index.postings()) == {}

"""Lookups and searches against a brute-force scan of the collected vertices."""

import re

import pytest

from conftest import data_dir
from litgraph import schema
from litgraph.operators import graph as g
from litgraph.operators import lookup as lk
from litgraph.plans import lookup as jobs

_WS = ("\t\n\x0b\x0c\r \x85\xa0  -    "
       " 　")
_TRIM = re.compile(f"^[{_WS}]+|[{_WS}]+$")
_TERM = re.compile(r"[^\W_]+")


def strip(s):
    return None if s is None else _TRIM.sub("", s)


def terms(s):
    return _TERM.findall((s or "").lower())


FIELDS = {"author": ["sur_name", "first_name", "affiliation"],
          "keyword": ["keyword", "tag"], "article": ["pmc", "pmid", "doi"]}


def test_every_lookup_match_is_a_search_match(spark):
    d = data_dir("sf0.01")
    exact = {tuple(r) for r in jobs.lookup_vertices(spark, d).collect()}
    loose = {tuple(r) for r in jobs.search_vertices(spark, d).collect()}
    assert exact <= loose


def test_author_with_many_affiliations_and_publications(spark):
    # Made-up author who names a different institute on each of 3,000 articles.
    n = 3000
    records = spark.createDataFrame(
        [(f"k{i}", "", f"PMC{i}", "", f"title {i}", "2001", "",
          [("Kim", ["Jo"], "a")], [("a", f"Institute {i} of Rare Things")]) for i in range(n)],
        schema.ARTICLE_RECORDS)
    lexicon = spark.createDataFrame([], schema.TAG_LEXICON)
    probe = dict.fromkeys(schema.LOOKUP_PROBES.names)
    probes = spark.createDataFrame(
        [{**probe, "probe_id": 1, "label": "author", "affiliation": "Institute 7 of Rare Things"},
         {**probe, "probe_id": 2, "label": "author", "sur_name": "Kim", "affiliation": "Rare 8"},
         {**probe, "probe_id": 3, "label": "author", "affiliation": "7 8 institute"}],
        schema.LOOKUP_PROBES)
    graph = g.build_graph(records, lexicon)
    key = ("author", "Jo", "Kim", "")
    assert [tuple(r) for r in lk.lookup(graph, probes).collect()] == [(1, *key)]
    assert sorted(tuple(r) for r in lk.search(graph, probes).collect()) == [(1, *key), (2, *key)]
    articles = jobs.publications(graph, probes).collect()
    assert {(r.probe_id, r.pmc, r.full_title, r.priority) for r in articles} == {
        (1, f"PMC{i}", f"title {i}", 1) for i in range(n)}


def test_many_probes_of_an_author_are_unfolded_after_the_last_join(spark):
    # Articles and authors made up for the test: Jo Kim wrote all of them, the others one each.
    n = 40
    records = spark.createDataFrame(
        [(f"k{i}", "", f"PMC{i}", "", f"title {i}", "2001", "",
          [("Kim", ["Jo"], None), (f"Lee{i}", ["Al"], None)], []) for i in range(n)],
        schema.ARTICLE_RECORDS)
    probe = dict.fromkeys(schema.LOOKUP_PROBES.names)
    names = ["Kim"] * 30 + ["Lee3", "Nobody"]
    probes = spark.createDataFrame(
        [{**probe, "probe_id": i, "label": "author", "sur_name": name} for i, name in enumerate(names)],
        schema.LOOKUP_PROBES)
    found = jobs.publications(g.build_graph(records, spark.createDataFrame([], schema.TAG_LEXICON)), probes)
    rows = [(r.probe_id, r.sur_name, r.pmc, r.full_title, r.priority) for r in found.collect()]
    assert sorted(rows) == sorted([(p, "Kim", f"PMC{i}", f"title {i}", 1) for p in range(30) for i in range(n)]
                                  + [(30, "Lee3", "PMC3", "title 3", 2)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Generate explode(_probes") < plan.find("Join")

"""Network and approximate jobs against brute-force versions in Python."""

import math
from collections import defaultdict

import pytest

from conftest import data_dir
from litgraph.plans import analytics, keywords, records


def author_articles(spark, d):
    arts = defaultdict(set)
    for r in records.authorship_rows(spark, d).collect():
        if r.first_name == "" and r.sur_name == "":
            continue
        arts[(r.pmc, r.pmid, r.doi)].add((r.sur_name, r.first_name))
    return arts


def links_of(arts):
    nodes, nb = set(), defaultdict(set)
    for names in arts.values():
        nodes |= names
        for a in names:
            for b in names:
                if a != b:
                    nb[a].add(b)
    return nodes, nb


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    d = data_dir(folder)
    nodes, nb = links_of(author_articles(spark, d))
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, bs in nb.items():
        for b in bs:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    want = set()
    for group in members.values():
        rep = min(group)
        for v in group:
            want.add((v[0], v[1], rep[0], rep[1], len(group)))
    got = {tuple(r) for r in analytics.coauthor_components(spark, d).collect()}
    assert got == want


def test_influence_rank_matches_power_iteration(spark):
    d = data_dir("sf0.001")
    nodes, nb = links_of(author_articles(spark, d))
    n = len(nodes)
    score = {v: 1.0 / n for v in nodes}
    for _ in range(5000):
        s = sum(score[v] for v in nodes if not nb[v])
        new = {v: 0.15 / n + 0.85 * (sum(score[u] / len(nb[u]) for u in nb[v]) + s / n)
               for v in nodes}
        delta = sum(abs(new[v] - score[v]) for v in nodes)
        score = new
        if delta < 1e-10:
            break
    got = {(r.sur_name, r.first_name): r.score
           for r in analytics.author_influence_rank(spark, d).collect()}
    assert set(got) == nodes
    assert abs(sum(got.values()) - 1.0) < 1e-8
    assert max(abs(got[v] - score[v]) for v in nodes) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, folder):
    d = data_dir(folder)
    rows = [r for r in records.authorship_rows(spark, d).collect()
            if not (r.first_name == "" and r.sur_name == "")]
    years = {(r.pmc, r.pmid, r.doi): r.publication_year
             for r in records.article_vertices(spark, d).collect()}
    exact = defaultdict(set)
    degree = defaultdict(int)
    for r in rows:
        exact[years[(r.pmc, r.pmid, r.doi)]].add((r.first_name, r.sur_name))
        degree[(r.first_name, r.sur_name)] += 1
    est = {r.publication_year: r.authors
           for r in analytics.approx_distinct_authors_per_year(spark, d).collect()}
    assert set(est) == set(exact)
    for y, names in exact.items():
        assert abs(est[y] - len(names)) <= max(2, 0.05 * len(names))

    degs = sorted(degree.values())
    n = len(degs)
    for r in analytics.approx_author_degree_quantiles(spark, d).collect():
        ranks = [i + 1 for i, v in enumerate(degs) if v == r.degree]
        assert ranks, r
        lo, hi = (r.quantile - 0.01) * n, (r.quantile + 0.01) * n
        assert any(lo - 1 <= k <= hi + 1 for k in ranks), (r, lo, hi)

    totals = defaultdict(int)
    for r in keywords.keyword_counts(spark, d).collect():
        if not (r.keyword == "" and r.tag == ""):
            totals[(r.keyword, r.tag)] += r["count"]
    t = sum(totals.values())
    got = {(r.keyword, r.tag): r.est_count
           for r in analytics.approx_top_keywords(spark, d).collect()}
    for k, v in totals.items():
        if v >= 0.01 * t:
            assert k in got
        if v < 0.005 * t:
            assert k not in got
    for k, e in got.items():
        assert abs(e - totals[k]) <= 0.005 * t
    assert not math.isnan(t)

"""GraphSON jobs against a brute-force reading of the export lines in Python."""

import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from conftest import data_dir
from litgraph.operators import graphson as g
from litgraph.plans import graphson as jobs

_WS = re.compile("^[\t\n\x0b\x0c\r \x85\xa0  -     　]*$")


def _reject(_):
    raise ValueError("not JSON")


def classify(line):
    """(reason, document) with the documented rules."""
    if line is None or _WS.match(line):
        return "empty", None
    t = line.strip()
    try:
        doc = json.loads(line, parse_constant=_reject)
    except ValueError:
        return "invalid_json", None
    if not (t.startswith("{") and t.endswith("}")) or not isinstance(doc, dict):
        return "invalid_json", None
    if not isinstance(doc.get("id"), str) or not isinstance(doc.get("label"), str):
        return "missing_field", None
    return None, doc


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if n < 2**31 else None
    return None


def edge_map(doc, side):
    m = doc.get("inE" if side == "in" else "outE")
    return m if isinstance(m, dict) else {}


def entries(doc, side):
    out = []
    for label, lst in edge_map(doc, side).items():
        if not isinstance(lst, list):
            continue
        for i, e in enumerate(lst):
            e = e if isinstance(e, dict) else {}
            props = e.get("properties") if isinstance(e.get("properties"), dict) else {}
            w = props.get("priority", props.get("count"))
            nb = e.get("outV" if side == "in" else "inV")
            nb = None if nb is None else (nb if isinstance(nb, str) else json.dumps(nb))
            out.append((label, i, nb, as_int(w)))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def export(request):
    d = data_dir(request.param)
    rows = duckdb.sql(f"select line_id, file, line from '{d}/graphson_lines.parquet'").fetchall()
    bad, docs = {}, {}
    for line_id, file, line in sorted(rows):
        reason, doc = classify(line)
        if reason:
            bad[line_id] = reason
        elif doc["id"] not in docs:
            docs[doc["id"]] = (line_id, doc)
    edges = []
    for vid, (_, doc) in docs.items():
        side = "in" if doc["label"] == "article" else "out"
        for label, i, nb, w in entries(doc, side):
            src, dst = (nb, vid) if side == "in" else (vid, nb)
            edges.append((side, vid, doc["label"], label, i, src, dst, w))
    return d, bad, docs, edges


def test_lines_and_documents(spark, export):
    d, bad, docs, _ = export
    got = {r.line_id: r.reason for r in jobs.corrupt_graphson_lines(spark, d).collect()}
    assert got == bad
    summary = {r.id: (r.label, r.line_id, r.n_out_edges, r.n_in_edges, r.n_properties)
               for r in jobs.parse_graphson_lines(spark, d).collect()}
    want = {}
    for vid, (line_id, doc) in docs.items():
        props = doc.get("properties") if isinstance(doc.get("properties"), dict) else {}
        want[vid] = (doc["label"], line_id, len(entries(doc, "out")), len(entries(doc, "in")),
                     len(props))
    assert summary == want


def test_edges(spark, export):
    d, _, _, edges = export
    got = Counter((r.side, r.vertex_id, r.edge_label, r.position, r.src, r.dst, r.weight)
                  for r in jobs.graphson_edges(spark, d).collect())
    want = Counter((s, v, el, i, src, dst, w) for s, v, _, el, i, src, dst, w in edges)
    assert got == want


def test_integrity_report_and_repairs(spark, export):
    d, _, docs, edges = export
    arts = {v for v, (_, doc) in docs.items() if doc["label"] == "article"}
    wrote = [(v, dst) for s, v, lab, el, _, _, dst, _ in edges
             if s == "out" and lab == "author" and el == "wrote"]
    pres = [(v, dst) for s, v, lab, el, _, _, dst, _ in edges
            if s == "out" and lab == "keyword" and el == "present_in"]
    dangling = {dst for _, dst in pres if dst is not None and dst not in arts}
    bad_kw = {v for v, dst in pres if dst in dangling}
    keywords = {v for v, (_, doc) in docs.items() if doc["label"] == "keyword"}
    want = {
        "articles_without_authors": len(arts - {dst for _, dst in wrote}),
        "dangling_wrote_targets": len({dst for _, dst in wrote
                                       if dst is not None and dst not in arts}),
        "articles_without_keywords": len(arts - {dst for _, dst in pres}),
        "dangling_present_in_targets": len(dangling),
        "keywords_with_dangling_edges": len(bad_kw),
        "keywords": len(keywords),
    }
    assert {r.metric: r.value for r in jobs.diagnose_graphson(spark, d).collect()} == want

    per_kw = defaultdict(lambda: [0, 0])
    for v, dst in pres:
        per_kw[v][1] += 1
        per_kw[v][0] += dst in dangling
    got = {r.id: (r.n_dangling, r.n_edges)
           for r in jobs.keywords_with_dangling_edges(spark, d).collect()}
    assert got == {v: tuple(c) for v, c in per_kw.items() if c[0] > 0}

    kept = {v: doc["label"] for v, (_, doc) in docs.items()
            if doc["label"] in ("article", "author", "keyword") and v not in bad_kw}
    assert {r.id: r.label for r in jobs.repair_graphson(spark, d).collect()} == kept
    assert {r.id for r in jobs.prune_dangling_keywords(spark, d).collect()} == set(kept)

    removed = {}
    for vid, (_, doc) in docs.items():
        gone = sum(1 for side in ("in", "out") for _, _, nb, _ in entries(doc, side)
                   if nb is None or nb not in docs)
        removed[vid] = gone
    got = {r.id: r.removed for r in jobs.prune_dangling_edges(spark, d).collect()}
    assert got == removed


def test_duplicates_and_mirrors(spark, export):
    d, _, docs, edges = export

    def first(doc, name):
        props = doc.get("properties") if isinstance(doc.get("properties"), dict) else {}
        vals = props.get(name)
        if not isinstance(vals, list) or not vals or not isinstance(vals[0], dict):
            return ""
        v = vals[0].get("value")
        return "" if v is None else (v if isinstance(v, str) else json.dumps(v))

    keys = defaultdict(list)
    for vid, (_, doc) in docs.items():
        if doc["label"] == "keyword":
            keys[("keyword", first(doc, "keyword"), first(doc, "tag"), "")].append(vid)
        elif doc["label"] == "article":
            keys[("article", first(doc, "pmc"), first(doc, "pmid"), first(doc, "doi"))].append(vid)
    want = {k: sorted(v) for k, v in keys.items() if len(v) > 1}
    got = {(r.label, r.key_1, r.key_2, r.key_3): list(r.ids)
           for r in jobs.duplicate_vertex_keys(spark, d).collect()}
    assert got == want

    both = [(el, src, dst, w, s) for s, _, _, el, _, src, dst, w in edges
            if src in docs and dst in docs]
    outs = {(el, src, dst, w) for el, src, dst, w, s in both if s == "out"}
    ins = {(el, src, dst, w) for el, src, dst, w, s in both if s == "in"}
    want = {e + ("in",) for e in outs - ins} | {e + ("out",) for e in ins - outs}
    got = {tuple(r) for r in jobs.edge_mirror_mismatches(spark, d).collect()}
    assert got == want


def test_joined_objects_and_trailing_text_are_not_documents(spark):
    """Lines made up for the test: one good document and three broken ones."""
    good = '{"id":"author-1","label":"author","outE":{},"properties":{}}'
    lines = spark.createDataFrame(
        [(1, "f", good), (2, "f", good + good), (3, "f", good + " junk}"), (4, "f", f"{good},{good}")],
        "line_id long, file string, line string")
    found = {r.line_id: r.reason for r in g.classify_lines(lines).collect()}
    assert found == {1: None, 2: "invalid_json", 3: "invalid_json", 4: "invalid_json"}


def test_hub_document_beyond_the_variant_limit_is_read(spark):
    """A made-up keyword with 250,000 edges, more than one VARIANT can hold."""
    edge = ('concat(\'{"id":"\', uuid(), \'","inV":"article-\', md5(string(id)),'
            ' \'","properties":{"count":"1","note":"\', repeat("x", 700), \'"}}\')')
    lines = spark.range(250_000).selectExpr(f"{edge} as e").selectExpr(
        "1L as line_id", "'f' as file",
        """concat('{"id":"keyword-1","label":"keyword","outE":{"present_in":[',"""
        """ array_join(collect_list(e), ','), ']},"properties":{}}') as line""")
    docs = g.standing_documents(g.classify_lines(lines))
    assert [r.n_out_edges for r in g.document_summary(docs).collect()] == [250_000]

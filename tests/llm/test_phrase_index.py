"""Matches with benchmark items against a plain search, over made-up documents."""

import random
import re

import pytest

from litgraph.llm import phrase_index

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, width):
    """Sorted (doc_id, n_words, n_hit, item ids) by trying every window at every place."""
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - width, 0) + 1):
            if own:
                windows.setdefault(tuple(own[i:i + width]), set()).add(item)
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for window, which in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= which
        out.append((str(doc), len(own), len(hit), sorted(x for x in found if x is not None)))
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Documents with whole, partial, edited and repeated items, and items of common words."""
    draw = random.Random(4)
    known = ["the", "of", "É2", "é2", "Zero", "b7"] + [f"w{i}" for i in range(60)]

    def text(n):
        return " ".join(draw.choices(known, weights=[30] * 6 + [1] * 60, k=n))

    items = [(str(i), text(draw.randint(8, 30))) for i in range(12)]
    items += [items[0], ("00", items[0][1]), (None, text(14)), ("e", None), ("f", " ,. "),
              ("g", "the of"), ("h", "the the the"), ("i", "never seen"), ("j", "of " * 12)]
    docs = [(i, text(draw.randint(1, 200))) for i in range(40)]
    docs += [(100 + i, f"{text(9)}, {(items[i][1] or '').upper()}! {text(9)}") for i in range(14)]
    part = items[3][1].split()
    docs += [(200, " ".join(part[2:9])), (201, " ".join(part[1:7] + ["x"] + part[7:])),
             (202, "of\n" * 500), (203, None), (204, ""), (205, "?"), (100, docs[41][1]), (None, "the of")]
    return docs, items


@pytest.mark.parametrize("width", [5, 10])
def test_contamination_equals_a_plain_search(spark, corpus, width):
    docs, items = corpus
    found = phrase_index.contamination(
        spark.createDataFrame([(*d, "x", 1) for d in docs],
                              "doc_id long, text string, term string, pos int").repartition(3),
        spark.createDataFrame([(*i, "x") for i in items], "item_id string, text string, doc string"),
        width)
    rows = found.collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in rows) == plain(
        docs, items, width)
    assert all(r.n_near or not r.n_hit for r in rows)


def test_an_edited_phrase_is_near(spark):
    items = spark.createDataFrame([("a", "one two three four five six")], "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, "one two and three four five six"), (2, "six five one four"), (3, "one two three")],
        "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_near) for r in phrase_index.contamination(docs, items).collect()}
    assert found == {1: (0, 1), 2: (0, 0), 3: (0, 0)}


def test_empty_tables(spark, corpus):
    docs, items = (spark.createDataFrame([], f"{name} string, text string")
                   for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([("1", "a b")], "doc_id string, text string")
    assert phrase_index.contamination(docs, items).count() == 0
    assert [tuple(r) for r in phrase_index.contamination(some, items).collect()] == [
        ("1", 2, 0, [], 0)]

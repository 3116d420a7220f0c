"""Topics of made-up keyword counts and of odd articles."""

import random
from collections import defaultdict

import pytest

from conftest import data_dir
from litgraph.operators import topics
from litgraph.plans import keywords

SCHEMA = "pmc string, pmid string, doi string, keyword string, tag string, count int"


@pytest.mark.xfail(reason="training ends in a local optimum where two themes share a topic")
def test_planted_topics_are_found(spark):
    """Three themes of made-up words, and words common to all, which are a fourth topic."""
    draw, rows = random.Random(5), []
    for i in range(600):
        own = [f"w{i % 3}_{draw.randrange(30)}" for _ in range(25)]
        words = own + [f"common{draw.randrange(20)}" for _ in range(10)]
        rows += [(str(i), "", "", w, "NN", words.count(w)) for w in set(words)]
    rows.append(("none", "", "", "", "", 0))
    shares, about = defaultdict(dict), {}
    for r in topics.article_topics(spark.createDataFrame(rows, SCHEMA), 4).collect():
        shares[r.pmc][r.topic] = r.share
        about[r.topic] = r.keywords
    assert len(shares) == 600 and all(abs(sum(s.values()) - 1) < 1e-6 for s in shares.values())
    planted = {t: {w.split("_")[0] if "_" in w else "common" for w in words}
               for t, words in about.items()}
    assert sorted(map(sorted, planted.values())) == [["common"], ["w0"], ["w1"], ["w2"]]
    right = sum(planted[max(s, key=s.get)] == {f"w{int(i) % 3}"} for i, s in shares.items())
    assert right >= 590


def test_topics_of_no_articles_and_of_odd_ones(spark):
    assert topics.article_topics(spark.createDataFrame([], SCHEMA)).count() == 0
    counts = keywords.keyword_counts(spark, data_dir("odd")).where("keyword != ''")
    found = keywords.article_topics(spark, data_dir("odd"))
    assert found.count() == 10 * counts.select("pmc", "pmid", "doi").distinct().count()

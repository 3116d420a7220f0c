"""What a task holds, and what is shuffled, must not grow faster than the tables."""

from litgraph.operators import graph, graphson, keywords, network, persons
from litgraph.plans import graphson as exports
from litgraph.plans import tagging

RECORD = ("pmc string, pmid string, doi string, full_title string, publication_year string, "
          "abstract string")
AUTHORSHIP = "pmc string, pmid string, doi string, first_name string, sur_name string, affiliation string"


def standing(spark, n):
    """Articles made up for the test."""
    return spark.createDataFrame(
        [(str(i), "", "", "title", "2001", f"cell number {i}") for i in range(n)], RECORD)


def authorships(spark):
    """Authors made up for the test."""
    return spark.createDataFrame([(str(i), "", "", name, "Test", "Institute")
                                  for i in range(6) for name in ("A", "B", f"C{i}")], AUTHORSHIP)


def test_abstracts_are_dealt_to_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(keywords, "ABSTRACTS_PER_TASK", 2, raising=False)
    articles = standing(spark, 60)
    lexicon = spark.createDataFrame([("cell", "NN", "NOUN", False)],
                                    "word string, tag string, pos string, is_stop boolean")
    counts = keywords.keyword_counts_of(articles, lexicon)
    assert counts.rdd.getNumPartitions() == 30
    assert counts.count() == 180
    rows = articles.selectExpr("pmc", "pmid", "doi", "1 as priority", "'' as first_name", "'' as sur_name")
    assert graph.article_adjacency(articles, rows, counts).rdd.getNumPartitions() == 30


def test_abstracts_stay_dealt_out_after_an_aggregation_by_article(spark):
    articles = standing(spark, 60).groupBy("pmc", "pmid", "doi").agg({"abstract": "max"}).withColumnRenamed(
        "max(abstract)", "abstract")
    lexicon = spark.createDataFrame([("cell", "NN", "NOUN", False)],
                                    "word string, tag string, pos string, is_stop boolean")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert keywords.keyword_counts_of(articles, lexicon).rdd.getNumPartitions() > least


def test_documents_are_dealt_to_more_tasks_the_more_lines_there_are(spark, monkeypatch):
    monkeypatch.setattr(graphson, "LINES_PER_TASK", 2, raising=False)
    # Export lines made up for the test.
    lines = spark.createDataFrame([(i, "f", f'{{"id":"art-{i}","label":"article"}}') for i in range(60)],
                                  "line_id long, file string, line string")
    docs, _ = exports._docs_and_edges(lines)
    assert docs.rdd.getNumPartitions() == 30 and docs.count() == 60


def test_keywords_are_paired_in_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(keywords, "KEYWORDS_PER_TASK", 4, raising=False)
    dealt = []

    def watched(df, keys, rows=0, rows_per_task=1, real=keywords.by_key_for_fanout):
        out = real(df, keys, rows, rows_per_task)
        dealt.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(keywords, "by_key_for_fanout", watched)
    counts = spark.createDataFrame([(str(i), "", "", word, "NN", 1) for i in range(40)
                                    for word in ("cell", "number")],
                                   "pmc string, pmid string, doi string, keyword string, tag string, count int")
    assert [r.n_articles for r in keywords.keyword_cooccurrence(counts).collect()] == [40]
    assert dealt == [20]


def test_a_model_gets_a_bounded_number_of_abstracts(spark):
    def load():
        return lambda texts: [[(str(len(texts)), "NN", "NOUN", False, False)] for _ in texts]

    sizes = [int(r.token) for r in tagging.annotate_with(standing(spark, 700).coalesce(1), load).collect()]
    assert len(sizes) == 700 and max(sizes) <= 256


def test_mentions_are_linked_by_short_ids(spark, monkeypatch):
    linked = []
    monkeypatch.setattr(persons, "components", lambda links, real=persons.components: (
        linked.append(dict(links.dtypes)), real(links))[1])
    assert persons.disambiguate(authorships(spark)).count() == 18
    assert linked == [{"a": "bigint", "b": "bigint"}]


def test_links_between_authors_are_stored_by_source(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(network, "by_key_for_fanout", lambda df, keys, real=network.by_key_for_fanout: (
        dealt.append((keys, dict(df.dtypes).get("src"))), real(df, keys))[1])
    scores = network.influence_rank(authorships(spark)).collect()
    assert abs(sum(r.score for r in scores) - 1) < 1e-6
    assert dealt[-1] == (["src"], "bigint")

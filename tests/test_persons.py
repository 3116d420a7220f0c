"""Telling namesakes apart, and affiliation ids that last."""

from pyspark.sql import functions as F

from litgraph.operators import persons
from litgraph.operators.components import components

SCHEMA = ("pmc string, pmid string, doi string, priority int, first_name string, sur_name string, "
          "affiliation string")


def test_namesakes_are_linked_by_affiliations_and_other_authors(spark):
    # Made-up authorships of people who are called Ann Lee.
    rows = spark.createDataFrame([
        ("1", "", "", 1, "Ann", "Lee", "North"), ("2", "", "", 1, "Ann", "Lee", "North"),
        ("2", "", "", 2, "Max", "Poe", ""), ("3", "", "", 1, "Ann", "Lee", "South"),
        ("3", "", "", 2, "Max", "Poe", "East"), ("4", "", "", 1, "Ann", "Lee", ""),
        ("5", "", "", 1, "Ann", "Lee", "north"), ("5", "", "", 2, "Ann", "Lee", "West"),
        ("6", "", "", 1, "Ann", "Lee", "West"), ("7", "", "", 1, "", "", ""),
        ("8", "", "", 1, "ann", "Lee", "North")], SCHEMA)
    got = {(r.first_name, r.sur_name, r.pmc): (r.person_pmc, r.n_articles)
           for r in persons.disambiguate(rows).collect()}
    lee = {p: got["Ann", "Lee", p] for p in "123456"}
    assert lee == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 2),
                   "6": ("5", 2)}
    assert got["Max", "Poe", "2"] == got["Max", "Poe", "3"] == ("2", 2)
    assert len(got) == 9 and persons.disambiguate(rows.limit(0)).count() == 0


def test_a_name_with_very_many_articles(spark):
    """100,000 articles of one name, linked into one long chain, and its equally many co-authors."""
    i = F.col("id")
    chain = spark.range(100_000).select(
        i.cast("string").alias("pmc"), F.lit("").alias("pmid"), F.lit("").alias("doi"),
        F.explode(F.array(*(F.struct(F.lit(a).alias("first_name"), b.alias("sur_name"),
                                     c.alias("affiliation")) for a, b, c in (
            ("Kim", F.lit("Hot"), F.floor(i / 2).cast("string")),
            ("Co", F.floor((i + 1) / 2).cast("string"), F.lit("")))))).alias("author"))
    found = persons.disambiguate(chain.select("pmc", "pmid", "doi", F.lit(1).alias("priority"),
                                              "author.*"))
    hot = found.where("sur_name = 'Hot'").groupBy("person_pmc", "n_articles").count().collect()
    assert [tuple(r) for r in hot] == [("0", 100_000, 100_000)]


def test_components_of_odd_links(spark):
    links = [("a", "b"), ("c", "b"), ("d", "d"), ("x", "y"), ("y", "x"), (None, "a"), ("q", None)]
    found = components(spark.createDataFrame(links, "a string, b string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("x", "x"), ("y", "x")]


def test_affiliation_ids_stay_when_records_come(spark):
    first = [("1", "", "", 1, "Ann", "Lee", "Univ. of X"), ("2", "", "", 1, "Max", "Poe", "--")]
    more = [("3", "", "", 1, "Ann", "Lee", "UNIV of X"), ("4", "", "", 1, "Eve", "Roy", "UNIV of X")]
    before, after = ([df.collect() for df in persons.affiliation_tables(
        spark.createDataFrame(rows, SCHEMA))] for rows in (first, first + more))
    (old,), (new,) = before[0], after[0]
    assert old.id == new.id and old.affiliation == "Univ. of X" and new.affiliation == "UNIV of X"
    assert new.n_authors == 2 and {r.src for r in after[1]} == {new.id}
    assert {r.id for r in before[1]} < {r.id for r in after[1]}

"""Persons behind author names, and the institutions behind affiliation texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import key_hash
from ..functions.text import terms
from ..schema import ARTICLE_KEY, AUTHOR_KEY
from ..session import fresh_dir, stager
from .components import components
from .joins import attach
from .network import real_authorships
from .ranking import by_key_for_fanout


def disambiguate(rows: DataFrame) -> DataFrame:
    """The person behind every mention of an author name on an article.

    Two articles with the same author name are by one person if that author has
    a non-empty affiliation in common on both, or if both have another author
    name in common; so are articles that such links connect over any number of
    steps.  The placeholder author is left out and connects nothing.

    Mentions are linked through what they have in common, an affiliation or a
    co-author of that name, and never with each other, so a name with very many
    articles gives one link for each of its authorships and no pairs.  Names on
    a single article need no links at all.

    Columns: the article triple, first_name, sur_name, the person's least
    article triple (person_pmc, person_pmid, person_doi) and n_articles.
    """
    spark = rows.sparkSession
    stage = stager(spark, fresh_dir(spark, "persons"))
    mentions = stage(real_authorships(rows).withColumn(
        "mention", F.xxhash64(*AUTHOR_KEY, *ARTICLE_KEY)), "mentions")
    names = stage(mentions.groupBy(*AUTHOR_KEY).agg(
        F.count("mention").alias("n"), (F.count("mention") > 1).alias("repeated")), "names")
    repeated = stage(attach(mentions, names, AUTHOR_KEY, "n").where("repeated").drop("repeated"),
                     "repeated")

    own = by_key_for_fanout(repeated, ARTICLE_KEY)
    other = own.select(*ARTICLE_KEY, *(F.col(c).alias(f"other_{c}") for c in AUTHOR_KEY))
    with_author = own.join(other, ARTICLE_KEY).where(
        (F.col("first_name") != F.col("other_first_name"))
        | (F.col("sur_name") != F.col("other_sur_name"))).select(
        F.col("mention").alias("a"),
        F.xxhash64(F.lit("author"), *AUTHOR_KEY, *(f"other_{c}" for c in AUTHOR_KEY)).alias("b"))
    with_affiliation = rows.where("affiliation <> ''").select(
        F.xxhash64(*AUTHOR_KEY, *ARTICLE_KEY).alias("a"),
        F.xxhash64(F.lit("affiliation"), *AUTHOR_KEY, "affiliation").alias("b"))
    found = components(with_author.unionByName(with_affiliation))

    grouped = stage(mentions.join(found.withColumnRenamed("node", "mention"), "mention", "left")
                    .withColumn("component", F.coalesce("component", "mention")), "grouped")
    persons = stage(grouped.groupBy("component").agg(
        F.min(F.struct(*ARTICLE_KEY)).alias("least"), F.count("mention").alias("n"),
        F.count("mention").alias("n_articles")), "persons")
    return attach(grouped, persons, ["component"], "n").select(
        *ARTICLE_KEY, "first_name", "sur_name",
        *(F.col("least")[c].alias(f"person_{c}") for c in ARTICLE_KEY), "n_articles")


def affiliation_id(words: Column) -> Column:
    """Id of the affiliations with these terms, whatever other records there are."""
    return F.concat(F.lit("affiliation-"), key_hash(F.array_join(words, " ")))


def affiliation_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Affiliation vertices, and the edges that link them with authors.

    Texts with the same search terms in the same order are one affiliation, so
    case, white space and punctuation make no difference.  It is shown in its
    most frequent spelling, the least of equals.  Texts without terms are none.

    The vertices have id, affiliation and n_authors; the edges have id, src (an
    affiliation), first_name, sur_name and n_articles.
    """
    words = terms("affiliation")
    named = rows.where(F.size(words) > 0).select(
        affiliation_id(words).alias("src"), "affiliation", *AUTHOR_KEY, *ARTICLE_KEY)
    spellings = named.groupBy("src", "affiliation").agg(F.count("src").alias("n")).groupBy("src").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "affiliation")).alias("best"))
    edges = named.select("src", *AUTHOR_KEY, *ARTICLE_KEY).distinct().groupBy(
        "src", *AUTHOR_KEY).agg(F.count("src").alias("n_articles"))
    authors = edges.groupBy("src").agg(F.count("src").alias("n_authors"))
    vertices = spellings.join(authors, "src").select(
        F.col("src").alias("id"), F.col("best.affiliation").alias("affiliation"), "n_authors")
    return vertices, edges.select(
        F.concat(F.lit("e-"), key_hash(F.lit("affiliated"), "src", *AUTHOR_KEY)).alias("id"), "src",
        *AUTHOR_KEY, "n_articles")

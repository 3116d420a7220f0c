"""Jobs that look up and search probe keys against the built graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import lookup as lk
from ..operators.graph import Graph
from ..operators.joins import attach
from ..schema import ARTICLE_KEY, AUTHOR_KEY
from ..session import fresh_dir, stager
from ..sources.tables import lookup_probes
from .graph import graph


def lookup_vertices(spark, data_dir):
    """Exact lookup of probe keys against authors, keywords and articles."""
    return lk.lookup(graph(spark, data_dir), lookup_probes(spark, data_dir))


def search_vertices(spark, data_dir):
    """Case-insensitive term search of probes over vertex text."""
    return lk.search(graph(spark, data_dir), lookup_probes(spark, data_dir))


def publications(graph: Graph, probes: DataFrame, stage=lambda df, name: df) -> DataFrame:
    """Articles and author positions of the authors that the probes match.

    Many probes can match an author of many articles, so the result can be far larger
    than the graph.  Each author's probes are therefore kept in one row, and unfolded
    only after the last join.  ``stage(df, name)`` may store what is read several times.
    """
    hits = (lk.lookup(graph, probes).where(F.col("label") == "author")
            .groupBy(F.col("key_1").alias("first_name"), F.col("key_2").alias("sur_name"))
            .agg(F.collect_list(F.struct("probe_id")).alias("_probes")))
    wanted = stage(hits.join(graph.authors.select(*AUTHOR_KEY, "n_authorships"), AUTHOR_KEY)
                   .withColumn("_n", F.col("n_authorships") * F.size("_probes"))
                   .drop("n_authorships"), "wanted_authors")
    works = stage(graph.wrote.select(*AUTHOR_KEY, *ARTICLE_KEY, "priority")
                  .join(graph.articles.select(*ARTICLE_KEY, "full_title"), ARTICLE_KEY), "works")
    return (attach(works, wanted, AUTHOR_KEY, "_n")
            .select("*", F.explode("_probes").alias("_probe"))
            .select("_probe.probe_id", *AUTHOR_KEY, *ARTICLE_KEY, "full_title", "priority"))


def author_publications(spark, data_dir):
    """For each author probe, the matching authors' articles and positions."""
    return publications(graph(spark, data_dir), lookup_probes(spark, data_dir),
                        stager(spark, fresh_dir(spark, "publications")))

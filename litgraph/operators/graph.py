"""The five graph tables: articles, authors, keywords, wrote and present_in.

Vertex and edge ids are hashes of natural keys (see ``functions.ids``), so
each table is built by one aggregation at most and no id lookup join is
needed anywhere: an edge row derives both end ids from the keys it carries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ids
from ..schema import ARTICLE_KEY
from ..session import spread
from . import keywords as kw
from . import records as rec
from .ranking import by_key_for_fanout

TABLES = ("articles", "authors", "keywords", "wrote", "present_in")


@dataclass(frozen=True)
class Graph:
    """The property graph as five flat tables (the primary, scalable form)."""

    articles: DataFrame    # id, pmc, pmid, doi, full_title, publication_year, source_key
    authors: DataFrame     # id, first_name, sur_name, affiliations, n_authorships
    keywords: DataFrame    # id, keyword, tag, min_count, n_articles
    wrote: DataFrame       # id, src (author), dst (article), keys..., priority, affiliation
    present_in: DataFrame  # id, src (keyword), dst (article), keys..., count

    def tables(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in TABLES}


def wrote_table(rows: DataFrame) -> DataFrame:
    """Edge rows of author -> article with ids at both ends and priority."""
    src, dst = ids.author_id(), ids.article_id()
    extra = ["affiliation"] if "affiliation" in rows.columns else []
    return rows.select(
        ids.edge_id("wrote", src, dst, F.col("priority")).alias("id"),
        src.alias("src"), dst.alias("dst"),
        "first_name", "sur_name", *ARTICLE_KEY, "priority", *extra)


def present_in_table(counts: DataFrame) -> DataFrame:
    """Edge rows of keyword -> article with ids at both ends and count."""
    src, dst = ids.keyword_id(), ids.article_id()
    return counts.select(
        ids.edge_id("present_in", src, dst).alias("id"),
        src.alias("src"), dst.alias("dst"),
        "keyword", "tag", *ARTICLE_KEY, "count")


def build_graph(records: DataFrame, lexicon: DataFrame,
                key_col: str = "source_key", stage=None) -> Graph:
    """All five tables from parsed records and the tag lexicon.

    Articles are the standing record per id triple; authors are keyed by
    name and keep the affiliation of every authorship; authorless and
    keywordless articles link to the ('', '') placeholder vertices.

    ``stage(df, name)`` may store an intermediate result and return it read
    back; the standing records and the keyword counts feed several tables,
    so staging them computes the parse and the tokenising once.
    """
    std = rec.standing_records(records, key_col)
    if stage is None:
        stage = lambda df, name: df
    else:
        std = spread(stage(std, "standing"), ARTICLE_KEY)
    articles = rec.article_vertices(std).select(
        ids.article_id().alias("id"), *rec.TEXT_FIELDS, "source_key")
    rows = rec.authorship_rows(std)
    authors = rec.author_vertices(rows).select(
        ids.author_id().alias("id"), "first_name", "sur_name", "affiliations",
        "n_authorships")
    present_in = stage(present_in_table(kw.keyword_counts_of(std, lexicon)),
                       "present_in_staged")
    keywords = kw.keyword_vertices(present_in).select(
        ids.keyword_id().alias("id"), "keyword", "tag", "min_count", "n_articles")
    return Graph(articles, authors, keywords, wrote_table(rows), present_in)


def write_graph(graph: Graph, path: str) -> None:
    """Store the five tables as Parquet folders below ``path``."""
    for name, df in graph.tables().items():
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/{name}")


def read_graph(spark: SparkSession, path: str, like: Graph | None = None) -> Graph:
    """Read five stored tables back (with the schemas of ``like`` if given)."""
    out = {}
    for name in TABLES:
        reader = spark.read
        if like is not None:
            reader = reader.schema(getattr(like, name).schema)
        out[name] = reader.parquet(f"{path}/{name}")
    return Graph(**out)


def edges_with_keys(graph: Graph) -> DataFrame:
    """Every edge with its article triple and the other end's natural key."""
    w = graph.wrote.select(F.lit("wrote").alias("edge_label"), *ARTICLE_KEY,
                           F.col("first_name").alias("name_a"),
                           F.col("sur_name").alias("name_b"),
                           F.col("priority").alias("weight"))
    p = graph.present_in.select(F.lit("present_in").alias("edge_label"), *ARTICLE_KEY,
                                F.col("keyword").alias("name_a"),
                                F.col("tag").alias("name_b"),
                                F.col("count").alias("weight"))
    return w.unionByName(p)


def vertex_ids(graph: Graph) -> DataFrame:
    """label, key_1..3 and id of every vertex."""
    a = graph.articles.select(F.lit("article").alias("label"),
                              F.col("pmc").alias("key_1"), F.col("pmid").alias("key_2"),
                              F.col("doi").alias("key_3"), "id")
    u = graph.authors.select(F.lit("author").alias("label"),
                             F.col("first_name").alias("key_1"),
                             F.col("sur_name").alias("key_2"),
                             F.lit("").alias("key_3"), "id")
    k = graph.keywords.select(F.lit("keyword").alias("label"),
                              F.col("keyword").alias("key_1"), F.col("tag").alias("key_2"),
                              F.lit("").alias("key_3"), "id")
    return a.unionByName(u).unionByName(k)


def edge_ids(graph: Graph) -> DataFrame:
    """edge_label, src_id, dst_id, weight and edge_id of every edge."""
    w = graph.wrote.select(F.lit("wrote").alias("edge_label"),
                           F.col("src").alias("src_id"), F.col("dst").alias("dst_id"),
                           F.col("priority").alias("weight"), F.col("id").alias("edge_id"))
    p = graph.present_in.select(F.lit("present_in").alias("edge_label"),
                                F.col("src").alias("src_id"), F.col("dst").alias("dst_id"),
                                F.col("count").alias("weight"),
                                F.col("id").alias("edge_id"))
    return w.unionByName(p)


def high_degree_vertices(graph: Graph, limit: int = 500) -> DataFrame:
    """Vertices with more than ``limit`` edges, reported, never truncated.

    Degrees are counted from the flat edge tables with partial aggregation,
    so a vertex holding a third of all edges costs one row per map task.
    """
    au = (graph.wrote.groupBy("first_name", "sur_name").agg(F.count(F.lit(1)).alias("degree"))
          .select(F.lit("author").alias("label"), F.col("first_name").alias("key_1"),
                  F.col("sur_name").alias("key_2"), F.lit("").alias("key_3"), "degree"))
    kwd = (graph.present_in.groupBy("keyword", "tag").agg(F.count(F.lit(1)).alias("degree"))
           .select(F.lit("keyword").alias("label"), F.col("keyword").alias("key_1"),
                   F.col("tag").alias("key_2"), F.lit("").alias("key_3"), "degree"))
    into = (graph.wrote.select(*ARTICLE_KEY)
            .unionByName(graph.present_in.select(*ARTICLE_KEY)))
    art = (into.groupBy(*ARTICLE_KEY).agg(F.count(F.lit(1)).alias("degree"))
           .select(F.lit("article").alias("label"), F.col("pmc").alias("key_1"),
                   F.col("pmid").alias("key_2"), F.col("doi").alias("key_3"), "degree"))
    return au.unionByName(kwd).unionByName(art).where(F.col("degree") > limit)


def article_adjacency(standing: DataFrame, rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Per article: fields, author list by priority, keyword list by key.

    The three inputs are unioned and aggregated once by article triple
    (``collect_list`` skips the nulls of the other kinds), which costs one
    shuffle instead of two aggregations and two joins.
    """
    null_a = F.lit(None).cast("struct<priority:int,first_name:string,sur_name:string>")
    null_k = F.lit(None).cast("struct<keyword:string,tag:string,count:int>")
    null_s = F.lit(None).cast("string")
    v = standing.select(*ARTICLE_KEY, F.col("full_title").alias("_t"),
                        F.col("publication_year").alias("_y"),
                        null_a.alias("_a"), null_k.alias("_k"))
    a = rows.select(*ARTICLE_KEY, null_s.alias("_t"), null_s.alias("_y"),
                    F.struct("priority", "first_name", "sur_name").alias("_a"),
                    null_k.alias("_k"))
    k = counts.select(*ARTICLE_KEY, null_s.alias("_t"), null_s.alias("_y"), null_a.alias("_a"),
                      F.struct("keyword", "tag", "count").alias("_k"))
    parts = by_key_for_fanout(v.unionByName(a).unionByName(k), ARTICLE_KEY, standing.count(),
                              kw.ABSTRACTS_PER_TASK)
    return (parts.groupBy(*ARTICLE_KEY)
            .agg(F.max("_t").alias("full_title"), F.max("_y").alias("publication_year"),
                 F.array_sort(F.collect_list("_a")).alias("authors"),
                 F.array_sort(F.collect_list("_k")).alias("keywords"))
            .where(F.col("full_title").isNotNull()))

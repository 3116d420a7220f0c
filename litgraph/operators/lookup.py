"""Exact lookups and term searches of probe tables against graph vertices.

Both are equi-joins on a narrow index, never cross joins.  The index holds
one row per searchable value (lookup) or per distinct term (search) of a
vertex: field, value and vertex id, nothing else, so a vertex with a very long
affiliation list costs one short row per entry.  A lookup joins on the probe's
first given field, a search on the probe's rarest term; only the vertices found
that way are read in full to check the remaining fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import terms, utrim
from .graph import Graph
from .lexicon import broadcast_if_small

# Probe fields per label, in the order the first given one is chosen.
FIELDS = {
    "author": ["sur_name", "first_name", "affiliation"],
    "keyword": ["keyword", "tag"],
    "article": ["pmc", "pmid", "doi"],
}
SEARCH_FIELDS = {**FIELDS, "article": ["pmc", "pmid", "doi", "title_terms"]}


def _vertices(graph: Graph) -> DataFrame:
    """id, label, key_1..3 and the searchable fields of every vertex."""
    null_s = F.lit(None).cast("string")
    null_a = F.lit(None).cast("array<string>")
    a = graph.articles.select(
        "id", F.lit("article").alias("label"), F.col("pmc").alias("key_1"),
        F.col("pmid").alias("key_2"), F.col("doi").alias("key_3"),
        "pmc", "pmid", "doi", F.col("full_title").alias("title_terms"),
        null_s.alias("sur_name"), null_s.alias("first_name"), null_a.alias("affiliations"),
        null_s.alias("keyword"), null_s.alias("tag"))
    u = graph.authors.select(
        "id", F.lit("author").alias("label"), F.col("first_name").alias("key_1"),
        F.col("sur_name").alias("key_2"), F.lit("").alias("key_3"),
        null_s.alias("pmc"), null_s.alias("pmid"), null_s.alias("doi"),
        null_s.alias("title_terms"), "sur_name", "first_name", "affiliations",
        null_s.alias("keyword"), null_s.alias("tag"))
    k = graph.keywords.select(
        "id", F.lit("keyword").alias("label"), F.col("keyword").alias("key_1"),
        F.col("tag").alias("key_2"), F.lit("").alias("key_3"),
        null_s.alias("pmc"), null_s.alias("pmid"), null_s.alias("doi"),
        null_s.alias("title_terms"), null_s.alias("sur_name"), null_s.alias("first_name"),
        null_a.alias("affiliations"), "keyword", "tag")
    return a.unionByName(u).unionByName(k)


def _probes(probes: DataFrame) -> DataFrame:
    cols = ["sur_name", "first_name", "affiliation", "keyword", "tag", "pmc", "pmid", "doi",
            "title_terms"]
    return probes.select("probe_id", F.lower(utrim("label")).alias("plabel"),
                         *[utrim(c).alias(f"p_{c}") for c in cols])


def _by_label(fields: dict[str, list[str]], value) -> Column:
    """``value(names)`` of the field names that belong to the probe's label."""
    out = F.lit(None)
    for label, names in fields.items():
        out = F.when(F.col("plabel") == label, value(names)).otherwise(out)
    return out


def _entries(name: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.struct(F.lit(name).alias("field"), v.alias("value")))


def _index(vertices: DataFrame, entries: Column) -> DataFrame:
    """id, label, field and value of each (field, value) entry of a vertex."""
    return (vertices.select("id", "label", F.explode(F.array_distinct(entries)).alias("_e"))
            .select("id", "label", "_e.field", "_e.value").where(F.col("value").isNotNull()))


def _matches(vertices, index, probes, fields, ok) -> DataFrame:
    """Join probes (with their chosen field and value) to vertices passing ``ok``."""
    p = broadcast_if_small(probes.where(F.col("field").isNotNull()))
    found = (index.withColumnRenamed("label", "plabel").join(p, ["plabel", "field", "value"])
             .drop("field", "value"))
    check = F.lit(False)
    for label, names in fields.items():
        cond = F.col("label") == label
        for name in names:
            cond &= ok(name)
        check |= cond
    return (vertices.join(found, "id").where(check)
            .select("probe_id", "label", "key_1", "key_2", "key_3").distinct())


def lookup(graph: Graph, probes: DataFrame) -> DataFrame:
    """probe_id, label, key_1..3 for each (probe, exactly matching vertex)."""
    v = _vertices(graph)
    single = ["sur_name", "first_name", "keyword", "tag", "pmc", "pmid", "doi"]
    no_text = F.array().cast("array<string>")
    index = _index(v, F.concat(*[_entries(c, F.array(c)) for c in single],
                               _entries("affiliation", F.coalesce("affiliations", no_text))))

    def first_given(names):
        return F.coalesce(*[F.when(F.col(f"p_{f}").isNotNull(), F.struct(
            F.lit(f).alias("field"), F.col(f"p_{f}").alias("value"))) for f in names])

    p = (_probes(probes).withColumn("_first", _by_label(FIELDS, first_given))
         .select("*", "_first.field", "_first.value").drop("_first"))

    def ok(f):
        want = F.col(f"p_{f}")
        same = F.array_contains("affiliations", want) if f == "affiliation" else F.col(f) == want
        return want.isNull() | same
    return _matches(v, index, p, FIELDS, ok)


def search(graph: Graph, probes: DataFrame) -> DataFrame:
    """probe_id, label, key_1..3 for each (probe, vertex) whose terms match."""
    v = _vertices(graph)
    single = ["sur_name", "first_name", "keyword", "tag", "pmc", "pmid", "doi", "title_terms"]
    no_text = F.array().cast("array<string>")
    aff_terms = F.transform(F.coalesce("affiliations", no_text), lambda a: terms(a))
    index = _index(v, F.concat(
        *[_entries(c, F.coalesce(terms(F.col(c)), no_text)) for c in single],
        _entries("affiliation", F.flatten(aff_terms))))

    p = _probes(probes)
    p = p.select("*", *[F.when(F.col(f"p_{f}").isNotNull(), terms(F.col(f"p_{f}"))).alias(f"q_{f}")
                        for f in single + ["affiliation"]]).distinct()
    wanted = p.select("*", F.explode(_by_label(SEARCH_FIELDS, lambda names: F.concat(
        *[_entries(f, F.coalesce(F.col(f"q_{f}"), no_text)) for f in names]))).alias("_e"))
    term = [F.col("plabel").alias("label"), "_e.field", "_e.value"]
    frequency = (index.join(broadcast_if_small(wanted.select(*term).distinct()),
                            ["label", "field", "value"], "left_semi")
                 .groupBy(F.col("label").alias("plabel"), F.struct("field", "value").alias("_e"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    # A term that no vertex holds has no frequency; its probe matches nothing.
    rarest = (wanted.join(frequency, ["plabel", "_e"], "left")
              .groupBy(*p.columns)
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_e")).alias("_r"))
              .select(*p.columns, "_r._e.field", "_r._e.value"))

    def all_in(want, have):
        return F.size(F.array_except(want, F.coalesce(have, no_text))) == 0

    def ok(f):
        want = F.col(f"q_{f}")
        if f == "affiliation":
            return want.isNull() | F.exists("affiliations", lambda a: all_in(want, terms(a)))
        return want.isNull() | all_in(want, terms(F.col(f)))
    return _matches(v, index, rarest, SEARCH_FIELDS, ok)

"""A stored index of the terms in vertex text, kept up to date batch by batch.

The index is a sum of changes.  Each update finds the vertices whose text differs
from what the index has seen, and appends how often every term came or went; the
postings already stored are not read or written again.  Changes are partitioned by a hash
of the term and sorted by term, so that a search reads its own terms alone.

A version counts once its ``done`` mark is written.  An update that was stopped
before leaves the index as it was, and the next one takes its place.
"""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import terms
from ..operators.graph import Graph
from ..session import is_stored

VERTEX = ["label", "key_1", "key_2", "key_3"]
POSTING = [*VERTEX, "field", "term"]
PARTS = 64


def vertex_texts(graph: Graph) -> DataFrame:
    """label, key_1 to key_3 and texts, the searchable (field, text) pairs of every vertex."""
    def texts(vertices, label, keys, **fields):
        return vertices.select(
            F.lit(label).alias("label"),
            *((F.col(keys[i]) if i < len(keys) else F.lit("")).alias(f"key_{i + 1}") for i in range(3)),
            F.array(*(F.struct(F.lit(name).alias("field"), F.coalesce(text, F.lit("")).alias("text"))
                      for name, text in fields.items())).alias("texts"))

    def columns(*names):
        return {name: F.col(name) for name in names}

    return (texts(graph.articles, "article", ["pmc", "pmid", "doi"],
                  **columns("pmc", "pmid", "doi", "full_title"))
            .unionByName(texts(graph.authors, "author", ["first_name", "sur_name"],
                               **columns("sur_name", "first_name"),
                               affiliation=F.array_join(F.array_sort("affiliations"), "\n")))
            .unionByName(texts(graph.keywords, "keyword", ["keyword", "tag"],
                               **columns("keyword", "tag"))))


def term_counts(texts: DataFrame, sign: int = 1) -> DataFrame:
    """n, the occurrences of each term in each field of a vertex, times ``sign``."""
    return (texts.select(*VERTEX, F.explode("texts").alias("t"))
            .select(*VERTEX, "t.field", F.explode(terms("t.text")).alias("term"))
            .groupBy(*POSTING).agg((F.count("term") * sign).alias("n")))


def term_part(term) -> F.Column:
    return F.pmod(F.xxhash64(term), F.lit(PARTS)).cast("int")


class TermIndex:
    """The term index stored below ``root``; an unused folder is an empty index.

    Many small updates leave many versions to add up.  Updating a ``TermIndex`` in a
    new folder from the same graph gives the same content as one version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def versions(self) -> list[str]:
        return list(takewhile(lambda path: is_stored(self.spark, f"{path}/done"),
                              (f"{self.root}/{i}" for i in count())))

    def _read(self, versions: list[str], name: str) -> DataFrame:
        tables = [self.spark.read.parquet(f"{path}/{name}").withColumn("version", F.lit(i))
                  for i, path in enumerate(versions)]
        out = tables[0]
        for table in tables[1:]:
            out = out.unionByName(table)
        return out

    def update(self, graph: Graph) -> int:
        """Bring the index to the state of ``graph``; returns how many vertices had changed."""
        versions = self.versions()
        path = f"{self.root}/{len(versions)}"
        changed = vertex_texts(graph).withColumn("mark", F.xxhash64("texts"))
        if versions:
            seen = self._read(versions, "vertices").groupBy(*VERTEX).agg(
                F.max(F.struct("version", "mark")).alias("seen"))
            changed = (changed.join(seen, VERTEX, "full")
                       .where(~F.col("mark").eqNullSafe(F.col("seen.mark")))
                       .select(*VERTEX, "texts", "mark", F.col("seen.version").alias("replaces")))
        else:
            changed = changed.withColumn("replaces", F.lit(None).cast("int"))
        changed.write.mode("overwrite").parquet(f"{path}/vertices")
        changed = self.spark.read.parquet(f"{path}/vertices")
        size = changed.count()
        if versions and not size:
            return 0
        counts = term_counts(changed)
        if versions:
            replaced = changed.select(*VERTEX, F.col("replaces").alias("version"))
            old = self._read(versions, "vertices").join(replaced, [*VERTEX, "version"], "left_semi")
            counts = (counts.unionByName(term_counts(old, -1)).groupBy(*POSTING)
                      .agg(F.sum("n").alias("n")).where("n != 0"))
        order = ["part", "term", *VERTEX]
        (counts.withColumn("part", term_part("term")).repartitionByRange(*order)
         .sortWithinPartitions(*order).write.mode("overwrite").partitionBy("part")
         .parquet(f"{path}/postings"))
        self.spark.range(1).write.mode("overwrite").parquet(f"{path}/done")
        return size

    def postings(self, wanted: list[str] | None = None) -> DataFrame:
        """label, key_1 to key_3, field, term and n: all of them, or those of the ``wanted`` terms.

        Wanted terms are lower-cased runs of letters and digits, as ``terms`` finds them.
        """
        schema = ", ".join(f"{c} string" for c in POSTING) + ", n long, part int"
        found = self.spark.createDataFrame([], schema)
        for path in self.versions():
            found = found.unionByName(self.spark.read.schema(schema).parquet(f"{path}/postings"))
        if wanted is not None:
            parts = self.spark.range(1).select(F.array(*(term_part(F.lit(t)) for t in wanted))
                                               .cast("array<int>")).first()[0]
            found = found.where(F.col("part").isin(parts) & F.col("term").isin(wanted))
        return found.groupBy(*POSTING).agg(F.sum("n").alias("n")).where("n > 0")

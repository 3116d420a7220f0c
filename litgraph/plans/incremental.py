"""A stored graph that new batches of parsed records are merged into.

The five tables are stored partitioned by a hash bucket of their key
(article triple for articles and both edge tables, name for authors,
keyword and tag for keywords).  A merge computes which articles change (new
triples, or a record with a greater source key than the stored one), builds
their new edges, and rewrites only the buckets that hold a changed article,
author or keyword, with dynamic partition overwrite.  Untouched rows and
their vertex ids stay as they were; applying the same batch twice changes
nothing.

The ``articles`` table decides what has changed, so it is written last, and
vertices are written before the edges they are derived from.  A merge that
was stopped between two tables is completed by applying its batch again.
"""

from __future__ import annotations

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as g
from ..operators import keywords as kw
from ..operators import records as rec
from ..functions import ids
from ..schema import ARTICLE_KEY, AUTHOR_KEY, KEYWORD_KEY
from ..session import fresh_dir, is_stored, stager

BUCKETS = 64
TABLE_KEYS = {"articles": ARTICLE_KEY, "authors": AUTHOR_KEY, "keywords": KEYWORD_KEY,
              "wrote": ARTICLE_KEY, "present_in": ARTICLE_KEY}


def bucket(cols: list[str], n: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")


class GraphStore:
    """Five bucketed Parquet tables below ``root``.

    The bucket count defaults to the session's shuffle partitions, which are
    sized to the cluster.  It is recorded in the store when the store is
    created, and a reopened store always uses the recorded count.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root = spark, root
        stored = self._stored_buckets()
        if stored is not None:
            buckets = stored
        elif buckets is None:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions", str(BUCKETS)))
        self.buckets = buckets

    def _stored_buckets(self) -> int | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_layout").first()["buckets"]
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _path(self, name):
        return f"{self.root}/{name}"

    def _with_bucket(self, name: str, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", bucket(TABLE_KEYS[name], self.buckets))

    def _write(self, name: str, df: DataFrame) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(self._path(name)))

    def create(self, graph: g.Graph) -> None:
        (self.spark.createDataFrame([(self.buckets,)], "buckets int")
         .write.mode("overwrite").parquet(f"{self.root}/_layout"))
        for name, df in graph.tables().items():
            self._write(name, self._with_bucket(name, df))

    def table(self, name: str) -> DataFrame:
        return (self.spark.read.parquet(self._path(name))
                .where(F.col("id").isNotNull()).drop("_bucket"))

    def graph(self) -> g.Graph:
        return g.Graph(**{name: self.table(name) for name in g.TABLES})

    def replace(self, name: str, changed_keys: DataFrame, new_rows: DataFrame) -> None:
        """Rewrite the buckets of ``changed_keys``: their other rows plus ``new_rows``.

        The new content of those buckets is staged first, because a table
        cannot be overwritten by a query that reads it.  Each rewritten bucket
        also gets one row without an id, which readers skip: dynamic overwrite
        leaves a bucket alone when no row is written to it, so a bucket that
        lost its last row would otherwise keep its old content.
        """
        keys = TABLE_KEYS[name]
        touched = changed_keys.select(bucket(keys, self.buckets).alias("_bucket")).distinct()
        old = (self.spark.read.parquet(self._path(name)).where(F.col("id").isNotNull())
               .join(F.broadcast(touched), "_bucket", "left_semi")
               .join(changed_keys.select(*keys).distinct(), keys, "left_anti")
               .drop("_bucket"))
        content = (self._with_bucket(name, old.unionByName(new_rows.select(*old.columns)))
                   .unionByName(touched, allowMissingColumns=True))
        self._write(name, stager(self.spark, fresh_dir(self.spark, "merge"))(content, name))


def create_store(spark: SparkSession, root: str, records: DataFrame,
                 lexicon: DataFrame) -> GraphStore:
    store = GraphStore(spark, root)
    store.create(g.build_graph(records, lexicon, stage=stager(spark, fresh_dir(spark, "build"))))
    return store


def _authors(wrote: DataFrame) -> DataFrame:
    """The author vertices that these edges support."""
    return rec.author_vertices(wrote).select(
        ids.author_id().alias("id"), "first_name", "sur_name", "affiliations", "n_authorships")


def _keywords(present_in: DataFrame) -> DataFrame:
    """The keyword vertices that these edges support."""
    return kw.keyword_vertices(present_in).select(
        ids.keyword_id().alias("id"), "keyword", "tag", "min_count", "n_articles")


def merge_records(store: GraphStore, records: DataFrame, lexicon: DataFrame) -> int:
    """Merge new parsed records into the store; returns the changed article count."""
    spark = store.spark
    stage = stager(spark, fresh_dir(spark, "merge"))
    std = rec.standing_records(records)
    stored = store.table("articles").select(*ARTICLE_KEY,
                                            F.col("source_key").alias("_old_key"))
    changed = stage(std.join(stored, ARTICLE_KEY, "left")
                    .where(F.col("_old_key").isNull()
                           | (F.col("source_key") > F.col("_old_key")))
                    .drop("_old_key"), "changed")
    n_changed = changed.count()
    if n_changed == 0:
        return 0
    keys = changed.select(*ARTICLE_KEY)
    wrote_new = stage(g.wrote_table(rec.authorship_rows(changed)), "wrote")
    present_new = stage(g.present_in_table(kw.keyword_counts_of(changed, lexicon)),
                        "present_in")

    def merged_edges(name, new, vertex_key):
        """Keys of the vertices the merge affects, and all their edges after it."""
        old = store.table(name)
        gone = old.join(keys, ARTICLE_KEY, "left_semi").select(*vertex_key)
        affected = stage(gone.unionByName(new.select(*vertex_key)).distinct(),
                         f"{name}_ends")
        edges = (old.join(keys, ARTICLE_KEY, "left_anti").unionByName(new.select(*old.columns))
                 .join(affected, vertex_key, "left_semi"))
        return affected, edges

    authors, edges = merged_edges("wrote", wrote_new, AUTHOR_KEY)
    store.replace("authors", authors, _authors(edges))
    keywords, edges = merged_edges("present_in", present_new, KEYWORD_KEY)
    store.replace("keywords", keywords, _keywords(edges))
    store.replace("wrote", keys, wrote_new)
    store.replace("present_in", keys, present_new)
    store.replace("articles", keys, rec.article_vertices(changed).select(
        ids.article_id().alias("id"), *rec.TEXT_FIELDS, "source_key"))
    return n_changed


LOSSES = ("label string, key_1 string, key_2 string, key_3 string, outcome string, "
          "edges_removed long, edges_left long")


def withdraw_articles(store: GraphStore, withdrawn: DataFrame) -> DataFrame:
    """Take the articles with the id triples in ``withdrawn`` out of the store.

    Their edges go with them, and so do authors and keywords left without any
    edge, placeholders included.  Other authors lose the affiliations of the
    removed authorships.  Triples that the store doesn't have and repeated ones
    change nothing; a triple matches only as a whole, null being ''.

    Returns one row for each vertex that lost an edge: label, key_1 to key_3,
    outcome (removed or kept), edges_removed and edges_left.  What will be lost
    is worked out and stored before anything is changed, so a withdrawal that is
    applied again after a stop still reports all of it.
    """
    spark = store.spark
    named = withdrawn.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ARTICLE_KEY))
    stage = stager(spark, fresh_dir(spark, "withdrawal"))
    gone = stage(store.table("articles").select(*ARTICLE_KEY, "source_key").join(
        named.distinct(), ARTICLE_KEY, "left_semi"), "gone")
    size, mark = gone.agg(F.count("source_key"), F.bit_xor(F.xxhash64(*gone.columns))).first()
    if not size:
        return spark.createDataFrame([], LOSSES)
    keys = gone.select(*ARTICLE_KEY)
    # The articles table is written last, so after a stop the same articles give the same name.
    plan = next(path for path in (f"{store.root}/_withdrawals/{size}-{mark}-{i}" for i in count())
                if not is_stored(spark, f"{path}/done"))
    if not is_stored(spark, f"{plan}/ready"):
        _losses(store, keys).write.mode("overwrite").parquet(f"{plan}/losses")
        spark.range(1).write.mode("overwrite").parquet(f"{plan}/ready")
    losses = spark.read.schema(LOSSES).parquet(f"{plan}/losses")

    for name, label, edge, vertex_key, vertices in (
            ("authors", "author", "wrote", AUTHOR_KEY, _authors),
            ("keywords", "keyword", "present_in", KEYWORD_KEY, _keywords)):
        hit = losses.where(F.col("label") == label).select(
            *(F.col(f"key_{i + 1}").alias(c) for i, c in enumerate(vertex_key)))
        left = (store.table(edge).join(keys, ARTICLE_KEY, "left_anti")
                .join(hit, vertex_key, "left_semi"))
        store.replace(name, hit, vertices(left))
    for name in ("wrote", "present_in", "articles"):
        store.replace(name, keys, store.table(name).limit(0))
    spark.range(1).write.mode("overwrite").parquet(f"{plan}/done")
    return losses


def _losses(store: GraphStore, keys: DataFrame) -> DataFrame:
    """What every vertex loses and keeps when the articles with these triples go."""
    going = keys.withColumn("_going", F.lit(1))

    def ends(name: str, label: str, vertex_key: list[str]) -> DataFrame:
        edges = store.table(name).join(going, ARTICLE_KEY, "left").withColumn(
            "_going", F.coalesce("_going", F.lit(0)))
        far = [F.col(c) for c in vertex_key] + [F.lit("")] * (3 - len(vertex_key))
        return edges.select(F.explode(F.array(*(F.struct(
            F.lit(kind).alias("label"), *(c.alias(f"key_{i + 1}") for i, c in enumerate(key)))
            for kind, key in ((label, far), ("article", [F.col(c) for c in ARTICLE_KEY])))
        )).alias("end"), "_going").select("end.*", "_going")

    counts = ends("wrote", "author", AUTHOR_KEY).unionByName(
        ends("present_in", "keyword", KEYWORD_KEY)).groupBy("label", "key_1", "key_2", "key_3").agg(
        F.sum("_going").alias("edges_removed"), F.sum(1 - F.col("_going")).alias("edges_left"))
    return counts.where("edges_removed > 0").select(
        "label", "key_1", "key_2", "key_3",
        F.when(F.col("edges_left") > 0, "kept").otherwise("removed").alias("outcome"),
        "edges_removed", "edges_left")

"""Co-authorship network: pairs, connected components and centrality.

Authors are (first_name, sur_name) names; the ('', '') placeholder is not
an author here.  All iterative algorithms run as DataFrame joins and
aggregations, one round per Spark job, with the lineage cut by a reliable
checkpoint every round (the checkpoint folder is the session's
``spark.checkpoint.dir``).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import key_hash
from ..schema import ARTICLE_KEY
from ..session import work_root
from .ranking import by_key_for_fanout


def real_authorships(rows: DataFrame) -> DataFrame:
    """Distinct (author, article) pairs without the placeholder author."""
    return (rows.where(~((F.col("first_name") == "") & (F.col("sur_name") == "")))
            .select("sur_name", "first_name", *ARTICLE_KEY).distinct())


def coauthor_pairs(rows: DataFrame) -> DataFrame:
    """Unordered pairs of authors sharing articles, with the shared count.

    A self-join per article; an article with k authors yields k(k-1)/2
    pairs, which is the output itself, and the join key is the article, so
    a prolific author does not concentrate the work in one task.
    """
    au = by_key_for_fanout(real_authorships(rows), ARTICLE_KEY)
    a = au.select(*ARTICLE_KEY, F.col("sur_name").alias("sur_name_a"),
                  F.col("first_name").alias("first_name_a"))
    b = au.select(*ARTICLE_KEY, F.col("sur_name").alias("sur_name_b"),
                  F.col("first_name").alias("first_name_b"))
    before = ((F.col("sur_name_a") < F.col("sur_name_b"))
              | ((F.col("sur_name_a") == F.col("sur_name_b"))
                 & (F.col("first_name_a") < F.col("first_name_b"))))
    return (a.join(b, ARTICLE_KEY).where(before)
            .groupBy("sur_name_a", "first_name_a", "sur_name_b", "first_name_b")
            .agg(F.count(F.lit(1)).alias("n_articles")))


def _author_node(sur: str = "sur_name", first: str = "first_name"):
    return F.concat(F.lit("u"), key_hash(sur, first))


def coauthor_components(rows: DataFrame) -> DataFrame:
    """Each author with the least author of its co-authorship component.

    Two authors are linked when they share an article, so the components
    are those of the bipartite author-article graph restricted to authors.
    Working on that graph needs one edge per authorship instead of one per
    co-author pair.  Labels are author names, ordered by (sur_name,
    first_name); each round takes the least label among a node's neighbours
    and then jumps to the label of that label's own node, which roughly
    halves long chains every round.  It stops when no label changes.
    """
    spark = rows.sparkSession
    work_root(spark)
    au = real_authorships(rows)
    edges = au.select(_author_node().alias("u"),
                      F.concat(F.lit("a"), key_hash(*ARTICLE_KEY)).alias("a"))
    both = (edges.select(F.col("u").alias("src"), F.col("a").alias("dst"))
            .unionByName(edges.select(F.col("a").alias("src"), F.col("u").alias("dst")))
            .checkpoint())
    authors = au.select(_author_node().alias("node"),
                        F.struct("sur_name", "first_name").alias("label")).distinct()
    arts = edges.select(F.col("a").alias("node")).distinct().select(
        "node", F.lit(None).cast("struct<sur_name:string,first_name:string>").alias("label"))
    labels = authors.unionByName(arts).checkpoint()
    while True:
        nb = (both.join(labels.withColumnRenamed("node", "src"), "src")
              .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_nb")))
        step = (labels.join(nb, "node", "left")
                .select("node", F.least("label", "_nb").alias("label")))
        target = step.select(
            F.col("node").alias("_t"), F.col("label").alias("_tl"))
        jumped = (step.withColumn("_t", F.when(F.col("label").isNotNull(), _author_node(
            F.col("label.sur_name"), F.col("label.first_name"))))
            .join(target, "_t", "left")
            .select("node", F.least("label", "_tl").alias("label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(~F.col("label").eqNullSafe(F.col("_old"))).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    per = (labels.join(authors.select("node", F.col("label").alias("_self")), "node")
           .select(F.col("_self.sur_name").alias("sur_name"),
                   F.col("_self.first_name").alias("first_name"),
                   F.col("label.sur_name").alias("rep_sur_name"),
                   F.col("label.first_name").alias("rep_first_name")))
    sizes = per.groupBy("rep_sur_name", "rep_first_name").agg(F.count(F.lit(1)).alias("size"))
    return per.join(sizes, ["rep_sur_name", "rep_first_name"]).select(
        "sur_name", "first_name", "rep_sur_name", "rep_first_name", "size")


def influence_rank(rows: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                   check_every: int = 10) -> DataFrame:
    """PageRank of authors over undirected, unweighted co-author links.

    score(v) = (1-d)/N + d * (sum over linked u of score(u)/links(u) + S/N),
    S the total score of the authors without links, iterated until the total
    absolute change is below ``tol``.

    Authors without links receive no contributions, so they all hold the
    same score, which follows a scalar recurrence computed on the driver.
    Only linked authors are iterated as a DataFrame: each round joins the
    link table (weighted by 1/links(src)) with the current scores and sums
    by target.  Each round refers to the previous scores once, so the plan
    grows by one join and one aggregation per round; the rounds in between
    are persisted, and every ``check_every`` rounds the scores are
    checkpointed (cutting the lineage) and the change of the last round is
    measured, so ``check_every`` rounds cost one job.
    """
    spark = rows.sparkSession
    work_root(spark)
    pairs = coauthor_pairs(rows).select(
        F.xxhash64("sur_name_a", "first_name_a").alias("src"),
        F.xxhash64("sur_name_b", "first_name_b").alias("dst")).checkpoint()
    links = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    degree = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    names = real_authorships(rows).select(F.xxhash64("sur_name", "first_name").alias("node"), "sur_name",
                                          "first_name").distinct()
    nodes = (names.join(degree, "node", "left")
             .select("node", "sur_name", "first_name",
                     F.coalesce("links", F.lit(0)).alias("links")).checkpoint())
    counts = nodes.agg(F.count(F.lit(1)).alias("n"),
                       F.sum((F.col("links") == 0).cast("long")).alias("nd")).first()
    n, n_dangling = counts["n"], counts["nd"] or 0
    if n == 0:
        return nodes.select("sur_name", "first_name", F.lit(0.0).alias("score"))
    # Stored by source, so that the rounds only shuffle scores and not the links.
    weighted = by_key_for_fanout(
        links.join(degree.withColumnRenamed("node", "src"), "src")
        .select("src", "dst", (F.lit(1.0) / F.col("links")).alias("w")), ["src"]).checkpoint()
    ranks = (nodes.where(F.col("links") > 0)
             .select("node", F.lit(1.0 / n).alias("score")).checkpoint())
    lone = 1.0 / n                      # score of each author without links
    base = (1 - damping) / n
    kept = []
    for i in count():
        s = n_dangling * lone
        # every linked author has a linked neighbour, so it receives a share
        new = (weighted.join(ranks.withColumnRenamed("node", "src"), "src")
               .groupBy(F.col("dst").alias("node"))
               .agg(F.sum(F.col("score") * F.col("w")).alias("_c"))
               .select("node", (F.lit(base) + F.lit(damping) * (
                   F.col("_c") + F.lit(s / n))).alias("score")))
        old_ranks, old_lone, lone = ranks, lone, base + damping * s / n
        if i % check_every != check_every - 1:
            ranks = new.persist()
            kept.append(ranks)
            continue
        ranks = new.checkpoint()
        delta = (ranks.join(old_ranks.withColumnRenamed("score", "_old"), "node")
                 .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0] or 0.0)
        delta += n_dangling * abs(lone - old_lone)
        for df in kept:
            df.unpersist()
        kept = []
        if delta < tol:
            break
    linked = nodes.join(ranks, "node", "left")
    return linked.select("sur_name", "first_name",
                         F.coalesce("score", F.lit(lone)).alias("score"))

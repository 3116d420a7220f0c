"""Abstract text -> tokens -> tagged tokens -> keyword counts and keyword tables.

Tokens are produced by a native regex split of each abstract and exploded
with their positions; tags come from a broadcast join with the word lexicon
plus two shape rules, so the whole path stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_digits, is_word, tokens
from ..schema import ARTICLE_KEY
from .lexicon import broadcast_if_small
from .ranking import by_key_for_fanout, top_k_per_group


# Abstracts that one task cuts into words, and article keywords that it pairs.
ABSTRACTS_PER_TASK = 2000
KEYWORDS_PER_TASK = 100_000


def abstract_tokens(standing: DataFrame, carry: list[str] = ()) -> DataFrame:
    """One row per token of each abstract: triple, position, token, is_punct.

    ``carry`` names article columns (such as ``publication_year``) to keep
    on every token, which saves a join back to the articles later.
    """
    t = standing.select(*ARTICLE_KEY, *carry,
                        F.posexplode(tokens("abstract")).alias("position", "token"))
    return t.select(*ARTICLE_KEY, *carry,
                    F.col("position").cast("int").alias("position"), "token",
                    (~is_word("token")).alias("is_punct"))


def tag_tokens(toks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add fine ``tag``, coarse ``pos`` and ``is_stop`` to each token.

    A word whose lower case is in the lexicon takes its entry; other digit
    runs are CD / NUM, other words NN / NOUN; punctuation is tagged with
    itself and PUNCT and is never a stop word.
    """
    lex = broadcast_if_small(lexicon.select(
        F.col("word").alias("_word"), F.col("tag").alias("_tag"),
        F.col("pos").alias("_pos"), F.col("is_stop").alias("_stop")))
    keyed = toks.withColumn("_key", F.when(~F.col("is_punct"), F.lower("token")))
    j = keyed.join(lex, keyed["_key"] == lex["_word"], "left")
    hit = F.col("_word").isNotNull()
    digits = is_digits("token")
    tag = (F.when(F.col("is_punct"), F.col("token")).when(hit, F.col("_tag"))
           .when(digits, F.lit("CD")).otherwise(F.lit("NN")))
    pos = (F.when(F.col("is_punct"), F.lit("PUNCT")).when(hit, F.col("_pos"))
           .when(digits, F.lit("NUM")).otherwise(F.lit("NOUN")))
    stop = F.when(F.col("is_punct"), F.lit(False)).otherwise(
        F.coalesce(F.col("_stop"), F.lit(False)))
    return (j.withColumn("tag", tag).withColumn("pos", pos)
            .withColumn("is_stop", stop)
            .drop("_key", "_word", "_tag", "_pos", "_stop"))


def content_tokens(tagged: DataFrame) -> DataFrame:
    """Tokens that are neither punctuation nor stop words, case kept."""
    return tagged.where(~F.col("is_punct") & ~F.col("is_stop"))


def keyword_counts(content: DataFrame, articles: DataFrame,
                   carry: list[str] = ()) -> DataFrame:
    """Per article and (keyword, tag), the number of occurrences.

    Every article of ``articles`` without a content token gets the
    placeholder ('', '', 0), so each article keeps at least one keyword edge.
    ``carry`` columns must be functions of the article triple.  (When the
    tokens come straight from the articles, ``keyword_counts_of`` does the
    same in one pass.)
    """
    counts = (content.groupBy(*ARTICLE_KEY, *carry, F.col("token").alias("keyword"),
                              "tag")
              .agg(F.count(F.lit(1)).cast("int").alias("count")))
    empty = (articles.select(*ARTICLE_KEY, *carry)
             .join(counts.select(*ARTICLE_KEY), ARTICLE_KEY, "left_anti")
             .select(*ARTICLE_KEY, *carry, F.lit("").alias("keyword"),
                     F.lit("").alias("tag"), F.lit(0).alias("count")))
    return counts.unionByName(empty)


def keyword_counts_of(standing: DataFrame, lexicon: DataFrame,
                      carry: list[str] = ()) -> DataFrame:
    """keyword_counts of the articles' abstracts, tokenised and tagged once.

    Tokens that are not content (and a single null token for an empty
    abstract) are kept as a null keyword, counted as zero; a window over the
    article keeps that marker only for articles without any real keyword,
    where it becomes the placeholder.  The articles are partitioned by their
    triple, a bounded number to a task, so neither the count nor the window
    needs a shuffle of its own.
    """
    standing = by_key_for_fanout(standing, ARTICLE_KEY, standing.count(), ABSTRACTS_PER_TASK)
    toks = standing.select(*ARTICLE_KEY, *carry,
                           F.posexplode_outer(tokens("abstract")).alias("position", "token"))
    toks = toks.withColumn("is_punct", F.coalesce(~is_word("token"), F.lit(True)))
    tagged = tag_tokens(toks, lexicon)
    real = F.col("token").isNotNull() & ~F.col("is_punct") & ~F.col("is_stop")
    marked = tagged.select(*ARTICLE_KEY, *carry,
                           F.when(real, F.col("token")).alias("keyword"),
                           F.when(real, F.col("tag")).alias("tag"))
    counts = (marked.groupBy(*ARTICLE_KEY, *carry, "keyword", "tag")
              .agg(F.count("keyword").cast("int").alias("count")))
    has_real = F.max(F.col("keyword").isNotNull()).over(Window.partitionBy(*ARTICLE_KEY))
    return (counts.withColumn("_has", has_real)
            .where(F.col("keyword").isNotNull() | ~F.col("_has"))
            .select(*ARTICLE_KEY, *carry, F.coalesce("keyword", F.lit("")).alias("keyword"),
                    F.coalesce("tag", F.lit("")).alias("tag"), "count"))


def is_placeholder_keyword() -> F.Column:
    return (F.col("keyword") == "") & (F.col("tag") == "")


def keyword_vertices(counts: DataFrame) -> DataFrame:
    """One keyword per (keyword, tag): lowest per-article count, articles."""
    return (counts.groupBy("keyword", "tag")
            .agg(F.min("count").alias("min_count"),
                 F.count(F.lit(1)).alias("n_articles")))


def keyword_adjacency(counts: DataFrame) -> DataFrame:
    """Per keyword, its (article, count) entries in key order, complete."""
    entry = F.struct(*ARTICLE_KEY, "count")
    return (counts.groupBy("keyword", "tag")
            .agg(F.array_sort(F.collect_list(entry)).alias("articles"))
            .withColumn("degree", F.size("articles").cast("bigint")))


def top_keywords_per_article(counts: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("count").desc(), F.col("keyword"), F.col("tag")]
    r = top_k_per_group(counts, ARTICLE_KEY, order, k, salt_cols=["keyword", "tag"])
    return r.select(*ARTICLE_KEY, "rank", "keyword", "tag", "count")


def top_articles_per_keyword(counts: DataFrame, k: int = 10) -> DataFrame:
    real = counts.where(~is_placeholder_keyword())
    order = [F.col("count").desc(), *[F.col(c) for c in ARTICLE_KEY]]
    r = top_k_per_group(real, ["keyword", "tag"], order, k, salt_cols=ARTICLE_KEY)
    return r.select("keyword", "tag", "rank", *ARTICLE_KEY, "count")


def keyword_trends_by_year(counts_with_year: DataFrame) -> DataFrame:
    """Per (publication_year, keyword, tag): articles and total occurrences."""
    return (counts_with_year.where(~is_placeholder_keyword())
            .groupBy("publication_year", "keyword", "tag")
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.sum("count").cast("bigint").alias("total_count")))


def keyword_cooccurrence(counts: DataFrame, min_articles: int = 3) -> DataFrame:
    """Unordered keyword pairs found together in at least ``min_articles``.

    A pair can only reach the threshold if both keywords do, so keywords in
    fewer articles are removed before the self-join on the article; this is
    exact and keeps the pair enumeration to keywords that can qualify.  The
    remaining keywords get gap-free ids below the vocabulary size V (a dense
    index on a checkpointed vocabulary), each pair is counted under one long
    key ka * V + kb instead of four strings, and the names are joined back
    for the pairs that qualify.
    """
    from ..session import work_root
    work_root(counts.sparkSession)
    real = counts.where(~is_placeholder_keyword()).select(*ARTICLE_KEY, "keyword", "tag")
    from .records import dense_index
    frequent = (real.groupBy("keyword", "tag").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_articles).drop("_n"))
    vocab = dense_index(frequent, ["keyword", "tag"], "kid").checkpoint()
    size = vocab.count()
    kept = real.join(vocab, ["keyword", "tag"]).select(*ARTICLE_KEY, "kid").checkpoint()
    kept = by_key_for_fanout(kept, ARTICLE_KEY, kept.count(), KEYWORDS_PER_TASK)
    a = kept.withColumnRenamed("kid", "ka")
    b = kept.withColumnRenamed("kid", "kb")
    # one long key per pair: ids are gap-free below ``size``
    pairs = (a.join(b, ARTICLE_KEY).where(F.col("ka") < F.col("kb"))
             .select((F.col("ka") * F.lit(size) + F.col("kb")).alias("_pair"))
             .groupBy("_pair").agg(F.count(F.lit(1)).alias("n_articles"))
             .where(F.col("n_articles") >= min_articles)
             .select(F.expr(f"_pair div {size}").alias("ka"),
                     (F.col("_pair") % F.lit(size)).alias("kb"), "n_articles"))
    va = vocab.select(F.col("kid").alias("ka"), F.col("keyword").alias("k1"),
                      F.col("tag").alias("t1"))
    vb = vocab.select(F.col("kid").alias("kb"), F.col("keyword").alias("k2"),
                      F.col("tag").alias("t2"))
    named = pairs.join(va, "ka").join(vb, "kb")
    first = ((F.col("k1") < F.col("k2"))
             | ((F.col("k1") == F.col("k2")) & (F.col("t1") < F.col("t2"))))
    pick = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return named.select(pick("k1", "k2").alias("keyword_a"), pick("t1", "t2").alias("tag_a"),
                        pick("k2", "k1").alias("keyword_b"), pick("t2", "t1").alias("tag_b"),
                        "n_articles")


def lexicon_from_gold_tags(tagged_tokens: DataFrame) -> DataFrame:
    """Most frequent tag per lower-cased word, with its most frequent pos."""
    rows = (tagged_tokens.where(F.col("tag").isNotNull())
            .select(F.lower("token").alias("word"), "tag", "pos"))
    per_pos = rows.groupBy("word", "tag", "pos").agg(F.count(F.lit(1)).alias("_n"))
    per_tag = per_pos.groupBy("word", "tag").agg(
        F.sum("_n").alias("_nt"),
        # the smallest (-n, pos) is the most frequent pos, ties to the smallest
        F.min(F.when(F.col("pos").isNotNull(),
                     F.struct((-F.col("_n")).alias("n"), F.col("pos").alias("p"))))
        .alias("_best_pos"))
    best = per_tag.groupBy("word").agg(
        F.sum("_nt").alias("n"),
        F.min(F.struct((-F.col("_nt")).alias("nt"), F.col("tag").alias("t"),
                       F.col("_best_pos.p").alias("p"))).alias("_b"))
    return best.select(
        "word", F.col("_b.t").alias("tag"), F.col("_b.p").alias("pos"),
        F.col("n").cast("bigint").alias("n"),
        ((-F.col("_b.nt")) / F.col("n")).cast("double").alias("share"))


def keyword_degree_histogram(counts: DataFrame) -> DataFrame:
    """Keywords per degree bucket, to size adjacency rows before an export.

    The degree of a keyword is its number of articles (placeholder
    included).  Bucket b holds degrees in [2^b, 2^(b+1)); each row gives the
    bucket's bounds, its number of keywords and their largest degree.
    """
    deg = counts.groupBy("keyword", "tag").agg(F.count(F.lit(1)).alias("degree"))
    b = F.floor(F.log2(F.col("degree"))).cast("int")
    return (deg.withColumn("bucket", b).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_keywords"), F.max("degree").alias("max_degree"))
            .select("bucket", F.expr("shiftleft(cast(1 as bigint), bucket)").alias("min_degree"),
                    F.expr("shiftleft(cast(1 as bigint), bucket + 1) - 1")
                    .alias("max_bucket_degree"),
                    "n_keywords", "max_degree"))

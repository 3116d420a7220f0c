"""Topics that run through abstracts, found by latent Dirichlet allocation.

The model is trained in parallel on samples of all articles.  It sees keywords by
their hash, so its size doesn't grow with the vocabulary.  What a topic is about is
then counted over all articles and keywords themselves, without hashing.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ARTICLE_KEY, KEYWORD_KEY
from ..session import fresh_dir, stager
from .keywords import is_placeholder_keyword
from .lexicon import broadcast_if_small
from .ranking import top_k_per_group

SLOTS = 1 << 16
SEED = 17
#: Weight of a slot before training; together the slots must weigh little against the texts.
PRIOR = 0.001


def topic_shares(counts: DataFrame, topics: int, rounds: int, sample: float) -> DataFrame:
    """pmc, pmid, doi and shares, an array with each topic's share of the article."""
    words = counts.groupBy(*ARTICLE_KEY).agg(F.array_sort(F.flatten(F.collect_list(
        F.array_repeat(F.lower("keyword"), F.col("count"))))).alias("words"))
    vectors = stager(words.sparkSession, fresh_dir(words.sparkSession, "topics"))(
        HashingTF(inputCol="words", outputCol="features", numFeatures=SLOTS)
        .transform(words).drop("words"), "vectors")
    if vectors.isEmpty():
        return vectors.select(*ARTICLE_KEY, F.array().cast("array<double>").alias("shares"))
    model = LDA(k=topics, maxIter=rounds, subsamplingRate=sample, seed=SEED,
                topicConcentration=PRIOR, learningOffset=10.0).fit(vectors)
    return model.transform(vectors).select(
        *ARTICLE_KEY, vector_to_array("topicDistribution").alias("shares"))


def topic_keywords(counts: DataFrame, shares: DataFrame, topics: int, size: int) -> DataFrame:
    """topic and keywords, the ``size`` keywords that tell most about it, best first.

    A keyword tells more the more often the topic uses it, and the more the topic
    prefers it to the corpus as a whole.
    """
    used = (counts.join(shares, ARTICLE_KEY).groupBy(F.lower("keyword").alias("keyword"))
            .agg(*(F.sum(F.col("count") * F.col("shares")[i]).alias(f"t{i}") for i in range(topics))))
    used = stager(used.sparkSession, fresh_dir(used.sparkSession, "topic_words"))(used, "used")
    totals = used.agg(*(F.coalesce(F.sum(f"t{i}"), F.lit(0.0)) for i in range(topics))).first()
    every = sum((F.col(f"t{i}") for i in range(1, topics)), F.col("t0"))
    found = used.select("keyword", F.explode(F.array(*(F.struct(
        F.lit(i).alias("topic"),
        (F.col(f"t{i}") * F.log(F.col(f"t{i}") * sum(totals) / (every * (totals[i] or 1.0))))
        .alias("weight")) for i in range(topics)))).alias("t")).select("keyword", "t.*")
    best = top_k_per_group(found.where("weight > 0"), ["topic"], [F.desc("weight"), F.col("keyword")],
                           size, salt_cols=["keyword"])
    return best.groupBy("topic").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "keyword"))), lambda x: x["keyword"])
        .alias("keywords"))


def article_topics(counts: DataFrame, topics: int = 10, keywords: int = 10, rounds: int = 30,
                   sample: float = 0.2) -> DataFrame:
    """One row per article and topic: pmc, pmid, doi, topic, share and the topic's keywords.

    ``counts`` are keyword counts; placeholders don't count, and articles without any
    other keyword have no rows.  The shares of an article sum to 1.  Each of the
    ``rounds`` of training reads a ``sample`` of the articles.  Training ends in a local
    optimum, so themes that differ can still share a topic.
    """
    stage = stager(counts.sparkSession, fresh_dir(counts.sparkSession, "article_topics"))
    real = stage(counts.where(~is_placeholder_keyword()).select(*ARTICLE_KEY, *KEYWORD_KEY, "count"),
                 "counts")
    shares = stage(topic_shares(real, topics, rounds, sample), "shares")
    about = topic_keywords(real, shares, topics, keywords)
    return (shares.select(*ARTICLE_KEY, F.posexplode("shares").alias("topic", "share"))
            .join(broadcast_if_small(about), "topic", "left")
            .select(*ARTICLE_KEY, "topic", "share", F.coalesce(
                "keywords", F.array().cast("array<string>")).alias("keywords")))

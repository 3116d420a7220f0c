"""A part-of-speech tagger learned from hand-tagged sentences, all in Spark.

The model is a set of lookup tables built by aggregation over the training
tokens: the most frequent tag of each (previous word, word) context seen at
least ``min_context`` times, of each word, and of each word ending (last
three, two and one characters).  A token takes the first of these that
knows it, then CD for digit runs, then NN.  Training, evaluation and
tagging are joins and aggregations, so the tables can be as large as the
vocabulary and are never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_digits

SUFFIXES = (3, 2, 1)


@dataclass(frozen=True)
class TaggerModel:
    context: DataFrame   # prev, word, tag
    words: DataFrame     # word, tag
    endings: DataFrame   # n, ending, tag

    def tables(self) -> dict[str, DataFrame]:
        return {"context": self.context, "words": self.words, "endings": self.endings}


def with_context(tokens: DataFrame, group: list[str], order: str = "position") -> DataFrame:
    """Add lower-cased ``word`` and the previous token's lower case ``prev``."""
    w = Window.partitionBy(*group).orderBy(order)
    return (tokens.withColumn("word", F.lower("token"))
            .withColumn("prev", F.coalesce(F.lag(F.lower("token")).over(w), F.lit("<s>"))))


def most_frequent(df: DataFrame, keys: list[str], min_count: int = 1) -> DataFrame:
    """Most frequent tag per key, ties to the smallest tag."""
    c = df.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("_n"))
    best = c.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("tag").alias("t"))).alias("_b"),
        F.sum("_n").alias("_total"))
    return (best.where(F.col("_total") >= min_count)
            .select(*keys, F.col("_b.t").alias("tag")))


def _ending(n: int) -> Column:
    return F.when(F.length("word") > n, F.substring("word", -n, n))


def train(gold: DataFrame, min_context: int = 2) -> TaggerModel:
    """Train on tokens with context columns and a non-null gold ``tag``."""
    g = gold.where(F.col("tag").isNotNull())
    endings = None
    for n in SUFFIXES:
        e = (most_frequent(g.select(_ending(n).alias("ending"), "tag")
                           .where(F.col("ending").isNotNull()), ["ending"])
             .withColumn("n", F.lit(n)))
        endings = e if endings is None else endings.unionByName(e)
    return TaggerModel(
        context=most_frequent(g, ["prev", "word"], min_context),
        words=most_frequent(g, ["word"]),
        endings=endings.select("n", "ending", "tag"))


def predict(tokens: DataFrame, model: TaggerModel) -> DataFrame:
    """Add ``tag`` to tokens that carry ``word`` and ``prev``."""
    t = tokens
    t = t.join(model.context.withColumnRenamed("tag", "_tc"), ["prev", "word"], "left")
    t = t.join(model.words.withColumnRenamed("tag", "_tw"), ["word"], "left")
    guesses = []
    for n in SUFFIXES:
        e = (model.endings.where(F.col("n") == n)
             .select(F.col("ending").alias(f"_e{n}"), F.col("tag").alias(f"_te{n}")))
        t = t.withColumn(f"_e{n}", _ending(n)).join(e, f"_e{n}", "left")
        guesses.append(F.col(f"_te{n}"))
    tag = F.coalesce(F.col("_tc"), F.col("_tw"), *guesses,
                     F.when(is_digits("token"), F.lit("CD")), F.lit("NN"))
    drop = ["_tc", "_tw"] + [f"_e{n}" for n in SUFFIXES] + [f"_te{n}" for n in SUFFIXES]
    return t.withColumn("tag", tag).drop(*drop)


def accuracy(predicted: DataFrame, gold_col: str = "gold") -> DataFrame:
    """Share of tokens with a gold tag whose predicted tag equals it."""
    g = predicted.where(F.col(gold_col).isNotNull())
    return g.agg(F.avg((F.col("tag") == F.col(gold_col)).cast("double")).alias("accuracy"),
                 F.count(F.lit(1)).alias("tokens"))

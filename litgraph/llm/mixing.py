"""Mixing documents to target shares per source with a minimum-cost flow.

Documents are counted by membership pattern, the set of sources they belong to.
A flow network routes each pattern's words to the quotas of its sources; the
first reading of a word is free and every repetition costs more than the one
before, so no text repeats while fresh text could fill the quota.  Documents are
then chosen in a seeded order until their pattern's share is filled.

Only sums per pattern reach the driver.  The choice itself compares each
document's hash with one cut value per pattern, so it needs no sorting of whole
sources and gives the same result in every run.  The words then still missing or
too many are settled by one more document of about that size.
"""

from __future__ import annotations

from collections import deque
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of white-space separated words; a null text has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+"), "")
                  ).cast("long")


def fill_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no target exceeds ``most`` times its source's size.

    What a source cannot take is shared among the others by weight, until no
    target is above its limit.
    """
    targets, free = {}, set(sizes)
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if total * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: total * weights[s] / weight for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
        total -= sum(targets[s] for s in full)
        free -= full
    return targets


class FlowNetwork:
    """Maximum flow of least cost by successive cheapest augmenting paths."""

    def __init__(self):
        self.edges, self.out = [], {}

    def add(self, a, b, capacity: int, cost: int) -> int:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            self.out.setdefault(x, []).append(len(self.edges))
            self.out.setdefault(y, [])
            self.edges.append([y, c, w])
        return len(self.edges) - 2

    def flow(self, edge: int) -> int:
        return self.edges[edge ^ 1][1]

    def solve(self, source, sink) -> None:
        while True:
            best, via, queue = {source: 0}, {}, deque([source])
            while queue:
                a = queue.popleft()
                for e in self.out.get(a, ()):
                    b, left, cost = self.edges[e]
                    if left and best[a] + cost < best.get(b, float("inf")):
                        best[b], via[b] = best[a] + cost, e
                        queue.append(b)
            if sink not in via:
                return
            path, node = [], sink
            while node != source:
                path.append(via[node])
                node = self.edges[via[node] ^ 1][0]
            least = min(self.edges[e][1] for e in path)
            for e in path:
                self.edges[e][1] -= least
                self.edges[e ^ 1][1] += least


def route(patterns: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """Words to take from each membership pattern so that sources meet their targets."""
    network, taken = FlowNetwork(), {}
    for pattern, size in patterns.items():
        taken[pattern] = [network.add("source", ("pattern", pattern), size, time * time)
                          for time in range(repeats)]
        for source in pattern:
            network.add(("pattern", pattern), ("quota", source), repeats * size, 0)
    for source, target in targets.items():
        network.add(("quota", source), "sink", round(target), 0)
    network.solve("source", "sink")
    return {p: sum(map(network.flow, edges)) for p, edges in taken.items()}


def plan(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS,
         seed: int = SEED) -> DataFrame:
    """``docs`` with size, source_size, target and times (how often each is taken).

    ``docs`` needs doc_id, text and member_of, the array of its sources, which
    may hold null as a source of its own.  Sources get ``weights`` in turn, in
    code-point order, null last.  A document of several sources reports the
    size and target of the first.  A repeated doc_id is taken like its twin.  Null
    and empty texts have no words.  Without documents the plan is empty.
    """
    docs = docs.drop("size", "source_size", "target", "times")
    spark = docs.sparkSession
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))
    keyed = (docs.withColumn("member_of", F.array_distinct("member_of"))
             .withColumn("_order", order)
             .withColumn("_bucket", F.shiftright("_order", 64 - BUCKET_BITS).cast("int")))
    sized = keyed.withColumn("size", word_count(F.col("text")))
    narrow = stored(sized.select("doc_id", "member_of", "size", "_order", "_bucket"), "sizes")
    histogram = [(tuple(r.member_of), r._bucket, r.words) for r in narrow.groupBy(
        "member_of", "_bucket").agg(F.sum("size").alias("words")).toLocalIterator()]
    patterns, sizes = {}, {}
    for pattern, _, words in histogram:
        patterns[pattern] = patterns.get(pattern, 0) + words
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fill_targets(sizes, dict(zip(ranked, cycle(weights))),
                           share * sum(patterns.values()), repeats)
    wanted = route(patterns, targets, repeats)

    rows = []
    for pattern, words in patterns.items():
        times, rest = divmod(wanted[pattern], words) if words else (0, 0)
        cut = -2**(BUCKET_BITS - 1)
        for _, bucket, n in sorted((h for h in histogram if h[0] == pattern), key=lambda h: h[1]):
            cut = bucket
            if n > rest:
                break
            rest -= n
        first = pattern[0] if pattern else None
        rows.append((list(pattern), sizes.get(first), targets.get(first), times, cut, rest))
    quotas = spark.createDataFrame(rows, T.StructType([
        T.StructField("_pattern", T.ArrayType(T.StringType())),
        T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
        T.StructField("_times", T.LongType()), T.StructField("_cut", T.IntegerType()),
        T.StructField("_rest", T.LongType())]))

    def with_quota(df):
        return df.join(F.broadcast(quotas), F.col("member_of") == F.col("_pattern"))

    # Inside the one bucket that is taken in part, find the last document that still fits.
    before = F.sum("size").over(Window.partitionBy("_pattern").orderBy("_order", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, -1))
    last = (with_quota(narrow).where(F.col("_bucket") == F.col("_cut"))
            .withColumn("_before", F.coalesce(before, F.lit(0)))
            .where(F.col("_before") + F.col("size") / 2 < F.col("_rest"))
            .groupBy("_pattern").agg(F.max("_order").alias("_last"), F.sum("size").alias("words")))
    lasts = {tuple(r._pattern): (r._last, r.words) for r in last.collect()}
    ends = spark.createDataFrame(
        [(list(p), lasts.get(p, (None, 0))[0], rest - lasts.get(p, (None, 0))[1])
         for p, rest in ((tuple(row[0]), row[5]) for row in rows)],
        "_member array<string>, _last long, _gap long")
    chosen = (F.col("_bucket") < F.col("_cut")) | (
        (F.col("_bucket") == F.col("_cut")) & F.coalesce(F.col("_order") <= F.col("_last"),
                                                        F.lit(False)))

    # One document is taken once more, or once less, to close the gap that is left.
    def with_end(df):
        return with_quota(df).join(F.broadcast(ends), F.col("member_of") == F.col("_member"))

    miss = F.abs(F.col("size") - F.abs("_gap"))
    swap = (with_end(narrow).where((miss < F.abs("_gap")) & (chosen == (F.col("_gap") < 0)))
            .groupBy("_pattern").agg(F.min_by("_order", F.struct(miss, "_order")).alias("_swap")))
    swaps = {tuple(r._pattern): r._swap for r in swap.collect()}
    ends = spark.createDataFrame(
        [(*row, swaps.get(tuple(row[0]))) for row in ends.collect()],
        "_member array<string>, _last long, _gap long, _swap long")
    swapped = F.when(F.col("_order") == F.col("_swap"), F.signum("_gap").cast("long")).otherwise(0)
    return (with_end(sized).withColumn("times", F.col("_times") + chosen.cast("long") + swapped)
            .select(*docs.columns, "size", "source_size", "target", "times"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", F.array("source").alias("member_of"))
    return plan(docs).select("doc_id", "size", "source_size", "target",
                             (F.col("size") * F.col("times")).alias("taken"))


def take_mix(spark, docs, data_dir):
    """The documents of the mix; one that is taken twice is there twice.

    Texts without words are never needed to fill a source, but may be taken.
    """
    planned = plan(docs.withColumn("member_of", F.array("source")))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("times").cast("int")))
    return planned.select(*docs.columns, copies.alias("_copy")).drop("_copy")

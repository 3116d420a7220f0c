"""Text probabilities from a log-bilinear neural language model.

The model predicts the next word's class from the classes of the words before
it: their vectors, weighted by position, are summed and compared with every
class's vector.  The most frequent words are classes of their own, the others
share classes of similar frequency, and a word's share of its class completes
the probability.  Training uses noise-contrastive estimation, which needs no
normalisation; scoring normalises over all classes with batched matrix products.

Every task trains a copy on its own documents and the copies are averaged, so
training covers the whole corpus in one pass.  Frequent words, a bounded number,
are looked up inside the tasks; only rare words are joined with the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import fold, read_corpus, stored
from .words import utf8_slices, word_hashes

FOLDS, HELD_OUT = 7, 2
END = np.uint64(0xE0D0F7E87)
SLOTS = 1 << 20
HEAD_WORDS = 1 << 17
CLASSES = 256
SINGLE = 192
RARE = CLASSES - 1
CONTEXT = 4
WIDTH = 16
NOISE = 32
BATCH = 4096
RATE = 0.1
FLUSH = 1 << 20


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased word hashes of a slice with an end after each row, and the rows' bounds."""
    words, first = word_hashes(data, bounds, fold=True)
    first = first + np.arange(len(first))
    out = np.empty(len(words) + len(first) - 1, np.uint64)
    ends = np.zeros(len(out), bool)
    ends[first[1:] - 1] = True
    out[ends], out[~ends] = END, words
    return out, first


def count_words(docs: DataFrame) -> DataFrame:
    """Columns word (hash) and n: how often each token occurs in the texts of ``docs``."""
    def run(batches):
        words, counts, size = [], [], 0

        def merged():
            keys, place = np.unique(np.concatenate(words), return_inverse=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.bincount(
                    place, np.concatenate(counts)).astype(np.int64))], ["word", "n"])

        for batch in batches:
            for _, data, bounds in utf8_slices(batch.column(0), 1 << 22):
                own, n = np.unique(tokens(data, bounds)[0], return_counts=True)
                words.append(own)
                counts.append(n)
                size += len(own)
                if size > FLUSH:
                    yield merged()
                    words, counts, size = [], [], 0
        if size:
            yield merged()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


class Vocabulary:
    """Classes and shares of frequent words, found by the leading bits of their hash.

    Where two frequent words share a slot the more frequent one has it; the other
    is treated as rare, which changes its class but not the exactness of counts.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.lexsort((words, -counts))
        slots = self.slot(words[order])
        order = order[np.sort(np.unique(slots, return_index=True)[1])]
        words, counts = words[order], counts[order].astype(float)
        classes = np.arange(len(words))
        rest = np.cumsum(counts[SINGLE:])
        classes[SINGLE:] = SINGLE + (rest * (RARE - SINGLE - 1e-6) / rest[-1:].sum()
                                     if len(rest) else rest).astype(int)
        self.total, self.distinct = total, distinct
        self.rare_size = total - counts.sum() + distinct - len(words) + 1
        sums = np.bincount(classes, counts + 1, CLASSES)
        sums[RARE] = self.rare_size
        self.words = np.append(words, np.uint64(0))
        self.classes = np.append(classes, RARE).astype(np.uint8)
        self.base = np.append(np.log10((counts + 1) / (total + distinct + 1)), 0.0)
        self.share = np.append(np.log10((counts + 1) / sums[classes]), 0.0)
        self.places = np.full(SLOTS, len(words), np.int32)
        self.places[self.slot(words)] = np.arange(len(words))
        self.frequency = ((sums + 1) / (sums + 1).sum()).astype(np.float32)

    @staticmethod
    def slot(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(44)).astype(np.int64)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each token in the tables; rare ones share the last place."""
        places = self.places[self.slot(words)]
        return np.where(self.words[places] == words, places, len(self.words) - 1)


class LogBilinearModel:
    """Class vectors for contexts and predictions, position weights and class biases."""

    def __init__(self, frequency: np.ndarray, weights: np.ndarray | None = None):
        random = np.random.default_rng(11)
        self.frequency = frequency
        shapes = ((CLASSES, WIDTH), (CLASSES, WIDTH), (CONTEXT, WIDTH), (CLASSES,))
        if weights is None:
            self.parts = [random.normal(0, 0.1, shapes[0]), random.normal(0, 0.1, shapes[1]),
                          np.ones(shapes[2]) / CONTEXT, np.log(frequency)]
        else:
            cuts = np.cumsum([np.prod(s) for s in shapes])[:-1]
            self.parts = [p.reshape(s) for p, s in zip(np.split(weights, cuts), shapes, strict=True)]
        self.parts = [p.astype(np.float32) for p in self.parts]
        self.squares = [np.full_like(p, 1e-3) for p in self.parts]
        self.noise = np.random.default_rng(13)

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    @staticmethod
    def contexts(classes: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
        """The classes of the tokens before each token; ``end`` stands before a text."""
        place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
        out = np.full((CONTEXT, len(classes)), end, np.int64)
        for back in range(1, CONTEXT + 1):
            inside = place[back:] >= back
            out[back - 1, back:][inside] = classes[:-back][inside]
        return out

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        seen, _, position, _ = self.parts
        return sum(seen[c] * p for c, p in zip(contexts, position, strict=True))

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """One step of noise-contrastive estimation over a batch of tokens.

        The noise classes are drawn by frequency and shared by the batch.
        """
        seen, given, position, bias = self.parts
        hidden = self.predict(contexts)
        drawn = self.noise.choice(CLASSES, NOISE, p=self.frequency / self.frequency.sum())
        chance = np.log(NOISE * self.frequency)

        def sigmoid(x):
            return 1 / (1 + np.exp(-x))

        right = 1 - sigmoid((hidden * given[targets]).sum(1) + bias[targets] - chance[targets])
        wrong = -sigmoid(hidden @ given[drawn].T + bias[drawn] - chance[drawn])
        size = len(targets)

        def summed(index, rows):
            return np.stack([np.bincount(index, rows[:, k], CLASSES) for k in range(WIDTH)], 1)

        down = right[:, None] * given[targets] + wrong @ given[drawn]
        to_given = summed(targets, right[:, None] * hidden)
        np.add.at(to_given, drawn, wrong.T @ hidden)
        to_bias = np.bincount(targets, right, CLASSES) + np.bincount(drawn, wrong.sum(0), CLASSES)
        to_seen = sum(summed(c, down * p) for c, p in zip(contexts, position, strict=True))
        to_position = np.stack([(down * seen[c]).sum(0) for c in contexts])
        for part, square, step in zip(self.parts, self.squares,
                                      (to_seen, to_given, to_position, to_bias), strict=True):
            step = (step / size).astype(np.float32)
            square += step * step
            part += RATE * step / np.sqrt(square)

    def log10(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each target class in its context."""
        out = np.empty(len(targets), np.float32)
        _, given, _, bias = self.parts
        for a in range(0, len(targets), 2048):
            scores = self.predict(contexts[:, a:a + 2048]) @ given.T
            scores += bias
            mine = scores[np.arange(len(scores)), targets[a:a + 2048]]
            out[a:a + 2048] = mine - np.log(np.exp(scores, out=scores).sum(1))
        return out / np.float32(np.log(10))


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most HEAD_WORDS, with their counts."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    size, least = 0, None
    for row in levels:
        size += row["count"]
        if size > HEAD_WORDS:
            break
        least = row["level"]
    found = counts.where(F.lit(False) if least is None else level >= least).toArrow()
    return found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()


def train(docs: DataFrame, vocabulary) -> np.ndarray:
    """Average of the models that the tasks have trained, weighted by their tokens."""
    def run(batches):
        known = vocabulary.value
        model, end, size = LogBilinearModel(known.frequency), known.classes[known.find(np.array([END]))][0], 0
        for batch in batches:
            for _, data, bounds in utf8_slices(batch.column(0)):
                words, first = tokens(data, bounds)
                classes = known.classes[known.find(words)]
                contexts = model.contexts(classes, first, end)
                for a in range(0, len(words), BATCH):
                    model.learn(contexts[:, a:a + BATCH], classes[a:a + BATCH])
                size += len(words)
        if size:
            weights = model.flat().astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(weights)), pa.int32()), pa.array(weights * size),
                 pa.array([size] * len(weights), pa.int64())], ["place", "weight", "size"])

    return (docs.select("text").mapInArrow(run, "place int, weight double, size long")
            .groupBy("place").agg((F.sum("weight") / F.sum("size")).alias("weight"))
            .orderBy("place").toArrow()["weight"].to_numpy())


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` with the probability of each text under a model of ``training``.

    Adds n_tokens, n_known, train_tokens (long), base_score and score (double,
    log10).  Tokens are lower-cased words and one end per text; null counts as
    an empty text, which has only the end.  The base score takes each token's
    smoothed frequency.  Words are compared by 64-bit hashes.  Repeated rows
    are scored alike; input columns with the added names are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*added)
    spark = docs.sparkSession
    counts = stored(count_words(training), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    known = Vocabulary(*frequent_words(counts), total, distinct)
    vocabulary = spark.sparkContext.broadcast(known)
    weights = train(training, vocabulary) if total else None
    text = docs.columns.index("text")
    kept = [c for c in docs.columns if c != "text"]

    def run(batches):
        known = vocabulary.value
        model = LogBilinearModel(known.frequency, weights)
        end = known.classes[known.find(np.array([END]))][0]
        for batch in batches:
            for row, data, bounds in utf8_slices(batch.column(text)):
                words, first = tokens(data, bounds)
                places = known.find(words)
                classes, frequent = known.classes[places], places < len(known.words) - 1
                score = model.log10(model.contexts(classes, first, end), classes)
                score = score.astype(float) + known.share[places]
                at = first[:-1]
                rare = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(~frequent)])[first].astype(np.int32),
                    pa.array(words[~frequent].view(np.int64)))
                new = [np.diff(first), np.add.reduceat(frequent.astype(np.int64), at),
                       np.add.reduceat(known.base[places], at),
                       np.add.reduceat(score, at)]
                part = batch.slice(row, len(at))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *map(pa.array, new), rare],
                    [*kept, "n_tokens", "n_known", "base_score", "score", "_rare"])

    schema = docs.limit(0).select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in (
        ("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"),
        ("_rare", "array<long>")))).schema
    scored = stored(docs.mapInArrow(run, schema).withColumn(
        "_row", F.monotonically_increasing_id()), "scored")
    n = F.coalesce("n", F.lit(0))
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
            .groupBy(F.col("_row").alias("_of")).agg(
                F.count("n").alias("_known"),
                F.sum(F.log10((n + 1) / F.lit(float(total + distinct + 1)))).alias("_base"),
                F.sum(F.log10((n + 1) / F.lit(float(known.rare_size)))).alias("_score")))
    zero = F.lit(0)
    return scored.join(rare, F.col("_row") == F.col("_of"), "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("_score", zero)).alias("score"))


def document_probabilities(spark, data_dir):
    """Log probability of every document; one seventh of all ids is held out of training."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    return score(docs.withColumn("held_out", held_out), docs.where(~held_out))

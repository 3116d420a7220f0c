"""Text quality scores from a naive Bayes support vector machine.

A text is the set of its hashed n-grams: byte trigrams, and trigrams of the
distances at which its words repeat.  Each n-gram's indicator is scaled by the
log ratio of its smoothed frequencies in good and bad texts, and a linear model
with hinge loss is fitted to these features by dual coordinate descent.

The model learns from a bounded sample of labelled documents, whose feature
lists are gathered on the driver; every document is then scored where it lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import fold, read_corpus
from .words import utf8_slices, word_hashes

FEATURES = 1 << 17
SAMPLE = 8000
FOLDS = 5
THRESHOLD = 0.3
REACH = 4
SMOOTHING = 1.0
COST = 1.0
PASSES = 12


def feature_sets(texts) -> list[np.ndarray]:
    """The sorted feature numbers of every text of an Arrow column."""
    out, seen = [], np.zeros(FEATURES, bool)
    for _, data, bounds in utf8_slices(texts):
        wide = data.astype(np.uint32)
        grams = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16 if len(data) > 2 else wide[:0]
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(15)
        words, first = word_hashes(data, bounds)
        gaps = np.zeros(len(words), np.uint32)
        for back in range(REACH, 0, -1):
            gaps[back:][words[back:] == words[:-back]] = back
        codes = np.zeros(len(words), np.uint32)
        codes[2:] = gaps[2:] * 25 + gaps[1:-1] * 5 + gaps[:-2]
        codes = (codes * np.uint32(0x85EBCA6B) + np.uint32(0xC2B2AE35)) >> np.uint32(15)
        for a, b, i, j in zip(bounds[:-1], bounds[1:], first[:-1], first[1:], strict=True):
            seen[grams[a:max(a, b - 2)]] = True
            seen[codes[i + 2 + REACH:j]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            out.append(found.astype(np.int32))
    return out


def log_ratios(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share among good and among bad texts."""
    shares = []
    for chosen in (good, ~good):
        rows = [s for s, c in zip(sets, chosen, strict=True) if c]
        counts = np.bincount(np.concatenate([*rows, np.zeros(0, np.int32)]), minlength=FEATURES)
        shares.append((counts + SMOOTHING) / (len(rows) + 2 * SMOOTHING))
    return np.log(shares[0] / shares[1])


def fit_hinge(sets: list[np.ndarray], good: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of a linear hinge-loss model over scaled features of unit length.

    Dual coordinate descent: one dual variable per text, updated in a seeded
    order.  Both classes carry the same total cost.
    """
    rows = [(s, scale[s] / max(np.linalg.norm(scale[s]), 1e-9)) for s in sets]
    signs = np.where(good, 1.0, -1.0)
    limits = COST * len(good) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    weights, dual = np.zeros(FEATURES + 1), np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            features, values = rows[i]
            margin = signs[i] * (weights[features] @ values + weights[-1]) - 1
            new = min(max(dual[i] - margin / (values @ values + 1), 0.0), limits[i])
            change = (new - dual[i]) * signs[i]
            if change:
                weights[features] += change * values
                weights[-1] += change
                dual[i] = new
    return weights


def fit_sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method."""
    slope, offset = 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target))
        slope, offset = slope - step[0], offset - step[1]
        if abs(step).max() < 1e-9:
            break
    return float(slope), float(offset)


class QualityModel:
    """Feature scales, weights and calibration learned from labelled texts.

    Where all labels are alike, or there are none, every text gets the same score.
    """

    def __init__(self, sets: list[np.ndarray], good: np.ndarray):
        if not good.any() or good.all():
            self.scale, self.weights = np.zeros(FEATURES), np.zeros(FEATURES + 1)
            self.slope, self.offset = 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
            return
        self.scale = log_ratios(sets, good)
        apart = np.arange(len(sets)) % 4 == 0
        rest = [s for s, a in zip(sets, apart, strict=True) if not a]
        if good[apart].any() and not good[apart].all() and good[~apart].any():
            self.scale = log_ratios(rest, good[~apart])
            self.weights = fit_hinge(rest, good[~apart], self.scale)
        else:
            apart[:] = True
            self.weights = fit_hinge(sets, good, self.scale)
        held = [s for s, a in zip(sets, apart, strict=True) if a]
        self.slope, self.offset = fit_sigmoid(self.margins(held), good[apart])

    def margins(self, sets: list[np.ndarray]) -> np.ndarray:
        lengths = [max(np.linalg.norm(self.scale[s]), 1e-9) for s in sets]
        return np.array([self.weights[s] @ self.scale[s] / n + self.weights[-1]
                         for s, n in zip(sets, lengths, strict=True)])

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(sets) + self.offset, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit a model to about ``sample`` rows of ``labels`` (doc_id, quality).

    Rows are chosen by the hash of their id.  The chosen ids are few by
    construction, so they are sent to the documents and not the other way round.
    Rows without a label or id are left out; null and empty texts have no features.
    """
    labels = labels.where("doc_id is not null and quality is not null")
    part = max(1, round(labels.count() / sample))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0).select(
        F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))

    def extract(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array(feature_sets(batch.column(2)), pa.list_(pa.int32()))],
                ["id", "good", "features"])

    found = (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
             .select(F.col("doc_id").alias("id"), "good", "text")
             .mapInArrow(extract, "id long, good boolean, features array<int>")
             .toArrow().sort_by("id"))
    sets = [s.values.to_numpy() for s in found["features"]]
    return QualityModel(sets, found["good"].to_numpy().astype(bool))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with score: the probability, 0 to 1, that the text is a good one.

    Only the text counts.  Null and empty texts have no features and get the
    score of the model's offset.  An input column score is replaced.
    """
    docs = docs.drop("score")
    text = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = shared.value.scores(feature_sets(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    schema = docs.limit(0).withColumn("score", F.lit(None).cast("double")).schema
    return docs.mapInArrow(run, schema)


def scored_documents(spark, data_dir):
    """Quality score of every document; one fifth of all ids is held out of training."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), FOLDS) == 0
    model = train(docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

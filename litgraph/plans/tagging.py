"""Jobs that tag abstract tokens with a learned or a caller-supplied model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import keywords as kw
from ..operators import tagger as tg
from ..schema import ARTICLE_KEY
from ..session import fresh_dir, stager, table_path
from ..sources.tables import tagged_tokens
from .records import standing

HELD_OUT_EVERY = 10
ABSTRACTS_AT_ONCE = 256


def split_gold(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out sentences: every tenth sentence id is held out."""
    ctx = tg.with_context(gold, ["sentence_id"])
    held = F.col("sentence_id") % HELD_OUT_EVERY == 0
    return ctx.where(~held), ctx.where(held)


def learned_token_tagger(spark: SparkSession, data_dir: str):
    """Train a tagger on hand-tagged sentences and tag every abstract word.

    Saves the model tables and a report of held-out accuracy next to the
    accuracy of the most-frequent-tag rule (NN for unseen words).
    """
    root = fresh_dir(spark, "tagger")
    stage = stager(spark, root)
    train_rows, held = split_gold(tagged_tokens(spark, data_dir))
    model = tg.TaggerModel(**{name: stage(df, f"model/{name}")
                              for name, df in tg.train(train_rows).tables().items()})
    test = held.select("sentence_id", "position", "token", "word", "prev",
                       F.col("tag").alias("gold"))
    ours = tg.accuracy(tg.predict(test, model)).withColumn("model", F.lit("learned"))
    base_model = tg.most_frequent(train_rows, ["word"]).withColumnRenamed("tag", "_b")
    base = (test.join(base_model, "word", "left")
            .withColumn("tag", F.coalesce("_b", F.lit("NN"))))
    report = ours.unionByName(tg.accuracy(base).withColumn("model", F.lit("most_frequent")))
    report.write.mode("overwrite").parquet(f"{root}/report")
    toks = kw.abstract_tokens(standing(spark, data_dir))
    words = tg.with_context(toks, ARTICLE_KEY).where(~F.col("is_punct"))
    return tg.predict(words, model).select(*ARTICLE_KEY, "position", "token", "tag")


def held_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the learned tagger and of the most-frequent-tag rule."""
    train_rows, held = split_gold(tagged_tokens(spark, data_dir))
    model = tg.train(train_rows)
    test = held.select("sentence_id", "position", "token", "word", "prev",
                       F.col("tag").alias("gold"))
    base_model = tg.most_frequent(train_rows, ["word"]).withColumnRenamed("tag", "_b")
    base = (test.join(base_model, "word", "left")
            .withColumn("tag", F.coalesce("_b", F.lit("NN"))))
    return (tg.accuracy(tg.predict(test, model)).withColumn("model", F.lit("learned"))
            .unionByName(tg.accuracy(base).withColumn("model", F.lit("most_frequent"))))


# ---- caller-supplied models ------------------------------------------------

ANNOTATION_SCHEMA = ("pmc string, pmid string, doi string, position int, token string, "
                     "tag string, pos string, is_stop boolean, is_punct boolean")


def annotate_with(abstracts: DataFrame, load_model: Callable[[], Callable]) -> DataFrame:
    """Apply a caller's tagging model to every abstract, in Arrow batches.

    ``load_model()`` runs once per task and returns ``tag(texts)``, which
    takes a list of abstract texts and returns, for each, a list of
    (token, tag, pos, is_stop, is_punct) tuples.  Up to ABSTRACTS_AT_ONCE
    abstracts are tagged at a time, so a model that benefits from batching gets
    it, and a task never holds the tokens of more.
    """
    import pandas as pd

    def run(batches):
        tag = load_model()
        for b in (b[i:i + ABSTRACTS_AT_ONCE] for b in batches
                  for i in range(0, len(b), ABSTRACTS_AT_ONCE)):
            out = []
            for (pmc, pmid, doi), toks in zip(
                    zip(b["pmc"], b["pmid"], b["doi"]), tag(list(b["abstract"]))):
                for i, (token, t, p, stop, punct) in enumerate(toks):
                    out.append((pmc, pmid, doi, i, token, t, p, bool(stop), bool(punct)))
            yield pd.DataFrame(out, columns=["pmc", "pmid", "doi", "position", "token",
                                             "tag", "pos", "is_stop", "is_punct"])

    return abstracts.select(*ARTICLE_KEY, "abstract").mapInPandas(run, ANNOTATION_SCHEMA)


def lexicon_model(lexicon_path: str) -> Callable[[], Callable]:
    """A simple model: the word lexicon read once per task, plus shape rules."""
    def load():
        import re

        import pyarrow.parquet as pq

        table = pq.read_table(lexicon_path, columns=["word", "tag", "pos", "is_stop"])
        lex = {w: (t, p, s) for w, t, p, s in zip(*[table[c].to_pylist() for c in
                                                    ("word", "tag", "pos", "is_stop")])}
        word = re.compile(r"[^\W_]+")

        def split(text):
            out, i = [], 0
            for m in word.finditer(text):
                for ch in text[i:m.start()]:
                    if not ch.isspace():
                        out.append(ch)
                out.append(m.group())
                i = m.end()
            out.extend(ch for ch in text[i:] if not ch.isspace())
            return out

        def tag(texts):
            result = []
            for text in texts:
                toks = []
                for tok in split(text or ""):
                    if not word.fullmatch(tok):
                        toks.append((tok, tok, "PUNCT", False, True))
                        continue
                    t, p, s = lex.get(tok.lower(), (None, None, False))
                    if t is None:
                        t, p = ("CD", "NUM") if tok.isdigit() else ("NN", "NOUN")
                    toks.append((tok, t, p, bool(s), False))
                result.append(toks)
            return result
        return tag
    return load


def annotate_abstracts_with_model(spark: SparkSession, data_dir: str,
                                  load_model: Callable[[], Callable] | None = None):
    """Tag all abstracts with a caller-supplied model (default: the lexicon model)."""
    load_model = load_model or lexicon_model(table_path(data_dir, "tag_lexicon"))
    return annotate_with(standing(spark, data_dir), load_model)

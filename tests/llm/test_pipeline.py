"""All stages of the corpus pipeline, one after the other, over made-up documents."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_stages_keep_one_of_each_good_text(spark, tmp_path):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(3000)]
    texts = {i: " ".join(draw.choices(words, k=60)) + "." for i in range(40)}
    texts |= {100: texts[0], 101: texts[0], 102: texts[1] + " end", 103: "too short", 104: None,
              105: "", 106: "again and again and again " * 20}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    found = run(spark, tmp_path, rows)
    kept = {r.doc_id for r in found}
    # The mix leaves out a part of the source with the least weight.
    assert kept <= {*range(1, 40), 101}
    assert len(kept) >= 30 and all(r.ids for r in found)


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path / "none", []) == []
    assert run(spark, tmp_path / "bad", [(1, None, None, None, None), (2, "a b", "en", "s", 3)]) == []

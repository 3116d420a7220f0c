"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the one before it kept, written as Parquet
and read back, so a stage never repeats earlier work and survives lost
executors.  ``python corpus_pipeline.py DATA_DIR OUTPUT`` runs all stages.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from litgraph.llm import exact_copies, mixing, near_copies, pieces, quality_rules
from litgraph.llm.tables import read_corpus, stored

STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("exact copies", exact_copies.drop_copies),
    ("near copies", near_copies.drop_near_copies),
    ("mixing", mixing.take_mix),
    ("encoding", pieces.encode_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded documents of the corpus in ``data_dir`` after all stages."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])

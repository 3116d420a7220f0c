"""Exact duplicate documents through counting quotient filters.

Each task packs the 64-bit fingerprints of its texts into counting quotient
filters: a fingerprint's high bits name a block, the next bits a quotient
inside it, and only the sorted remainders and their counts are stored.  Filters
of one block merge losslessly by their sorted order.  Fingerprints whose merged
count exceeds one are only suspects; their texts are then compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lexicon import broadcast_if_small
from .tables import read_corpus, stored

QUOTIENT_BITS = 8
BLOCK_ROWS = 1 << 19
FILTER = "block int, runs binary, remainders binary, counts binary"


def pack(fingerprints: np.ndarray, counts: np.ndarray, block_bits: int):
    """Split sorted distinct fingerprints into filters: (block, runs, remainders, counts)."""
    rest = 64 - block_bits
    blocks = (fingerprints >> np.uint64(rest)) if block_bits else np.zeros_like(fingerprints)
    remainder_bits = rest - QUOTIENT_BITS
    quotients = (fingerprints >> np.uint64(remainder_bits)) & np.uint64(2**QUOTIENT_BITS - 1)
    remainders = fingerprints & np.uint64(2**remainder_bits - 1)
    edges = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] + np.uint64(1)))
    for a, b in zip(edges, [*edges[1:], len(blocks)], strict=True):
        runs = np.bincount(quotients[a:b].astype(np.int64), minlength=2**QUOTIENT_BITS)
        yield int(blocks[a]), runs.astype(np.uint32), remainders[a:b], counts[a:b]


def unpack(block: int, runs: np.ndarray, remainders: np.ndarray, block_bits: int) -> np.ndarray:
    """The sorted fingerprints that a filter holds."""
    rest = 64 - block_bits
    quotients = np.repeat(np.arange(2**QUOTIENT_BITS, dtype=np.uint64), runs)
    high = np.uint64((block << rest) % 2**64)
    return high | (quotients << np.uint64(rest - QUOTIENT_BITS)) | remainders


def merge(fingerprints: list[np.ndarray], counts: list[np.ndarray]):
    """Merge sorted fingerprint runs, adding the counts of equal ones."""
    keys, n = np.concatenate(fingerprints), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """Values of the bigint column ``fingerprint`` that occur more than once.

    ``rows`` sizes the blocks, so that a merged block stays small however
    large the table is.  A value held by a third of all rows is one entry in
    each task's filter.
    """
    spread = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = min(24, max(rows // BLOCK_ROWS, spread).bit_length())

    def build(batches):
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            own, n = np.unique(np.asarray(batch.column(0)).view(np.uint64), return_counts=True)
            keys, counts = ([x] for x in merge([*keys, own], [*counts, n]))
        found = list(pack(keys[0], counts[0], block_bits)) if len(keys[0]) else []
        for i in range(0, len(found), 256):
            columns = list(zip(*found[i:i + 256], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()),
                 *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns[1:])],
                ["block", "runs", "remainders", "counts"])

    def merged(table: pa.Table) -> pa.Table:
        columns = [table[c].to_pylist() for c in ("block", "runs", "remainders", "counts")]
        keys, counts = merge(
            [unpack(b, np.frombuffer(r, np.uint32), np.frombuffer(m, np.uint64), block_bits)
             for b, r, m, _ in zip(*columns, strict=True)],
            [np.frombuffer(c, np.int64) for c in columns[3]])
        return pa.table({"fingerprint": keys[counts > 1].view(np.int64)})

    return (fingerprints.mapInArrow(build, FILTER)
            .groupBy("block").applyInArrow(merged, "fingerprint bigint"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with keep_id, group_size, kept and text_sha256.

    Of rows with the same text the one with the largest doc_id is kept; null
    texts count as empty and null ids as the smallest.  Of rows that also
    share the doc_id, one is kept.  Input columns with the added names are
    replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    text = F.coalesce(F.col("text"), F.lit(""))
    printed = docs.select("doc_id", text.alias("_text"), F.xxhash64(text).alias("fingerprint"))
    suspects = stored(repeated_fingerprints(printed.select("fingerprint"), docs.count()), "suspects")
    same = (printed.join(broadcast_if_small(suspects), "fingerprint", "left_semi")
            .groupBy("_text", "doc_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("_text").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"),
                                  F.max(F.col("n") > 1).alias("_repeats"))
            .where("group_size > 1"))
    groups = stored(same.select(F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size",
                                "_repeats"), "copies")
    grouped = F.col("_sha").isNotNull()
    marked = (docs.withColumn("text_sha256", F.sha2(text, 256))
              .join(broadcast_if_small(groups), F.col("text_sha256") == F.col("_sha"), "left")
              .withColumn("kept", ~grouped | F.col("doc_id").eqNullSafe(F.col("keep_id")))
              .withColumn("keep_id", F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")))
              .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long"))))
    if not groups.where("_repeats").isEmpty():
        nth = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy(F.lit(1)))
        marked = marked.withColumn("kept", F.col("kept") & (nth == 1))
    return marked.select(*docs.columns, "keep_id", "group_size", "kept", "text_sha256")


def document_copies(spark, data_dir):
    """Every document with the id of the copy that stays and the size of its group."""
    return mark_copies(read_corpus(spark, data_dir, "documents").select("doc_id", "text")
                       ).drop("text")


def drop_copies(spark, docs, data_dir):
    """The documents without exact copies; of equal texts the largest doc_id stays."""
    return mark_copies(docs).where("kept").select(*docs.columns)

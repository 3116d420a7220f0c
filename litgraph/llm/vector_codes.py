"""Short codes for embedding vectors: one byte for each quarter of a vector.

Every part position has a codebook of up to 256 entries, fitted by Lloyd's
rounds: assign each part to its nearest entry, then move each entry to the mean
of its parts.  All arithmetic is on integers, so results do not depend on how
the rows are split over tasks.

Each part keeps its entry and the exact distance to it from round to round.  If
that entry has not moved, only entries that have moved can have come nearer, so
the part is compared with those alone; a part whose entry has moved is compared
with the whole codebook.  Once few entries move, a round costs little.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import attach
from .tables import read_corpus, stored

SCALE = 1024
SLICE_CELLS = 1 << 22

STATE = ("vec_id long, label int, components array<int>, codes array<int>, distances array<long>, "
         "cell int, n long, totals array<long>")


def _nearest(block: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the lower one of equals, and the squared distance."""
    peak = max(int(np.abs(block).max(initial=0)), int(np.abs(book).max(initial=0)))
    # Below this size floating point holds every sum exactly, and its products are much faster.
    kind = np.float64 if 4 * peak * peak * max(book.shape[1], 1) < 2**53 else np.int64
    block, book = block.astype(kind), book.astype(kind)
    far = (block * block).sum(1)[:, None] - 2 * (block @ book.T) + (book * book).sum(1)
    found = far.argmin(1)
    return found, far[np.arange(len(found)), found].astype(np.int64)


def reassign(block: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray,
             distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after the entries marked in ``moved`` have changed."""
    entry, distance = entry.copy(), distance.copy()
    again = moved[entry]
    if again.any():
        entry[again], distance[again] = _nearest(block[again], book)
    rest, changed = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(rest) and len(changed):
        found, near = _nearest(block[rest], book[changed])
        found = changed[found]
        better = (near < distance[rest]) | ((near == distance[rest]) & (found < entry[rest]))
        entry[rest[better]], distance[rest[better]] = found[better], near[better]
    return entry, distance


def _matrix(column, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _whole(values: np.ndarray, limit: int) -> np.ndarray:
    """Components as integers; those whose squares would not fit count as the largest that does."""
    return np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)


def _lists(rows: np.ndarray, kind) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def _pass(cuts: list[int], book: np.ndarray, moved: np.ndarray | None, limit: int):
    """A task that assigns all parts of its rows, then reports the sums of each entry's parts.

    ``moved`` is None in the first pass, which reads plain vectors.
    """
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))

    def run(batches):
        totals = np.zeros(book.shape, np.int64)
        counts = np.zeros((len(spans), len(book)), np.int64)
        step = max(1, SLICE_CELLS // max(len(book), cuts[-1]))
        for whole in batches:
            for begin in range(0, whole.num_rows, step):
                batch = whole.slice(begin, step)
                if moved is None:
                    rows = _whole(_matrix(batch.column("embedding"), np.float64), limit)
                    codes = np.zeros((len(rows), len(spans)), np.int64)
                    distances = codes.copy()
                else:
                    rows = _matrix(batch.column("components"), np.int64)
                    codes = _matrix(batch.column("codes"), np.int64)
                    distances = _matrix(batch.column("distances"), np.int64)
                for part, (a, b) in enumerate(spans):
                    block = rows[:, a:b]
                    codes[:, part], distances[:, part] = (
                        _nearest(block, book[:, a:b]) if moved is None else reassign(
                            block, book[:, a:b], moved[part], codes[:, part], distances[:, part]))
                    order = np.argsort(codes[:, part], kind="stable")
                    used, first, n = np.unique(codes[order, part], return_index=True,
                                               return_counts=True)
                    totals[used, a:b] += np.add.reduceat(block[order], first, axis=0)
                    counts[part, used] += n
                none = pa.nulls(len(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), _lists(rows, pa.int32()),
                     _lists(codes, pa.int32()), _lists(distances, pa.int64()),
                     none.cast(pa.int32()), none.cast(pa.int64()), none.cast(pa.list_(pa.int64()))],
                    ["vec_id", "label", "components", "codes", "distances", "cell", "n", "totals"])
        for part, (a, b) in enumerate(spans):
            used = np.flatnonzero(counts[part])
            none = pa.nulls(len(used))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.list_(pa.int32())),
                 none.cast(pa.list_(pa.int32())), none.cast(pa.list_(pa.int64())),
                 pa.array(used * len(spans) + part, pa.int32()), pa.array(counts[part, used]),
                 _lists(totals[used, a:b], pa.int64())],
                ["vec_id", "label", "components", "codes", "distances", "cell", "n", "totals"])

    return run


def _moved_book(state: DataFrame, cuts: list[int], book: np.ndarray) -> np.ndarray:
    """The codebook after each used entry has moved to the mean of its parts, rounded down."""
    def add(table: pa.Table) -> pa.Table:
        sums = np.stack([np.asarray(x, np.int64) for x in table["totals"].to_pylist()]).sum(0)
        return pa.table({"cell": table["cell"][:1], "n": [sum(table["n"].to_pylist())],
                         "totals": [sums.tolist()]})

    # One row for each entry of each part position, whatever the number of vectors.
    sums = state.where("cell is not null").select("cell", "n", "totals").groupBy("cell").applyInArrow(
        add, "cell int, n long, totals array<long>").collect()
    book, parts = book.copy(), len(cuts) - 1
    for row in sums:
        entry, part = divmod(row.cell, parts)
        book[entry, cuts[part]:cuts[part + 1]] = np.array(row.totals, np.int64) // row.n
    return book


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
             ) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Codes for the rows of ``vectors`` (vec_id, embedding, label), the codebooks and their cuts.

    The first result has vec_id, label, codes (one entry index for each part)
    and error, the squared distance between the scaled vector and what its code
    stands for.  Row ``i`` of the codebooks holds entry ``i`` of every part, side
    by side; part ``k`` spans the columns ``cuts[k]`` to ``cuts[k + 1]``.  Entries
    start as the vectors with the least vec_id, null last, equals by content.

    Dropped are null and empty vectors, those with null, infinite or undefined
    components, and those of another length than the first one kept.  A length
    that ``parts`` does not divide gives parts that differ by one component.
    Repeated rows each get a code.  Without any usable vector the result is empty.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"),
                          F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") > 0) & ~odd)
    least = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = kept.orderBy(*least).limit(1).collect()
    if not first:
        return kept.select("vec_id", "label", F.array().cast("array<int>").alias("codes"),
                           F.lit(0).cast("long").alias("error")), np.zeros((0, 0), np.int64), [0]
    size = len(first[0].embedding)
    kept = kept.where(F.size("embedding") == size)
    limit = min(math.isqrt(2**61 // size), 2**31 - 1)
    start = kept.select("vec_id", "embedding").orderBy(*least).limit(entries).collect()
    book = _whole(np.array([row.embedding for row in start], np.float64), limit)
    cuts = [size * i // parts for i in range(parts + 1)]
    state = stored(kept.mapInArrow(_pass(cuts, book, None, limit), STATE), "vector_codes")
    for _ in range(rounds):
        old, book = book, _moved_book(state, cuts, book)
        moved = np.stack([(old[:, a:b] != book[:, a:b]).any(1) for a, b in zip(cuts, cuts[1:])])
        state = stored(state.where("cell is null").select(
            "vec_id", "label", "components", "codes", "distances").mapInArrow(
            _pass(cuts, book, moved, limit), STATE), "vector_codes")
    return state.where("cell is null").select("vec_id", "label", "codes", F.aggregate(
        "distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")), book, cuts


def embedding_codes(spark, data_dir):
    """Codes of all usable embeddings, with their error and the error of their label.

    The error of a label is null if it is beyond a long.
    """
    codes, book, cuts = compress(read_corpus(spark, data_dir, "embeddings"))
    numbers = np.concatenate([book[:, a:b].ravel() for a, b in zip(cuts, cuts[1:])] or [book.ravel()])
    digest = hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()
    labels = stored(codes.groupBy("label").agg(F.try_sum("error").alias("label_error"),
                                               F.count("vec_id").alias("n")), "label_errors")
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return attach(codes, labels, ["label"], "n").select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))

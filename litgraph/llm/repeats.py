"""Removal of long repeated byte strings by merging Burrows-Wheeler transforms.

Every string of LENGTH bytes belongs to an anchor: the least hashed GRAM of the
string, the leftmost if there are several.  Equal strings have equal anchors at
the same place, so a text falls into fragments, each with the strings of one
anchor.  Fragments that are equal as a whole are settled by their first place.
Different fragments with one anchor may still share some strings; they are
gathered by anchor and compared through their transforms.

The transforms of shards of fragments are merged by refining an interleave: it
starts shard after shard, and each pass orders it by one more leading symbol,
read from the transforms in sequence, without sorting suffixes again.  The
places where neighbours start to differ give the common prefixes, and runs of
LENGTH equal bytes are the repeated intervals.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import read_corpus, stored
from .words import mix, utf8_slices

LENGTH = 100
GRAM = 50
STARTS = LENGTH - GRAM + 1
PLACE_BITS = 24
BUCKET_BYTES = 1 << 22
MERGE_BYTES = 1 << 18
SHARD = 1 << 16
COMMON = 8192
HELD_STRINGS = 1 << 16

_BASE = np.uint64(0xD1342543DE82EF95)
_UNDO = np.uint64(pow(int(_BASE), -1, 2**64))
_CODES = np.random.default_rng(41).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def fragments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, anchor hash and content hash of each fragment.

    ``data`` holds the bytes of all rows, ``bounds`` their limits; no string
    crosses a row's limit.
    """
    n = len(data) - LENGTH + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    up, down = _powers(_BASE, len(data)), _powers(_UNDO, len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[data] * up)])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    place = np.arange(len(grams), dtype=np.uint64) & np.uint64(2**PLACE_BITS - 1)
    least = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place
    span = 1
    while span < STARTS:
        step = min(span, STARTS - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    inside = np.ones(n, bool)
    for end in bounds[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    inside &= np.arange(n) >= bounds[0]
    change = np.flatnonzero((np.diff(least) != 0) | (inside[1:] != inside[:-1])) + 1
    starts, ends = np.concatenate([[0], change]), np.concatenate([change, [n]])
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    whole = (sums[ends + LENGTH - 1] - sums[starts]) * down[starts]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return (rows, starts - bounds[rows], ends - starts, mix(least[starts] >> np.uint64(PLACE_BITS)),
            mix(whole + (ends - starts).astype(np.uint64)))


def find_fragments(docs: DataFrame, buckets: int) -> DataFrame:
    """Places (doc, start, size) that repeat an earlier fragment or may do so in part.

    A row without anchor stands for ``size`` strings that all start earlier too.
    Rows with an anchor are the first places of fragments that share it with a
    different one; ``common`` tells that very many do.  Fragments travel packed,
    one row per batch and bucket, and repeats inside a batch only once.
    """
    names = ["anchors", "prints", "docs", "starts", "sizes"]
    kinds = [np.uint64, np.uint64, np.int64, np.int64, np.int64]

    def later(prints, docs, starts):
        """Order by content and place, and which entries repeat the one that comes first."""
        order = np.lexsort((starts, docs, prints))
        prints, docs, starts = prints[order], docs[order], starts[order]
        head = np.diff(prints, prepend=prints[:1] + np.uint64(1)) != 0
        first = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
        return order, head, (docs != docs[first]) | (starts != starts[first])

    def pack(batches):
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, data, bounds in utf8_slices(batch.column(1), 1 << 22):
                rows, starts, sizes, anchors, prints = fragments(data, bounds)
                if not len(rows):
                    continue
                columns = [anchors, prints, ids[row + rows], starts, sizes]
                order, head, again = later(*columns[1:4])
                columns = [c[order] for c in columns]
                # Repeats have no anchor or content; only their places matter.
                gone = [np.zeros_like(c[again]) if i < 2 else c[again]
                        for i, c in enumerate(columns)]
                columns = [c[head] for c in columns]
                homes = (columns[0] >> np.uint64(33)).astype(np.int64) % buckets
                order = np.argsort(homes, kind="stable")
                homes, columns = homes[order], [c[order] for c in columns]
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(homes)) + 1, [len(homes)]])
                lists = [[homes[a], *(c[a:b] for c in columns)]
                         for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                if len(gone[0]):
                    lists.append([int(prints[0] % np.uint64(buckets)), *gone])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in lists], pa.int32()),
                     *(pa.array([x[i].tobytes() for x in lists], pa.binary()) for i in range(1, 6))],
                    ["bucket", *names])

    def compare(table: pa.Table) -> pa.Table:
        anchors, prints, docs, starts, sizes = (
            np.frombuffer(b"".join(table[n].to_pylist()), k) for n, k in zip(names, kinds))
        known = anchors != 0
        gone = [c[~known] for c in (docs, starts, sizes)]
        anchors, prints, docs, starts, sizes = (
            c[known] for c in (anchors, prints, docs, starts, sizes))
        order, head, again = later(prints, docs, starts)
        gone = [np.concatenate([g, c[order][again]])
                for g, c in zip(gone, (docs, starts, sizes), strict=True)]
        order = order[head]
        _, same, n = np.unique(anchors[order], return_inverse=True, return_counts=True)
        order, n = order[n[same] > 1], n[same][n[same] > 1]
        return pa.table({
            "doc": np.concatenate([gone[0], docs[order]]),
            "start": np.concatenate([gone[1], starts[order]]),
            "size": np.concatenate([gone[2], sizes[order]]),
            "anchor": pa.concat_arrays([pa.nulls(len(gone[0]), pa.int64()),
                                        pa.array(anchors[order].view(np.int64))]),
            "common": np.concatenate([np.zeros(len(gone[0]), bool), n > COMMON])})

    packed = docs.select("doc_id", "text").mapInArrow(
        pack, "bucket int, " + ", ".join(f"{n} binary" for n in names))
    return packed.groupBy("bucket").applyInArrow(
        compare, "doc long, start long, size long, anchor long, common boolean")


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of cyclic texts: suffix order and preceding byte pairs.

    Suffixes are numbered through all texts and ordered by their first LENGTH
    bytes.
    """
    data = np.frombuffer(b"".join(t[-2:] + t + t[:LENGTH - 1] for t in texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    places = np.arange(lengths.sum()) + np.repeat(
        np.arange(len(texts)) * (LENGTH + 1), lengths)
    windows = np.lib.stride_tricks.sliding_window_view(data[2:], LENGTH)[places]
    order = np.argsort(windows.view(f"S{LENGTH}").ravel(), kind="stable")
    return order, (data[places].astype(np.uint16) << np.uint16(8) | data[places + 1])[order]


def merge(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merged order of all suffixes, and the interval of equal LENGTH-byte prefixes of each.

    The order is given as the places of the suffixes in the transforms put one
    after the other.  A pass takes the suffixes as they are interleaved so far,
    puts the pair of bytes that its transform holds before each, and moves on to
    the suffixes that start with these pairs.
    """
    pairs, back, start = np.concatenate(transforms), [], 0
    for part in transforms:
        moved = np.empty(len(part), np.int32)
        moved[np.argsort(part, kind="stable")] = np.arange(start, start + len(part))
        back.append(moved)
        start += len(part)
    back = np.concatenate(back)
    places, interval = np.arange(start, dtype=np.int32), np.zeros(start, np.int32)
    differs = np.zeros(start, bool)
    for _ in range(LENGTH // 2):
        leading = pairs[places]
        order = np.argsort(leading, kind="stable")
        leading, interval = leading[order], interval[order]
        np.not_equal(leading[1:], leading[:-1], out=differs[1:])
        differs[1:] |= interval[1:] != interval[:-1]
        places, interval = back[places[order]], np.cumsum(differs, dtype=np.int32)
    return places, interval


def repeated_starts(texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which strings start in an earlier text too: text number and offset of each.

    Text ``i`` has ``sizes[i]`` strings of LENGTH bytes; texts are in order.
    """
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    orders, transforms, a = [], [], 0
    while a < len(texts):
        start = ends[a] - lengths[a]
        b = max(a + 1, int(np.searchsorted(ends, start + SHARD, "right")))
        order, pairs = transform(texts[a:b])
        orders.append(order + start)
        transforms.append(pairs)
        a = b
    places, interval = merge(transforms)
    suffix = np.concatenate(orders)[places]
    text = np.searchsorted(ends, suffix, "right")
    offset = suffix - (ends - lengths)[text]
    real = offset < sizes[text]
    suffix, interval, text, offset = suffix[real], interval[real], text[real], offset[real]
    heads = np.flatnonzero(np.diff(interval, prepend=-1))
    first = np.repeat(np.minimum.reduceat(suffix, heads), np.diff(np.append(heads, len(suffix))))
    found = np.sort(suffix[suffix > first])
    text = np.searchsorted(ends, found, "right")
    return np.stack([text, found - (ends - lengths)[text]])


def cut(batches, buckets: int):
    """The strings of suspected places, each piece in the bucket where its equals meet.

    ``batches`` holds documents with doc, text (binary) and places; the result
    has bucket, doc, start, size and bytes.  Strings of common anchors are too
    many for one bucket, so each goes where its own equals go, and only the first
    of those met here: the others surely repeat it and travel without bytes.
    """
    first = {}

    def packed(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["bucket", "doc", "start", "size", "bytes"])

    def firsts():
        held = list(first.items())
        first.clear()
        for i in range(0, len(held), HELD_STRINGS):
            yield packed([(zlib.crc32(string) % buckets, doc, k, 1, string)
                          for string, (doc, k) in held[i:i + HELD_STRINGS]])

    for batch in batches:
        for i in range(0, len(batch), 64):
            out = []
            for doc, text, places in zip(*(c.to_pylist() for c in batch.slice(i, 64).columns),
                                         strict=True):
                for p in places:
                    a, n = p["start"], p["size"]
                    if not p["common"]:
                        out.append((p["anchor"] % buckets, doc, a, n, text[a:a + n + LENGTH - 1]))
                        continue
                    run = a
                    for k in range(a, a + n):
                        string, here = text[k:k + LENGTH], (doc, k)
                        known = first.setdefault(string, here)
                        if known < here:
                            continue
                        if known > here:
                            first[string] = here
                            out.append((known[0] % buckets, *known, 1, None))
                        if run < k:
                            out.append((doc % buckets, doc, run, k - run, None))
                        run = k + 1
                    if run < a + n:
                        out.append((doc % buckets, doc, run, a + n - run, None))
                if len(first) > HELD_STRINGS:
                    yield from firsts()
            if out:
                yield packed(out)
    yield from firsts()


def partial_repeats(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Runs of strings (doc, start, size) of ``suspects`` that start earlier in another one."""
    size = suspects.agg(F.sum(F.col("size") + LENGTH)).first()[0] or 0
    buckets = max(1, size // MERGE_BYTES, docs.sparkSession.sparkContext.defaultParallelism)
    wanted = suspects.groupBy("doc").agg(
        F.collect_list(F.struct("start", "size", "anchor", "common")).alias("places"))

    def compare(table: pa.Table) -> pa.Table:
        gone = table.filter(pc.is_null(table["bytes"])).select(["doc", "start", "size"])
        table = table.filter(pc.is_valid(table["bytes"]))
        if not len(table):
            return gone
        docs, starts, sizes = (table[c].to_numpy() for c in ("doc", "start", "size"))
        order = np.lexsort((starts, docs))
        again = (np.diff(docs[order], prepend=docs[order[0]] - 1) == 0) & (
            np.diff(starts[order], prepend=-1) == 0)
        order = order[~again]
        texts = table["bytes"].take(pa.array(order)).to_pylist()
        text, offset = repeated_starts(texts, sizes[order])
        place = starts[order][text] + offset
        heads = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(place, prepend=-9) != 1))
        return pa.concat_tables([gone, pa.table({
            "doc": docs[order][text[heads]], "start": place[heads],
            "size": np.diff(np.append(heads, len(text)))})])

    return (wanted.join(docs.select("doc_id", F.col("text").cast("binary").alias("text")),
                        F.col("doc") == F.col("doc_id")).select("doc", "text", "places")
            .mapInArrow(lambda batches: cut(batches, buckets),
                        "bucket int, doc long, start long, size long, bytes binary")
            .groupBy("bucket").applyInArrow(compare, "doc long, start long, size long"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with spans and kept: the removed byte ranges and the bytes that stay.

    A byte is removed if a string of LENGTH bytes that covers it also starts
    earlier: in a document with a smaller doc_id, or further up in the same one.
    Strings are judged on the input and do not cross documents.  spans lists
    maximal ranges [start, end) in order; kept is binary, as a cut may divide a
    character.  Null texts count as empty.  Rows that share a doc_id are one
    document, and rows without one are left whole.  Input columns with the added
    names are replaced.
    """
    docs = docs.drop("spans", "kept")
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = stored(find_fragments(texts, max(16, size // BUCKET_BYTES)), "fragments")
    partial = partial_repeats(texts, found.where("anchor is not null"))
    runs = (found.where("anchor is null").select("doc", "start", "size").unionByName(partial)
            .groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("_runs")))
    joined = docs.join(runs, F.col("doc_id") == F.col("doc"), "left").select(*docs.columns, "_runs")
    text = docs.columns.index("text")

    def apply(batches):
        for batch in batches:
            for i in range(0, len(batch), 256):
                part, spans, kept = batch.slice(i, 256), [], []
                for value, own in zip(part.column(text).to_pylist(), part.column("_runs"),
                                      strict=True):
                    value = (value or "").encode()
                    if not own.is_valid:
                        spans.append([])
                        kept.append(value)
                        continue
                    starts, sizes = (own.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(starts)
                    starts = starts[order]
                    ends = np.maximum.accumulate(starts + sizes[order] + LENGTH - 1)
                    head = np.concatenate([[True], starts[1:] > ends[:-1]])
                    pairs = list(zip(starts[head].tolist(),
                                     ends[np.append(head[1:], True)].tolist(), strict=True))
                    spans.append([{"start": a, "end": b} for a, b in pairs])
                    cuts = [0, *(x for pair in pairs for x in pair), len(value)]
                    kept.append(b"".join(value[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(spans, pa.list_(pa.struct(
                        [("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], [*part.schema.names[:-1], "spans", "kept"])

    schema = docs.limit(0).select("*", F.lit(None).cast("array<struct<start:long,end:long>>")
                                  .alias("spans"), F.lit(None).cast("binary").alias("kept")).schema
    return joined.mapInArrow(apply, schema)


def documents_without_repeats(spark, data_dir):
    """Per document, how much repeats earlier text, and a digest of the rest."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

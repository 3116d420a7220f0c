"""Exact Jaccard self-join of documents over their word n-grams.

Two sets that are similar enough differ in few shingles, fewer than the parts
into which the hash range is cut, so at least one part is the same in both.
Sets with enough equal parts form families, and only families are compared.
A family too large for one task is first compared with one of its members.  All
that are similar to it need no comparison with each other.

Inside a family an inverted index lists the sets of each shingle in blocks by
set size, and blocks of sizes that cannot match are skipped.  The overlaps of a
set are derived from those of a very similar set by visiting only the shingles
in which the two differ.
"""

from __future__ import annotations

import math
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import components
from ..operators.joins import attach
from ..operators.lexicon import broadcast_if_small
from .tables import read_corpus, stored
from .words import mix, shingles, utf8_slices, word_hashes

TASK_SHINGLES = 1_000_000
SIZE_BLOCKS = 8
COMMON = 8
BATCH_BYTES = 1 << 23
PIVOTS = 10


def _top(size: int, percent: int) -> tuple[int, int]:
    """Number of a set size's band and the band's largest size."""
    band, top = 0, 1
    while top < size:
        band, top = band + 1, max(top + 1, top * 100 // percent)
    return band, top


@lru_cache(maxsize=100_000)
def _bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, parts, spare parts) for every band that may hold a partner of a set.

    A pair meets in the band of its larger set.  Sets up to ``top`` shingles
    that match differ in at most ``differ`` shingles; spare parts make up for
    parts that are empty or too common to be compared.
    """
    out = []
    for band in range(_top(size, percent)[0], _top(size * 100 // percent, percent)[0] + 1):
        top = 1
        for _ in range(band):
            top = max(top + 1, top * 100 // percent)
        differ = math.floor(2 * top * (100 - percent) / (100 + percent))
        spare = 2 + differ // 8 if differ else 0
        out.append((band, differ + 1 + spare, spare))
    return out


@lru_cache(maxsize=4096)
def _edges(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def part_prints(shingle_set: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the parts of a sorted set for each band it may match in, and schemes.

    A scheme is 1024 times the band plus the number of parts that the set can
    still do without.  Empty parts are left out while there are spare ones.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingle_set), dtype=np.uint64)])
    out, schemes = [], []
    for band, parts, spare in _bands(len(shingle_set), percent):
        cuts = np.concatenate([[0], np.searchsorted(shingle_set, _edges(parts)),
                               [len(shingle_set)]])
        full = np.diff(cuts) > 0
        left = min(spare - parts + int(full.sum()), 1023)
        prints = mix(np.diff(sums[cuts]) + mix(
            np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        out.append(prints[full] if left >= 0 else prints)
        schemes.append(np.full(len(out[-1]), band * 1024 + max(left, 0), np.int32))
    return np.concatenate(out), np.concatenate(schemes)


def matching(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """All pairs of positions whose sets have a similarity of ``percent`` or more.

    After a set comes the unseen one most similar to it, so that its overlaps
    can be derived from those just counted.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    _, tokens, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True,
                                  return_counts=True)
    # A shingle of one set only is in no overlap, so it needs no list.
    shared = counts > 1
    numbers = np.cumsum(shared, dtype=np.int32) - np.int32(1)
    listed = shared[tokens]
    cuts = np.concatenate([[0], np.cumsum(listed)])[np.cumsum(sizes)[:-1]]
    tokens = numbers[tokens[listed]]
    owners = np.repeat(np.arange(len(order), dtype=np.int32), sizes)[listed]
    mine = np.split(tokens, cuts)
    width = -(-len(order) // SIZE_BLOCKS)
    lists = owners[np.argsort(tokens, kind="stable")]
    heads = np.zeros(int(shared.sum()) * SIZE_BLOCKS + 1, np.int32)
    np.add.at(heads, tokens * SIZE_BLOCKS + owners // width + 1, 1)
    np.cumsum(heads, out=heads)

    def visit(which: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the given shingles each set has, reading size blocks low to high."""
        starts, ends = heads[which * SIZE_BLOCKS + low], heads[which * SIZE_BLOCKS + high + 1]
        lengths = ends - starts
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(lists[places], minlength=len(order))

    pairs, unseen = [], set(range(len(order)))
    while unseen:
        x, last = min(unseen), None
        while x is not None:
            unseen.discard(x)
            n = sizes[x]
            window = (int(np.searchsorted(sizes, -(-n * percent // 100))) // width,
                      (int(np.searchsorted(sizes, n * 100 // percent, "right")) - 1) // width)
            if last and last[1] == window:
                alike = mine[last[0]]
                common = (common + visit(np.setdiff1d(mine[x], alike, True), *window)
                          - visit(np.setdiff1d(alike, mine[x], True), *window))
            else:
                common = visit(mine[x], *window)
            similar = np.flatnonzero(100 * common >= percent * (sizes + n - common)).tolist()
            pairs += [(order[x], order[y]) for y in similar if y > x]
            last = x, window
            x = max((y for y in similar if y in unseen), key=common.__getitem__, default=None)
    return pairs


def shingle_sets(texts, width: int) -> list[np.ndarray]:
    """The sorted shingle hashes of every text of an Arrow column."""
    return [x for _, data, bounds in utf8_slices(texts)
            for x in shingles(*word_hashes(data, bounds, fold=True), width)]


def spanning(pairs: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """Of the pairs, only those that join two groups of the ``n`` sets not yet joined."""
    above, kept = list(range(n)), []

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    for a, b in pairs:
        one, other = top(a), top(b)
        if one != other:
            above[one] = other
            kept.append((a, b))
    return kept


def _set_hash(shingle_set: np.ndarray) -> int:
    return int(mix(shingle_set).sum(dtype=np.uint64)) if len(shingle_set) else 0


def set_hashes(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles and node, the hash of its shingle set."""
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column(1), width)
            nodes = np.array([_set_hash(x) for x in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(nodes.view(np.int64))], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long")


def texts_by_set(docs: DataFrame, width: int) -> DataFrame:
    """One text for each node, the hash of its shingle set."""
    def run(batches):
        for batch in batches:
            nodes = np.array([_set_hash(x) for x in shingle_sets(batch.column(0), width)], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column(0)],
                                             ["node", "text"])

    return docs.select("text").mapInArrow(run, "node long, text string").dropDuplicates(["node"])


def shared_parts(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that connect every two sets with enough equal parts to match.

    The second result says how many common parts a set has (a, scheme, held).

    A matching pair shares more parts than a set has to spare.  Parts that few
    sets have, COMMON at most, are counted for each two of these sets, and only
    sets with enough of them are linked.  What they lack may be common parts, such
    as those inside a passage of many documents.  Only a set with more common
    parts than it can spare is linked by these too, and not with each of the others
    but with one of them; so it is in a large group of near copies.
    """
    def run(batches):
        for batch in batches:
            for row, _, bounds in utf8_slices(batch.column(0), BATCH_BYTES):
                found = {_set_hash(x): x for x in shingle_sets(
                    batch.column(0).slice(row, len(bounds) - 1), width) if len(x)}
                if found:
                    prints, schemes = zip(*(part_prints(x, percent) for x in found.values()),
                                          strict=True)
                    nodes = np.repeat(np.array(list(found), np.uint64), list(map(len, prints)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(prints).view(np.int64)),
                         pa.array(nodes.view(np.int64)), pa.array(np.concatenate(schemes))],
                        ["part", "a", "scheme"])

    parts = docs.select("text").mapInArrow(run, "part long, a long, scheme int")
    same = Window.partitionBy("part")
    shared = stored(parts.withColumn("n", F.count("a").over(same)).withColumn(
        "first", F.min("a").over(same)).withColumn("last", F.max("a").over(same))
        .where("first <> last").drop("first", "last"), "shared_parts")
    common = shared.where(F.col("n") > COMMON)
    held = stored(common.groupBy("a", "scheme").agg(F.count("part").alias("held")), "common_parts")

    spare = F.col("scheme") % 1024
    kept = common.join(held.where(F.col("held") > spare), ["a", "scheme"], "left_semi").withColumn(
        "b", F.min("a").over(same)).where("a <> b").select("a", "b").distinct()
    rare = (shared.where(F.col("n") <= COMMON).join(held, ["a", "scheme"], "left")
            .groupBy("part").agg(F.collect_set(F.struct(
                "a", spare.alias("spare"), F.coalesce("held", F.lit(0)).alias("held"))).alias("sets")))
    pairs = rare.select(F.explode(F.flatten(F.transform("sets", lambda x, i: F.transform(
        F.slice("sets", i + 2, F.size("sets")), lambda y: F.struct(
            F.least(x["a"], y["a"]).alias("a"), F.greatest(x["a"], y["a"]).alias("b"),
            (F.greatest(x["spare"], y["spare"]) - F.least(x["held"], y["held"])).alias("over")))
    ))).alias("pair")).groupBy("pair").agg(F.count("pair").alias("n"))
    return pairs.where(F.col("n") > F.greatest(F.col("pair.over"), F.lit(0))).select(
        "pair.a", "pair.b").unionByName(kept), held


def comparisons(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (family, node, n_shingles, ...) with task, once for each comparison it is in.

    A family of up to TASK_SHINGLES shingles is one task.  A larger one is cut by
    size band, as sets match only within a band or with the next, and a large
    band by hash into blocks that are compared block against block.
    """
    total = Window.partitionBy("family")
    step = math.log(100 / percent) + 1e-9
    counted = (members.groupBy("family", F.floor(F.log("n_shingles") / step).cast("int")
                               .alias("band")).agg(F.sum("n_shingles").alias("size"))
               .withColumn("whole", F.sum("size").over(total) <= TASK_SHINGLES))
    plans = counted.groupBy("family").agg(
        F.first("whole").alias("whole"), F.map_from_entries(F.collect_list(F.struct(
            "band", F.ceil(F.col("size") / TASK_SHINGLES).cast("int")))).alias("blocks"))
    band = F.when(F.col("whole"), F.lit(0)).otherwise(
        F.floor(F.log("n_shingles") / step).cast("int"))

    def against(lower: Column, upper: Column, other: Column, name) -> Column:
        blocks = F.coalesce(F.col("blocks")[other], F.lit(0))
        return F.when(F.col("whole") | (blocks == 0), F.array().cast("array<string>")).otherwise(
            F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda j: F.concat_ws("-", lower, upper, *name(j))))

    own = F.col("_own")
    here = F.col("_band")
    tasks = F.concat(
        F.when(F.col("whole"), F.array(F.lit("all"))).otherwise(F.array().cast("array<string>")),
        against(here, here, here, lambda j: (F.least(own, j), F.greatest(own, j))),
        against(here, here + 1, here + 1, lambda j: (own, j)),
        against(here - 1, here, here - 1, lambda j: (j, own)))
    return (members.join(plans, "family").withColumn("_band", band)
            .withColumn("_own", F.pmod(F.xxhash64("node"), F.coalesce(
                F.col("blocks")[here], F.lit(1))).cast("int"))
            .select(*members.columns, F.explode(tasks).alias("task")))


def _from_pivot(width: int, percent: int):
    """A task that gives the Jaccard distance of its sets from the one marked as pivot."""
    def run(table: pa.Table) -> pa.Table:
        sets, marks = shingle_sets(table["text"], width), table["pivot"].to_pylist()
        pivot = sets[marks.index(True)]
        rows = np.flatnonzero(~np.array(marks, bool))
        both = np.array([len(np.intersect1d(sets[i], pivot, True)) for i in rows], np.int64)
        either = np.array([len(sets[i]) for i in rows], np.int64) + len(pivot) - both
        return pa.table({
            "family": table["family"].take(rows), "node": table["node"].take(rows),
            "b": pa.array([table["node"][marks.index(True)].as_py()] * len(rows), pa.int64()),
            "distance": 1 - both / np.maximum(either, 1),
            "similar": 100 * both >= percent * either})

    return run


def around_pivots(members: DataFrame, width: int, percent: int
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare every family in ``members`` with one of its sets, the pivot.

    Returns the links of the sets similar to it, the comparisons that are left
    between these and the others, and the other members, still to be compared with
    each other.  As the Jaccard distance is a metric, a set can only match others
    whose distance from the pivot differs from its own by no more than that of a
    match.  So most sets near the pivot, and most far ones, need no comparison.
    """
    reach = 1 - percent / 100 + 1e-9
    families = stored(members.groupBy("family").agg(
        F.count("node").alias("n"), F.max_by("node", F.struct("held", "node")).alias("pivot_node"),
        F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("blocks")), "pivots")
    rows = attach(members, families, ["family"], "n").select(
        "family", "node", "text", "blocks", (F.col("node") == F.col("pivot_node")).alias("pivot"))
    pivots = rows.where("pivot").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = rows.withColumn("block", _block("blocks")).withColumn("pivot", F.lit(False))
    found = stored(dealt.unionByName(pivots).groupBy("family", "block").applyInArrow(
        _from_pivot(width, percent), "family long, node long, b long, distance double, "
        "similar boolean"), "from_pivot")

    nearest = stored(found.groupBy("family").agg(
        F.count("node").alias("n"), F.min(F.when(~F.col("similar"), F.col("distance")))
        .alias("nearest")), "nearest")
    facing = attach(found, nearest, ["family"], "n").where(
        F.when(F.col("similar"), F.col("distance") >= F.col("nearest") - reach)
        .otherwise(F.col("distance") <= 2 * reach)).select("node", "similar")
    facing = stored(members.select("family", "node", "n_shingles").join(facing, "node"), "facing")
    near, far = (F.ceil(2 * F.sum(F.when(F.col("similar") == side, F.col("n_shingles")))
                        / TASK_SHINGLES).cast("int") for side in (True, False))
    blocks = stored(facing.groupBy("family").agg(
        F.count("node").alias("n"), near.alias("near"), far.alias("far")), "blocks")
    own = F.when(F.col("similar"), _block("near")).otherwise(_block("far"))
    others = F.when(F.col("similar"), F.col("far")).otherwise(F.col("near"))
    tasks = (attach(facing, blocks, ["family"], "n").where("near > 0 and far > 0")
             .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .select("family", "node", F.when(F.col("similar"), F.concat_ws("-", own, "other"))
                     .otherwise(F.concat_ws("-", "other", own)).alias("task")))
    return (found.where("similar").select(F.col("node").alias("a"), "b"),
            tasks.join(members.select("node", "text"), "node"),
            members.join(found.where("not similar").select("node"), "node", "left_semi"))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def similar_sets(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each family.

    ``members`` (family, node, n_shingles, held, text) is a stored table.  Families
    of more than one task are reduced around up to PIVOTS pivots, one after the
    other.  What is left of them is compared block against block, so every similar
    pair is found or connected otherwise.  A task only returns the links that join
    sets not joined before.
    """
    def compare(table: pa.Table) -> pa.Table:
        nodes, sets = table["node"].to_numpy(), shingle_sets(table["text"], width)
        pairs = np.array(spanning(matching(sets, percent), len(sets)), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    def compared(tasks: DataFrame) -> DataFrame:
        return tasks.select("family", "task", "node", "text").groupBy("family", "task").applyInArrow(
            compare, "a long, b long")

    def large(rows: DataFrame) -> DataFrame:
        return rows.groupBy("family").agg(F.sum("n_shingles").alias("size")).where(
            F.col("size") > TASK_SHINGLES).select("family")

    found, rest = [], stored(large(members), "large")
    if not rest.isEmpty():
        small, left = members.join(rest, "family", "left_anti"), members.join(rest, "family", "left_semi")
        for _ in range(PIVOTS):
            links, tasks, others = around_pivots(stored(left, "large"), width, percent)
            found += [links, compared(tasks)]
            left = stored(others, "others")
            rest = stored(large(left), "large")
            small = small.unionByName(left.join(rest, "family", "left_anti"))
            left = left.join(rest, "family", "left_semi")
            if rest.isEmpty():
                break
        members = small.unionByName(left)
    return reduce(DataFrame.unionByName, found, compared(comparisons(members, percent)))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for every row of ``docs``.

    A document's set holds the distinct runs of ``width`` lower-cased words, or
    its whole word sequence if it is shorter.  Documents are linked when the
    Jaccard similarity of their sets is at least ``percent`` / 100; component_id
    is the least doc_id that can be reached by links.  Null and empty texts
    have no shingles and no links.  Rows with equal texts are always linked.
    """
    sets = stored(set_hashes(docs, width), "sets")
    links, common = shared_parts(docs, width, percent)
    families = components(links).join(common.groupBy(F.col("a").alias("node")).agg(
        F.max("held").alias("held")), "node", "left")
    # A list of the few texts that may have copies, so that not all texts need a shuffle.
    speakers = stored(
        sets.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
        .join(families, "node")
        .select("doc_id", "node", "n_shingles", "held", F.col("component").alias("family")),
        "speakers")
    # Sets that only rows without doc_id have are found by their hash.
    unnamed = speakers.where("doc_id is null").join(
        texts_by_set(docs.where("doc_id is null"), width), "node")
    named = broadcast_if_small(speakers).join(docs.select("doc_id", "text"), "doc_id")
    members = stored(named.unionByName(unnamed).dropDuplicates(["node"]), "members")
    found = components(similar_sets(members, width, percent))
    grouped = stored(sets.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("_group")), "grouped")
    least = stored(grouped.groupBy("_group").agg(
        F.min("doc_id").alias("_least"), F.count("_group").alias("n")), "least")
    return attach(grouped, least, ["_group"], "n").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("_least", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def document_near_copies(spark, data_dir):
    """Near-copy groups over three-word shingles with a similarity of at least 0.9."""
    return near_copies(read_corpus(spark, data_dir, "documents"), 3, 90)


def drop_near_copies(spark, docs, data_dir):
    """One document of each near-copy group: the one with the least doc_id."""
    groups = stored(near_copies(docs).where("doc_id <> component_id").select("doc_id"), "dropped")
    return docs.join(broadcast_if_small(groups), "doc_id", "left_anti").select(*docs.columns)

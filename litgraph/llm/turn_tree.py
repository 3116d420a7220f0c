"""The prefix tree of a set of conversations, with totals for every subtree.

A node stands for the conversations that begin with the same turns.  Its totals
show what sharing those turns saves when conversations are stored or computed
as a tree: how many conversations pass it, how many ways they end, and the bytes
that need not be repeated.

Totals are summed in bands of ``BAND`` levels.  Each node adds its own values to
its ancestors inside its band only, so no node is copied more than ``BAND``
times.  The tops of the bands then form a tree that is ``BAND`` times lower and is
summed in the same way, and finished totals of the tops are added to the nodes
of the band above.  A tree of height h so takes about 2 log(h) / log(BAND) steps.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import attach
from .tables import stored

BAND = 16
ID_BYTES = 16
ID_BLOCK = 16
TOTALS = ["n_leaves", "saved_tokens"]


def _id_chain(digests: list[bytes]) -> list[bytes]:
    """Ids of the nodes that a conversation passes, from the root down."""
    ids = [bytes(ID_BYTES)]
    for digest in digests:
        ids.append(hashlib.md5(ids[-1] + digest).digest())
    return ids


def _ancestors(ids: list[bytes], depth: int, heights: int) -> tuple[list[bytes], list[bytes]]:
    """Where the node at ``depth`` adds its totals, for every height of bands that it tops.

    The first list has its ancestors inside the band, itself included, the second
    those in the band above.  Each item holds the ids side by side.
    """
    inside, above, step = [], [], 1
    for height in range(heights):
        if depth % step:
            break
        band = depth - depth % (step * BAND)
        inside.append(b"".join(ids[band:depth + 1:step]))
        above.append(b"".join(ids[depth - step:depth:step // BAND]) if height and depth else b"")
        step *= BAND
    return inside, above


def _passes(heights: int):
    """A task that lists, for each conversation, every node that it passes."""
    def run(batches):
        for batch in batches:
            rows = {name: [] for name in ("id", "parent", "conv_id", "depth", "bytes", "inside",
                                          "above")}
            for conv, turns in zip(batch.column("conv_id").to_pylist(),
                                   batch.column("turns").to_pylist(), strict=True):
                ids = _id_chain([turn["digest"] for turn in turns])
                for depth, node in enumerate(ids):
                    inside, above = _ancestors(ids, depth, heights)
                    for name, value in zip(rows, (
                            node, ids[depth - 1] if depth else None, conv, depth,
                            turns[depth - 1]["bytes"] if depth else 0, inside, above), strict=True):
                        rows[name].append(value)
                    if len(rows["id"]) >= 1 << 14:
                        yield _batch(rows)
                        rows = {name: [] for name in rows}
            yield _batch(rows)

    return run


def _batch(rows: dict[str, list]) -> pa.RecordBatch:
    kinds = {"id": pa.binary(), "parent": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(),
             "bytes": pa.int64(), "inside": pa.list_(pa.binary()), "above": pa.list_(pa.binary())}
    return pa.RecordBatch.from_arrays([pa.array(rows[n], kinds[n]) for n in rows], list(rows))


def _last_nodes(batches):
    """The node at which each conversation ends."""
    for batch in batches:
        ends = [_id_chain([turn["digest"] for turn in turns])[-1]
                for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary()), batch.column("conv_id")],
                                         ["id", "conv_id"])


def _hash_lists(batches):
    """One hash for each node over its pieces of text, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        yield _hashes(done)
    if digest:
        yield _hashes([(node, digest.hexdigest())])


def _hashes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()),
                                       pa.array([x[1] for x in done], pa.string())],
                                      ["id", "ends_sha256"])


def ended_here(conversations: DataFrame) -> DataFrame:
    """Per node, the hash of the ids of the conversations that end there, in order.

    The ids of a node are joined in blocks first, so a node at which very many
    conversations end is one short row a block when its hash is taken.
    """
    block = F.shiftright("conv_id", ID_BLOCK)
    pieces = (conversations.mapInArrow(_last_nodes, "id binary, conv_id long")
              .groupBy("id", block.alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
                   .alias("text")))
    return (pieces.repartition("id").sortWithinPartitions("id", "block").select("id", "text")
            .mapInArrow(_hash_lists, "id binary, ends_sha256 string"))


def _added(values: DataFrame, targets: str) -> DataFrame:
    """Add the totals of each row to every node whose id is in the column ``targets``."""
    count = F.octet_length(targets) / ID_BYTES
    ids = F.transform(F.sequence(F.lit(1), count.cast("int")), lambda i: F.substring(
        F.col(targets), (i - 1) * ID_BYTES + 1, F.lit(ID_BYTES)))
    return (values.where(F.octet_length(targets) > 0).select(F.explode(ids).alias("id"), *TOTALS)
            .groupBy("id").agg(*(F.sum(c).alias(c) for c in TOTALS)))


def subtree_totals(nodes: DataFrame, heights: int) -> DataFrame:
    """Columns id, n_leaves and saved_tokens, summed over the subtree of every node.

    ``nodes`` has each node's own values and the ids from ``_ancestors``.
    """
    def tops(height: int) -> DataFrame:
        return nodes.where(F.size("inside") > height).select(
            "id", F.col("inside")[height].alias("inside"), F.col("above")[height].alias("above"))

    sums = [stored(_added(nodes.withColumn("inside", F.col("inside")[0]), "inside"), "band_totals")]
    for height in range(1, heights):
        sums.append(stored(_added(sums[-1].join(tops(height), "id"), "inside"), "band_totals"))
    done = sums.pop()
    for height in range(heights - 1, 0, -1):
        below = _added(done.join(tops(height), "id"), "above")
        done = stored(sums.pop().unionByName(below).groupBy("id").agg(
            *(F.sum(c).alias(c) for c in TOTALS)), "subtree_totals")
    return done


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may
    name further conversations, which have no turns.  A conversation is ordered
    by turn, null first, and equal numbers by content.  Null roles and texts are
    empty ones; a row without conv_id belongs to no conversation and is left out.
    Repeated rows are turns like any other.  Without conversations there are no nodes.

    Columns: conv_id, the least one that passes the node; depth, the number of
    turns; parent_conv_id, conv_id of the parent (null for the root, which all
    conversations pass); n_convs, conversations that pass; n_children; n_leaves,
    childless nodes in the subtree; saved_tokens, the sum over the subtree of
    (n_convs - 1) times the bytes of the node's last text; ends_sha256, the hash of
    the ordered, comma-joined ids of the conversations that end at the node.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
                      .cast("binary"))).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"),
                                                     turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = stored(rows.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["digest"], t["bytes"]))
        .alias("turns")), "conversations")
    longest = whole.agg(F.max(F.size("turns"))).first()[0] or 0
    heights = 1
    while BAND ** heights <= longest:
        heights += 1

    passed = whole.mapInArrow(_passes(heights), (
        "id binary, parent binary, conv_id long, depth long, bytes long, "
        "inside array<binary>, above array<binary>"))
    nodes = stored(passed.groupBy("id").agg(
        F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *(F.first(c).alias(c) for c in ("parent", "depth", "bytes", "inside", "above"))), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count("id").alias("n_children"))
    nodes = stored(nodes.join(children, "id", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}), "nodes")
    facts = nodes.select("id", "conv_id", "depth", "parent", "n_convs", "n_children")
    parents = nodes.where("n_children > 0").select(
        F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    return (attach(facts, parents.withColumnRenamed("n_children", "n"), ["parent"], "n")
            .join(subtree_totals(nodes, heights), "id").join(ended_here(whole), "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
                    .alias("ends_sha256")))

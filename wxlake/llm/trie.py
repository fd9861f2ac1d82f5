"""The tree of shared conversation beginnings, and what sharing them saves.

Conversations that begin with the same turns need those turns computed only
once, for instance as a cached prompt.  Every distinct beginning is a node,
known by a digest that is chained from turn to turn.  Equal beginnings meet in
one aggregation; afterwards the tree is cut into subtrees of a bounded number
of conversations.  A task gives the nodes of its subtrees slots in a minimal
perfect hash table, puts their counts in flat arrays, and adds them up from
the deepest level to the top.  The few nodes above the cuts follow last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.node_table import NodeTable
from wxlake.llm.storage import stage
from wxlake.plans.sizing import broadcast_if_small

#: Beginnings of more conversations than this lie above the cuts.
SUBTREE_CONVERSATIONS = 1024
#: The nodes above the cuts number at most this many on each level.
TOP_WIDTH = 1 << 16
#: Turns whose nodes are given to one task at a time, roughly.
SHARD_TURNS = 1 << 14
#: Conversation ids joined into one piece of text.
IDS_IN_PIECE = 1 << 14
MAX_BROADCAST_NODES = 1_000_000

#: The digest of no turns, and what stands for the node above it.
ROOT, NO_NODE = bytes(16), b"\xff" * 16
PREFIXES = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary())]
    + [("n_bytes", pa.int64()), ("ends", pa.bool_())]
)
PREFIXES_DDL = "conv_id long, depth long, node binary, parent binary, n_bytes long, ends boolean"
SUMS = ("n_children", "n_leaves", "saved_tokens")
SUMS_DDL = (
    "node binary, parent binary, conv_id long, depth long, n_convs long, "
    "parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
)


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every turn: the beginning that it completes.

    The turns arrive in order, one conversation after another; a row is held
    back until the next one shows whether its conversation goes on.
    """
    last: tuple | None = None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            goes_on = last is not None and last[0] == conv_id
            if last is not None:
                rows.append((*last, not goes_on))
            depth, parent = (last[1] + 1, last[2]) if goes_on else (1, ROOT)
            turn = b"%s%d:%s%s" % (parent, len(role), role, text)
            last = conv_id, depth, hashlib.blake2b(turn, digest_size=16).digest(), parent, len(text)
        yield _record_batch(rows, PREFIXES)
    if last is not None:
        yield _record_batch([(*last, True)], PREFIXES)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _halves(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)


def add_up(nodes: pa.Table) -> pa.Table:
    """What lies below each of ``nodes``, which hold whole subtrees.

    ``children``, ``leaves`` and ``saved`` are sums over the children that are
    not among ``nodes``, added up before.
    """
    own = _halves(nodes.column("node"))
    table = NodeTable(own)
    slots, parents = table.slots(own), table.slots(_halves(nodes.column("parent")))
    above = np.full(len(own), -1)
    above[slots] = parents

    def scattered(name: str) -> np.ndarray:
        values = np.zeros(len(own), np.int64)
        values[slots] = nodes.column(name).to_numpy()
        return values

    conversations, depth = scattered("conv_id"), scattered("depth")
    children, leaves, saved = scattered("children"), scattered("leaves"), scattered("saved")
    saved += (scattered("n_convs") - 1) * scattered("n_bytes")
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[level] += children[level] == 0
        inner = level[above[level] >= 0]
        for sums, amounts in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(sums, above[inner], amounts)
    sums = {
        "parent_conv_id": pa.array(conversations[above[slots]], mask=above[slots] < 0),
        **{name: pa.array(values[slots]) for name, values in zip(SUMS, (children, leaves, saved))},
    }
    given = nodes.select(["node", "parent", "conv_id", "depth", "n_convs"])
    return pa.table([*given.columns, *sums.values()], names=[*given.column_names, *sums])


def _id_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of a node and a conversation id, as long pieces of text."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [k for k in range(len(ids)) if k == 0 or nodes[k] != nodes[k - 1]] + [len(ids)]
        rows = []
        for start, end in zip(starts, starts[1:]):
            for first in range(start, end, IDS_IN_PIECE):
                own = ids[first : min(end, first + IDS_IN_PIECE)]
                rows.append((nodes[first], own[0], ",".join(map(str, own))))
        yield _record_batch(rows, pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of every node's pieces, which arrive in order."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    current, digest = None, None
    for batch in batches:
        rows = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node != current:
                if current is not None:
                    rows.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _record_batch(rows, schema)
    if current is not None:
        yield _record_batch([(current, digest.hexdigest())], schema)


def _ends(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the sorted ids of the conversations that end there."""
    pieces = (
        ends.repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(_id_pieces, "node binary, first long, ids string")
    )
    return (
        pieces.repartition("node")
        .sortWithinPartitions("node", "first")
        .mapInArrow(_id_digests, "node binary, ends_sha256 string")
    )


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, subtree_conversations: int = SUBTREE_CONVERSATIONS
) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations``, if given,
    has the ``conv_id`` of all conversations, also of those without turns.
    Turns are ordered by ``turn``, a null one first, then by role and text;
    repeated rows are repeated turns.  A null role or text counts as empty.
    Rows without ``conv_id`` take no part.  Other columns are ignored.  Without
    conversations there is no row, otherwise the root is the row of depth 0.

    ``conv_id`` (the smallest member) and ``depth`` name a node.
    ``parent_conv_id`` is null for the root.  ``n_convs`` counts the members,
    ``n_children`` the beginnings that are one turn longer, ``n_leaves`` those
    below (or the node itself) that nothing continues.  ``saved_tokens`` sums
    the UTF-8 bytes that sharing saves at the node and below it: those of the
    last text, for every member but one.  ``ends_sha256`` is the SHA-256 of the
    ids, sorted and joined by commas, of the conversations that end there.

    One task reads a conversation turn by turn, and one holds the nodes of up
    to ``subtree_conversations`` conversations or a 65,536th of all.
    """
    own = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("role", "text")],
    )
    in_order = own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    prefixes = stage(in_order.select("conv_id", "role", "text").mapInArrow(_prefixes, PREFIXES_DDL), "prefixes")
    ids = prefixes.filter("depth = 1").select("conv_id")
    turnless = ids.limit(0)
    if conversations is not None:
        known = conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        turnless = known.distinct().join(ids, "conv_id", "left_anti")
    root = stage(turnless.select(F.lit(ROOT).alias("node"), "conv_id"), "turnless-conversations")
    total, smallest = ids.union(root.select("conv_id")).agg(F.count("*"), F.min("conv_id")).first()

    same_beginning = ["node", "parent", "depth", "n_bytes"]
    nodes = prefixes.groupBy(same_beginning).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stage(nodes, "nodes")
    root_rows = [(ROOT, NO_NODE, 0, 0, smallest, total)] if total else []
    root_row = turns.sparkSession.createDataFrame(root_rows, nodes.schema)
    most = max(subtree_conversations, total // TOP_WIDTH)
    top = stage(nodes.filter(F.col("n_convs") > most).union(root_row), "top-nodes")
    top_names = broadcast_if_small(top.select("node", F.col("conv_id").alias("top_conv_id")), MAX_BROADCAST_NODES)

    # A conversation's first beginning below the cuts tells which subtree holds all later ones.
    shards = 1 + prefixes.count() // SHARD_TURNS
    cuts = prefixes.join(top_names, "node", "left_anti").groupBy("conv_id")
    cuts = cuts.agg(F.pmod(F.min_by(F.xxhash64("node"), "depth"), F.lit(shards)).alias("shard"))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    below = nodes.join(top_names, "node", "left_anti").join(cuts, "conv_id").select("*", *nothing)
    below_sums = below.groupBy("shard").applyInArrow(add_up, SUMS_DDL)
    below_sums = stage(below_sums.withColumnRenamed("parent", "name").join(top_names.withColumnRenamed("node", "name"), "name", "left"), "nodes-below")

    # The subtrees hang from the nodes above the cuts, the root among them.
    hanging = below_sums.filter("top_conv_id is not null").groupBy(F.col("name").alias("node"))
    hanging = hanging.agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    above = top.join(hanging, "node", "left").na.fill(0, ["children", "leaves", "saved"])
    above_sums = above.withColumn("shard", F.lit(0)).groupBy("shard").applyInArrow(add_up, SUMS_DDL)

    facts = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    below_sums = below_sums.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    ends = _ends(prefixes.filter("ends").select("node", "conv_id").union(root))
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return below_sums.select(facts).union(above_sums.select(facts)).join(ends, "node", "left").select(*facts[1:], digest)

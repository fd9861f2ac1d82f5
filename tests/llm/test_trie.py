"""The tree of conversation beginnings against a plain walk over all of them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from wxlake.llm import trie
from wxlake.llm.node_table import NodeTable
from wxlake.llm.trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(chats):
    """``chats`` maps a conversation to its (role, text) turns in order."""
    members, ends, rows = {}, {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [rows[child] for child in children.get(node, [])]
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(row[5] for row in below) or 1
        saved += sum(row[6] for row in below)
        rows[node] = (min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved, digest)
    return sorted(rows.values(), key=str)


def made_up_chats():
    """Conversations that branch at every depth, with copies and a long one."""
    pick, chats = random.Random(3), {}
    for conv in range(300):
        chats[conv * 7 - 70] = [("user", "ä" * pick.choice((0, 0, 1, 9))) for _ in range(pick.randrange(8))]
    chats[5001] = chats[5002] = [("user", ""), *[("bot", str(k // 2)) for k in range(120)]]
    return chats


@pytest.mark.parametrize("subtree_conversations", [1024, 20, 1])
def test_trie_equals_a_plain_walk(spark, monkeypatch, subtree_conversations):
    monkeypatch.setattr(trie, "SHARD_TURNS", 64)
    chats = made_up_chats()
    rows = [(conv, turn, *turns[turn]) for conv, turns in chats.items() for turn in range(len(turns))]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, TURNS), ids, subtree_conversations)
    assert sorted((tuple(row) for row in got.collect()), key=str) == plain_tree(chats)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "a", None), (1, 0, "a", None), (2, 3, "", "b"), (None, 0, "a", "b")]
    turns = spark.createDataFrame([(*row, 7) for row in rows], f"{TURNS}, node int")
    got = sorted((tuple(row) for row in conversation_trie(turns).collect()), key=str)
    assert got == plain_tree({1: [("", "b"), ("a", ""), ("a", "")], 2: [("", "b")]})
    assert conversation_trie(turns.limit(0)).collect() == []


def test_node_table_has_no_gaps_and_knows_strangers():
    digests = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = NodeTable(digests[:4000])
    slots = table.slots(digests)
    assert sorted(slots[:4000]) == list(range(4000)) and (slots[4000:] == -1).all()
    assert NodeTable(digests[:0]).slots(digests[:3]).tolist() == [-1, -1, -1]


def test_ids_in_many_pieces_give_one_digest(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(trie, "IDS_IN_PIECE", 3)
    rows = [(b"a", k) for k in range(-4, 9)] + [(b"b", 5)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=["node", "conv_id"]) for part in (rows[:6], rows[6:])]
    found = [row for batch in trie._id_digests(trie._id_pieces(batches)) for row in batch.to_pylist()]
    expected = {b"a": ",".join(map(str, range(-4, 9))), b"b": "5"}
    assert found == [{"node": n, "ends_sha256": hashlib.sha256(ids.encode()).hexdigest()} for n, ids in expected.items()]

"""Group near-duplicate documents by MinHash with tensored banding.

A table key needs several equal minhashes to be selective, and many tables
are needed to lose no pair.  Here keys are pairs: ``HALVES`` small hashes are
made on each of two sides, and every combination of a left and a right one is
a table.  ``HALVES`` squared tables so cost only twice ``HALVES`` small hashes.

Documents meet by their left hashes in Spark's shuffle; inside such a bucket
the right hashes complete the table keys.  Every pair that shares a table key
is confirmed on the full shingle sets, unless both documents are already
linked through others.  Equal sets are merged beforehand.  In a crowded bucket
documents are first compared with a few leaders only; those that this leaves
unconnected are then compared with all others, in tiles of a fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.graph import connected_components
from wxlake.llm.storage import stage
from wxlake.llm.words import scramble, shingles

#: Small hashes on each side, and minhashes in each.  A pair at similarity s
#: shares no table with a chance of about 2 * (1 - s ** 2) ** 10: 0.007 % at 0.8.
HALVES, WIDTH = 10, 2
#: Documents in one tile of a bucket; more make it crowded.
TILE = 192

#: One odd multiplier per minhash; the shingle hashes are already well mixed.
_FACTORS = scramble(np.arange(1, 2 * HALVES * WIDTH + 1, dtype=np.uint64)) | np.uint64(1)
SIGNATURE_DDL = "doc long, n_shingles long, set_key binary, left array<long>, right array<long>"
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def small_hashes(sets: np.ndarray) -> np.ndarray:
    """The left, then the right small hashes of a non-empty shingle set."""
    blocks = (sets[start : start + 4096] for start in range(0, len(sets), 4096))
    lowest = np.minimum.reduce([np.multiply.outer(_FACTORS, block).min(axis=1) for block in blocks])
    pairs = lowest.reshape(2 * HALVES, WIDTH)
    return scramble(pairs[:, 0] + scramble(pairs[:, 1])).view(np.int64)


def _signatures(shingle_words: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                own = shingles(text, shingle_words)
                halves = small_hashes(own) if len(own) else np.empty(0, np.int64)
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None
                out.append((doc, len(own), digest, halves[:HALVES].tolist(), halves[HALVES:].tolist()))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["doc", "n_shingles", "set_key", "left", "right"]
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return rows


def _find(parents: list[int], k: int) -> int:
    while parents[k] != k:
        parents[k] = k = parents[parents[k]]
    return k


def _alike(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share ``percent`` per cent of their union."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _links(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table([pa.array([x[side] for x in found], pa.int64()) for side in (0, 1)], schema=LINKS)


def _confirmed_links(shingle_words: int, percent: int):
    """Links between the seeking documents of a group and all of its documents:
    enough to connect all documents that their linked pairs connect."""

    def links(group: pa.Table) -> pa.Table:
        docs = group.column("doc").to_numpy()
        order = np.argsort(docs, kind="stable")
        docs, group = docs[order], group.take(pa.array(order))
        halves = [np.array(group.column(side).to_pylist(), np.int64) for side in ("left", "right")]
        sizes, turn = group.column("n_shingles").to_numpy(), group.column("turn")[0].as_py()
        seeks = group.column("seeks").to_numpy()
        texts, sets = group.column("text"), {}
        # What is already connected needs no further link.
        components = group.column("component").to_numpy()
        first = dict(zip(components[::-1].tolist(), range(len(docs) - 1, -1, -1)))
        parents, found = [first[x] for x in components.tolist()], []

        def full_set(k: int) -> np.ndarray:
            if k not in sets:
                sets[k] = shingles(texts[k].as_py(), shingle_words)
            return sets[k]

        for k in range(len(docs) - 1):
            rest = slice(k + 1, None)
            met = (halves[1][rest] == halves[1][k]).any(axis=1)
            # A pair belongs to the first left hash that it shares.
            met &= ~(halves[0][rest, :turn] == halves[0][k, :turn]).any(axis=1)
            met &= 100 * np.minimum(sizes[rest], sizes[k]) >= percent * np.maximum(sizes[rest], sizes[k])
            if not seeks[k]:
                met &= seeks[rest]
            for other in np.flatnonzero(met) + k + 1:
                a, b = _find(parents, k), _find(parents, int(other))
                if a != b and _alike(full_set(k), full_set(int(other)), percent):
                    parents[max(a, b)] = min(a, b)
                    found.append((docs[k], docs[other]))
        return _links(found)

    return links


def _links_to_leader(shingle_words: int, percent: int):
    """Links between a leader and the other documents of its group."""

    def links(group: pa.Table) -> pa.Table:
        docs, leader = group.column("doc").to_pylist(), group.column("leader")[0].as_py()
        texts = group.column("text")
        own = shingles(texts[docs.index(leader)].as_py(), shingle_words)
        others = ((doc, shingles(text.as_py(), shingle_words)) for doc, text in zip(docs, texts) if doc != leader)
        return _links([(leader, doc) for doc, other in others if _alike(own, other, percent)])

    return links


def _with_outsiders(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Members of buckets with their ``component`` and whether they are outsiders:
    not in the component that most members of the bucket are in."""
    if components is None:
        return members.withColumn("component", F.col("doc")).withColumn("outsider", F.lit(True))
    known = members.join(components.withColumnRenamed("node", "doc"), "doc", "left")
    known = known.withColumn("component", F.coalesce("component", "doc"))
    shares = known.groupBy("turn", "half", "component").agg(F.count("*").alias("share"))
    most = shares.groupBy("turn", "half").agg(F.max_by("component", "share").alias("most"))
    return known.join(most, ["turn", "half"]).withColumn("outsider", F.col("component") != F.col("most")).drop("most")


def _follow_leaders(
    members: DataFrame, copies: DataFrame, texts: DataFrame, shingle_words: int, percent: int, tile: int
) -> tuple[list[DataFrame], DataFrame]:
    """Links that connect most documents of crowded buckets in a few rounds, and
    the members with those still outside.

    In every round a bucket's outsider with the most bucket mates leads, on ties
    the one with the most exact copies: its hashes are the commonest, so it is
    near the middle of its group.  All members not yet connected to it are
    compared with it and with nothing else.  Rounds go on while each at least
    halves the outsiders.
    """
    mates = members.groupBy("doc").agg(F.sum("members").alias("mates")).join(copies, "doc")
    mates = stage(mates.select("doc", F.struct("mates", "copies", (-F.col("doc")).alias("last")).alias("rank")), "ranks")
    found, components, before = [], None, None
    while True:
        known = stage(_with_outsiders(members, components), "crowded-buckets")
        outsiders = known.filter("outsider").count()
        if not outsiders or (before is not None and 2 * outsiders > before):
            return found, known
        before = outsiders
        leaders = known.filter("outsider").join(mates, "doc").groupBy("turn", "half")
        leaders = leaders.agg(F.max(F.struct("rank", "doc", "component")).alias("x"))
        leaders = leaders.select("turn", "half", F.col("x.doc").alias("leader"), F.col("x.component").alias("led"))
        pairs = known.join(leaders, ["turn", "half"]).filter("component <> led").select("leader", "doc").distinct()
        pairs = stage(pairs, "pairs-with-leaders")
        tiles = pairs.groupBy("leader").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
        led = pairs.join(tiles, "leader").select("leader", F.pmod(F.xxhash64("doc"), "tiles").cast("int").alias("tile"), "doc")
        leading = tiles.select("leader", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), F.col("leader").alias("doc"))
        groups = led.union(leading).join(texts, "doc").groupBy("leader", "tile")
        found.append(stage(groups.applyInArrow(_links_to_leader(shingle_words, percent), "a long, b long"), "links-to-leaders"))
        components = connected_components(reduce(DataFrame.union, found))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile: int = TILE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A
    document's set holds its distinct shingles of ``shingle_words`` words, or
    all its words as one shingle if it has fewer.  Documents are linked when
    their sets share at least ``percent`` per cent of their union; a group is
    all that links connect.  ``component_id`` is the smallest ``doc_id`` of the
    group and ``kept`` marks the document with that id.

    A null, empty or blank text has an empty set and is linked with nothing.
    Rows with the same ``doc_id`` are one document in the groups, so they share
    a component.  A row without ``doc_id`` has no component and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    signed = stage(texts.mapInArrow(_signatures(shingle_words), SIGNATURE_DDL), "signatures")

    sets = signed.filter(F.col("doc").isNotNull() & F.col("set_key").isNotNull())
    alike = sets.groupBy("set_key").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    copies = stage(sets.join(alike, "set_key"), "copies")
    different = stage(copies.filter("doc = first").dropDuplicates(["doc", "set_key"]), "different-sets")

    places = different.select("doc", F.posexplode("left").alias("turn", "half"))
    shared = places.groupBy("turn", "half").agg(F.count("*").alias("members")).filter("members > 1")
    members = stage(places.join(shared, ["turn", "half"]), "buckets")
    small = members.filter(F.col("members") <= tile).withColumn("outsider", F.lit(True)).withColumn("component", F.col("doc"))
    crowded = members.filter(F.col("members") > tile)
    columns, followed = ["doc", "turn", "half", "members", "outsider", "component"], []
    if crowded.isEmpty():
        crowded = small.limit(0)
    else:
        followed, crowded = _follow_leaders(crowded, different.select("doc", "copies"), texts, shingle_words, percent, tile)
    # Outsiders seek among all members.  Both sides are cut in tiles, so that a
    # member is sent once for every tile of outsiders, of which few are left.
    sides = small.select(columns).union(crowded.select(columns))
    outside = sides.filter("outsider").groupBy("turn", "half").agg(F.ceil(F.count("*") / tile).cast("int").alias("seekers"))
    tiles = F.ceil(F.col("members") / tile).cast("int")
    as_member = F.transform(F.sequence(F.lit(0), F.col("seekers") - 1), lambda k: F.struct(k.alias("seeker"), F.col("tile").alias("tile")))
    as_seeker = F.transform(F.sequence(F.lit(0), tiles - 1), lambda k: F.struct(F.col("own").alias("seeker"), k.alias("tile")))
    groups_of = F.when(F.col("outsider"), F.array_union(as_seeker, as_member)).otherwise(as_member)
    sent = (
        sides.join(outside, ["turn", "half"])
        .withColumn("tile", F.pmod(F.xxhash64("doc"), tiles).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("doc", F.lit(1)), "seekers").cast("int"))
        .select("doc", "turn", "half", "outsider", "component", "own", groups_of.alias("groups"))
    )
    sent = (
        sent.groupBy("doc")
        .agg(F.collect_list(F.struct("turn", "half", "outsider", "component", "own", "groups")).alias("at"))
        .join(different.select("doc", "n_shingles", "left", "right"), "doc")
        .join(texts, "doc")
        .select("doc", "n_shingles", "left", "right", "text", F.explode("at").alias("at"))
        .select("doc", "n_shingles", "left", "right", "text", "at.*")
        .withColumn("group", F.explode("groups"))
        .withColumn("seeks", F.col("outsider") & (F.col("own") == F.col("group.seeker")))
        .select("doc", "n_shingles", "left", "right", "text", "turn", "half", "component", "seeks", "group.*")
    )
    links = sent.groupBy("turn", "half", "seeker", "tile").applyInArrow(
        _confirmed_links(shingle_words, percent), "a long, b long"
    )
    links = reduce(DataFrame.union, followed, links)
    groups = connected_components(links.union(copies.select("first", "doc")))
    return (
        signed.join(groups, F.col("doc") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "doc"))
        .select(
            F.col("doc").alias("doc_id"),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )

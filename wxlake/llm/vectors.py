"""Link near-duplicate embeddings by exact cosine, without finishing most products.

Vectors are turned onto the principal axes of the whole table, so that their
leading coordinates carry most of every product.  Tiles of vectors are
compared a few coordinates at a time; what the rest can still add is at most
the product of the two remaining lengths, and a pair that can no longer reach
the threshold is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.llm.graph import connected_components
from wxlake.llm.storage import stage

#: Different vectors in a tile; two tiles are compared at a time.
TILE = 1024
#: Products this close to the threshold are taken again from the given vectors.
ROUNDING = 1e-9

FOUND = pa.schema([("vec", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: list[list[float]], width: int) -> np.ndarray:
    """The vectors at length 1, filled with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The axes of all unit vectors, in columns, those with most weight first."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column(0).to_pylist(), width)
                total += unit.T @ unit
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "x"])

    sums = vectors.select("embedding").mapInArrow(products, "i long, j long, x double")
    total = np.zeros((width, width))
    for i, j, x in sums.groupBy("i", "j").agg(F.sum("x")).collect():
        total[i, j] = total[j, i] = x
    return np.linalg.eigh(total)[1][:, ::-1]


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Pairs of rows whose product can reach ``threshold``, with their products."""
    width = left.shape[1]
    ends = sorted({max(1, width // 8), max(1, width // 4), max(1, width // 2), width})
    first = ends[0]
    rest = [np.sqrt((x[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1]) for x in (left, right)]
    rest = [np.hstack([x, np.zeros((len(x), 1))]) for x in rest]
    product = left[:, :first] @ right[:, :first].T
    a, b = np.nonzero(product + np.outer(rest[0][:, first], rest[1][:, first]) >= threshold - ROUNDING)
    product = product[a, b]
    for start, end in zip(ends, ends[1:]):
        for part in range(0, len(a), 1 << 16):
            own = slice(part, part + (1 << 16))
            product[own] += np.einsum("ij,ij->i", left[a[own], start:end], right[b[own], start:end])
        able = product + rest[0][a, end] * rest[1][b, end] >= threshold - ROUNDING
        a, b, product = a[able], b[able], product[able]
    return a, b, product


def _compare(axes, threshold: float):
    """How many vectors each one is linked with in a pair of tiles, and one
    member of the group that the tiles' links put it in."""

    def found(group: pa.Table) -> pa.Table:
        ids, copies = group.column("vec").to_numpy(), group.column("copies").to_numpy()
        vectors = group.column("embedding").to_pylist()
        unit = _unit(vectors, len(axes.value))
        turned = unit @ axes.value
        tile, low, high = (group.column(c).to_numpy() for c in ("tile", "low", "high"))
        mine, others = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        a, b, product = near_pairs(turned[mine], turned[others], threshold)
        a, b = mine[a], others[b]
        own = a < b if low[0] == high[0] else np.ones(len(a), bool)
        a, b, product = a[own], b[own], product[own]
        for k in np.flatnonzero(np.abs(product - threshold) <= ROUNDING):
            x, y = (np.asarray(vectors[i], np.float64) for i in (a[k], b[k]))
            product[k] = x @ y / (np.linalg.norm(x) * np.linalg.norm(y))
        a, b = a[product >= threshold], b[product >= threshold]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = ids.copy()
        while True:  # the smallest id spreads along the links
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        linked = links > 0
        columns = [ids[linked], links[linked].astype(np.int64), root[linked]]
        return pa.table([pa.array(c) for c in columns], schema=FOUND)

    return found


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors with equal, non-null ``label`` and equal length are linked when
    their cosine in double precision is at least ``threshold``.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    ``vec_id`` that links reach and ``kept`` marks the row with that id.

    A vector that is null, empty or all zero or has a null or non-finite
    component is linked with nothing, nor is a row without ``vec_id``; the
    latter has no component and is kept.  Rows with one ``vec_id`` share its
    component.  Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec"), "label", F.col("embedding").cast("array<double>"))
    able = rows.filter(F.col("vec").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    each = able.groupBy("label", "embedding").agg(F.min("vec").alias("first"), F.count("*").alias("copies"))
    each = stage(each.withColumn("width", F.size("embedding")), "different-vectors")
    width = each.agg(F.max("width")).first()[0] or 1
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(each, width))

    sizes = each.groupBy("label", "width").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = (
        each.join(sizes, ["label", "width"])
        .select("label", "width", "tiles", "copies", "embedding", F.col("first").alias("vec"))
        .withColumn("tile", F.pmod(F.xxhash64("vec", "embedding"), F.col("tiles")).cast("int"))
        .withColumn("with_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "with_tile"))
        .withColumn("high", F.greatest("tile", "with_tile"))
        .drop("tiles", "with_tile")
    )
    found = tiled.groupBy("label", "width", "low", "high").applyInArrow(
        _compare(axes, threshold), "vec long, links long, root long"
    )
    found = stage(found, "vector-links")
    firsts = each.select("label", "embedding", "first", "copies")
    own = stage(able.join(firsts, ["label", "embedding"]).select("vec", "first", "copies"), "vector-copies")
    groups = connected_components(found.select("vec", "root").union(own.select("vec", "first")))
    others = found.groupBy("vec").agg(F.sum("links").alias("links")).withColumnRenamed("vec", "first")
    linked = own.join(others, "first", "left").select(
        "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    linked = linked.groupBy("vec").agg(F.max("links").alias("links"))
    return (
        rows.select(F.col("vec").alias("vec_id"))
        .join(linked, F.col("vec_id") == F.col("vec"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "vec_id"))
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )

"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.storage import stage


def _jump(parents: DataFrame) -> DataFrame:
    """Point every node to its parent's parent."""
    up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
    return parents.join(up, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))


def _total(parents: DataFrame):
    """The sum of all pointers, which only ever point lower."""
    return parents.agg(F.sum(F.col("parent").cast("decimal(20,0)"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns).

    The component is the smallest node reachable.  In each round every node
    points to its smallest neighbour, the pointers are followed to their
    ends, and the links are redrawn between those ends; each round at least
    halves the nodes that still have links.  Every round is written to the
    shared folder, so the plan stays short.  A link with a null end or from a
    node to itself adds nothing.
    """
    a, b = links.columns
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") < F.col("b"))
    )
    edges = stage(edges.distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        parents = stage(both.groupBy("node").agg(F.least("node", F.min("other")).alias("parent")), "parents")
        while True:
            jumped = stage(_jump(parents), "parents")
            moved = _total(jumped) != _total(parents)
            parents = jumped
            if not moved:
                break
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            up = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(up, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
        labels = stage(labels, "components")
        ends = [parents.select(F.col("node").alias(side), F.col("parent").alias(f"{side}_end")) for side in "ab"]
        edges = edges.join(ends[0], "a").join(ends[1], "b").filter("a_end <> b_end")
        edges = edges.select(F.least("a_end", "b_end").alias("a"), F.greatest("a_end", "b_end").alias("b"))
        edges = stage(edges.distinct(), "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels

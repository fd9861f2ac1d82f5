"""Offline geocoding: which polygon contains each point.

Polygon layers (time zones, countries) have ``rings``: closed rings of
``[longitude, latitude]`` pairs, the first the outer boundary and later ones
holes.  A point is inside by the even-odd rule over all rings, so a point in a
hole is outside.  Where polygons of a layer overlap, the lowest polygon_id
wins.

Plan: each polygon's bounding box is cut into grid cells; points join the
cells on the cell coordinates (an equi-join, so only nearby candidates pair
up), and the exact ray-crossing test runs on the candidates only.  All layers
are resolved in the same join, and the winner per point and layer is a
min-struct aggregate, which combines partially.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ray crossings of the horizontal ray from (x, y) towards +x over every edge
# of every ring; an odd total means inside.  The edge from the last vertex to
# the first is included, so unclosed rings work too.
_CROSSINGS = """
aggregate(
  rings, 0,
  (acc, ring) -> acc + size(filter(
    sequence(0, size(ring) - 1),
    i -> ((ring[i][1] > {y}) != (ring[(i + 1) % size(ring)][1] > {y}))
         AND ({x} < (ring[(i + 1) % size(ring)][0] - ring[i][0]) * ({y} - ring[i][1])
                    / nullif(ring[(i + 1) % size(ring)][1] - ring[i][1], 0) + ring[i][0])
  ))
)
"""


def crossings(x: str, y: str) -> Column:
    """Number of ring edges crossed by the ray east of (x, y) (column names)."""
    return F.expr(_CROSSINGS.format(x=x, y=y))


def polygon_cells(polygons: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Grid cells covered by each polygon's bounding box.

    Keeps every input column except ``rings`` and adds cx, cy.
    """
    outer = F.col("rings")[0]
    lons = F.transform(outer, lambda p: p[0])
    lats = F.transform(outer, lambda p: p[1])
    c = F.lit(cell_degrees)
    keep = [x for x in polygons.columns if x != "rings"]
    return polygons.select(
        *keep,
        F.explode(F.sequence(F.floor(F.array_min(lons) / c), F.floor(F.array_max(lons) / c))).alias("cx"),
        F.floor(F.array_min(lats) / c).alias("cy0"),
        F.floor(F.array_max(lats) / c).alias("cy1"),
    ).select(*keep, "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))


def locate_points(
    points: DataFrame,
    layers: Mapping[str, DataFrame],
    keys: Sequence[str],
    lon: str = "longitude",
    lat: str = "latitude",
    cell_degrees: float = 1.0,
) -> DataFrame:
    """Find, per distinct point and layer, the containing polygon with the
    lowest polygon_id.

    ``layers`` maps a layer name to a polygon table (polygon_id, label,
    rings).  Returns one row per distinct ``keys`` of ``points`` (``keys``
    include ``lon`` and ``lat``) with ``rows`` (how many input rows share the
    point), and ``<layer>_polygon_id`` and ``<layer>`` (the label) for every
    layer, null where no polygon contains the point.

    Points are grouped once; the polygon cells and shapes are small fixed
    lookups that the planner broadcasts by their file size, and the outer
    joins keep points that fall in no cell, so the winners are aggregated in
    the partitioning of the grouped points without another shuffle.
    """
    keys = list(keys)
    pts = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    polys = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("layer"), "polygon_id", "label", "rings") for name, df in layers.items()],
    )
    c = F.lit(cell_degrees)
    cells = polygon_cells(polys.select("layer", "polygon_id", "rings"), cell_degrees)
    candidates = (
        pts.withColumn("cx", F.floor(F.col(lon) / c))
        .withColumn("cy", F.floor(F.col(lat) / c))
        .join(cells, ["cx", "cy"], "left")
        .join(polys, ["layer", "polygon_id"], "left")
        .withColumn("_x", F.col(lon))
        .withColumn("_y", F.col(lat))
    )
    inside = F.col("rings").isNotNull() & (crossings("_x", "_y") % 2 == 1)
    hit = F.struct("polygon_id", "label")
    winners = candidates.groupBy(*keys, "rows").agg(
        *[F.min(F.when(inside & (F.col("layer") == name), hit)).alias(f"_{name}") for name in layers]
    )
    out = []
    for name in layers:
        out += [F.col(f"_{name}.polygon_id").alias(f"{name}_polygon_id"), F.col(f"_{name}.label").alias(name)]
    return winners.select(*keys, "rows", *out)

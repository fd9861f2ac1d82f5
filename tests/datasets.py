"""Builders of small made-up datasets in the landed-table layout."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

FEED_SCHEMA = "line_id long, provider string, file_path string, line_no int, line string, landed_at timestamp_ntz"
POLYGON_RING = "array<array<array<double>>>"


def box(lon0: float, lat0: float, lon1: float, lat1: float) -> list[list[float]]:
    """A closed rectangular ring of [lon, lat] points."""
    return [[lon0, lat0], [lon1, lat0], [lon1, lat1], [lon0, lat1], [lon0, lat0]]


def write_dataset(
    spark: SparkSession,
    root: str,
    files: dict[str, tuple[dt.datetime, list[str]]],
    cities: list[tuple[str | None, str | None, str | None]],
    zones: list[tuple[int, str, list]],
    countries: list[tuple[int, str, list]],
    names: list[tuple[str, str]],
) -> str:
    """Write the five landed tables under ``root`` and return it.

    ``files`` maps a file path to (landed_at, lines); polygon rows carry
    their rings.
    """
    rows = []
    line_id = 0
    for path, (landed_at, lines) in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((line_id, path.split("/")[0], path, i, line, landed_at))
            line_id += 1
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(os.path.join(root, "feed_lines.parquet"))
    spark.createDataFrame(cities, "city string, latitude string, longitude string").write.parquet(
        os.path.join(root, "city_attributes.parquet")
    )
    spark.createDataFrame(zones, f"polygon_id long, timezone string, rings {POLYGON_RING}").write.parquet(
        os.path.join(root, "zone_polygons.parquet")
    )
    spark.createDataFrame(countries, f"polygon_id long, country_code string, rings {POLYGON_RING}").write.parquet(
        os.path.join(root, "country_polygons.parquet")
    )
    spark.createDataFrame(names, "country_code string, nation string").write.parquet(
        os.path.join(root, "country_names.parquet")
    )
    return root

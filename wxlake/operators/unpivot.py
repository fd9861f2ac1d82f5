"""Wide lines to long cells."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.times import parse_utc_time, to_local_time


def unpivot_cells(data_lines: DataFrame, *extra: str, numbers: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """One row per data line and header city position.

    Input: rows of ``landed_data_lines``.  Output: file_path, line_no, metric,
    time_text (first cell), ts_utc (time_text parsed once per line), city
    (header city i), raw (cell i, null when the line is short),
    city_position, plus any ``extra`` columns.  Extra cells are ignored.
    The explode is linear in cells (Spark's Generate), not in cities squared.

    ``numbers``, when given, maps a line's text and cells to the numbers in
    the cells; it is applied before the explode and gives a ``number`` column,
    which keeps the per-cell generated code small.

    Lines that carry ``places`` give a row per place instead, with its nation,
    timezone and ts_local: local time is worked out once per line and time zone.
    """
    placed = "places" in data_lines.columns
    # Per-line columns are computed in their own projection below the
    # explode, so they are evaluated once per line, not once per cell.
    if placed:
        local = F.transform("zones", lambda zone: to_local_time(F.col("ts_utc"), zone))
        lines = data_lines.withColumn("local_times", local)
        exploded = [F.explode("places").alias("place")]
        pos, city, line_cols = F.col("place.pos"), F.col("place.city"), ["zones", "local_times", "utc_day"]
        place_cols = [
            F.col("place.nation").alias("nation"),
            F.get("zones", F.col("place.zone")).alias("timezone"),
            F.get("local_times", F.col("place.zone")).alias("ts_local"),
            F.col("utc_day"),
        ]
    else:
        lines = data_lines.withColumn("time_text", F.get(F.col("cells"), 0)).withColumn(
            "ts_utc", parse_utc_time(F.col("time_text"))
        )
        exploded = [F.posexplode("header_cities").alias("pos", "city")]
        pos, city, line_cols, place_cols = F.col("pos"), F.col("city"), [], []
    number_cols: list = []
    if numbers is not None:
        lines = lines.withColumn("numbers", numbers(F.col("text"), F.col("cells")))
        number_cols = ["numbers"]
    return (
        lines.select(
            "file_path",
            "line_no",
            "metric",
            *extra,
            "time_text",
            "ts_utc",
            "cells",
            *number_cols,
            *line_cols,
            *exploded,
        )
        .select(
            "file_path",
            "line_no",
            "metric",
            "time_text",
            "ts_utc",
            city.alias("city"),
            F.get(F.col("cells"), pos + 1).alias("raw"),
            pos.alias("city_position"),
            *extra,
            *place_cols,
            *([F.get(F.col("numbers"), pos + 1).alias("number")] if number_cols else []),
        )
    )

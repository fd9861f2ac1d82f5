"""The feed-file catalog built from landed text lines.

A delivered file is identified by ``file_path``; its base name (the part after
the last '/') tells whether it is data and which metric it holds.  A base name
can land more than once (re-deliveries); only the copy with the earliest
``landed_at`` counts as landed (ties all land).

All catalog work runs on one row per file (line 1, the header), which is
about a thousandth of the lines.  Data lines meet their header in a single
shuffled hash join on ``file_path`` with the header rows as the hash table:
the one shuffle of the raw lines, and no sort of them.  Adaptive execution
splits a hot file's partition when one file is huge.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.text import base_name, first_csv_cell, split_csv_line, strip_carriage_return
from wxlake.functions.times import parse_utc_time

# The four metrics, named by the base-name prefix of their files.
FEED_METRICS = ("temperature", "humidity", "pressure", "weather_description")
NUMERIC_METRICS = ("temperature", "humidity", "pressure")


def is_data_name(name: Column) -> Column:
    """A data file's base name ends in '.csv' and starts with neither '.' nor '_'."""
    return name.endswith(".csv") & ~name.startswith(".") & ~name.startswith("_")


def metric_of_name(name: Column) -> Column:
    """Metric of a data file: the base-name prefix before '_b'; null otherwise."""
    prefix = F.regexp_extract(name, r"^(.*?)_b", 1)
    return F.when(is_data_name(name) & (prefix != ""), prefix)


def metric_by_prefix(name: Column, metrics: Iterable[str]) -> Column:
    """The metric whose '<metric>_' prefix starts the base name, else null."""
    out = F.lit(None).cast("string")
    for m in metrics:
        out = F.when(name.startswith(f"{m}_"), F.lit(m)).otherwise(out)
    return out


def metric_name_filter(name: Column, metrics: Iterable[str]) -> Column:
    """Base name starts with '<metric>_' for one of the metrics."""
    cond = F.lit(False)
    for m in metrics:
        cond = cond | name.startswith(f"{m}_")
    return cond & is_data_name(name)


def feed_files(feed_lines: DataFrame) -> DataFrame:
    """One row per distinct file_path: file_path, file_name, provider,
    landed_at, is_data, metric, landed, lines, header (line 1 without its
    carriage return).

    ``landed`` is true for the data file with the earliest landed_at among
    data files of the same base name.  One partial aggregate over all lines
    gives the per-file facts; the header comes from a scan of line 1 only.
    """
    heads = (
        feed_lines.filter(F.col("line_no") == 1)
        .select("file_path", strip_carriage_return(F.col("line")).alias("header"))
    )
    files = (
        feed_lines.groupBy("file_path")
        .agg(
            F.min("provider").alias("provider"),
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn("file_name", base_name(F.col("file_path")))
        .withColumn("is_data", is_data_name(F.col("file_name")))
        .withColumn("metric", metric_of_name(F.col("file_name")))
    )
    # One row per file here: a window group holds the copies of one base name.
    first = F.min(F.when(F.col("is_data"), F.col("landed_at"))).over(Window.partitionBy("file_name"))
    return (
        files.withColumn("landed", F.col("is_data") & (F.col("landed_at") == first))
        .join(heads, "file_path", "left")
        .select("file_path", "file_name", "provider", "landed_at", "is_data", "metric", "landed", "lines", "header")
    )


def landed_headers(
    feed_lines: DataFrame,
    metrics: Iterable[str] = FEED_METRICS,
    all_copies: bool = False,
    files: DataFrame | None = None,
) -> DataFrame:
    """Landed data files of the given metrics with their parsed header.

    Columns: file_path, file_name, provider, landed_at, metric, header (line 1
    without carriage return), header_cells (all cells), header_cities (cells
    after the time column).  With ``all_copies`` every copy of a base name is
    kept, re-deliveries included.  Only ``files`` are looked at when given.

    One scan of line 1 of every file; the earliest copy per base name comes
    from a window over those header rows, where a group holds the copies of
    one name.
    """
    metrics = tuple(metrics)
    heads = (
        feed_lines.filter(F.col("line_no") == 1)
        .select("file_path", "provider", "landed_at", strip_carriage_return(F.col("line")).alias("header"))
        .withColumn("file_name", base_name(F.col("file_path")))
        .filter(metric_name_filter(F.col("file_name"), metrics))
    )
    if files is not None:
        heads = heads.join(files, "file_path", "left_semi")
    if not all_copies:
        first = F.min("landed_at").over(Window.partitionBy("file_name"))
        heads = heads.withColumn("_first", first).filter(F.col("landed_at") == F.col("_first")).drop("_first")
    cells = split_csv_line(F.col("header"))
    return (
        heads.withColumn("metric", metric_by_prefix(F.col("file_name"), metrics))
        .withColumn("header_cells", cells)
        .withColumn("header_cities", F.slice(F.col("header_cells"), 2, F.greatest(F.size("header_cells") - 1, F.lit(0))))
        .select("file_path", "file_name", "provider", "landed_at", "metric", "header", "header_cells", "header_cities")
    )


def landed_data_files(
    feed_lines: DataFrame, metrics: Iterable[str] = FEED_METRICS, all_copies: bool = False
) -> DataFrame:
    """Landed data files of the given metrics: file_path, file_name,
    provider, landed_at, metric."""
    return landed_headers(feed_lines, metrics, all_copies).select(
        "file_path", "file_name", "provider", "landed_at", "metric"
    )


def place_header_cities(headers: DataFrame, cities: DataFrame) -> DataFrame:
    """Headers with the usable cities they name looked up once per file.

    Adds ``places``, one (pos, city, nation, zone) for every dimension row of every
    header city, and ``zones``, the time zones that ``zone`` counts in.  Files
    without a usable city drop out.
    """
    named = headers.select("file_path", F.posexplode("header_cities").alias("pos", "city"))
    placed = named.join(cities.select("city", "nation", "timezone"), "city").groupBy("file_path").agg(
        F.collect_list(F.struct("pos", "city", "nation", "timezone")).alias("found")
    )
    zones = F.array_distinct(F.col("found.timezone"))
    places = F.transform(
        "found",
        lambda p: F.struct(p.pos, p.city, p.nation, (F.array_position(F.col("zones"), p.timezone) - 1).cast("int").alias("zone")),
    )
    placed = placed.withColumn("zones", zones).withColumn("places", places).drop("found")
    return headers.join(placed, "file_path")


def landed_data_lines(
    feed_lines: DataFrame,
    metrics: Iterable[str] = FEED_METRICS,
    keep_header_repeats: bool = False,
    all_copies: bool = False,
    cities: DataFrame | None = None,
    together: str | None = None,
    files: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Lines after line 1 of landed data files, joined to their file's header.

    Columns: file_path, file_name, provider, landed_at, metric, line_no, text
    (line without one trailing carriage return), is_header (text equals the
    header), cells (CSV cells of text), header_cells, header_cities, line_landed_at
    (of the line itself; landed_at is its header's).
    Lines equal to the header are dropped unless ``keep_header_repeats``;
    ``all_copies`` keeps every copy of a base name; only ``files`` count when given.

    With ``cities`` the lines also carry time_text, ts_utc, utc_day and the
    columns of ``place_header_cities``.  Then ``together``
    can ask for lines of one 'day' in one partition, or of one metric and 'month'
    in few: lines are fewer and smaller than the readings they hold.

    The lines of a file lie in one of ``partitions``, if given.
    """
    metrics = tuple(metrics)
    heads = landed_headers(feed_lines, metrics, all_copies, files)
    placed: list[str] = []
    if cities is not None:
        heads = place_header_cities(heads, cities)
        placed = ["time_text", "ts_utc", "utc_day", "places", "zones"]
    # A quick look at the path leaves most other files out; the join decides.
    named = reduce(or_, [F.col("file_path").contains(f"{m}_") for m in metrics])
    lines = (
        feed_lines.filter((F.col("line_no") > 1) & named)
        .select(
            "file_path",
            "line_no",
            strip_carriage_return(F.col("line")).alias("text"),
            F.col("landed_at").alias("line_landed_at"),
        )
    )
    if partitions is not None:
        lines = lines.repartition(partitions, "file_path")
    # The header side has one row per file: it is the hash-table side of a
    # shuffled hash join, so the lines are shuffled once and never sorted,
    # and adaptive execution can split the partition of a very large file.
    joined = lines.join(heads.hint("shuffle_hash"), "file_path").withColumn(
        "is_header", F.col("text") == F.col("header")
    )
    if not keep_header_repeats:
        joined = joined.filter(~F.col("is_header"))
    if placed:
        joined = (
            joined.withColumn("time_text", first_csv_cell(F.col("text")))
            .withColumn("ts_utc", parse_utc_time(F.col("time_text")))
            .withColumn("utc_day", F.to_date("ts_utc"))
        )
    if together == "day":
        joined = joined.repartition("utc_day")
    elif together == "month":
        joined = joined.withColumn("_month", F.trunc("utc_day", "month")).hint("rebalance", "metric", "_month")
    return joined.withColumn("cells", split_csv_line(F.col("text"))).select(
        "file_path",
        "file_name",
        "provider",
        "landed_at",
        "metric",
        "line_no",
        "text",
        "is_header",
        "cells",
        "header_cells",
        "header_cities",
        "line_landed_at",
        *placed,
    )

"""Shared inputs of the jobs over one dataset folder."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators.cities import build_city_dimension, usable_cities
from wxlake.operators.cleaning import clean_cells, line_numbers
from wxlake.operators.unpivot import unpivot_cells
from wxlake.sources.feeds import FEED_METRICS, landed_data_lines, landed_headers
from wxlake.plans.sizing import MeasuredFrame
from wxlake.sources.tables import FrameTables, WeatherTables

# Upper bound on usable city rows for a broadcast join with the readings.
MAX_BROADCAST_CITIES = 2_000_000
# The same for days of a city that several files or providers cover.
MAX_BROADCAST_DAYS = 1_000_000


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory), which every executor can reach.  Only a local
    session without that setting gets a temporary folder of its own; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; pass explicit output and checkpoint paths")
        import tempfile

        base = tempfile.mkdtemp(prefix="wxlake-")
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def as_ntz(moment: dt.datetime) -> Column:
    """``moment`` as a timestamp without time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


class WeatherRun:
    """Builds the city dimension, landed lines, cells and cleaned readings of
    one dataset; each job composes what it needs from here."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, tables=None):
        """Use the tables under ``tables_dir`` or the given ``tables``
        (anything with the five table attributes, such as FrameTables)."""
        self.spark = spark
        self.tables = tables if tables is not None else WeatherTables(spark, tables_dir)
        self._usable: MeasuredFrame | None = None

    def as_of(self, moment: dt.datetime) -> WeatherRun:
        """This run as it was before ``moment``: only lines that had landed by
        then, with the same city dimension."""
        t = self.tables
        lines = t.feed_lines.filter(F.col("landed_at") < as_ntz(moment))
        run = WeatherRun(
            self.spark, tables=FrameTables(lines, t.city_attributes, t.zone_polygons, t.country_polygons, t.country_names)
        )
        self.usable_cities()
        run._usable = self._usable
        return run

    # City dimension -------------------------------------------------------
    def city_dimension(self) -> DataFrame:
        t = self.tables
        return build_city_dimension(t.city_attributes, t.zone_polygons, t.country_polygons, t.country_names)

    def usable_cities(self) -> DataFrame:
        """Dimension rows with nation and timezone, persisted and counted once
        per run; marked for broadcast when within the bound."""
        if self._usable is None:
            self._usable = MeasuredFrame(usable_cities(self.city_dimension()))
        return self._usable.for_join(MAX_BROADCAST_CITIES)

    # Feeds ---------------------------------------------------------------
    def headers(self, metrics: Iterable[str] = FEED_METRICS) -> DataFrame:
        return landed_headers(self.tables.feed_lines, tuple(metrics))

    def data_lines(
        self, metrics: Iterable[str] = FEED_METRICS, keep_header_repeats: bool = False, all_copies: bool = False, **placed
    ) -> DataFrame:
        return landed_data_lines(self.tables.feed_lines, tuple(metrics), keep_header_repeats, all_copies, **placed)

    def cells(
        self, metrics: Iterable[str] = FEED_METRICS, *extra: str, all_copies: bool = False, numbers: bool = False, **placed
    ) -> DataFrame:
        """Unpivoted raw cells; with ``numbers`` also each cell's parsed number.
        ``placed`` are the city options of ``landed_data_lines``."""
        metrics = tuple(metrics)
        parse = None
        if numbers:
            metric = F.lit(metrics[0]) if len(metrics) == 1 else F.col("metric")

            def parse(text, cells):
                return line_numbers(metric, text, cells)

        return unpivot_cells(self.data_lines(metrics, all_copies=all_copies, **placed), *extra, numbers=parse)

    # Readings ------------------------------------------------------------
    def readings(self, metrics: Iterable[str] = FEED_METRICS, *extra: str, all_copies: bool = False, together: str | None = None) -> DataFrame:
        """Cleaned, localized readings: metric, city, nation, ts_utc,
        ts_local, value, condition, plus ``extra`` columns of the cells
        (for example file_name, landed_at, city_position, utc_day, timezone).
        ``together`` places them as in ``landed_data_lines``."""
        own = {"file_path", "line_no", "metric", "time_text", "ts_utc", "city", "raw", "city_position", "number"}
        own |= {"utc_day", "timezone"}
        metrics = tuple(metrics)
        cities = self.usable_cities()
        more = [e for e in extra if e not in own]
        cells = self.cells(metrics, *more, all_copies=all_copies, numbers=True, cities=cities, together=together)
        single = metrics[0] if len(metrics) == 1 else None
        return clean_cells(cells, cities, *extra, metric=single)

    def shared_days(self, by: str, metrics: Iterable[str] = FEED_METRICS) -> DataFrame:
        """The (metric, city, utc_day) with lines in files of several ``by`` (a column
        of the files), marked for broadcast when few.

        Only readings of these days can meet readings of another ``by``.  They are
        found from the files' headers and days, without reading a cell.
        """
        lines = self.data_lines(metrics, cities=self.usable_cities()).filter(F.col("utc_day").isNotNull())
        days = lines.groupBy("file_path", "metric", by, "utc_day").agg(F.first("places.city").alias("cities"))
        days = days.select("metric", F.explode("cities").alias("city"), "utc_day", by).distinct()
        shared = days.groupBy("metric", "city", "utc_day").count().filter("count > 1").drop("count")
        return MeasuredFrame(shared).for_join(MAX_BROADCAST_DAYS)

    def temperature(self) -> DataFrame:
        return self.readings(["temperature"])

    def humidity(self) -> DataFrame:
        return self.readings(["humidity"])

    def pressure(self) -> DataFrame:
        return self.readings(["pressure"])

    def conditions(self) -> DataFrame:
        return self.readings(["weather_description"])


def feed_output(readings: DataFrame, metric: str) -> DataFrame:
    """The clean-feed layout: city, nation, ts_utc, ts_local, value."""
    value = F.col("condition") if metric == "weather_description" else F.col("value")
    return readings.select("city", "nation", "ts_utc", "ts_local", value.alias("value"))

"""Access to the landed tables of one dataset folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class WeatherTables:
    """The Parquet tables of one dataset, stored as ``<root>/<name>.parquet``.

    ``feed_lines``       one row per text line of a delivered feed file
    ``city_attributes``  the city file as text: city, latitude, longitude
    ``zone_polygons``    IANA time zone polygons
    ``country_polygons`` country polygons
    ``country_names``    English name per upper-case country code
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def city_attributes(self) -> DataFrame:
        return self.table("city_attributes")

    @property
    def zone_polygons(self) -> DataFrame:
        return self.table("zone_polygons")

    @property
    def country_polygons(self) -> DataFrame:
        return self.table("country_polygons")

    @property
    def country_names(self) -> DataFrame:
        return self.table("country_names")


class FrameTables:
    """The same tables given as DataFrames, for example raw files read with
    ``read_wide_csv`` and ``read_city_csv``."""

    def __init__(
        self,
        feed_lines: DataFrame,
        city_attributes: DataFrame,
        zone_polygons: DataFrame,
        country_polygons: DataFrame,
        country_names: DataFrame,
    ):
        self.feed_lines = feed_lines
        self.city_attributes = city_attributes
        self.zone_polygons = zone_polygons
        self.country_polygons = country_polygons
        self.country_names = country_names

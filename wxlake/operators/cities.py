"""The city dimension: validation, geocoding and nation names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.numbers import parse_number
from wxlake.operators.geo import locate_points

# The header row of the city file.
CITY_HEADER = ("City", "Latitude", "Longitude")


def _coordinate(text: str) -> F.Column:
    return parse_number(F.trim(F.col(text)))


def validate_cities(city_attributes: DataFrame) -> DataFrame:
    """Label every city-file row valid or with the first reason it fails.

    Reasons, in order: 'header' (the row repeats the header), 'empty_name',
    'bad_latitude' (not a number after trimming spaces, or outside [-90, 90]),
    'bad_longitude' (likewise for [-180, 180]).  Columns: city, latitude,
    longitude (as given), valid, reason.
    """
    lat = _coordinate("latitude")
    lon = _coordinate("longitude")
    is_header = (
        F.col("city").eqNullSafe(CITY_HEADER[0])
        & F.col("latitude").eqNullSafe(CITY_HEADER[1])
        & F.col("longitude").eqNullSafe(CITY_HEADER[2])
    )
    reason = (
        F.when(is_header, "header")
        .when(F.col("city").isNull() | (F.col("city") == ""), "empty_name")
        .when(F.coalesce(~lat.between(-90.0, 90.0), F.lit(True)), "bad_latitude")
        .when(F.coalesce(~lon.between(-180.0, 180.0), F.lit(True)), "bad_longitude")
    )
    return city_attributes.select(
        "city", "latitude", "longitude", reason.isNull().alias("valid"), reason.alias("reason")
    )


def valid_cities(city_attributes: DataFrame) -> DataFrame:
    """Valid city rows, repeats kept, with numeric coordinates."""
    return (
        validate_cities(city_attributes)
        .filter("valid")
        .select("city", _coordinate("latitude").alias("latitude"), _coordinate("longitude").alias("longitude"))
    )


POINT_KEYS = ["city", "latitude", "longitude"]


def _zones(zone_polygons: DataFrame) -> DataFrame:
    return zone_polygons.select("polygon_id", F.col("timezone").alias("label"), "rings")


def _countries(country_polygons: DataFrame) -> DataFrame:
    return country_polygons.select("polygon_id", F.col("country_code").alias("label"), "rings")


def assign_timezone(city_attributes: DataFrame, zone_polygons: DataFrame) -> DataFrame:
    """One row per distinct valid (city, latitude, longitude) with the zone
    polygon_id and timezone containing it (nulls when none)."""
    located = locate_points(valid_cities(city_attributes), {"timezone": _zones(zone_polygons)}, POINT_KEYS)
    return located.select(*POINT_KEYS, F.col("timezone_polygon_id").alias("polygon_id"), "timezone")


def assign_country(city_attributes: DataFrame, country_polygons: DataFrame) -> DataFrame:
    """One row per distinct valid (city, latitude, longitude) with the country
    polygon_id and country_code (as stored) containing it (nulls when none)."""
    located = locate_points(
        valid_cities(city_attributes), {"country_code": _countries(country_polygons)}, POINT_KEYS
    )
    return located.select(*POINT_KEYS, F.col("country_code_polygon_id").alias("polygon_id"), "country_code")


def attach_country_name(country_polygons: DataFrame, country_names: DataFrame) -> DataFrame:
    """Per country polygon: the upper-cased code and its English nation name,
    falling back to the code itself when no name is known."""
    names = country_names.select(F.upper("country_code").alias("code"), "nation")
    polys = country_polygons.select("polygon_id", F.upper("country_code").alias("code"))
    return polys.join(names, "code", "left").select(
        "polygon_id",
        F.col("code").alias("country_code"),
        F.coalesce("nation", "code").alias("nation"),
    )


def build_city_dimension(
    city_attributes: DataFrame,
    zone_polygons: DataFrame,
    country_polygons: DataFrame,
    country_names: DataFrame,
) -> DataFrame:
    """Valid cities (repeats kept) with timezone, upper-case country_code and
    nation.  Columns: city, latitude, longitude, timezone, country_code, nation.

    Geocoding runs once per distinct point, which carries how many rows share
    it, so repeated rows stay repeated without joining back.
    """
    located = locate_points(
        valid_cities(city_attributes),
        {"timezone": _zones(zone_polygons), "country": _countries(country_polygons)},
        POINT_KEYS,
    )
    named = attach_country_name(country_polygons, country_names).select(
        F.col("polygon_id").alias("country_polygon_id"), "country_code", "nation"
    )
    # Geocoding ran once per distinct point; repeated rows are restored here.
    return (
        located.join(named, "country_polygon_id", "left")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
        .select("city", "latitude", "longitude", "timezone", "country_code", "nation")
    )


def usable_cities(city_dimension: DataFrame) -> DataFrame:
    """Dimension rows that can localize readings: nation and timezone known."""
    return city_dimension.filter(F.col("nation").isNotNull() & F.col("timezone").isNotNull()).select(
        "city", "nation", "timezone"
    )


def city_dimension_conflicts(city_dimension: DataFrame) -> DataFrame:
    """City names held more than once by the dimension: rows, distinct
    positions, distinct non-null timezones and nations."""
    return (
        city_dimension.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("latitude", "longitude").alias("positions"),
            F.count_distinct("timezone").alias("timezones"),
            F.count_distinct("nation").alias("nations"),
        )
        .filter(F.col("rows") >= 2)
    )

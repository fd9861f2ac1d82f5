"""Column functions on single values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxlake.functions import (
    parse_utc_time,
    repair_decimal,
    round_half_up,
    shortest_double_text,
    split_csv_line,
    strip_carriage_return,
    to_local_time,
)


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("291530", 291.53),
        ("29153", 291.53),
        ("291", 291.0),
        ("29", 290.0),
        ("5", 500.0),
        ("0", 0.0),
        ("-2915", -29.15),
        ("0291", 29.1),
        ("282578333333", 282.578333333),
        ("289.57", 289.57),
        ("1e3", 1000.0),
        ("29E-1", 0.029),
        ("e3", None),
        ("abc", None),
    ],
)
def test_repair_decimal(spark, raw, expected):
    assert one(spark, repair_decimal(F.col("x")), raw) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-03-01 05:00:00", dt.datetime(2017, 3, 1, 5)),
        ("junk", None),
        ("2017-02-30 00:00:00", None),
        ("2017-03-01", None),
        ("", None),
        ("2017-3-01 05:00:00", None),
    ],
)
def test_parse_utc_time(spark, text, expected):
    assert one(spark, parse_utc_time(F.col("x")), text) == expected


@pytest.mark.parametrize(
    "utc, zone, local",
    [
        ("2017-03-12 06:00:00", "America/New_York", dt.datetime(2017, 3, 12, 1)),
        ("2017-03-12 07:00:00", "America/New_York", dt.datetime(2017, 3, 12, 3)),
        ("2017-11-05 05:00:00", "America/New_York", dt.datetime(2017, 11, 5, 1)),
        ("2017-11-05 06:00:00", "America/New_York", dt.datetime(2017, 11, 5, 1)),
        ("2017-03-12 02:00:00", "Asia/Jerusalem", dt.datetime(2017, 3, 12, 4)),
    ],
)
def test_to_local_time_follows_daylight_saving(spark, utc, zone, local):
    df = spark.createDataFrame([(utc, zone)], "t string, z string")
    got = df.select(to_local_time(parse_utc_time(F.col("t")), F.col("z")).alias("r")).first()["r"]
    assert got == local


def test_to_local_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        test_to_local_time_follows_daylight_saving(spark, "2017-03-12 02:00:00", "Asia/Jerusalem", dt.datetime(2017, 3, 12, 4))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("x, expected", [(0.000025, 0.00003), (-0.000005, -0.00001), (1.234565, 1.23457), (2.5, 2.5)])
def test_round_half_up(spark, x, expected):
    assert one(spark, round_half_up(F.col("x"), 5), x, "x double") == expected


@pytest.mark.parametrize(
    "line, cells",
    [
        ('a,"b, c",,d', ["a", "b, c", "", "d"]),
        ("", [""]),
        ("x,", ["x", ""]),
        ('"q""x",y', ['q"x', "y"]),
        ("2017-01-01 00:00:00,1,2", ["2017-01-01 00:00:00", "1", "2"]),
    ],
)
def test_split_csv_line(spark, line, cells):
    assert one(spark, split_csv_line(F.col("x")), line) == cells


def test_strip_one_carriage_return(spark):
    assert one(spark, strip_carriage_return(F.col("x")), "a,b\r\r") == "a,b\r"
    assert one(spark, strip_carriage_return(F.col("x")), "a,b") == "a,b"


@pytest.mark.parametrize("x", [289.57, 290.0, 3e-05, 1.5e-05, 0.1 + 0.2, 123456789.123, -29.15, 0.0])
def test_shortest_double_text_round_trips(spark, x):
    text = one(spark, shortest_double_text(F.col("x")), x, "x double")
    assert float(text) == x
    assert len(text.replace("-", "")) <= len(repr(x).replace("-", "")) + 1

"""Reports from shared sums of readings equal those from the readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.conftest import data_dir
from tests.datasets import box, write_dataset
from wxlake.operators import ranking, stats
from wxlake.operators.sums import summed_readings
from wxlake.plans import batch
from wxlake.plans.context import WeatherRun, as_ntz
from wxlake.sources.tables import FrameTables

READINGS = "metric string, nation string, city string, ts_local timestamp_ntz, value double"


def test_reports_from_sums_equal_those_from_readings(spark):
    readings = WeatherRun(spark, data_dir("sf0.01")).temperature().persist()
    sums = summed_readings(readings).persist()
    assert sums.count() * 50 < readings.count()
    for report in (stats.monthly_stats_report, ranking.seasonal_swing_report):
        expected = report(readings).collect()
        assert expected and diff_rows(report(sums).collect(), expected) == []
    with pytest.raises(ValueError):
        ranking.seasonal_differences(sums, hours=(9, 10))


def test_equal_readings_of_many_cities_do_not_deviate(spark):
    rows = [("t", "N", f"c{i}", dt.datetime(2017, 1, 1 + i, 8 + i), 289.57) for i in range(9)]
    rows += [("t", "M", "a", dt.datetime(2017, 1, 1, 13), 1e15), ("t", "M", "b", dt.datetime(2017, 1, 1, 3), 0.5)]
    readings = spark.createDataFrame(rows, READINGS)
    got = {r.nation: r for r in stats.monthly_stats(summed_readings(readings)).collect()}
    expected = {r.nation: r for r in stats.monthly_stats(readings).collect()}
    assert got == expected
    assert (got["N"].readings, got["N"].mean, got["N"].stddev) == (9, 289.57, 0.0)


def test_earlier_sums_hold_what_had_landed_by_then(spark, scratch_dir):
    # Made-up deliveries: a late copy, a late file and, below, a line that came after its header.
    day = "2017-01-01 0{}:00:00,{}"
    early, late = dt.datetime(2017, 2, 1), dt.datetime(2017, 7, 1)
    files = {
        "p/temperature_b1_201701.csv": (early, ["datetime,X", day.format(1, "280.5"), day.format(2, "281.5")]),
        "q/temperature_b1_201701.csv": (late, ["datetime,X", day.format(1, "299.5")]),
        "p/humidity_b1_201701.csv": (late, ["datetime,X", day.format(1, "50")]),
    }
    square = [box(0.0, 0.0, 10.0, 10.0)]
    root = write_dataset(
        spark, scratch_dir, files, [("X", "5", "5")], [(1, "Etc/UTC", square)], [(1, "AA", square)], [("AA", "A")]
    )
    run = WeatherRun(spark, root)
    t = run.tables
    landed = F.when(F.col("line_id") == 2, as_ntz(late)).otherwise(F.col("landed_at"))
    lines = t.feed_lines.withColumn("landed_at", landed)
    run = WeatherRun(
        spark, tables=FrameTables(lines, t.city_attributes, t.zone_polygons, t.country_polygons, t.country_names)
    )
    moment = dt.datetime(2017, 6, 1)
    sums = batch.numeric_sums(run, moment)
    before = batch.numeric_sums(run.as_of(moment)).collect()
    assert diff_rows(sums.filter("earlier").drop("earlier").collect(), before) == []
    assert [r.sums.n for r in before] == [1]
    assert {(r.metric, r.earlier, r.sums.max) for r in sums.collect()} == {
        ("temperature", True, 280.5),
        ("temperature", False, 281.5),
        ("humidity", False, 50.0),
    }

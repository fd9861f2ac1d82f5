"""Readings are compared across files without shuffling all of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.datasets import box, write_dataset
from wxlake.operators.cleaning import line_numbers, parsed_number
from wxlake.operators.observations import hourly_observations
from wxlake.operators.quality import duplicate_readings
from wxlake.plans.context import WeatherRun

AT = dt.datetime(2017, 1, 1)
READING = (
    "metric string, city string, nation string, ts_utc timestamp_ntz, ts_local timestamp_ntz, value double, "
    "condition string, landed_at timestamp_ntz"
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _readings(spark):
    rows = [
        ("temperature", "A", "N", AT + dt.timedelta(hours=hour), AT, float(landed), None, AT + dt.timedelta(days=landed))
        for hour, landed in [(0, 1), (0, 2), (0, 2), (1, 1), (30, 1), (30, 1)]
    ]
    return spark.createDataFrame(rows, READING)


def test_readings_lying_together_by_day_are_shuffled_once(spark):
    together = _readings(spark).withColumn("utc_day", F.to_date("ts_utc")).repartition("utc_day")
    for result, rows in ((duplicate_readings(together), 2), (hourly_observations(together), 3)):
        assert _plan(result).count("Exchange hashpartitioning") == 1
        assert result.count() == rows


def test_days_shared_by_providers(spark, scratch_dir):
    lines = ["datetime,A", "2017-01-01 00:00:00,280.5"]
    files = {
        "p/temperature_b1_201701.csv": (AT, [*lines, "2017-01-02 00:00:00,280.5"]),
        "q/temperature_b2_201701.csv": (AT, lines),
    }
    world = box(-10.0, -10.0, 10.0, 10.0)
    root = write_dataset(
        spark, f"{scratch_dir}/t", files, [("A", "1", "1")], [(1, "UTC", [world])], [(1, "XX", [world])], [("XX", "N")]
    )
    days = WeatherRun(spark, root).shared_days("provider").collect()
    assert [tuple(row) for row in days] == [("temperature", "A", AT.date())]


def test_numbers_of_a_line_equal_those_of_its_cells(spark):
    texts = ["t,280.5,,-1.5", "2017-01-01 00:00:00,280.5,,-1.5,.5,7.", "2017-01-01 00:00:00,28957,1e3,55f,NaN, 3.5"]
    texts += ["2017-01-01 00:00:00,280.5,-1.5,1.2.3", "2017-01-01 00:00:00,28957,-2915,29,280.1,,+,7."]
    lines = spark.createDataFrame([(m, t) for m in ("temperature", "humidity") for t in texts], "metric string, text string")
    cells = F.split("text", ",", -1)
    single = F.transform(cells, lambda raw: parsed_number(F.col("metric"), raw))
    for row in lines.select(line_numbers(F.col("metric"), F.col("text"), cells).alias("line"), single.alias("cell")).collect():
        assert row.line == row.cell

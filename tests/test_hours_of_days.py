"""Hours with readings are held as bits of their day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wxlake.operators.quality import city_month_coverage, local_reading_times, missing_hour_gaps

DAY = dt.datetime(2016, 2, 28)


def _readings(spark, *times):
    return spark.createDataFrame([("humidity", "A", time) for time in times], "metric string, city string, ts_utc timestamp_ntz")


def test_gaps_within_and_between_days(spark):
    hours = [h for h in range(60) if h not in (5, 6, 23, 24, 25)] + [100]
    times = [DAY + dt.timedelta(hours=h, minutes=10 * (h % 2)) for h in hours]
    gaps = missing_hour_gaps(_readings(spark, *times, *times))
    assert dict(gaps.dtypes)["gap_start"] == "timestamp_ntz"
    found = sorted((row.gap_start - DAY, row.gap_hours) for row in gaps.collect())
    assert found == [(dt.timedelta(hours=5), 2), (dt.timedelta(hours=23), 3), (dt.timedelta(hours=60), 40)]


def test_coverage_counts_distinct_times_from_days(spark):
    times = [DAY, DAY, DAY + dt.timedelta(hours=1), DAY + dt.timedelta(hours=1, minutes=30), DAY + dt.timedelta(days=1)]
    coverage = city_month_coverage(_readings(spark, *times))
    assert [(row.hours, row.expected) for row in coverage.collect()] == [(4, 29 * 24)]
    assert "bit_or" in coverage._jdf.queryExecution().executedPlan().toString()


def test_local_times_of_distinct_reading_times(spark):
    times = [DAY, DAY, DAY + dt.timedelta(hours=23), DAY + dt.timedelta(minutes=30)]
    readings = _readings(spark, *times).withColumn("timezone", F.lit("Asia/Tokyo"))
    found = sorted((row.ts_utc, row.ts_local - row.ts_utc, row.offset_minutes) for row in local_reading_times(readings).collect())
    assert found == [(time, dt.timedelta(hours=9), 540) for time in sorted(set(times))]

"""Feed health across providers and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stale_city_feeds(readings: DataFrame) -> DataFrame:
    """Per metric and city: the last UTC hour with a reading and how many
    hours it lags the latest reading of that metric from any city.

    A city whose feed stopped shows a large lag.  Two aggregates that
    combine partially; the per-metric maximum is joined back (one row per
    metric).
    """
    last = readings.groupBy("metric", "city").agg(F.max("ts_utc").alias("last_reading"))
    newest = last.groupBy("metric").agg(F.max("last_reading").alias("_newest"))
    return last.join(F.broadcast(newest), "metric").select(
        "metric",
        "city",
        "last_reading",
        F.timestamp_diff("HOUR", F.col("last_reading"), F.col("_newest")).alias("hours_behind"),
    )


def provider_city_overlap(readings: DataFrame) -> DataFrame:
    """City-hours of a metric delivered by more than one provider, with the
    number of providers and of distinct values, and whether they agree.

    ``readings`` carry a ``provider`` column.  Distinct counts are two-step
    aggregations, so a hot city-hour does not overload one task.
    """
    per_provider = readings.groupBy("metric", "city", "ts_utc", "provider").agg(
        F.count(F.lit(1)).alias("n")
    )
    providers = per_provider.groupBy("metric", "city", "ts_utc").agg(
        F.count(F.lit(1)).alias("providers"), F.sum("n").alias("readings")
    )
    values = readings.groupBy("metric", "city", "ts_utc").agg(
        (F.count_distinct("value") + F.count_distinct("condition")).alias("distinct_values")
    )
    return (
        providers.filter(F.col("providers") >= 2)
        .join(values, ["metric", "city", "ts_utc"])
        .withColumn("agree", F.col("distinct_values") <= 1)
    )

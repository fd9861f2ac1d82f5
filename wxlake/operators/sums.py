"""Readings summed per city, local month and time of day.

Reports that pool readings over months or longer need no single readings.  They
can share these sums, which are a few hundred times fewer, so the readings are
cleaned once and never kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.numbers import exact_totals, pooled_total, round_half_up

# Local hours (inclusive) that are summed apart from the others.
MIDDAY_HOURS = (12, 15)


def summed_readings(readings: DataFrame, *keys: Column) -> DataFrame:
    """One row per metric, nation, city, local month, midday or other hours, and ``keys``.

    ``ts_local`` stands for all times of a row: the first of the month, at the
    first midday hour or at midnight.  ``sums`` holds the count, mean, sum of squared
    deviations, min, max, exact total and the sum of values too large for it.
    """
    hour = F.when(F.hour("ts_local").between(*MIDDAY_HOURS), MIDDAY_HOURS[0]).otherwise(0)
    total, oversized = exact_totals(F.col("value"))
    names = ["metric", "nation", "city", "year", "month", "hour"]
    grouped = readings.groupBy(
        *names[:3], F.year("ts_local").alias("year"), F.month("ts_local").alias("month"), hour.alias("hour"), *keys
    ).agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            total.alias("total"),
            oversized.alias("oversized"),
        ).alias("sums")
    )
    month = F.make_date("year", "month", F.lit(1)).cast("timestamp_ntz")
    more = [c for c in grouped.columns if c not in (*names, "sums")]
    return grouped.select(*names[:3], (month + F.make_dt_interval(hours=F.col("hour"))).alias("ts_local"), "sums", *more)


def summed_mean_decimal(sums: Column) -> Column:
    """Aggregate: the mean of all summed readings; see ``pooled_mean_decimal``."""
    total = F.sum(sums.getField("total")).cast("decimal(34,12)")
    return pooled_total(total, F.sum(sums.getField("oversized")), F.sum(sums.getField("n")))


def summarize_sums(summed: DataFrame, keys: Sequence[Column], scale: int) -> DataFrame:
    """Readings, rounded mean and population deviation, min and max per group of sums."""
    names = [f"_key{i}" for i in range(len(keys))]
    rows = summed.select(*[key.alias(name) for key, name in zip(keys, names)], "sums")
    group = Window.partitionBy(*names)
    n, mean = F.col("sums.n"), F.col("sums.mean")
    rows = rows.withColumn("_mean", F.sum(n * mean).over(group) / F.sum(n).over(group))
    # Deviations within the rows, and those of the rows' means from the common mean.
    squares = F.sum(F.col("sums.m2") + n * (mean - F.col("_mean")) * (mean - F.col("_mean")))
    rounded = F.round(summed_mean_decimal(F.col("sums")), scale).cast("double")
    return rows.groupBy(*names).agg(
        F.sum(n).alias("readings"),
        F.coalesce(rounded, F.first("_mean")).alias("mean"),
        round_half_up(F.sqrt(squares / F.sum(n)), scale).alias("stddev"),
        F.min("sums.min").alias("min"),
        F.max("sums.max").alias("max"),
    )

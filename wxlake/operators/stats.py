"""Statistics over localized numeric readings.

Mean and population deviation pool every reading of a group (repeats count),
so they come from one partial/final aggregate of count, sum, M2, min and max;
nothing is a mean of means.  Means and deviations are rounded half-up to five
decimals; minima and maxima stay unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.numbers import pooled_mean, pooled_mean_decimal, pooled_mean_rounded, round_half_up
from wxlake.operators.sums import summarize_sums

SCALE = 5


def _local_parts() -> dict[str, Column]:
    return {
        "year": F.year("ts_local"),
        "month": F.month("ts_local"),
        "day": F.to_date("ts_local"),
        "hour": F.hour("ts_local"),
    }


def summarize(
    readings: DataFrame,
    keys: Sequence[str],
    with_count: bool = True,
    with_stddev: bool = True,
    rounded: bool = True,
) -> DataFrame:
    """Group readings by ``keys`` (column names, or year/month/day/hour of
    ts_local) and compute readings, mean, stddev (population), min, max."""
    parts = _local_parts()
    group = [parts[k].alias(k) if k in parts and k not in readings.columns else F.col(k) for k in keys]
    value = F.col("value")
    sd = F.stddev_pop("value")
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    aggs.append((pooled_mean_rounded(value, SCALE) if rounded else pooled_mean(value)).alias("mean"))
    if with_stddev:
        aggs.append((round_half_up(sd, SCALE) if rounded else sd).alias("stddev"))
    aggs += [F.min("value").alias("min"), F.max("value").alias("max")]
    return readings.groupBy(*group).agg(*aggs)


def monthly_stats(readings: DataFrame) -> DataFrame:
    """Per nation, local year and month: readings, mean, stddev, min, max.

    Takes readings or their sums (see ``summed_readings``).
    """
    keys = ["nation", "year", "month"]
    if "sums" in readings.columns:
        parts = _local_parts()
        stats = summarize_sums(readings, [F.col("nation"), parts["year"], parts["month"]], SCALE)
        return stats.toDF(*keys, *stats.columns[len(keys) :])
    return summarize(readings, keys)


def monthly_stats_report(readings: DataFrame) -> DataFrame:
    """The monthly-statistics report layout (Year and Month as unpadded text)."""
    return monthly_stats(readings).select(
        F.col("nation").alias("Nation"),
        F.col("year").cast("string").alias("Year"),
        F.col("month").cast("string").alias("Month"),
        F.col("mean").alias("Mean"),
        F.col("stddev").alias("Stddev"),
        F.col("min").alias("Min"),
        F.col("max").alias("Max"),
    )


def monthly_stats_rollup(readings: DataFrame) -> DataFrame:
    """Statistics per nation at month, year and whole-record level at once.

    A single ROLLUP over (nation, year, month); the grand total is dropped.
    """
    parts = _local_parts()
    rolled = (
        readings.withColumn("year", parts["year"])
        .withColumn("month", parts["month"])
        .rollup("nation", "year", "month")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("readings"),
            pooled_mean_rounded(F.col("value"), SCALE).alias("mean"),
            round_half_up(F.stddev_pop("value"), SCALE).alias("stddev"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .filter(F.col("_gid") < 7)
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("all")
    return rolled.select(
        level.alias("level"), "nation", "year", "month", "readings", "mean", "stddev", "min", "max"
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per city and local day: readings, mean (rounded), min, max, range."""
    return (
        summarize(readings, ["city", "day"], with_stddev=False)
        .withColumn("range", F.col("max") - F.col("min"))
    )


def year_over_year_monthly_change(readings: DataFrame) -> DataFrame:
    """Nation-month mean against the same month a year earlier.

    The previous year comes from a lag over the (small) monthly result, so the
    readings are scanned and aggregated once.
    """
    parts = _local_parts()
    monthly = readings.groupBy(
        "nation", parts["year"].alias("year"), parts["month"].alias("month")
    ).agg(pooled_mean_decimal(F.col("value")).alias("mean"))
    w = Window.partitionBy("nation", "month").orderBy("year")

    def rounded(c: F.Column) -> F.Column:
        return F.round(c, SCALE).cast("double")

    return (
        monthly.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_mean", F.lag("mean").over(w))
        .filter(F.col("prev_year") == F.col("year") - 1)
        .select(
            "nation",
            "year",
            "month",
            rounded(F.col("mean")).alias("mean"),
            rounded(F.col("prev_mean")).alias("previous_mean"),
            rounded(F.col("mean") - F.col("prev_mean")).alias("change"),
        )
    )


def approx_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per nation and local month.

    Uses mergeable quantile summaries (rank error about 1/accuracy of n).
    """
    parts = _local_parts()
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (
        readings.groupBy("nation", parts["year"].alias("year"), parts["month"].alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "nation",
            "year",
            "month",
            "readings",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def cities_reporting(readings: DataFrame) -> DataFrame:
    """Per nation and UTC day: readings and the number of distinct cities.

    The distinct count is computed in two aggregation steps (nation, day,
    city first), so it is exact, combines partially and tolerates hot days.
    """
    per_city = readings.groupBy("nation", F.to_date("ts_utc").alias("day"), "city").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_city.groupBy("nation", "day").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("cities")
    )


def hottest_city_per_nation_day(readings: DataFrame) -> DataFrame:
    """Per nation and local day: the highest reading, the city holding it
    (smallest name on ties) and the earliest local time it was reached.

    One min-struct aggregate of (-value, city, ts_local) picks all three.
    """
    best = readings.groupBy("nation", F.to_date("ts_local").alias("day")).agg(
        F.min(F.struct((-F.col("value")).alias("neg"), F.col("city"), F.col("ts_local"))).alias("b")
    )
    return best.select(
        "nation",
        "day",
        F.col("b.city").alias("city"),
        (-F.col("b.neg")).alias("max_value"),
        F.col("b.ts_local").alias("at"),
    )

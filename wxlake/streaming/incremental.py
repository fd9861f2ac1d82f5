"""Incremental jobs over arriving feed files.

Each job runs one Structured Streaming query whose micro-batches apply the
landing rule, clean the landed files with the same operators as the batch
jobs, and update their outputs:

* landed lines and cleaned readings are appended per batch;
* monthly statistics and clear-day counts are kept as state tables: batch n
  writes version n computed from version n-1 and its own rows only, so a
  replayed batch rewrites the same version and nothing is counted twice.

The city dimension is built once from the static tables before the stream
starts and joined to every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.numbers import exact_totals, pooled_total, round_half_up
from wxlake.operators.cleaning import clean_cells, line_numbers, quarantine_cells
from wxlake.operators.conditions import CLEAR_SKY, MIN_CLEAR_HOURS
from wxlake.operators.unpivot import unpivot_cells
from wxlake.plans.context import WeatherRun
from wxlake.sources.feeds import FEED_METRICS, NUMERIC_METRICS, landed_data_lines
from wxlake.streaming.landing import (
    FeedStreamPaths,
    _earlier_batches,
    land_batch,
    landed_files,
    line_drop_stream,
    run_feed_stream,
)

STAT_KEYS = ["metric", "nation", "year", "month"]
STAT_STATE = (
    "metric string, nation string, year int, month int, n long, mean double, m2 double, min double, max double, "
    "total decimal(34,12), oversized double"
)
DAY_STATE = "city string, day date, clear_hours long"


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _earlier_batches(spark, path, schema, 1 << 62).drop("batch_id")


def _latest_version(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """The state version written by the last batch before ``before``."""
    earlier = _earlier_batches(spark, path, schema, before)
    last = earlier.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return earlier.filter(F.col("batch_id") == last).drop("batch_id")


def _clean_batch(lines: DataFrame, landed: DataFrame, cities: DataFrame, metrics) -> tuple[DataFrame, DataFrame]:
    """Cleaned readings and quarantined cells of the ``landed`` files of a batch."""

    def numbers(text, cells):
        return line_numbers(F.col("metric"), text, cells)

    placed = unpivot_cells(landed_data_lines(lines, tuple(metrics), cities=cities, files=landed), numbers=numbers)
    cells = unpivot_cells(landed_data_lines(lines, tuple(metrics), files=landed), numbers=numbers)
    return clean_cells(placed, cities), quarantine_cells(cells, cities)


def land_feed_files_to(spark: SparkSession, source_dir: str, stream_root: str) -> DataFrame:
    """Land arriving files into ``<stream_root>/lines`` and return the landed
    table (file_path, file_name, line_no, line)."""
    paths = FeedStreamPaths(stream_root)

    def handle(lines: DataFrame, batch_id: int) -> None:
        land_batch(lines, paths, batch_id).write.mode("overwrite").parquet(paths.batch("lines", batch_id))

    run_feed_stream(line_drop_stream(spark, source_dir), paths, handle)
    return _read_batches(spark, paths.table("lines"), "provider string, file_path string, file_name string, line_no int, line string, landed_at timestamp_ntz").select(
        "file_path", "file_name", "line_no", "line"
    )


def incremental_clean_readings_to(
    spark: SparkSession, tables_dir: str, source_dir: str, stream_root: str
) -> DataFrame:
    """Append cleaned readings of arriving files to ``<stream_root>/readings``
    (and rejected cells to ``quarantine``); return the readings table."""
    paths = FeedStreamPaths(stream_root)
    cities = WeatherRun(spark, tables_dir).usable_cities()

    def handle(lines: DataFrame, batch_id: int) -> None:
        landed = landed_files(lines, paths, batch_id)
        readings, rejected = _clean_batch(lines, landed, cities, FEED_METRICS)
        readings.write.mode("overwrite").parquet(paths.batch("readings", batch_id))
        rejected.write.mode("overwrite").parquet(paths.batch("quarantine", batch_id))

    run_feed_stream(line_drop_stream(spark, source_dir), paths, handle)
    schema = (
        "metric string, city string, nation string, ts_utc timestamp_ntz, ts_local timestamp_ntz, "
        "value double, condition string"
    )
    return _read_batches(spark, paths.table("readings"), schema)


def batch_moments(readings: DataFrame) -> DataFrame:
    """Count, mean, M2 (sum of squared deviations), min, max, the exact decimal
    total and the sum of values too large for it, per metric, nation, local year
    and month."""
    total, oversized = exact_totals(F.col("value"))
    return readings.groupBy(
        "metric", "nation", F.year("ts_local").alias("year"), F.month("ts_local").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        total.alias("total"),
        F.coalesce(oversized, F.lit(0.0)).alias("oversized"),
    )


def merge_moments(old: DataFrame, new: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """Combine two sets of moments per key (parallel variance formula)."""
    cols = ("n", "mean", "m2", "min", "max", "total", "oversized")
    o = old.select(*keys, *[F.col(c).alias(f"o_{c}") for c in cols])
    b = new.select(*keys, *[F.col(c).alias(f"b_{c}") for c in cols])
    j = o.join(b, keys, "full_outer")
    n1 = F.coalesce(F.col("o_n"), F.lit(0))
    n2 = F.coalesce(F.col("b_n"), F.lit(0))
    n = n1 + n2
    delta = F.col("b_mean") - F.col("o_mean")
    both = F.col("o_n").isNotNull() & F.col("b_n").isNotNull()
    mean = F.when(both, F.col("o_mean") + delta * n2 / n).otherwise(F.coalesce("o_mean", "b_mean"))
    m2 = F.when(both, F.col("o_m2") + F.col("b_m2") + delta * delta * n1 * n2 / n).otherwise(
        F.coalesce("o_m2", "b_m2")
    )
    return j.select(
        *keys,
        n.cast("long").alias("n"),
        mean.alias("mean"),
        m2.alias("m2"),
        F.least("o_min", "b_min").alias("min"),
        F.greatest("o_max", "b_max").alias("max"),
        (F.coalesce("o_total", F.lit(0)) + F.coalesce("b_total", F.lit(0))).cast("decimal(34,12)").alias("total"),
        (F.coalesce("o_oversized", F.lit(0.0)) + F.coalesce("b_oversized", F.lit(0.0))).alias("oversized"),
    )


def moments_report(state: DataFrame) -> DataFrame:
    """Statistics from moments: readings, rounded mean (see
    ``pooled_mean_rounded``) and population deviation, min and max."""
    sd = F.sqrt(F.greatest(F.col("m2") / F.col("n"), F.lit(0.0)))
    exact_mean = pooled_total(F.col("total"), F.col("oversized"), F.col("n"))
    mean = F.coalesce(F.round(exact_mean, 5).cast("double"), F.col("mean"))
    return state.select(
        *STAT_KEYS,
        F.col("n").alias("readings"),
        mean.alias("mean"),
        round_half_up(sd).alias("stddev"),
        "min",
        "max",
    )


def incremental_monthly_stats_to(
    spark: SparkSession, tables_dir: str, source_dir: str, stream_root: str
) -> DataFrame:
    """Keep nation-month statistics of the numeric metrics up to date as
    files arrive; late files update the months they cover.  Returns the
    statistics of the latest state version."""
    paths = FeedStreamPaths(stream_root)
    cities = WeatherRun(spark, tables_dir).usable_cities()

    def handle(lines: DataFrame, batch_id: int) -> None:
        landed = landed_files(lines, paths, batch_id)
        readings, _ = _clean_batch(lines, landed, cities, NUMERIC_METRICS)
        previous = _latest_version(spark, paths.table("moments"), STAT_STATE, batch_id)
        merged = merge_moments(previous, batch_moments(readings))
        merged.write.mode("overwrite").parquet(paths.batch("moments", batch_id))

    run_feed_stream(line_drop_stream(spark, source_dir), paths, handle)
    return moments_report(_latest_version(spark, paths.table("moments"), STAT_STATE, 1 << 62))


def incremental_clear_days_to(
    spark: SparkSession, tables_dir: str, source_dir: str, stream_root: str
) -> DataFrame:
    """Keep clear-day counts per city and local month up to date as
    condition files arrive.  A day's clear-hour count accumulates across
    batches, so a later file can make a day clear.  Returns the counts of the
    latest state version."""
    paths = FeedStreamPaths(stream_root)
    cities = WeatherRun(spark, tables_dir).usable_cities()

    def handle(lines: DataFrame, batch_id: int) -> None:
        landed = landed_files(lines, paths, batch_id)
        readings, _ = _clean_batch(lines, landed, cities, ["weather_description"])
        hours = (
            readings.filter(F.col("condition") == CLEAR_SKY)
            .groupBy("city", F.to_date("ts_local").alias("day"))
            .agg(F.count(F.lit(1)).alias("clear_hours"))
        )
        previous = _latest_version(spark, paths.table("clear_hours"), DAY_STATE, batch_id)
        merged = (
            previous.unionByName(hours).groupBy("city", "day").agg(F.sum("clear_hours").alias("clear_hours"))
        )
        merged.write.mode("overwrite").parquet(paths.batch("clear_hours", batch_id))

    run_feed_stream(line_drop_stream(spark, source_dir), paths, handle)
    days = _latest_version(spark, paths.table("clear_hours"), DAY_STATE, 1 << 62)
    return (
        days.filter(F.col("clear_hours") >= MIN_CLEAR_HOURS)
        .groupBy("city", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("clear_days"))
    )

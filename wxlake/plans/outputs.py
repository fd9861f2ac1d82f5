"""Jobs that write their results: tables, quarantines and CSV reports.

Each ``*_to`` function takes explicit output paths, writes, and returns the
written result read back.  Nothing is overwritten: an existing path is an
error.  The ``(spark, tables_dir)`` jobs in ``wxlake.plans.jobs`` call these
with a fresh folder under the shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import cities as city_ops
from wxlake.operators import forecast
from wxlake.operators import quality as quality_ops
from wxlake.operators.cleaning import REASONS, kept_readings, labelled_cells, quarantine_cells
from wxlake.operators.observations import hourly_observations
from wxlake.plans.context import WeatherRun, feed_output
from wxlake.plans.sizing import partitions_for
from wxlake.sinks.reports import write_report, write_table
from wxlake.sources.feeds import FEED_METRICS

READING_COLUMNS = ["metric", "city", "nation", "ts_utc", "ts_local", "value", "condition"]
# Lines that one task of the per-file validation holds.
CHECKED_LINES_PER_TASK = 250_000


def validate_cities_to(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    """Label every city row and write the rejected ones to a quarantine table."""
    labelled = city_ops.validate_cities(WeatherRun(spark, tables_dir).tables.city_attributes)
    write_table(labelled.filter(~F.col("valid")), quarantine_path)
    return labelled


def build_city_dimension_to(
    spark: SparkSession, tables_dir: str, dimension_path: str, quarantine_path: str
) -> DataFrame:
    """Write the city dimension table and quarantine the rejected city rows."""
    run = WeatherRun(spark, tables_dir)
    labelled = city_ops.validate_cities(run.tables.city_attributes)
    write_table(labelled.filter(~F.col("valid")), quarantine_path)
    write_table(run.city_dimension(), dimension_path)
    return spark.read.parquet(dimension_path)


def clean_feed_to(
    spark: SparkSession, tables_dir: str, metric: str, readings_path: str, rejects_path: str
) -> DataFrame:
    """Write one metric's cleaned readings as a table and the count of
    rejected cells per reason; return the written readings."""
    run = WeatherRun(spark, tables_dir)
    cells = labelled_cells(run.cells([metric], numbers=True), run.usable_cities(), metric)
    # The rejects are counted while the readings are written.
    seen = Observation("rejected cells")
    counts = [F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS]
    readings = kept_readings(cells.observe(seen, *counts), run.usable_cities())
    write_table(feed_output(readings, metric), readings_path)
    rejected = [(reason, cells) for reason, cells in seen.get.items() if cells]
    write_table(spark.createDataFrame(rejected, "reason string, cells long"), rejects_path)
    return spark.read.parquet(readings_path)


def localized_readings_to(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write all cleaned readings partitioned by metric and UTC month."""
    # Rebalancing clusters the lines by output partition so each task writes few
    # files, while adaptive execution splits a month that holds a large share
    # of the rows over several tasks and merges small ones.
    readings = WeatherRun(spark, tables_dir).readings(FEED_METRICS, "time_text", together="month")
    readings = readings.withColumn("utc_month", F.left("time_text", F.lit(7))).drop("time_text")
    write_table(readings, path, partition_by=["metric", "utc_month"])
    return spark.read.schema(readings.schema).parquet(path).select(*READING_COLUMNS)


def quarantine_to(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write every rejected raw cell with its first reason to its own table."""
    run = WeatherRun(spark, tables_dir)
    rejected = quarantine_cells(run.cells(FEED_METRICS), run.usable_cities()).select(
        "file_path", "line_no", "metric", "city", "raw", "reason"
    )
    write_table(rejected, path)
    return spark.read.parquet(path)


def feed_quality_to(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the per-file validation report as a table."""
    run = WeatherRun(spark, tables_dir)
    # Telling repeated lines apart takes about 1 KB of memory for each line of a task.
    partitions = partitions_for(spark, run.tables.feed_lines.count(), CHECKED_LINES_PER_TASK)
    lines = run.data_lines(FEED_METRICS, keep_header_repeats=True, partitions=partitions)
    report = quality_ops.feed_quality_by_file(lines, run.headers(FEED_METRICS), run.usable_cities())
    write_table(report, path)
    return spark.read.parquet(path)


def hourly_observations_to(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the four feeds side by side, partitioned by UTC month."""
    rows = hourly_observations(WeatherRun(spark, tables_dir).readings(FEED_METRICS, "utc_day", together="day"))
    dated = rows.withColumn("utc_month", F.date_format("ts_utc", "yyyy-MM"))
    write_table(dated.hint("rebalance", "utc_month"), path, partition_by=["utc_month"])
    return spark.read.schema(dated.schema).parquet(path).select(*rows.columns)


def temperature_forecast_to(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Train the next-day forecast on all dates before the latest ones, save the
    model under ``work_dir`` and return its forecasts for the latest dates.

    Those are the ``TEST_DAYS`` latest dates with readings and the day after.
    """
    means = forecast.daily_means(WeatherRun(spark, tables_dir).temperature())
    write_table(means, f"{work_dir}/daily_means")
    means = spark.read.parquet(f"{work_dir}/daily_means")
    latest = [row.day for row in means.select("day").distinct().orderBy(F.desc("day")).limit(forecast.TEST_DAYS).collect()]
    tested = latest + [day + dt.timedelta(days=1) for day in latest[:1]]
    examples = forecast.forecast_examples(means)
    model = forecast.train_forecast(examples.filter(F.col("day") < latest[-1])) if latest else None
    if model is not None:
        model.save(f"{work_dir}/model")
        model = LinearRegressionModel.load(f"{work_dir}/model")
    return forecast.apply_forecast(examples.filter(F.col("day").isin(tested)), model)


def apply_redeliveries_to(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Build the readings table from the first landed copy of every file,
    then merge every re-delivered copy into it by metric, city and hour (the
    latest delivery wins) and write the merged table.

    The readings of all copies are cleaned once and staged; merging is
    idempotent, so re-applying the same re-deliveries changes nothing.
    """
    from wxlake.operators.deliveries import upsert_readings

    run = WeatherRun(spark, tables_dir)
    delivered = run.readings(FEED_METRICS, "file_path", "landed_at", all_copies=True)
    write_table(delivered, f"{work_dir}/delivered")
    delivered = spark.read.parquet(f"{work_dir}/delivered")
    first_copies = run.headers(FEED_METRICS).select("file_path")
    existing = delivered.join(first_copies, "file_path", "left_semi")
    redelivered = delivered.join(first_copies, "file_path", "left_anti")
    write_table(upsert_readings(existing, redelivered), f"{work_dir}/readings")
    return spark.read.parquet(f"{work_dir}/readings").select(*READING_COLUMNS)


def report_to(report: DataFrame, path: str, order_by: Sequence[F.Column] = ()) -> DataFrame:
    """Write a report as one CSV file with a header (refusing to overwrite)
    and return the written report, read back with the report's schema."""
    write_report(report, path, order_by)
    return report.sparkSession.read.schema(report.schema).options(header=True, multiLine=True).csv(path)


__all__ = [
    "validate_cities_to",
    "build_city_dimension_to",
    "clean_feed_to",
    "localized_readings_to",
    "quarantine_to",
    "feed_quality_to",
    "hourly_observations_to",
    "temperature_forecast_to",
    "apply_redeliveries_to",
    "report_to",
]

"""The feeds side by side, and the condition that prevailed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.sources.feeds import NUMERIC_METRICS


def hourly_observations(readings: DataFrame) -> DataFrame:
    """One row per city, nation and reading time with all four metrics.

    Numbers are means over the readings of that time, repeats included; the
    condition is the most frequent text, the smallest one on ties.  A metric
    without readings is null, and ``readings`` counts those of all metrics.

    Readings are first added up per condition text.  Readings that carry
    ``utc_day`` and lie together by it are not shuffled again.
    """
    keys = [*(["utc_day"] if "utc_day" in readings.columns else []), "city", "nation", "ts_utc", "ts_local"]
    own = {metric: F.when(F.col("metric") == metric, F.col("value")) for metric in NUMERIC_METRICS}
    sums = [F.sum(value).alias(f"{metric}_sum") for metric, value in own.items()]
    counts = [F.count(value).alias(f"{metric}_n") for metric, value in own.items()]
    texts = readings.groupBy(*keys, "condition").agg(*sums, *counts, F.count(F.lit(1)).alias("n"))
    means = [(F.sum(f"{m}_sum") / F.nullif(F.sum(f"{m}_n"), F.lit(0))).alias(m) for m in NUMERIC_METRICS]
    ranked = F.when(F.col("condition").isNotNull(), F.struct((-F.col("n")).alias("rank"), "condition"))
    hours = texts.groupBy(*keys).agg(*means, F.min(ranked).alias("top"), F.sum("n").alias("readings"))
    return hours.select(*keys[-4:], *NUMERIC_METRICS, F.col("top.condition").alias("condition"), "readings")


def dominant_daily_condition(conditions: DataFrame) -> DataFrame:
    """Per city and local day the most frequent condition text (the smallest on
    ties), how many readings have it and their share of the day's readings.

    Readings are counted per text before the texts of a day meet.
    """
    texts = conditions.groupBy("city", F.to_date("ts_local").alias("day"), "condition").agg(F.count(F.lit(1)).alias("n"))
    days = texts.groupBy("city", "day").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "condition", "n")).alias("top"), F.sum("n").alias("total")
    )
    return days.select(
        "city", "day", "top.condition", F.col("top.n").alias("readings"), (F.col("top.n") / F.col("total")).alias("share")
    )

"""Next-day forecasts of a city's mean temperature by a trained linear model.

The model corrects the simplest forecast, that tomorrow will be like today, by
how today compares with the days before it and by the time of year.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.numbers import is_finite

TEST_DAYS = 30
#: Days whose mean lies outside hold broken readings and teach nothing (kelvin).
PLAUSIBLE = (150.0, 350.0)
FEATURES = ["against_day_before", "against_week", "season_sin", "season_cos"]


def daily_means(temperature: DataFrame) -> DataFrame:
    """``city, day, mean`` per local date, repeats included."""
    return temperature.groupBy("city", F.to_date("ts_local").alias("day")).agg(F.avg("value").alias("mean"))


def forecast_examples(means: DataFrame) -> DataFrame:
    """One example per city and day that follows a day with readings.

    ``previous`` is the mean of the day before and ``actual`` the day's own, null
    without readings.  The features come from earlier dates only.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    record = Window.partitionBy("city").orderBy("number")
    day = F.date_add("day", 1)
    turn = 2 * math.pi * F.dayofyear(day) / 365.25
    before = F.coalesce(F.first("mean").over(record.rangeBetween(-1, -1)), F.col("mean"))
    return means.withColumn("number", number).select(
        "city",
        day.alias("day"),
        F.col("mean").alias("previous"),
        F.first("mean").over(record.rangeBetween(1, 1)).alias("actual"),
        (F.col("mean") - before).alias("against_day_before"),
        (F.col("mean") - F.avg("mean").over(record.rangeBetween(-6, 0))).alias("against_week"),
        F.sin(turn).alias("season_sin"),
        F.cos(turn).alias("season_cos"),
    )


def train_forecast(examples: DataFrame) -> LinearRegressionModel | None:
    """A model of ``actual - previous``, or None without plausible examples.

    Huber's loss keeps single broken days from bending the model.
    """
    known = examples.filter(F.col("actual").between(*PLAUSIBLE) & F.col("previous").between(*PLAUSIBLE))
    known = known.filter(F.abs("against_week") < PLAUSIBLE[1]).withColumn("change", F.col("actual") - F.col("previous"))
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known).select("features", "change")
    if known.isEmpty():
        return None
    return LinearRegression(labelCol="change", loss="huber", regParam=0.001, maxIter=50).fit(known)


def apply_forecast(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """``city, day, previous, actual, predicted``; without a model, or where it
    gives no finite number, the forecast is the previous day's mean."""
    change = F.lit(0.0)
    if model is not None:
        change = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    predicted = F.col("previous") + change
    predicted = F.when(is_finite(predicted), predicted).otherwise(F.col("previous"))
    return examples.select("city", "day", "previous", "actual", predicted.alias("predicted"))

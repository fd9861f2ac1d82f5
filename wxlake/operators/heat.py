"""Heat waves: runs of days that are unusually hot for the city and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_PERCENT = 90
MIN_DAYS = 3


def heat_waves(temperature: DataFrame, percent: int = HOT_PERCENT, min_days: int = MIN_DAYS) -> DataFrame:
    """Per city every run of at least ``min_days`` dates that are all hot.

    A day is hot when its highest reading exceeds the threshold of its calendar
    month: the smallest daily maximum of that month, over all years, that at
    least ``percent`` per cent of them do not exceed.  A date without readings
    ends a run; the end of a month or year does not.

    The windows see one row per city and day, all of a city in one partition.
    """
    days = temperature.groupBy("city", F.to_date("ts_local").alias("day")).agg(F.max("value").alias("peak"))
    days = days.repartition("city").withColumn("month", F.month("day"))
    of_month = Window.partitionBy("city", "month")
    place = F.row_number().over(of_month.orderBy("peak"))
    needed = F.ceil(F.count(F.lit(1)).over(of_month) * percent / F.lit(100).cast("decimal(3,0)"))
    days = days.withColumn("limit", F.when(place == needed, F.col("peak")))
    hot = days.withColumn("limit", F.max("limit").over(of_month)).filter(F.col("peak") > F.col("limit"))
    # Days in a row, less their rank, give the same date.
    rank = F.row_number().over(Window.partitionBy("city").orderBy("day"))
    runs = hot.withColumn("run", F.date_sub("day", rank)).groupBy("city", "run")
    waves = runs.agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("peak").alias("peak"),
    )
    return waves.filter(F.col("days") >= min_days).drop("run")

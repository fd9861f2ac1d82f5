"""Readings that stand out from the hours around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 12
KELVIN = 20.0
#: Hours of a city's record that one task looks at together, besides the margins.
BLOCK_HOURS = 24 * 28


def median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two."""
    ordered = F.sort_array(values)
    low, high = F.floor((F.size(values) - 1) / 2).cast("int"), F.floor(F.size(values) / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def suspect_readings(
    readings: DataFrame, hours: int = HOURS, tolerance: float = KELVIN, block_hours: int = BLOCK_HOURS
) -> DataFrame:
    """``readings`` whose value differs by more than ``tolerance`` from ``expected``.

    ``expected`` is the median of all readings of the same city from ``hours``
    before to ``hours`` after, the reading itself and repeats included.
    ``readings`` has ``city, ts_utc, value`` and any other columns.

    A city's record is cut into blocks of ``block_hours``.  Readings near a cut
    are also sent to the block on its other side, where they only count for
    medians, so a long record is spread over many tasks and no border matters.
    """
    if block_hours < hours:
        raise ValueError("a block must be at least as long as the time before and after")
    reach, length = hours * 3600, block_hours * 3600
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts_utc"))
    timed = readings.select(F.struct(*readings.columns).alias("reading"), "city", "value", second.alias("second"))
    own = F.floor(F.col("second") / length)
    first, last = F.floor((F.col("second") - reach) / length), F.floor((F.col("second") + reach) / length)
    blocks = timed.withColumn("own", own).withColumn("block", F.explode(F.sequence(first, last)))
    around = Window.partitionBy("city", "block").orderBy("second").rangeBetween(-reach, reach)
    judged = blocks.withColumn("expected", median(F.collect_list("value").over(around)))
    apart = F.abs(F.col("value") - F.col("expected")) > tolerance
    return judged.filter((F.col("own") == F.col("block")) & apart).select("reading.*", "expected")

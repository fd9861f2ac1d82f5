"""Clear-sky analyses over localized condition readings.

A clear day is a city's local date with at least ``min_hours`` readings whose
text is exactly the clear condition (case and spaces matter; repeated readings
count each time).  Filtering on the exact text happens before any grouping,
so only clear readings are shuffled, and every count combines partially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Defaults of the clear-spring report.
CLEAR_SKY = "sky is clear"
SPRING_MONTHS = (3, 4, 5)
MIN_CLEAR_HOURS = 18
MIN_CLEAR_DAYS = 15


def daily_condition_hours(conditions: DataFrame) -> DataFrame:
    """Readings per city, local date and exact condition text."""
    return conditions.groupBy(
        "city", F.to_date("ts_local").alias("day"), F.col("condition")
    ).agg(F.count(F.lit(1)).alias("hours"))


def clear_days(
    conditions: DataFrame,
    condition: str = CLEAR_SKY,
    min_hours: int = MIN_CLEAR_HOURS,
    by: Sequence[str] = ("city",),
) -> DataFrame:
    """Clear days: ``by`` columns and day, with the clear-hour count."""
    return (
        conditions.filter(F.col("condition") == condition)
        .groupBy(*by, F.to_date("ts_local").alias("day"))
        .agg(F.count(F.lit(1)).alias("clear_hours"))
        .filter(F.col("clear_hours") >= min_hours)
    )


def monthly_clear_days(
    conditions: DataFrame, condition: str = CLEAR_SKY, min_hours: int = MIN_CLEAR_HOURS
) -> DataFrame:
    """Clear days per city, local year and month (months with at least one)."""
    return (
        clear_days(conditions, condition, min_hours)
        .groupBy("city", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("clear_days"))
    )


def clear_months(
    conditions: DataFrame,
    condition: str = CLEAR_SKY,
    min_hours: int = MIN_CLEAR_HOURS,
    min_days: int = MIN_CLEAR_DAYS,
) -> DataFrame:
    """City-months with at least ``min_days`` clear days."""
    return monthly_clear_days(conditions, condition, min_hours).filter(F.col("clear_days") >= min_days)


def clear_sky_city_years(
    conditions: DataFrame,
    months: Sequence[int] = SPRING_MONTHS,
    condition: str = CLEAR_SKY,
    min_hours: int = MIN_CLEAR_HOURS,
    min_days: int = MIN_CLEAR_DAYS,
    month_basis: str = "utc",
) -> DataFrame:
    """(year, city) pairs where every listed local month has enough clear days.

    ``month_basis='utc'`` selects readings by their UTC month before working
    in local time; 'local' selects by the local month.  Either way only the
    listed local months can qualify.
    """
    months = list(months)
    if month_basis == "utc":
        selected = conditions.filter(F.month("ts_utc").isin(months))
    elif month_basis == "local":
        selected = conditions.filter(F.month("ts_local").isin(months))
    else:
        raise ValueError(f"month_basis must be 'utc' or 'local', not {month_basis!r}")
    good = (
        monthly_clear_days(selected, condition, min_hours)
        .filter((F.col("clear_days") >= min_days) & F.col("month").isin(months))
    )
    return (
        good.groupBy("year", "city")
        .agg(F.count(F.lit(1)).alias("months"))
        .filter(F.col("months") == len(set(months)))
        .select("year", "city")
    )


def index_within_year(city_years: DataFrame) -> DataFrame:
    """Number each year's cities from 1 in code-point order of the name.

    Input is one row per qualifying city-year, a small result.
    """
    w = Window.partitionBy("year").orderBy("city")
    return city_years.withColumn("index", F.row_number().over(w))


def clear_sky_report(city_years: DataFrame) -> DataFrame:
    """The clear-spring report layout: Index, Year, City as text."""
    return index_within_year(city_years).select(
        F.col("index").cast("string").alias("Index"),
        F.col("year").cast("string").alias("Year"),
        F.col("city").alias("City"),
    )


def report_order() -> list[F.Column]:
    """How the rows of the clear-spring report are sorted in its file."""
    return [F.col("Year").cast("int"), F.col("Index").cast("int")]


def cities_by_year(city_years: DataFrame) -> DataFrame:
    """Per year, the sorted list of distinct qualifying cities.

    A year's list holds at most one entry per city of the dimension.
    """
    return city_years.groupBy("year").agg(F.array_sort(F.collect_set("city")).alias("cities"))


def spring_clear_day_pivot(
    conditions: DataFrame, condition: str = CLEAR_SKY, min_hours: int = MIN_CLEAR_HOURS
) -> DataFrame:
    """Per city and local year with a reading in local March-May: clear days
    in each of the three months side by side (0 when none)."""
    spring = conditions.filter(F.month("ts_local").isin(3, 4, 5))
    daily = spring.groupBy("city", F.to_date("ts_local").alias("day")).agg(
        F.count_if(F.col("condition") == condition).alias("clear_hours")
    )
    clear = (F.col("clear_hours") >= min_hours).cast("long")
    return daily.groupBy("city", F.year("day").alias("year")).agg(
        F.sum(F.when(F.month("day") == 3, clear).otherwise(0)).alias("march"),
        F.sum(F.when(F.month("day") == 4, clear).otherwise(0)).alias("april"),
        F.sum(F.when(F.month("day") == 5, clear).otherwise(0)).alias("may"),
    )


def condition_share_by_nation_month(conditions: DataFrame) -> DataFrame:
    """Share of readings per condition text within each nation and local month."""
    counts = conditions.groupBy(
        "nation", F.year("ts_local").alias("year"), F.month("ts_local").alias("month"), "condition"
    ).agg(F.count(F.lit(1)).alias("readings"))
    month = ["nation", "year", "month"]
    totals = counts.groupBy(month).agg(F.sum("readings").alias("total"))
    return counts.join(totals, month).withColumn("share", F.col("readings") / F.col("total")).select(
        *month, "condition", "readings", "share"
    )


def longest_clear_spell(
    conditions: DataFrame, condition: str = CLEAR_SKY, min_hours: int = MIN_CLEAR_HOURS
) -> DataFrame:
    """Per city and year, the longest run of consecutive clear days starting
    in that year, and its first day (the earliest among equally long runs).

    Runs are found with the gaps-and-islands rule: day minus its rank within
    the city is constant along a run.  The window holds at most one row per
    city and calendar day.
    """
    days = clear_days(conditions, condition, min_hours).select("city", "day")
    w = Window.partitionBy("city").orderBy("day")
    runs = (
        days.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
        .groupBy("city", "run")
        .agg(F.min("day").alias("start_date"), F.count(F.lit(1)).alias("spell_days"))
    )
    best = runs.groupBy("city", F.year("start_date").alias("year")).agg(
        F.min(F.struct((-F.col("spell_days")).alias("neg"), F.col("start_date"))).alias("best")
    )
    return best.select(
        "city",
        "year",
        (-F.col("best.neg")).cast("int").alias("spell_days"),
        F.col("best.start_date").alias("start_date"),
    )


def top_clear_cities_per_nation(
    conditions: DataFrame, k: int = 5, condition: str = CLEAR_SKY, min_hours: int = MIN_CLEAR_HOURS
) -> DataFrame:
    """Per nation and local year, the ``k`` cities with the most clear days
    (ties by name); planned as a per-group limit before the final window."""
    counts = (
        clear_days(conditions, condition, min_hours, by=("nation", "city"))
        .groupBy("nation", F.year("day").alias("year"), "city")
        .agg(F.count(F.lit(1)).alias("clear_days"))
    )
    w = Window.partitionBy("nation", "year").orderBy(F.desc("clear_days"), "city")
    return (
        counts.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("nation", "year", "position", "city", "clear_days")
    )

"""Seasonal temperature swing: midday warm-season minus cold-season mean.

Readings at local hours 12-15 (to 15:59:59) are pooled per nation, local year
and city; the warm (June-September) and cold (January-April) means come from
one conditional aggregation, so the readings are scanned once and no
self-join of seasons is needed.  Rankings and year-over-year comparisons run
on that small per-city result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.numbers import pooled_mean, pooled_mean_decimal
from wxlake.operators.sums import MIDDAY_HOURS, summed_mean_decimal

# Defaults of the seasonal-swing report.
WARM_MONTHS = (6, 7, 8, 9)
COLD_MONTHS = (1, 2, 3, 4)
REPORT_YEAR = 2017
TOP_K = 3
SCALE = 5
# Ranges that a global sort is numbered in.
SORT_RANGES = 64


def midday_readings(
    readings: DataFrame,
    years: Sequence[int] | None = None,
    months: Sequence[int] = WARM_MONTHS + COLD_MONTHS,
    hours: tuple[int, int] = MIDDAY_HOURS,
) -> DataFrame:
    """Readings at local hours ``hours`` (inclusive) of the listed months
    and, when given, local years."""
    cond = F.hour("ts_local").between(*hours) & F.month("ts_local").isin(list(months))
    if years is not None:
        cond = cond & F.year("ts_local").isin(list(years))
    return readings.filter(cond)


def seasonal_means(
    readings: DataFrame,
    warm_months: Sequence[int] = WARM_MONTHS,
    cold_months: Sequence[int] = COLD_MONTHS,
    hours: tuple[int, int] = MIDDAY_HOURS,
) -> DataFrame:
    """Per nation, local year, city and season: readings and pooled mean."""
    season = F.when(F.month("ts_local").isin(list(warm_months)), "warm").when(
        F.month("ts_local").isin(list(cold_months)), "cold"
    )
    return (
        midday_readings(readings, None, tuple(warm_months) + tuple(cold_months), hours)
        .groupBy("nation", F.year("ts_local").alias("year"), "city", season.alias("season"))
        .agg(F.count(F.lit(1)).alias("readings"), pooled_mean(F.col("value")).alias("mean"))
    )


def seasonal_differences(
    readings: DataFrame,
    years: Sequence[int] | None = None,
    warm_months: Sequence[int] = WARM_MONTHS,
    cold_months: Sequence[int] = COLD_MONTHS,
    hours: tuple[int, int] = MIDDAY_HOURS,
) -> DataFrame:
    """Per nation, local year and city with both seasons: warm, cold and the
    signed difference warm - cold (unrounded doubles).

    The means are exact decimals, so ``diff_exact`` (decimal) ranks and
    rounds without depending on summation order.  Sums of readings (see
    ``summed_readings``) will do for the midday hours that they are kept by.
    """
    month = F.month("ts_local")
    pooled, value = pooled_mean_decimal, F.col("value")
    if "sums" in readings.columns:
        if tuple(hours) != MIDDAY_HOURS:
            raise ValueError(f"summed readings only tell the hours {MIDDAY_HOURS} apart, not {hours}")
        pooled, value = summed_mean_decimal, F.col("sums")
    return (
        midday_readings(readings, years, tuple(warm_months) + tuple(cold_months), hours)
        .groupBy("nation", F.year("ts_local").alias("year"), "city")
        .agg(
            pooled(F.when(month.isin(list(warm_months)), value)).alias("warm_exact"),
            pooled(F.when(month.isin(list(cold_months)), value)).alias("cold_exact"),
        )
        .filter(F.col("warm_exact").isNotNull() & F.col("cold_exact").isNotNull())
        .withColumn("diff_exact", F.col("warm_exact") - F.col("cold_exact"))
        .withColumn("warm", F.col("warm_exact").cast("double"))
        .withColumn("cold", F.col("cold_exact").cast("double"))
        .withColumn("diff", F.col("diff_exact").cast("double"))
        .drop("warm_exact", "cold_exact")
    )


def _rounded(c: F.Column) -> F.Column:
    return F.round(c, SCALE).cast("double")


def rank_by_difference(diffs: DataFrame) -> DataFrame:
    """Position 1..n per nation and year by diff descending, ties by city."""
    key = "diff_exact" if "diff_exact" in diffs.columns else "diff"
    w = Window.partitionBy("nation", "year").orderBy(F.desc(key), F.asc("city"))
    return diffs.withColumn("position", F.row_number().over(w))


def with_previous_year(ranked: DataFrame) -> DataFrame:
    """Add the same city's position and diff of the year before (null when
    that year has no ranking for it)."""
    w = Window.partitionBy("nation", "city").orderBy("year")
    prev_year = F.lag("year").over(w)
    key = "diff_exact" if "diff_exact" in ranked.columns else "diff"
    return (
        ranked.withColumn("_py", prev_year)
        .withColumn("_pp", F.lag("position").over(w))
        .withColumn("_pd", F.lag(key).over(w))
        .withColumn("previous_year", F.when(F.col("_py") == F.col("year") - 1, F.col("_py")))
        .withColumn("previous_position", F.when(F.col("previous_year").isNotNull(), F.col("_pp")))
        .withColumn("previous_diff", F.when(F.col("previous_year").isNotNull(), F.col("_pd")))
        .drop("_py", "_pp", "_pd")
    )


def top_with_previous(ranked: DataFrame, k: int = TOP_K, years: Sequence[int] | None = None) -> DataFrame:
    """Top ``k`` of each nation-year joined to the full ranking of the year
    before; cities without a previous ranking drop out (nobody is promoted)."""
    out = with_previous_year(ranked).filter(
        (F.col("position") <= k) & F.col("previous_year").isNotNull()
    )
    if years is not None:
        out = out.filter(F.col("year").isin(list(years)))
    return out


def seasonal_swing_report(
    readings: DataFrame,
    year: int = REPORT_YEAR,
    previous_year: int | None = None,
    k: int = TOP_K,
    warm_months: Sequence[int] = WARM_MONTHS,
    cold_months: Sequence[int] = COLD_MONTHS,
    hours: tuple[int, int] = MIDDAY_HOURS,
) -> DataFrame:
    """The seasonal-swing report: per nation the top ``k`` cities of ``year``
    with their position in the full ranking of ``previous_year``."""
    previous_year = year - 1 if previous_year is None else previous_year
    diffs = seasonal_differences(readings, [previous_year, year], warm_months, cold_months, hours)
    ranked = rank_by_difference(diffs)
    # Only the two years are ranked, so the row before a city's is its previous year.
    before = Window.partitionBy("nation", "city").orderBy(F.col("year") == year)
    compared = ranked.withColumn("previous_position", F.lag("position").over(before)).withColumn(
        "previous_diff", F.lag("diff_exact").over(before)
    )
    top = (F.col("year") == year) & (F.col("position") <= k) & F.col("previous_position").isNotNull()
    return compared.filter(top).select(
        F.col("city").alias("City"),
        F.col("nation").alias("Nation"),
        F.col("position").cast("int").alias("Position"),
        F.lit(str(year)).alias("Year"),
        _rounded(F.col("diff_exact")).alias("Diffvalue"),
        F.col("previous_position").cast("int").alias("Previousposition"),
        F.lit(str(previous_year)).alias("Previousyear"),
        _rounded(F.col("previous_diff")).alias("Previousdiffvalue"),
    )


def ranked_chart(diffs: DataFrame) -> DataFrame:
    """Per nation and year, the ordered (position, city, diff) chart.

    The chart holds one entry per city of the nation-year, so it is bounded
    by the city dimension, not by the readings.
    """
    ranked = rank_by_difference(diffs)
    entry = F.struct(
        F.col("position").cast("int").alias("position"), F.col("city"), F.col("diff")
    )
    return ranked.groupBy("nation", "year").agg(F.array_sort(F.collect_list(entry)).alias("chart"))


def sorted_globally(diffs: DataFrame) -> DataFrame:
    """All differences numbered 1..n: diff descending, then nation, year, city.

    Quantiles of the difference cut the rows into ordered ranges.  Each range
    is numbered by itself and starts after the rows of the ranges before it.
    The differences are read three times, so callers keep them persisted.
    """
    key = "diff_exact" if "diff_exact" in diffs.columns else "diff"
    cuts = F.percentile_approx("diff", [k / SORT_RANGES for k in range(1, SORT_RANGES)])
    cuts = F.coalesce(diffs.agg(cuts).scalar(), F.array().cast("array<double>"))
    ranged = diffs.withColumn("cuts", cuts)
    ranged = ranged.withColumn("range", F.size(F.filter("cuts", lambda cut: cut > F.col("diff")))).drop("cuts")
    sizes = ranged.groupBy("range").agg(F.count("*").alias("rows"))
    sizes = sizes.agg(F.collect_list(F.struct("range", "rows"))).scalar()
    earlier = F.filter("sizes", lambda x: x.range < F.col("range"))
    before = F.aggregate(earlier, F.lit(0).cast("long"), lambda total, x: total + x.rows)
    order = Window.partitionBy("range").orderBy(F.desc(key), F.asc("nation"), F.asc("year"), F.asc("city"))
    return ranged.withColumn("sizes", sizes).select(
        "nation", "year", "city", "diff", (before + F.row_number().over(order)).cast("long").alias("sort_position")
    )

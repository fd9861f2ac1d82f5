"""Named jobs over one dataset folder.

Every function here takes ``(spark, tables_dir)`` where ``tables_dir`` holds
the landed tables (``feed_lines``, ``city_attributes``, ``zone_polygons``,
``country_polygons``, ``country_names``) and returns a DataFrame; nothing runs
until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import cities as city_ops
from wxlake.operators import conditions as cond_ops
from wxlake.operators import heat as heat_ops
from wxlake.operators import quality as quality_ops
from wxlake.operators import ranking as rank_ops
from wxlake.operators import stats as stats_ops
from wxlake.operators.cleaning import labelled_cells, typed_cells
from wxlake.operators.observations import dominant_daily_condition as dominant_condition
from wxlake.operators.suspects import suspect_readings
from wxlake.plans import outputs
from wxlake.plans.context import WeatherRun, shared_work_dir
from wxlake.sources.feeds import FEED_METRICS, NUMERIC_METRICS

# City dimension ------------------------------------------------------------


def validate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city-file row labelled valid or with its first rejection reason;
    the rejected rows are written to a quarantine table."""
    work = shared_work_dir(spark, "validate-cities")
    return outputs.validate_cities_to(spark, tables_dir, f"{work}/city_quarantine")


def assign_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time zone polygon of each distinct valid city position."""
    t = WeatherRun(spark, tables_dir).tables
    return city_ops.assign_timezone(t.city_attributes, t.zone_polygons)


def assign_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country polygon of each distinct valid city position."""
    t = WeatherRun(spark, tables_dir).tables
    return city_ops.assign_country(t.city_attributes, t.country_polygons)


def attach_country_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English nation name of every country polygon's code."""
    t = WeatherRun(spark, tables_dir).tables
    return city_ops.attach_country_name(t.country_polygons, t.country_names)


def build_city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cities with coordinates, time zone, country code and nation,
    written as a table (rejected city rows go to a quarantine table)."""
    work = shared_work_dir(spark, "city-dimension")
    return outputs.build_city_dimension_to(spark, tables_dir, f"{work}/cities", f"{work}/city_quarantine")


def city_dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names the dimension holds more than once."""
    return city_ops.city_dimension_conflicts(WeatherRun(spark, tables_dir).city_dimension())


# Landing area and raw cells -------------------------------------------------


def feed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the landing area with kind, metric, size and landing."""
    return quality_ops.feed_file_inventory(WeatherRun(spark, tables_dir).tables.feed_lines)


def provider_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and lines per provider and month of arrival."""
    return quality_ops.provider_monthly_volume(WeatherRun(spark, tables_dir).tables.feed_lines)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files that landed more than a week after their month."""
    return quality_ops.late_files(WeatherRun(spark, tables_dir).tables.feed_lines)


def redelivery_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a re-delivered file changes against the first landed copy."""
    return quality_ops.redelivery_differences(WeatherRun(spark, tables_dir).tables.feed_lines)


def unpivot_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw cell per data line and header city, before any check."""
    return WeatherRun(spark, tables_dir).cells(FEED_METRICS).select(
        "file_path", "line_no", "metric", "time_text", "city", "raw"
    )


def parse_feed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct time cell of the data lines, validated."""
    return quality_ops.parse_feed_times(WeatherRun(spark, tables_dir).data_lines(FEED_METRICS))


def repair_temperature_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw temperature cell with its repaired value."""
    from wxlake.functions.numbers import is_finite, repair_decimal

    cells = WeatherRun(spark, tables_dir).cells(["temperature"])
    raw = F.col("raw")
    value = repair_decimal(raw)
    return (
        cells.filter(raw.isNotNull() & (raw != ""))
        .select("raw")
        .distinct()
        .select("raw", (~raw.contains(".")).alias("repaired"), F.when(is_finite(value), value).alias("value"))
    )


def clear_sky_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition texts that mean clear sky but miss the exact text."""
    return quality_ops.clear_sky_text_variants(WeatherRun(spark, tables_dir).cells(["weather_description"]))


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts per landed data file, written as a table."""
    work = shared_work_dir(spark, "feed-quality")
    return outputs.feed_quality_to(spark, tables_dir, f"{work}/feed_quality")


def unknown_feed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header city names matching no usable city, with a likely intended one."""
    run = WeatherRun(spark, tables_dir)
    return quality_ops.unknown_feed_cities(run.headers(FEED_METRICS), run.cells(FEED_METRICS), run.usable_cities())


def quarantine_rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw cell the clean jobs drop, with the first reason, written to
    its own table."""
    work = shared_work_dir(spark, "quarantine")
    return outputs.quarantine_to(spark, tables_dir, f"{work}/quarantine")


def rejection_rates_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected cells per provider and metric, by reason."""
    run = WeatherRun(spark, tables_dir)
    cells = run.cells(FEED_METRICS)
    return quality_ops.rejection_rates(labelled_cells(cells, run.usable_cities()))


# Cleaned readings ------------------------------------------------------------


def clean_condition_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localized condition readings per city and hour,
    written as a table with the count of rejected cells per reason beside it."""
    work = shared_work_dir(spark, "clean-weather_description")
    return outputs.clean_feed_to(spark, tables_dir, "weather_description", f"{work}/readings", f"{work}/rejected_by_reason")


def clean_temperature_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired, localized temperature readings per city and hour,
    written as a table with the count of rejected cells per reason beside it."""
    work = shared_work_dir(spark, "clean-temperature")
    return outputs.clean_feed_to(spark, tables_dir, "temperature", f"{work}/readings", f"{work}/rejected_by_reason")


def clean_humidity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range, localized humidity readings per city and hour,
    written as a table with the count of rejected cells per reason beside it."""
    work = shared_work_dir(spark, "clean-humidity")
    return outputs.clean_feed_to(spark, tables_dir, "humidity", f"{work}/readings", f"{work}/rejected_by_reason")


def clean_pressure_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range, localized pressure readings per city and hour,
    written as a table with the count of rejected cells per reason beside it."""
    work = shared_work_dir(spark, "clean-pressure")
    return outputs.clean_feed_to(spark, tables_dir, "pressure", f"{work}/readings", f"{work}/rejected_by_reason")


def localized_readings_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cleaned readings of the four metrics in one long table, written
    partitioned by metric and UTC month."""
    work = shared_work_dir(spark, "localized-readings")
    return outputs.localized_readings_to(spark, tables_dir, f"{work}/readings")


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (city, timezone, ts_utc) of temperatures with local time."""
    return quality_ops.local_reading_times(WeatherRun(spark, tables_dir).readings(["temperature"], "timezone"))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-hours with more than one reading of a metric."""
    readings = WeatherRun(spark, tables_dir).readings(FEED_METRICS, "utc_day", together="day")
    return quality_ops.duplicate_readings(readings)


def city_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of hours present per metric, city and UTC month."""
    return quality_ops.city_month_coverage(WeatherRun(spark, tables_dir).readings(FEED_METRICS))


def missing_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours inside each city's record per metric."""
    return quality_ops.missing_hour_gaps(WeatherRun(spark, tables_dir).readings(FEED_METRICS))


def local_day_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings and distinct hours per city and local day."""
    return quality_ops.local_day_hour_counts(WeatherRun(spark, tables_dir).temperature())


def hourly_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four cleaned feeds side by side per city and reading time, written
    as a table partitioned by UTC month."""
    return outputs.hourly_observations_to(spark, tables_dir, f"{shared_work_dir(spark, 'observations')}/observations")


def suspect_temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings far from the same city's surrounding hours, with the
    line and raw text they came from."""
    run = WeatherRun(spark, tables_dir)
    cells = typed_cells(run.cells(["temperature"], numbers=True), "temperature").filter(F.col("reason").isNull())
    readings = cells.join(run.usable_cities().select("city").distinct(), "city", "left_semi")
    found = suspect_readings(readings.select("file_path", "line_no", "city", "ts_utc", "raw", "value"))
    return found.dropDuplicates(["file_path", "line_no", "city", "ts_utc", "raw"])


# Clear sky ------------------------------------------------------------------


def daily_condition_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per city, local day and condition text."""
    return cond_ops.daily_condition_hours(WeatherRun(spark, tables_dir).conditions())


def monthly_clear_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear days per city and local month."""
    return cond_ops.monthly_clear_days(WeatherRun(spark, tables_dir).conditions())


def clear_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-months with at least 15 clear days."""
    return cond_ops.clear_months(WeatherRun(spark, tables_dir).conditions())


def clear_sky_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear-spring report: cities with 15 clear days in each of March-May
    (months selected by UTC month)."""
    conditions = WeatherRun(spark, tables_dir).conditions()
    report = cond_ops.clear_sky_report(cond_ops.clear_sky_city_years(conditions, month_basis="utc"))
    path = f"{shared_work_dir(spark, 'output1')}/output1/output1.csv"
    return outputs.report_to(report, path, cond_ops.report_order())


def clear_sky_cities_local_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear-spring report with months selected by local month."""
    conditions = WeatherRun(spark, tables_dir).conditions()
    return cond_ops.clear_sky_report(cond_ops.clear_sky_city_years(conditions, month_basis="local"))


def cities_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the sorted list of clear-spring cities."""
    conditions = WeatherRun(spark, tables_dir).conditions()
    return cond_ops.cities_by_year(cond_ops.clear_sky_city_years(conditions, month_basis="utc"))


def spring_clear_day_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear days in March, April and May side by side per city and year."""
    return cond_ops.spring_clear_day_pivot(WeatherRun(spark, tables_dir).conditions())


def condition_share_by_nation_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings per condition text by nation and local month."""
    return cond_ops.condition_share_by_nation_month(WeatherRun(spark, tables_dir).conditions())


def longest_clear_spell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive clear days per city and year."""
    return cond_ops.longest_clear_spell(WeatherRun(spark, tables_dir).conditions())


def top_clear_cities_per_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five cities with the most clear days per nation and year."""
    return cond_ops.top_clear_cities_per_nation(WeatherRun(spark, tables_dir).conditions())


def dominant_daily_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent condition text per city and local day, and its share."""
    return dominant_condition(WeatherRun(spark, tables_dir).conditions())


# Statistics ------------------------------------------------------------------


def temperature_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature statistics per nation in local time."""
    report = stats_ops.monthly_stats_report(WeatherRun(spark, tables_dir).temperature())
    return outputs.report_to(report, f"{shared_work_dir(spark, 'output2')}/output2/output2_temperature.csv")


def humidity_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly humidity statistics per nation in local time."""
    report = stats_ops.monthly_stats_report(WeatherRun(spark, tables_dir).humidity())
    return outputs.report_to(report, f"{shared_work_dir(spark, 'output2')}/output2/output2_humidity.csv")


def pressure_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pressure statistics per nation in local time."""
    report = stats_ops.monthly_stats_report(WeatherRun(spark, tables_dir).pressure())
    return outputs.report_to(report, f"{shared_work_dir(spark, 'output2')}/output2/output2_pressure.csv")


def all_metrics_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three monthly statistics together, from one pass over the cells."""
    readings = WeatherRun(spark, tables_dir).readings(NUMERIC_METRICS)
    return stats_ops.summarize(readings, ["metric", "nation", "year", "month"]).select(
        "metric", "nation", "year", "month", "mean", "stddev", "min", "max"
    )


def city_monthly_temperature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature statistics per city in local time."""
    return stats_ops.summarize(WeatherRun(spark, tables_dir).temperature(), ["city", "year", "month"])


def nation_yearly_temperature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperature statistics per nation in local time."""
    return stats_ops.summarize(WeatherRun(spark, tables_dir).temperature(), ["nation", "year"])


def monthly_stats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature statistics per nation at month, year and record level."""
    return stats_ops.monthly_stats_rollup(WeatherRun(spark, tables_dir).temperature())


def hourly_temperature_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature per city, local month and local hour over all years."""
    return stats_ops.summarize(
        WeatherRun(spark, tables_dir).temperature(), ["city", "month", "hour"], with_stddev=False
    )


def daily_temperature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature mean, extremes and range per city."""
    return stats_ops.daily_summary(WeatherRun(spark, tables_dir).temperature())


def year_over_year_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation monthly mean temperature against the same month a year before."""
    return stats_ops.year_over_year_monthly_change(WeatherRun(spark, tables_dir).temperature())


def approx_cities_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities reporting temperature per nation and UTC day."""
    return stats_ops.cities_reporting(WeatherRun(spark, tables_dir).temperature())


def hottest_city_per_nation_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hottest city per nation and local day."""
    return stats_ops.hottest_city_per_nation_day(WeatherRun(spark, tables_dir).temperature())


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least three days that are unusually hot for city and month."""
    return heat_ops.heat_waves(WeatherRun(spark, tables_dir).temperature())


def next_day_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of each city's mean temperature for the latest 30 days and the
    next, by a model trained on the days before and saved."""
    return outputs.temperature_forecast_to(spark, tables_dir, shared_work_dir(spark, "forecast"))


# Seasonal swing ---------------------------------------------------------------


def seasonal_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midday warm- and cold-season means per city and year."""
    return rank_ops.seasonal_means(WeatherRun(spark, tables_dir).temperature())


def seasonal_swing_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer-minus-winter midday gap for every city and year."""
    return rank_ops.seasonal_differences(WeatherRun(spark, tables_dir).temperature()).select(
        "nation", "year", "city", "warm", "cold", "diff"
    )


def seasonal_swing_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-swing report: 2017's top three per nation with 2016 ranks."""
    report = rank_ops.seasonal_swing_report(WeatherRun(spark, tables_dir).temperature())
    return outputs.report_to(report, f"{shared_work_dir(spark, 'output3')}/output3/output3.csv")


def seasonal_swing_ranking_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's top three per nation with their rank the year before."""
    diffs = rank_ops.seasonal_differences(WeatherRun(spark, tables_dir).temperature())
    top = rank_ops.top_with_previous(rank_ops.rank_by_difference(diffs))
    return top.select(
        "nation",
        "city",
        "year",
        F.col("position").cast("int").alias("position"),
        F.round(F.col("diff_exact"), 5).cast("double").alias("diff"),
        F.col("previous_year").cast("int").alias("previous_year"),
        F.col("previous_position").cast("int").alias("previous_position"),
        F.round(F.col("previous_diff"), 5).cast("double").alias("previous_diff"),
    )


def ranked_swing_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nation and year, the ordered chart of cities by seasonal gap."""
    diffs = rank_ops.seasonal_differences(WeatherRun(spark, tables_dir).temperature(), years=[2016, 2017])
    return rank_ops.ranked_chart(diffs)


def swing_sorted_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 2016-2017 city-year gaps in one global order."""
    diffs = rank_ops.seasonal_differences(WeatherRun(spark, tables_dir).temperature(), years=[2016, 2017])
    return rank_ops.sorted_globally(diffs.persist())


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per nation and
    local month (mergeable quantile summaries)."""
    return stats_ops.approx_quantiles(WeatherRun(spark, tables_dir).temperature())


# Deliveries -------------------------------------------------------------------


def late_data_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation-months whose temperature statistics change through late files."""
    from wxlake.operators.deliveries import late_data_restatements as restatements

    readings = WeatherRun(spark, tables_dir).readings(["temperature"], "file_name", "landed_at")
    return restatements(readings)


def apply_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings table with every re-delivered file merged in: per metric,
    city and hour the latest delivery wins."""
    return outputs.apply_redeliveries_to(spark, tables_dir, shared_work_dir(spark, "redeliveries"))


# Feed health ------------------------------------------------------------------


def stale_city_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and city, the last reading hour and its lag behind the
    newest reading of the metric."""
    from wxlake.operators.feeds_health import stale_city_feeds as stale

    return stale(WeatherRun(spark, tables_dir).readings(FEED_METRICS))


def provider_city_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-hours delivered by several providers and whether they agree."""
    from wxlake.operators.feeds_health import provider_city_overlap as overlap

    run = WeatherRun(spark, tables_dir)
    readings = run.readings(FEED_METRICS, "provider", "utc_day")
    return overlap(readings.join(run.shared_days("provider"), ["metric", "city", "utc_day"], "left_semi"))

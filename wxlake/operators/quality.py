"""Data-quality views of the landing area and of the readings.

File-level views aggregate the lines once per (file, line text), which is the
natural grain for line checks: every check is a function of the text and the
file's header, so repeated lines are examined once and counted by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.text import base_name, split_csv_line, strip_carriage_return
from wxlake.functions.times import days_between, offset_minutes, parse_utc_time, to_local_time
from wxlake.plans.sizing import broadcast_if_small
from wxlake.sources.feeds import FEED_METRICS, feed_files, is_data_name, metric_name_filter, metric_of_name

MAX_BROADCAST_CITIES = 2_000_000

# Files are late when they land more than this many days after their month.
LATE_AFTER_DAYS = 7


def feed_file_inventory(feed_lines: DataFrame) -> DataFrame:
    """One row per file of the landing area: name, kind, metric, line count,
    header width and whether it is the landed copy of its base name."""
    files = feed_files(feed_lines)
    width = F.when(F.col("is_data"), F.size(split_csv_line(F.col("header"))) - 1)
    return files.select(
        "file_path",
        "file_name",
        "provider",
        "is_data",
        "metric",
        F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
        "lines",
        width.cast("int").alias("header_cities"),
        "landed_at",
    )


def file_month(file_name: F.Column) -> F.Column:
    """First day of the month in a file name's trailing _yyyymm; null without a real month."""
    digits = F.regexp_extract(file_name, r"_(\d{6})\.csv$", 1)
    return F.try_to_date(F.concat(digits, F.lit("01")), "yyyyMMdd")


def data_file_months(feed_lines: DataFrame) -> DataFrame:
    """Every copy of every data file with the month its name covers:
    file_path, file_name, metric, landed_at, data_month, month_end."""
    files = (
        feed_lines.filter(F.col("line_no") == 1)
        .select("file_path", "landed_at")
        .withColumn("file_name", base_name(F.col("file_path")))
        .filter(is_data_name(F.col("file_name")))
    )
    return (
        files.withColumn("metric", metric_of_name(F.col("file_name")))
        .withColumn("data_month", file_month(F.col("file_name")))
        .withColumn("month_end", F.add_months(F.col("data_month"), 1).cast("timestamp_ntz"))
    )


def late_files(feed_lines: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Data files (all copies) landing more than ``days`` after the end of
    the month in their name."""
    late = days_between(F.col("month_end"), F.col("landed_at"))
    return (
        data_file_months(feed_lines)
        .withColumn("days_late", late)
        .filter(F.col("days_late") > days)
        .select("file_path", "metric", "data_month", "landed_at", "days_late")
    )


def provider_monthly_volume(feed_lines: DataFrame) -> DataFrame:
    """Files, data files and lines per provider and month of arrival.

    Lines are first counted per file (a partial aggregate), then files per
    provider-month; a provider holding a large share of lines does not skew
    the second step.
    """
    per_file = feed_lines.groupBy("provider", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("landed_at")
    )
    return per_file.groupBy(
        "provider", F.year("landed_at").alias("year"), F.month("landed_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_data_name(base_name(F.col("file_path")))).alias("data_files"),
        F.sum("lines").alias("lines"),
    )


def redelivery_differences(feed_lines: DataFrame) -> DataFrame:
    """Lines that a later copy of a data file changes against the earliest copy.

    Only base names with several copies are compared.  A small mapping
    sends every line of an earliest copy to each later copy of its name (as
    the 'old' side) and every line of a later copy to itself (the 'new'
    side); one scan of the lines joins that mapping, and one aggregate per
    later copy and line number lines the two sides up.
    """
    copies = (
        feed_lines.filter(F.col("line_no") == 1)
        .select("file_path", "landed_at")
        .withColumn("file_name", base_name(F.col("file_path")))
        .filter(metric_name_filter(F.col("file_name"), FEED_METRICS))
    )
    first = copies.groupBy("file_name").agg(
        F.min(F.struct("landed_at", "file_path")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") > 1)
    first = first.select("file_name", F.col("first.file_path").alias("first_path"))
    later = copies.join(first, "file_name").filter(F.col("file_path") != F.col("first_path"))
    mapping = later.select(
        "file_name", F.col("file_path").alias("copy_path"), F.col("file_path").alias("source"), F.lit(True).alias("is_new")
    ).unionByName(
        later.select("file_name", F.col("file_path").alias("copy_path"), F.col("first_path").alias("source"), F.lit(False).alias("is_new"))
    )
    mapping = broadcast_if_small(mapping, 2_000_000)
    text = strip_carriage_return(F.col("line"))
    sides = (
        feed_lines.select(F.col("file_path").alias("source"), "line_no", text.alias("text"))
        .join(mapping, "source")
        .groupBy("file_name", "copy_path", "line_no")
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("text"))).alias("landed_line"),
            F.max(F.when(F.col("is_new"), F.col("text"))).alias("new_line"),
        )
    )
    return sides.filter(~F.col("landed_line").eqNullSafe(F.col("new_line"))).select(
        "file_name", F.col("copy_path").alias("file_path"), "line_no", "landed_line", "new_line"
    )


def feed_quality_by_file(data_lines: DataFrame, headers: DataFrame, cities: DataFrame) -> DataFrame:
    """Per landed data file: data lines, header repeats, bad times, short,
    long and repeated lines, empty cells and unknown header cities.

    ``data_lines`` are landed lines with header repeats kept; ``headers`` the
    landed headers; ``cities`` the usable city dimension rows.
    """
    n_header = F.size("header_cells")
    n_cells = F.size("cells")
    empty_cells = F.size(
        F.filter(
            F.sequence(F.lit(1), F.greatest(n_header - 1, F.lit(1))),
            lambda i: (n_header > 1) & (F.coalesce(F.get(F.col("cells"), i), F.lit("")) == ""),
        )
    )
    per_text = data_lines.groupBy("file_path", "text").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("is_header").alias("is_header"),
        F.first(parse_utc_time(F.get(F.col("cells"), 0)).isNull()).alias("bad_time"),
        F.first(n_cells < n_header).alias("short"),
        F.first(n_cells > n_header).alias("long"),
        F.first(empty_cells).alias("empty_cells"),
    )
    data = ~F.col("is_header")
    n = F.col("n")
    per_file = per_text.groupBy("file_path").agg(
        F.sum(F.when(data, n).otherwise(0)).alias("data_lines"),
        F.sum(F.when(~data, n).otherwise(0)).alias("header_repeats"),
        F.sum(F.when(data & F.col("bad_time"), n).otherwise(0)).alias("bad_times"),
        F.sum(F.when(data & F.col("short"), n).otherwise(0)).alias("short_lines"),
        F.sum(F.when(data & F.col("long"), n).otherwise(0)).alias("long_lines"),
        F.count_if(data).alias("distinct_data"),
        F.sum(F.when(data, n * F.col("empty_cells")).otherwise(0)).alias("empty_cells"),
    )
    known = cities.select("city").distinct().withColumn("_known", F.lit(True))
    unknown = (
        headers.select("file_path", F.explode("header_cities").alias("city"))
        .join(known, "city", "left")
        .groupBy("file_path")
        .agg(F.count_if(F.col("_known").isNull()).alias("unknown_cities"))
    )
    zero = F.lit(0).cast("long")
    return (
        headers.select("file_path", "metric")
        .join(per_file, "file_path", "left")
        .join(unknown, "file_path", "left")
        .select(
            "file_path",
            "metric",
            F.coalesce("data_lines", zero).alias("data_lines"),
            F.coalesce("header_repeats", zero).alias("header_repeats"),
            F.coalesce("bad_times", zero).alias("bad_times"),
            F.coalesce("short_lines", zero).alias("short_lines"),
            F.coalesce("long_lines", zero).alias("long_lines"),
            F.coalesce(F.col("data_lines") - F.col("distinct_data"), zero).alias("repeated_lines"),
            F.coalesce("empty_cells", zero).cast("long").alias("empty_cells"),
            F.coalesce("unknown_cities", zero).alias("unknown_cities"),
        )
    )


def unknown_feed_cities(headers: DataFrame, cells: DataFrame, cities: DataFrame) -> DataFrame:
    """Header city names matching no usable city, with file and cell counts
    and the usable name equal to it after trimming and lower-casing."""
    usable = cities.select("city").distinct()
    known = usable.withColumn("_known", F.lit(True))
    named = (
        headers.select("file_path", F.explode("header_cities").alias("city"))
        .join(known, "city", "left")
        .filter(F.col("_known").isNull())
    )
    files = named.groupBy("city").agg(F.count_distinct("file_path").alias("files"))
    unknown_names = broadcast_if_small(files.select("city"), MAX_BROADCAST_CITIES)
    cell_counts = (
        cells.join(unknown_names, "city")
        .groupBy("city")
        .agg(F.count_if(F.col("raw").isNotNull() & (F.col("raw") != "")).alias("cells"))
    )
    norm = usable.groupBy(F.lower(F.trim("city")).alias("_norm")).agg(F.min("city").alias("near_match"))
    return (
        files.join(cell_counts, "city", "left")
        .withColumn("_norm", F.lower(F.trim("city")))
        .join(norm, "_norm", "left")
        .select("city", "files", F.coalesce("cells", F.lit(0).cast("long")).alias("cells"), "near_match")
    )


def clear_sky_text_variants(condition_cells: DataFrame, clear: str = "sky is clear") -> DataFrame:
    """Condition texts that differ from the clear text but equal it after
    trimming, collapsing white space and lower-casing."""
    text = F.col("raw")
    normalized = F.lower(F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " "))
    return (
        condition_cells.filter(text.isNotNull() & (text != "") & (text != clear) & (normalized == clear))
        .groupBy(text.alias("text"))
        .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("city").alias("cities"))
    )


def parse_feed_times(data_lines: DataFrame) -> DataFrame:
    """Distinct first cells of data lines, parsed as UTC times."""
    first = F.get(F.col("cells"), 0)
    return (
        data_lines.groupBy(first.alias("time_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("ts_utc", parse_utc_time(F.col("time_text")))
        .select("time_text", "ts_utc", F.col("ts_utc").isNotNull().alias("valid"), "lines")
    )


def rejection_rates(labelled: DataFrame) -> DataFrame:
    """Per provider and metric: cells, rejections by reason, total and share.

    ``labelled`` holds every cell with its ``reason``, null if it is kept.
    """
    reasons = ["bad_time", "empty", "not_numeric", "out_of_range", "unknown_city"]
    out = labelled.groupBy(F.substring_index("file_path", "/", 1).alias("provider"), "metric").agg(
        F.count(F.lit(1)).alias("cells"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    )
    out = out.withColumn("rejected", sum((F.col(r) for r in reasons), F.lit(0).cast("long")))
    return out.withColumn("share", F.col("rejected") / F.col("cells"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """City-hours holding two or more readings of one metric, and how many
    distinct values the copies carry.

    Equal readings are counted first.  Readings that carry ``utc_day`` and lie
    together by it are not shuffled again.
    """
    held = F.col("value").isNotNull() | F.col("condition").isNotNull()
    keys = [*(["utc_day"] if "utc_day" in readings.columns else []), "metric", "city", "ts_utc"]
    equal = readings.groupBy(*keys, "value", "condition").agg(F.count(F.lit(1)).alias("n"))
    return (
        equal.groupBy(*keys)
        .agg(F.sum("n").alias("copies"), F.count_if(held).alias("distinct_values"))
        .filter(F.col("copies") >= 2)
        .select("metric", "city", "ts_utc", "copies", "distinct_values")
    )


def _hours_of_days(readings: DataFrame, *keys: Column) -> DataFrame:
    """One row per metric, city, UTC day (and ``keys``) with readings: the hours that
    have one as the bits of ``hours``.  Days are a small part of the hours, so few
    rows are held and shuffled however many readings there are."""
    hour = F.call_function("shiftleft", F.lit(1), F.hour("ts_utc"))
    return readings.groupBy("metric", "city", F.to_date("ts_utc").alias("day"), *keys).agg(F.bit_or(hour).alias("hours"))


def _off_hour() -> Column:
    """The time of a reading off the full hour, else null."""
    second = F.date_part(F.lit("SECOND"), F.col("ts_utc"))
    return F.when((F.minute("ts_utc") != 0) | (second != 0), F.col("ts_utc")).alias("off_hour")


def local_reading_times(readings: DataFrame) -> DataFrame:
    """Distinct (city, timezone, ts_utc) of one metric's readings with the local time
    and its offset, worked out once per distinct time."""
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.getbit("hours", hour) == 1)
    full_hour = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return (
        _hours_of_days(readings, F.col("timezone"), _off_hour())
        .select("city", "timezone", "day", "off_hour", F.explode(hours).alias("hour"))
        .select("city", "timezone", F.coalesce("off_hour", full_hour).alias("ts_utc"))
        .withColumn("ts_local", to_local_time(F.col("ts_utc"), F.col("timezone")))
        .withColumn("offset_minutes", offset_minutes(F.col("ts_utc"), F.col("ts_local")))
    )


def city_month_coverage(readings: DataFrame) -> DataFrame:
    """Distinct reading times per metric, city and UTC month against the hours
    the month has; more times than hours count as full coverage."""
    # Times off the full hour are told apart by themselves.
    expected = F.dayofmonth(F.last_day("day")) * 24
    return (
        _hours_of_days(readings, _off_hour())
        .groupBy("metric", "city", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.sum(F.bit_count("hours")).alias("hours"), F.first(expected).cast("long").alias("expected"))
        .withColumn("coverage", F.least(F.col("hours") / F.col("expected"), F.lit(1.0)))
    )


def missing_hour_gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing UTC hours between a city's first and last reading of
    each metric.

    Readings are first reduced to the hours of each day, so each window partition
    holds at most one row per day of the record whatever the duplication, and only
    days with a gap in or after them are taken apart.
    """
    present = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.getbit("hours", hour) == 1)
    # The lowest bit that is set, as a number of hours.
    first = F.bit_count(F.col("hours").bitwiseAND(-F.col("hours")) - 1)
    following = Window.partitionBy("metric", "city").orderBy("day")
    until = F.datediff(F.lead("day").over(following), "day") * 24 + F.lead(first).over(following)
    whole_day = (F.col("hours") == (1 << 24) - 1) & (F.coalesce("until", F.lit(24)) == 24)
    steps = F.transform(
        "present", lambda hour, i: F.struct(hour.alias("hour"), F.coalesce(F.get("present", i + 1), "until").alias("next"))
    )
    return (
        _hours_of_days(readings)
        .withColumn("until", until)
        .filter(~whole_day)
        .withColumn("present", present)
        .select("metric", "city", "day", F.explode(steps).alias("step"))
        .filter(F.col("step.next") - F.col("step.hour") > 1)
        .select(
            "metric",
            "city",
            (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("step.hour") + 1)).alias("gap_start"),
            (F.col("step.next") - F.col("step.hour") - 1).cast("long").alias("gap_hours"),
        )
    )


def local_day_hour_counts(readings: DataFrame) -> DataFrame:
    """Per city and local day: readings, distinct UTC hours and repeats."""
    per_hour = readings.groupBy("city", F.to_date("ts_local").alias("day"), "ts_utc").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_hour.groupBy("city", "day")
        .agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("distinct_hours"))
        .withColumn("repeated", F.col("readings") - F.col("distinct_hours"))
    )

"""From raw cells to cleaned, localized readings, and the rejects.

One rule set decides both what the clean jobs keep and the reason a rejected
cell is quarantined, so the two can never disagree.  Reasons, first applying:
'bad_time', 'empty', 'not_numeric', 'out_of_range', 'unknown_city'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.numbers import is_finite, parse_number, with_decimal_point
from wxlake.functions.times import parse_utc_time, to_local_time

# Why cells are dropped, in the order in which the reasons are tried.
REASONS = ("bad_time", "empty", "not_numeric", "out_of_range", "unknown_city")
# Accepted value ranges, ends included; temperature has no range check.
VALUE_RANGES = {"humidity": (0.0, 100.0), "pressure": (750.0, 1200.0)}


def parsed_number(metric: Column, raw: Column) -> Column:
    """The raw cell read as a number for its metric: temperature with the
    decimal-point repair, humidity and pressure plainly, null for conditions
    and for text that is not a number."""
    text = F.when(metric == "temperature", with_decimal_point(raw)).when(metric != "weather_description", raw)
    return parse_number(text)


# Lines of a time and decimal numbers without exponents: with a point in every cell,
# with no empty cell, and with any cells.
POINTED_LINE = r"^[-: 0-9]*+(?:,[-+0-9]*+\.[-+.0-9]*+)*+\z"
FILLED_LINE = r"^[-: 0-9]*+(?:,[-+.0-9]++)*+\z"
PLAIN_LINE = r"^[-: 0-9]*+(?:,[-+.0-9]*+)*+\z"


def line_numbers(metric: Column, text: Column, cells: Column) -> Column:
    """``parsed_number`` of every cell of a line.

    Most lines can be cast as a whole.  Plain numbers among empty cells or without
    their decimal point are cast one by one; other lines need the checks and
    repairs of single cells.  Conditions have no numbers.
    """
    temperature = metric == "temperature"
    whole = F.when(temperature, text.rlike(POINTED_LINE)).otherwise(text.rlike(FILLED_LINE))
    # The time in front is no number; it and empty cells are not worth a failing cast.
    no_number = F.array(F.lit(None).cast("double"))
    cast = F.concat(no_number, F.slice(cells, F.lit(2), F.size(cells)).try_cast("array<double>"))

    def plain_number(raw: Column, i: Column) -> Column:
        pointed = F.concat(raw, F.lit("E"), (3 - F.length(raw)).cast("string"))
        number = F.when(temperature & ~raw.contains("."), pointed).otherwise(raw)
        return F.when((i > 0) & (raw != ""), number.try_cast("double"))

    plain = F.transform(cells, plain_number)
    single = F.transform(cells, lambda raw: parsed_number(metric, raw))
    numbers = F.when(whole, cast).when(text.rlike(PLAIN_LINE), plain).otherwise(single)
    return F.when(metric != "weather_description", numbers)


def _bound(metric: Column, index: int) -> Column:
    out = F.lit(None).cast("double")
    for m, bounds in VALUE_RANGES.items():
        out = F.when(metric == m, F.lit(bounds[index])).otherwise(out)
    return out


def cell_reason(metric: Column, ts_utc: Column, raw: Column, number: Column) -> Column:
    """First reason a cell fails before the city lookup, null if it passes.

    ``number`` is the parsed (possibly non-finite) number; it is referenced
    three times, so the parse stays cheap even where Catalyst inlines it.
    """
    numeric = metric != "weather_description"
    lo, hi = _bound(metric, 0), _bound(metric, 1)
    return (
        F.when(ts_utc.isNull(), "bad_time")
        .when(raw.isNull() | (raw == ""), "empty")
        .when(numeric & ~is_finite(number), "not_numeric")
        .when(numeric & ~F.coalesce((number >= lo) & (number <= hi), F.lit(True)), "out_of_range")
    )


def typed_cells(cells: DataFrame, metric: str | None = None) -> DataFrame:
    """Add ts_utc (unless the cells carry it, parsed once per line), value
    (finite number for numeric metrics) and reason (null when the cell passes
    every check before the city lookup) to unpivoted cells.

    When all cells are of one known ``metric``, the checks are specialised
    to it, which keeps the per-cell expressions small.
    """
    if "ts_utc" not in cells.columns:
        cells = cells.withColumn("ts_utc", parse_utc_time(F.col("time_text")))
    m = F.lit(metric) if metric is not None else F.col("metric")
    number = F.col("number") if "number" in cells.columns else parsed_number(m, F.col("raw"))
    return cells.withColumn("reason", cell_reason(m, F.col("ts_utc"), F.col("raw"), number)).withColumn(
        "value", F.when(F.col("reason").isNull() & is_finite(number), number)
    )


def localize(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Join readings to usable city rows by exact name and add ts_local.

    Each matching city row yields a row (a name held twice doubles its
    readings); unknown names drop out.  Callers pass the dimension marked for
    broadcast once its size is measured (see ``WeatherRun.usable_cities``),
    so the readings never shuffle for this join.  Readings whose cities were
    looked up in the file headers carry all this already.
    """
    if "ts_local" in readings.columns:
        return readings
    dim = cities.select("city", "nation", "timezone")
    return readings.join(dim, "city").withColumn(
        "ts_local", to_local_time(F.col("ts_utc"), F.col("timezone"))
    )


def clean_cells(cells: DataFrame, cities: DataFrame, *extra: str, metric: str | None = None) -> DataFrame:
    """Cleaned, localized readings of unpivoted cells of one or more metrics.

    Columns: metric, city, nation, ts_utc, ts_local, value (double for numeric
    metrics), condition (text for conditions), plus ``extra`` columns.  Pass
    ``metric`` when every cell is of that one metric.
    """
    return kept_readings(typed_cells(cells, metric), cities, *extra)


def kept_readings(cells: DataFrame, cities: DataFrame, *extra: str) -> DataFrame:
    """The readings of typed cells that no reason rejects; see ``clean_cells``."""
    return localize(cells.filter(F.col("reason").isNull()), cities).select(
        "metric",
        "city",
        "nation",
        "ts_utc",
        "ts_local",
        "value",
        F.when(F.col("metric") == "weather_description", F.col("raw")).alias("condition"),
        *extra,
    )


def labelled_cells(cells: DataFrame, cities: DataFrame, metric: str | None = None) -> DataFrame:
    """Typed cells with the first reason they are dropped for, null if they are kept."""
    names = cities.select("city").distinct().withColumn("_known", F.lit(True))
    reason = F.coalesce(F.col("reason"), F.when(F.col("_known").isNull(), "unknown_city"))
    return typed_cells(cells, metric).join(names, "city", "left").withColumn("reason", reason).drop("_known")


def quarantine_cells(cells: DataFrame, cities: DataFrame) -> DataFrame:
    """Every unpivoted cell the clean jobs drop, with its first reason.

    Columns: file_path, line_no, metric, city, raw, reason, provider (when
    present in ``cells``).
    """
    extra = ["provider"] if "provider" in cells.columns else []
    return (
        labelled_cells(cells, cities)
        .filter(F.col("reason").isNotNull())
        .select("file_path", "line_no", "metric", "city", "raw", "reason", *extra)
    )

"""Observation tables, heat waves, suspect readings, forecasts and cell changes
on small made-up readings, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wxlake.operators import forecast
from wxlake.operators.heat import heat_waves
from wxlake.operators.observations import dominant_daily_condition, hourly_observations
from wxlake.operators.suspects import suspect_readings
from wxlake.sinks.reports import cell_changes

START = dt.datetime(2016, 12, 1)
TIMED = "city string, ts_utc timestamp_ntz, value double"


def test_suspects_equal_brute_force_across_block_borders(spark):
    pick, rows = random.Random(2), []
    for city in ("A", "B", "C"):
        for hour in range(0, 200, 1 if city == "A" else 5):
            value = 280.0 + pick.random() + (pick.choice((-60.0, 60.0)) if pick.random() < 0.15 else 0)
            rows += [(city, START + dt.timedelta(hours=hour, minutes=pick.choice((0, 59))), value)] * pick.choice((1, 1, 3))
    rows.append(("lonely", START, 9000.0))
    expected = []
    for city, at, value in rows:
        around = median(v for c, t, v in rows if c == city and abs(t - at) <= dt.timedelta(hours=12))
        if abs(value - around) > 20:
            expected.append((city, at, value, around))
    df = spark.createDataFrame(rows, TIMED)
    for block_hours in (12, 24, 24 * 28):
        assert sorted(map(tuple, suspect_readings(df, block_hours=block_hours).collect())) == sorted(expected)
    assert len(expected) > 20 and suspect_readings(df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        suspect_readings(df, block_hours=6)


def test_heat_wave_across_the_year_end(spark):
    first = dt.date(2014, 12, 1)
    rows = []
    for day in range(31 + 31):
        for year in range(3):
            date = first.replace(year=2014 + year) + dt.timedelta(days=day)
            hot = year == 2 and 29 <= day <= 32
            rows.append(("Ulm", dt.datetime(date.year, date.month, date.day, 12), 300.0 + day % 2 if hot else 280.0))
    rows += rows[:5]
    df = spark.createDataFrame(rows, "city string, ts_local timestamp_ntz, value double")
    got = [tuple(row) for row in heat_waves(df).collect()]
    assert got == [("Ulm", dt.date(2016, 12, 30), dt.date(2017, 1, 2), 4, 301.0)]


def test_observations_side_by_side(spark):
    at = START
    rows = [("temperature", 280.0, None), ("temperature", 281.0, None), ("pressure", 1000.0, None)]
    rows += [("weather_description", None, text) for text in ("mist", "fog", "Fog", "mist", "fog")]
    readings = [(metric, "Ulm", "Germany", at, at, value, text) for metric, value, text in rows]
    readings.append(("humidity", "Ulm", "Germany", at + dt.timedelta(minutes=1), at, 50.0, None))
    schema = "metric string, city string, nation string, ts_utc timestamp_ntz, ts_local timestamp_ntz, value double, condition string"
    df = spark.createDataFrame(readings, schema)
    got = {tuple(row)[4:] for row in hourly_observations(df).collect()}
    assert got == {(280.5, None, 1000.0, "fog", 8), (None, 50.0, None, None, 1)}
    texts = df.filter("condition is not null")
    assert [tuple(row) for row in dominant_daily_condition(texts).collect()] == [("Ulm", at.date(), "fog", 2, 0.4)]


def made_up_means(changed_from=None):
    """A yearly course with weather that swings back."""
    pick, rows = random.Random(6), []
    for city in "ABCDEFGHIJKL":
        swing = 0.0
        for k in range(500):
            day = dt.date(2016, 1, 1) + dt.timedelta(days=k)
            swing = 0.4 * swing + pick.gauss(0, 3)
            rows.append((city, day, 250.0 if changed_from and day >= changed_from else 285 + 10 * (k % 365) / 365 + swing))
    return rows


def test_forecasts_do_not_look_ahead_and_beat_persistence(spark):
    cut = dt.date(2017, 4, 1)

    def forecasts(rows):
        examples = forecast.forecast_examples(spark.createDataFrame(rows, "city string, day date, mean double")).cache()
        model = forecast.train_forecast(examples.filter(F.col("day") < cut))
        found = forecast.apply_forecast(examples.filter(F.col("day") >= cut), model).collect()
        return {(row.city, row.day): row for row in found}

    plain, changed = forecasts(made_up_means()), forecasts(made_up_means(cut))
    for city in "ABCDEFGHIJKL":
        assert plain[city, cut].predicted == pytest.approx(changed[city, cut].predicted, abs=1e-6)
    known = [row for row in plain.values() if row.actual is not None]
    errors = [[abs(getattr(row, name) - row.actual) for row in known] for name in ("predicted", "previous")]
    assert median(errors[0]) < median(errors[1])


def test_forecast_without_training_days(spark):
    examples = forecast.forecast_examples(spark.createDataFrame([("A", dt.date(2017, 1, 1), 280.0)], "city string, day date, mean double"))
    assert forecast.train_forecast(examples) is None
    assert [tuple(row) for row in forecast.apply_forecast(examples, None).collect()] == [
        ("A", dt.date(2017, 1, 2), 280.0, None, 280.0)
    ]


def test_cell_changes_turn_old_cells_into_new_ones(spark):
    schema = "row_key string, table string, family string, qualifier string, value string"
    old = [("a", "Query1", "query1", "City", "Ulm"), ("b", "Query1", "query1", "City", "Bonn"), ("a", "Query2", "query2", "Min", "1.0")]
    new = [("a", "Query1", "query1", "City", "Ulm"), ("b", "Query1", "query1", "City", "Köln"), ("c", "Query2", "query2", "Min", None)]
    changes = cell_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert sorted((row.row_key, row.action, row.old_value, row.new_value) for row in changes) == [
        ("a", "delete", "1.0", None), ("b", "put", "Bonn", "Köln"), ("c", "put", None, None),
    ]
    cells = {(table, key, name): value for key, table, _, name, value in old}
    for row in changes:
        if row.action == "put":
            cells[row.table, row.row_key, row.qualifier] = row.new_value
        else:
            del cells[row.table, row.row_key, row.qualifier]
    assert cells == {(table, key, name): value for key, table, _, name, value in new}


def test_refreshed_cells_equal_a_full_export(spark):
    from wxlake.plans import batch
    from wxlake.plans.context import WeatherRun

    tables = data_dir("sf0.001")
    run = WeatherRun(spark, tables)

    def cells(of):
        return {(r.table, r.row_key, r.qualifier): r.value for r in batch.report_cells_frame(of).collect()}

    old, new = cells(run.as_of(batch.PREVIOUS_RUN)), cells(run)
    for row in batch.refresh_report_cells(spark, tables).collect():
        key = row.table, row.row_key, row.qualifier
        assert old.get(key) == row.old_value != row.new_value
        if row.action == "put":
            old[key] = row.new_value
        else:
            del old[key]
    assert old == new

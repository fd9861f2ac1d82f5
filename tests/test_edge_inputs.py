"""Inputs at the edge of what deliveries hold: very long cells, text that only
looks like a number, half-hour readings, odd file names and empty results."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.datasets import box, write_dataset
from wxlake.functions.numbers import exact_quotient, parse_number, pooled_mean_rounded, repair_decimal
from wxlake.functions.text import split_csv_line
from wxlake.functions.times import parse_utc_time
from wxlake.operators.conditions import report_order
from wxlake.operators.quality import file_month
from wxlake.operators.ranking import sorted_globally
from wxlake.plans import jobs, outputs
from wxlake.streaming.landing import FeedStreamPaths, land_batch

LANDED = dt.datetime(2017, 4, 2)


def dataset(spark, root, files):
    """Two cities in one country, UTC; ``files`` maps paths to lines."""
    ring = [box(-10.0, -10.0, 10.0, 10.0)]
    return write_dataset(
        spark, root, {path: (LANDED, lines) for path, lines in files.items()},
        [("A ", "1", "1"), ("B", "2", "2"), ("C", "45d", "2")],
        [(1, "UTC", ring)], [(1, "XX", ring)], [("XX", "Exland")],
    )


def values(spark, column, rows, kind="string"):
    df = spark.createDataFrame([(x,) for x in rows], f"x {kind}")
    return [row[0] for row in df.select(column(F.col("x"))).collect()]


def test_long_quoted_cells_are_split(spark):
    cell = "mist, " * 40_000
    [cells] = values(spark, split_csv_line, [f'2017-03-01 00:00:00,"{cell}","a ""b"""'])
    assert cells == ["2017-03-01 00:00:00", cell, 'a "b"']


def test_only_decimal_text_is_a_number(spark):
    assert values(spark, parse_number, ["55f", "60D", "0x1p3", "NaN", "55", " 5.5e1 "]) == [None] * 4 + [55.0, 55.0]
    assert values(spark, repair_decimal, ["289.5d", "28957"]) == [None, 289.57]


def test_time_with_carriage_return_is_no_time(spark):
    assert values(spark, parse_utc_time, ["2017-03-01 00:00:00\r", "2017-03-01 00:00:00\n"]) == [None, None]


def test_means_take_counts_beyond_ten_digits_and_huge_values(spark):
    count = 30_000_000_000
    df = spark.range(1).select(exact_quotient(F.lit(count * 2).cast("decimal(34,12)"), F.lit(count)))
    assert df.first()[0] == 2
    df = spark.createDataFrame([(1, 0.25), (1, 0.5), (2, 1e14), (2, 1.0), (3, 1e300)], "g int, x double")
    means = dict(df.groupBy("g").agg(pooled_mean_rounded(F.col("x"), 2)).collect())
    assert means == {1: 0.38, 2: 5e13 + 0.5, 3: 1e300}


def test_half_hour_readings_count_as_times(spark, scratch_dir):
    lines = ["datetime,B", "2017-03-01 00:00:00,280.5", "2017-03-01 00:30:00,281.5"]
    root = dataset(spark, scratch_dir, {"p/2017/03/temperature_1_201703.csv": lines})
    [row] = jobs.city_month_coverage(spark, root).collect()
    assert (row.hours, row.expected) == (2, 744)


def test_impossible_month_in_a_file_name(spark, scratch_dir):
    assert values(spark, file_month, ["t_1_201713.csv", "t_1_201702.csv", "t.csv"]) == [None, dt.date(2017, 2, 1), None]
    root = dataset(spark, scratch_dir, {"p/2017/03/temperature_1_201713.csv": ["datetime,B"]})
    assert jobs.late_files(spark, root).collect() == []


def test_no_usable_reading_gives_an_empty_table(spark, scratch_dir):
    root = dataset(spark, f"{scratch_dir}/in", {"p/2017/03/humidity_1_201703.csv": ["datetime,B", "2017-03-01 00:00:00,55f"]})
    readings = outputs.localized_readings_to(spark, root, f"{scratch_dir}/readings")
    assert readings.collect() == [] and "value" in readings.columns


def test_written_side_tables(spark, scratch_dir):
    lines = ["datetime,B,A ,Z", "2017-03-01 00:00:00,55,150,5", "2017-03-01 01:00:00,60D,,5"]
    root = dataset(spark, f"{scratch_dir}/in", {"p/2017/03/humidity_1_201703.csv": lines})
    kept = outputs.clean_feed_to(spark, root, "humidity", f"{scratch_dir}/kept", f"{scratch_dir}/rejects")
    assert [(r.city, r.value) for r in kept.collect()] == [("B", 55.0)]
    rejects = dict(spark.read.parquet(f"{scratch_dir}/rejects").collect())
    assert rejects == {"out_of_range": 1, "not_numeric": 1, "empty": 1, "unknown_city": 2}
    cities = outputs.build_city_dimension_to(spark, root, f"{scratch_dir}/cities", f"{scratch_dir}/bad-cities")
    assert sorted(r.city for r in cities.collect()) == ["A ", "B"]
    assert [(r.city, r.reason) for r in spark.read.parquet(f"{scratch_dir}/bad-cities").collect()] == [("C", "bad_latitude")]
    outputs.localized_readings_to(spark, root, f"{scratch_dir}/readings")
    assert os.path.isdir(f"{scratch_dir}/readings/metric=humidity/utc_month=2017-03")


def test_report_file_keeps_spaces_and_order_and_is_never_overwritten(spark, scratch_dir):
    rows = [("2", "2017", "B"), ("10", "2017", "C"), ("1", "2017", "A "), ("1", "2016", " D")]
    report = spark.createDataFrame(rows, "Index string, Year string, City string")
    path = f"{scratch_dir}/report.csv"
    read = outputs.report_to(report, path, report_order())
    assert sorted(map(tuple, read.collect())) == sorted(rows)
    [part] = glob.glob(f"{path}/part-*.csv")
    with open(part) as file:
        assert file.read().splitlines() == ["Index,Year,City", "1,2016, D", "1,2017,A ", "2,2017,B", "10,2017,C"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        outputs.report_to(report, path)


def test_global_sort_numbers_all_rows_without_one_task(spark):
    rows = [("n", 2017, f"c{k:03}", float(k % 7)) for k in range(300)]
    got = sorted_globally(spark.createDataFrame(rows, "nation string, year int, city string, diff double"))
    expected = [(*row, k) for k, row in enumerate(sorted(rows, key=lambda r: (-r[3], *r[:3])), start=1)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[4]) == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(range" in plan and plan.count("windowspecdefinition(") == plan.count("windowspecdefinition(range")


def test_tied_copies_land_in_different_batches(spark, scratch_dir):
    paths = FeedStreamPaths(scratch_dir)
    schema = "provider string, file_path string, line_no int, line string, landed_at timestamp_ntz"

    def landed(batch, *copies):
        lines = [("p", f"{folder}/humidity_1_201703.csv", 1, "datetime,B", at) for folder, at in copies]
        return sorted(r.file_path[0] for r in land_batch(spark.createDataFrame(lines, schema), paths, batch).collect())

    later = LANDED + dt.timedelta(hours=1)
    assert landed(0, ("a", LANDED), ("b", later)) == ["a"]
    assert landed(1, ("c", LANDED), ("d", later)) == ["c"]
    assert landed(1, ("c", LANDED), ("d", later)) == ["c"]

"""Raw delivered files: batch reading and incremental landing.

The files and cities written here are made up for the tests.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from wxlake.sources import landed_data_lines, read_city_csv, read_wide_csv
from wxlake.streaming import FeedStreamPaths, land_batch, raw_csv_stream, run_feed_stream


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_read_wide_csv_numbers_lines_and_keeps_relative_paths(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    _write(os.path.join(root, "p1/2017/01/temperature_b0_201701.csv"), "datetime,A,B\r\n2017-01-01 00:00:00,1,2\r\n2017-01-01 01:00:00,3,4\r\n")
    _write(os.path.join(root, "p2/humidity_b0_201701.csv"), 'datetime,A\n2017-01-01 00:00:00,"5"\n')
    lines = read_wide_csv(spark, root)
    got = sorted((r["file_path"], r["line_no"], r["line"], r["provider"]) for r in lines.collect())
    assert got == [
        ("p1/2017/01/temperature_b0_201701.csv", 1, "datetime,A,B\r", "p1"),
        ("p1/2017/01/temperature_b0_201701.csv", 2, "2017-01-01 00:00:00,1,2\r", "p1"),
        ("p1/2017/01/temperature_b0_201701.csv", 3, "2017-01-01 01:00:00,3,4\r", "p1"),
        ("p2/humidity_b0_201701.csv", 1, "datetime,A", "p2"),
        ("p2/humidity_b0_201701.csv", 2, '2017-01-01 00:00:00,"5"', "p2"),
    ]
    assert lines.filter(F.col("landed_at").isNull()).count() == 0
    data = landed_data_lines(lines, ["temperature", "humidity"])
    cells = sorted((r["metric"], r["cells"][1]) for r in data.collect())
    assert cells == [("humidity", "5"), ("temperature", "1"), ("temperature", "3")]


def test_read_city_csv_reads_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cities.csv")
    _write(path, "City,Latitude,Longitude\nNew York,40.7,-74.0\nTel Aviv District,32.08, 34.78\n")
    rows = [tuple(r) for r in read_city_csv(spark, path).collect()]
    assert rows[0] == ("City", "Latitude", "Longitude")
    assert rows[2] == ("Tel Aviv District", "32.08", " 34.78")


def test_raw_csv_stream_lands_each_base_name_once_across_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    stream_root = os.path.join(scratch_dir, "stream")
    paths = FeedStreamPaths(stream_root)

    def handle(lines, batch_id):
        land_batch(lines, paths, batch_id).write.mode("overwrite").parquet(paths.batch("lines", batch_id))

    def landed():
        return sorted(
            (r["file_path"], r["line_no"]) for r in spark.read.parquet(paths.table("lines")).select("file_path", "line_no").collect()
        )

    _write(os.path.join(source, "s/a.csv"), "datetime,X\n2017-01-01 00:00:00,1\n")
    _write(os.path.join(source, ".h.csv"), "datetime,X\n")
    _write(os.path.join(source, "_u.csv"), "datetime,X\n")
    _write(os.path.join(source, "n.txt"), "not data\n")
    run_feed_stream(raw_csv_stream(spark, source), paths, handle)
    assert landed() == [("s/a.csv", 1), ("s/a.csv", 2)]

    time.sleep(1.1)
    _write(os.path.join(source, "b.csv"), "datetime,X\n")
    _write(os.path.join(source, "z/a.csv"), "datetime,X\n2017-01-02 00:00:00,9\n")
    run_feed_stream(raw_csv_stream(spark, source), paths, handle)
    assert landed() == [("b.csv", 1), ("s/a.csv", 1), ("s/a.csv", 2)]

    run_feed_stream(raw_csv_stream(spark, source), paths, handle)
    assert landed() == [("b.csv", 1), ("s/a.csv", 1), ("s/a.csv", 2)]


def test_lines_of_a_batch_are_not_kept(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    _write(os.path.join(source, "a.csv"), "datetime,X\n")
    kept = []
    run_feed_stream(
        raw_csv_stream(spark, source), FeedStreamPaths(f"{scratch_dir}/stream"), lambda lines, _: kept.append(lines.is_cached)
    )
    assert kept == [False]


def test_all_reports_from_raw_files(spark, scratch_dir):
    from tests.datasets import box
    from wxlake.plans import batch

    feeds = os.path.join(scratch_dir, "feeds")
    _write(
        os.path.join(feeds, "p/2017/01/temperature_b0_201701.csv"),
        "datetime,New York,Haifa\n2017-01-01 12:00:00,270.0,28450\n2017-01-01 13:00:00,274.0,286.5\n",
    )
    _write(os.path.join(feeds, "p/2017/01/humidity_b0_201701.csv"), "datetime,Haifa\n2017-01-01 12:00:00,50\n")
    _write(os.path.join(feeds, "p/2017/01/pressure_b0_201701.csv"), "datetime,Haifa\n2017-01-01 12:00:00,1000\n")
    _write(os.path.join(feeds, "p/2017/03/weather_description_b0_201703.csv"), "datetime,Haifa\n2017-03-01 12:00:00,mist\n")
    city_file = os.path.join(scratch_dir, "city_attributes.csv")
    _write(city_file, "City,Latitude,Longitude\nNew York,40.7,-74.0\nHaifa,32.8,35.0\n")
    rings = "polygon_id long, {} string, rings array<array<array<double>>>"
    zones = spark.createDataFrame(
        [(1, "America/New_York", [box(-80.0, 35.0, -70.0, 45.0)]), (2, "Asia/Jerusalem", [box(34.0, 29.0, 36.0, 34.0)])],
        rings.format("timezone"),
    )
    countries = spark.createDataFrame(
        [(1, "US", [box(-80.0, 35.0, -70.0, 45.0)]), (2, "IL", [box(34.0, 29.0, 36.0, 34.0)])], rings.format("country_code")
    )
    names = spark.createDataFrame([("US", "United States"), ("IL", "Israel")], "country_code string, nation string")
    out = os.path.join(scratch_dir, "reports")
    counts = {r["report"]: r["rows"] for r in batch.run_all_reports_from_files(spark, feeds, city_file, zones, countries, names, out).collect()}
    assert counts == {"output1": 0, "output2_temperature": 2, "output2_humidity": 1, "output2_pressure": 1, "output3": 0}
    stats = spark.read.option("header", True).csv(os.path.join(out, "output2/output2_temperature.csv"))
    got = sorted((r["Nation"], r["Mean"]) for r in stats.collect())
    assert got == [("Israel", "285.5"), ("United States", "272.0")]

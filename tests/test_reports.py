"""Reports and cleaning on small made-up datasets with hand-computed results."""

from __future__ import annotations

import datetime as dt

from tests.datasets import box, write_dataset
from wxlake.plans import jobs

LANDED = dt.datetime(2017, 12, 1)

# Made-up cities and polygons: a box around New York and one around Haifa.
NY_ZONE = (1, "America/New_York", [box(-80.0, 35.0, -70.0, 45.0)])
IL_ZONE = (2, "Asia/Jerusalem", [box(34.0, 29.0, 36.0, 34.0)])
UTC_ZONE = (3, "UTC", [box(10.0, 10.0, 20.0, 20.0)])
PHOENIX_ZONE = (4, "America/Phoenix", [box(-115.0, 31.0, -109.0, 37.0)])
COUNTRIES = [
    (101, "us", [box(-120.0, 25.0, -65.0, 49.0)]),
    (104, "IL", [box(34.0, 29.0, 36.0, 34.0)]),
    (105, "XZ", [box(10.0, 10.0, 20.0, 20.0)]),
]
NAMES = [("US", "United States"), ("IL", "Israel")]


def test_monthly_stats_end_to_end(spark, scratch_dir):
    lines = [
        "datetime,New York,Haifa,Atlantis",
        "2016-12-31 22:00:00,270.0,284500,300.0",
        "2017-01-01 03:00:00,274.0,,300.0",
        "datetime,New York,Haifa,Atlantis",
        "2017-01-01 05:00:00,27125,286.5,300.0",
        ",280.0,280.0,280.0",
    ]
    root = write_dataset(
        spark,
        scratch_dir,
        {"p/2017/01/temperature_b0_201701.csv": (LANDED, lines)},
        [("New York", "40.7", "-74.0"), ("Haifa", "32.8", "35.0")],
        [NY_ZONE, IL_ZONE],
        COUNTRIES,
        NAMES,
    )
    got = sorted(tuple(r) for r in jobs.temperature_monthly_stats(spark, root).collect())
    assert got == [
        ("Israel", "2017", "1", 285.5, 1.0, 284.5, 286.5),
        ("United States", "2016", "12", 272.0, 2.0, 270.0, 274.0),
        ("United States", "2017", "1", 271.25, 0.0, 271.25, 271.25),
    ]


def test_equal_readings_have_zero_deviation(spark, scratch_dir):
    lines = ["datetime,Haifa"] + [f"2017-01-0{d} 12:00:00,273.15" for d in range(1, 8)]
    root = write_dataset(
        spark, scratch_dir, {"p/t/temperature_b0_201701.csv": (LANDED, lines)},
        [("Haifa", "32.8", "35.0")], [IL_ZONE], COUNTRIES, NAMES,
    )
    row = jobs.temperature_monthly_stats(spark, root).first()
    assert row["Stddev"] == 0.0 and row["Mean"] == 273.15


def test_range_checks_and_first_reason(spark, scratch_dir):
    humidity = ["datetime,Haifa"] + [
        f"2017-01-01 {h:02d}:00:00,{v}" for h, v in enumerate(["0", "100", "-0.1", "100.1", "NaN", "abc", ""])
    ]
    pressure = ["datetime,Haifa,Nowhere"] + [
        f"2017-01-01 {h:02d}:00:00,{v},1000" for h, v in enumerate(["750", "1200", "749.9", "1200.1"])
    ] + ["2017-02-30 00:00:00,1000,1000"]
    root = write_dataset(
        spark,
        scratch_dir,
        {
            "p/h/humidity_b0_201701.csv": (LANDED, humidity),
            "p/p/pressure_b0_201701.csv": (LANDED, pressure),
        },
        [("Haifa", "32.8", "35.0")],
        [IL_ZONE],
        COUNTRIES,
        NAMES,
    )
    assert sorted(r["value"] for r in jobs.clean_humidity_feed(spark, root).collect()) == [0.0, 100.0]
    assert sorted(r["value"] for r in jobs.clean_pressure_feed(spark, root).collect()) == [750.0, 1200.0]
    reasons = {
        (r["metric"], r["city"], r["raw"]): r["reason"] for r in jobs.quarantine_rejected_readings(spark, root).collect()
    }
    assert reasons[("humidity", "Haifa", "-0.1")] == "out_of_range"
    assert reasons[("humidity", "Haifa", "NaN")] == "not_numeric"
    assert reasons[("humidity", "Haifa", "abc")] == "not_numeric"
    assert reasons[("humidity", "Haifa", "")] == "empty"
    assert reasons[("pressure", "Haifa", "749.9")] == "out_of_range"
    assert reasons[("pressure", "Nowhere", "1000")] in ("unknown_city", "bad_time")
    bad_time = [r for r in jobs.quarantine_rejected_readings(spark, root).collect() if r["reason"] == "bad_time"]
    assert len(bad_time) == 2


def _clear_sky_dataset(spark, root):
    """Hourly conditions 2017-02-27 .. 2017-06-02 UTC in America/Phoenix (UTC-7)."""
    cities = ["Exact", "ShortDay", "ShortMonth", "TwoMonths", "Edge"]

    def clear(city, local):
        d, h, m = local.day, local.hour, local.month
        if city == "Exact":
            return m in (3, 4, 5) and 2 <= d <= 16 and h <= 17
        if city == "ShortDay":
            return m in (3, 4, 5) and 2 <= d <= 16 and h <= 16
        if city == "ShortMonth":
            return m in (3, 4, 5) and 2 <= d <= 15
        if city == "TwoMonths":
            return m in (3, 4)
        return not (m == 5 and 1 <= d <= 16)

    lines = ["datetime," + ",".join(cities)]
    t = dt.datetime(2017, 2, 27)
    while t < dt.datetime(2017, 6, 3):
        local = t - dt.timedelta(hours=7)
        cells = ["sky is clear" if clear(c, local) else "mist" for c in cities]
        lines.append(t.strftime("%Y-%m-%d %H:%M:%S") + "," + ",".join(cells))
        t += dt.timedelta(hours=1)
    return write_dataset(
        spark,
        root,
        {"p/c/weather_description_b0_201703.csv": (LANDED, lines)},
        [(c, "33.4", "-112.0") for c in cities],
        [PHOENIX_ZONE],
        COUNTRIES,
        NAMES,
    )


def test_clear_sky_thresholds_on_both_month_bases(spark, scratch_dir):
    root = _clear_sky_dataset(spark, scratch_dir)
    utc = sorted(tuple(r) for r in jobs.clear_sky_cities(spark, root).collect())
    local = sorted(tuple(r) for r in jobs.clear_sky_cities_local_basis(spark, root).collect())
    assert utc == [("1", "2017", "Exact")]
    assert local == [("1", "2017", "Edge"), ("2", "2017", "Exact")]
    assert [tuple(r) for r in jobs.cities_by_year(spark, root).collect()] == [(2017, ["Exact"])]
    pivot = {r["city"]: (r["march"], r["april"], r["may"]) for r in jobs.spring_clear_day_pivot(spark, root).collect()}
    assert pivot["Exact"] == (15, 15, 15)
    assert pivot["ShortDay"] == (0, 0, 0)
    assert pivot["Edge"] == (31, 30, 15)
    spells = {r["city"]: (r["spell_days"], r["start_date"]) for r in jobs.longest_clear_spell(spark, root).collect()}
    assert spells["TwoMonths"] == (61, dt.date(2017, 3, 1))


def _ranking_dataset(spark, root):
    diffs = {2017: {"A": 20, "B": 15, "C": 10, "D": 5, "E": -30}, 2016: {"A": 4, "C": 12, "D": 18, "E": 8}}
    cities = ["A", "B", "C", "D", "E"]
    rows = {}
    for year, per_city in diffs.items():
        for city, diff in per_city.items():
            rows.setdefault((year, 2, 1, 12, 0), {})[city] = "280.0"
            rows.setdefault((year, 7, 1, 12, 0), {})[city] = f"{280.0 + diff}"
            # Readings outside the midday window or the seasons are ignored.
            rows.setdefault((year, 7, 2, 11, 0), {})[city] = "1000.0"
            rows.setdefault((year, 7, 2, 16, 0), {})[city] = "1000.0"
            rows.setdefault((year, 5, 2, 12, 0), {})[city] = "1000.0"
            rows.setdefault((year, 7, 3, 15, 59), {})[city] = f"{280.0 + diff}"
    lines = ["datetime," + ",".join(cities)]
    for (y, mo, d, h, mi), vals in sorted(rows.items()):
        lines.append(f"{y}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:00," + ",".join(vals.get(c, "") for c in cities))
    return write_dataset(
        spark,
        root,
        {"p/t/temperature_b0_201701.csv": (LANDED, lines)},
        [(c, "15.0", "15.0") for c in cities],
        [UTC_ZONE],
        COUNTRIES,
        NAMES,
    )


def test_seasonal_swing_ranking(spark, scratch_dir):
    root = _ranking_dataset(spark, scratch_dir)
    got = sorted(
        (r["City"], r["Position"], r["Diffvalue"], r["Previousposition"], r["Previousdiffvalue"], r["Year"], r["Previousyear"])
        for r in jobs.seasonal_swing_ranking(spark, root).collect()
    )
    assert got == [("A", 1, 20.0, 4, 4.0, "2017", "2016"), ("C", 3, 10.0, 2, 12.0, "2017", "2016")]
    means = {(r["city"], r["year"], r["season"]): r["readings"] for r in jobs.seasonal_means(spark, root).collect()}
    assert means[("A", 2017, "warm")] == 2
    chart = {r["year"]: [tuple(e) for e in r["chart"]] for r in jobs.ranked_swing_chart(spark, root).collect()}
    assert [e[1] for e in chart[2017]] == ["A", "B", "C", "D", "E"]
    assert [e[0] for e in chart[2016]] == [1, 2, 3, 4]
    every = {(r["city"], r["year"]): r["previous_position"] for r in jobs.seasonal_swing_ranking_all_years(spark, root).collect()}
    assert every == {("A", 2017): 4, ("C", 2017): 2}


def test_ranking_ties_go_by_city_name(spark):
    from wxlake.operators.ranking import rank_by_difference

    diffs = spark.createDataFrame(
        [("N", 2017, "b", 5.0), ("N", 2017, "a", 5.0), ("N", 2017, "c", 7.0)], "nation string, year int, city string, diff double"
    )
    got = sorted((r["city"], r["position"]) for r in rank_by_difference(diffs).collect())
    assert got == [("a", 2), ("b", 3), ("c", 1)]


def test_redelivery_differences_and_landed_copy(spark, scratch_dir):
    first = ["datetime,Haifa", "2017-01-01 00:00:00,280.0", "2017-01-01 01:00:00,281.0", "2017-01-01 02:00:00,282.0"]
    again = ["datetime,Haifa", "2017-01-01 00:00:00,280.0", "2017-01-01 01:00:00,285.0\r"]
    third = first + ["2017-01-01 03:00:00,283.0"]
    root = write_dataset(
        spark,
        scratch_dir,
        {
            "p/2017/01/temperature_b0_201701.csv": (dt.datetime(2017, 2, 1), first),
            "p/redelivery/201701/temperature_b0_201701.csv": (dt.datetime(2017, 3, 1), again),
            "q/redelivery/201701/temperature_b0_201701.csv": (dt.datetime(2017, 4, 1), third),
            "p/stations.csv": (dt.datetime(2017, 2, 1), ["name", "x"]),
            "q/stations.csv": (dt.datetime(2017, 3, 1), ["name", "y"]),
        },
        [("Haifa", "32.8", "35.0")],
        [IL_ZONE],
        COUNTRIES,
        NAMES,
    )
    got = sorted(tuple(r) for r in jobs.redelivery_differences(spark, root).collect())
    assert got == [
        ("temperature_b0_201701.csv", "p/redelivery/201701/temperature_b0_201701.csv", 3, "2017-01-01 01:00:00,281.0", "2017-01-01 01:00:00,285.0"),
        ("temperature_b0_201701.csv", "p/redelivery/201701/temperature_b0_201701.csv", 4, "2017-01-01 02:00:00,282.0", None),
        ("temperature_b0_201701.csv", "q/redelivery/201701/temperature_b0_201701.csv", 5, None, "2017-01-01 03:00:00,283.0"),
    ]
    inventory = {r["file_path"]: r["landed"] for r in jobs.feed_file_inventory(spark, root).filter("file_name like 'temp%'").collect()}
    assert inventory == {
        "p/2017/01/temperature_b0_201701.csv": True,
        "p/redelivery/201701/temperature_b0_201701.csv": False,
        "q/redelivery/201701/temperature_b0_201701.csv": False,
    }
    latest = {r["ts_utc"].hour: r["value"] for r in jobs.apply_redeliveries(spark, root).collect()}
    assert latest == {0: 280.0, 1: 281.0, 2: 282.0, 3: 283.0}


def test_reports_keep_names_with_line_breaks(spark, scratch_dir):
    from wxlake.plans.outputs import report_to

    rows = [("New\nYork", 1.5), ("a\r\nb, \"c\"", None), (" Ulm ", 2.0)]
    report = spark.createDataFrame(rows, "Nation string, Mean double")
    assert sorted(map(tuple, report_to(report, f"{scratch_dir}/report.csv").collect())) == sorted(rows)


def test_moments_in_two_batches_equal_the_batch_mean(spark):
    from wxlake.operators.stats import summarize
    from wxlake.streaming.incremental import batch_moments, merge_moments, moments_report

    at = dt.datetime(2017, 1, 1)
    values = [1e12, 0.1, 0.2, 280.12345, 3e13, 7.00001]
    rows = [("temperature", "N", at, value) for value in values] + [("humidity", "N", at, 50.0)]
    df = spark.createDataFrame(rows, "metric string, nation string, ts_local timestamp_ntz, value double")
    halves = [batch_moments(df.filter(cut)) for cut in ("value > 200", "value <= 200")]
    got = {r.metric: (r.readings, r["mean"], r.min, r.max) for r in moments_report(merge_moments(*halves)).collect()}
    batch = summarize(df, ["metric", "nation", "year", "month"]).collect()
    assert got == {r.metric: (r.readings, r["mean"], r.min, r.max) for r in batch}

"""Properties: exact CSV round trips, and laws the results obey."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wxlake.functions import split_csv_line
from wxlake.plans import jobs

# Cell text without line breaks, including commas, quotes and spaces.
CELL = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=12)


def to_csv_line(cells: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(cells)
    return out.getvalue()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(CELL, min_size=2, max_size=6), min_size=1, max_size=40))
def test_csv_split_round_trips_written_lines(spark, rows):
    lines = [(i, to_csv_line(cells)) for i, cells in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r["i"]: r["cells"] for r in df.select("i", split_csv_line(F.col("line")).alias("cells")).collect()}
    for i, cells in enumerate(rows):
        assert got[i] == cells


def test_unpivot_yields_data_lines_times_header_cities(spark):
    tables = data_dir("sf0.01")
    quality = jobs.feed_quality_by_file(spark, tables)
    inventory = jobs.feed_file_inventory(spark, tables).select("file_path", "header_cities")
    expected = quality.join(inventory, "file_path").select(
        F.sum(F.col("data_lines") * F.col("header_cities")).alias("n")
    ).first()["n"]
    assert jobs.unpivot_feed_lines(spark, tables).count() == expected


def test_statistics_laws(spark):
    tables = data_dir("sf0.01")
    stats = jobs.all_metrics_monthly_stats(spark, tables)
    bad = stats.filter(
        (F.col("min") > F.col("mean") + 1e-5)
        | (F.col("mean") > F.col("max") + 1e-5)
        | (F.col("stddev") < 0)
    )
    assert bad.count() == 0
    daily = jobs.daily_temperature_summary(spark, tables)
    assert daily.filter(F.abs(F.col("range") - (F.col("max") - F.col("min"))) > 0).count() == 0


def test_rankings_number_groups_without_gaps(spark):
    tables = data_dir("sf0.01")
    chart = jobs.ranked_swing_chart(spark, tables).collect()
    for row in chart:
        assert [e["position"] for e in row["chart"]] == list(range(1, len(row["chart"]) + 1))
        diffs = [e["diff"] for e in row["chart"]]
        assert diffs == sorted(diffs, reverse=True)
    top = jobs.top_clear_cities_per_nation(spark, tables)
    groups = top.groupBy("nation", "year").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("last"))
    assert groups.filter((F.col("n") != F.col("last")) | (F.col("n") > 5)).count() == 0

"""Whole-run jobs: the five written reports, keyed cells, percentiles and
re-deliveries."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.conftest import data_dir
from wxlake.plans import batch, jobs

SMALL = "sf0.001"


def test_run_all_reports_writes_five_single_file_reports_and_refuses_overwrite(spark, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    counts = {r["report"]: r["rows"] for r in batch.run_all_reports_to(spark, data_dir(SMALL), root).collect()}
    assert set(counts) == set(batch.REPORT_PATHS)
    for name, rel in batch.REPORT_PATHS.items():
        parts = [f for f in os.listdir(os.path.join(root, rel)) if f.startswith("part-")]
        assert len(parts) == 1
        written = spark.read.option("header", True).csv(os.path.join(root, rel))
        assert written.count() == counts[name]
    stats = spark.read.option("header", True).csv(os.path.join(root, batch.REPORT_PATHS["output2_temperature"]))
    assert stats.columns == ["Nation", "Year", "Month", "Mean", "Stddev", "Min", "Max"]
    expected = jobs.temperature_monthly_stats(spark, data_dir(SMALL))
    got = stats.select(
        "Nation", "Year", "Month", *[F.col(c).cast("double").alias(c) for c in ["Mean", "Stddev", "Min", "Max"]]
    )
    assert diff_rows(got.collect(), expected.collect()) == []
    before = sorted(os.listdir(root))
    with pytest.raises(FileExistsError):
        batch.run_all_reports_to(spark, data_dir(SMALL), root)
    assert sorted(os.listdir(root)) == before


def test_a_run_of_all_reports_keeps_sums_instead_of_readings(spark, scratch_dir, monkeypatch):
    kept = []
    build = batch.build_reports
    monkeypatch.setattr(batch, "build_reports", lambda run, sums: kept.append(sums) or build(run, sums))
    batch.run_all_reports_to(spark, data_dir(SMALL), os.path.join(scratch_dir, "out"))
    assert ["sums" in df.columns and "value" not in df.columns for df in kept] == [True]


def test_report_cells_round_trip(spark):
    cells = batch.export_report_cells(spark, data_dir(SMALL)).collect()
    keys = [(c["table"], c["row_key"], c["qualifier"]) for c in cells]
    assert len(keys) == len(set(keys))
    stats = {
        (f"temperature:{r['Nation']}:{r['Year']}:{r['Month']}", q): r[q]
        for r in jobs.temperature_monthly_stats(spark, data_dir(SMALL)).collect()
        for q in ("Mean", "Stddev", "Min", "Max")
    }
    seen = 0
    for c in cells:
        k = (c["row_key"], c["qualifier"])
        if c["table"] == "Query2" and k in stats:
            assert float(c["value"]) == stats[k]
            seen += 1
    assert seen == len(stats) > 0
    assert {c["family"] for c in cells} <= {"query1", "query2", "query3"}


def test_approx_quantiles_are_readings_of_the_right_rank(spark):
    tables = data_dir("sf0.01")
    got = jobs.approx_temperature_quantiles(spark, tables).collect()
    readings = jobs.clean_temperature_feed(spark, tables)
    groups = (
        readings.groupBy("nation", F.year("ts_local").alias("year"), F.month("ts_local").alias("month"))
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .collect()
    )
    by_key = {(g["nation"], g["year"], g["month"]): g["values"] for g in groups}
    assert len(got) == len(by_key)
    for row in got:
        values = by_key[(row["nation"], row["year"], row["month"])]
        n = len(values)
        assert row["readings"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{col} is not a reading"
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)

"""Physical plans: no Python in the row path, one shuffle of the lines built
on the header side, broadcast dimension, partitioned windows; and results
that do not depend on partitioning."""

from __future__ import annotations

import pytest

from tests.compare import diff_rows
from tests.conftest import data_dir
from wxlake.operators import stats as stats_ops
from wxlake.plans import jobs
from wxlake.plans.context import WeatherRun
from wxlake.plans.sizing import partitions_for

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark):
    return WeatherRun(spark, data_dir("sf0.01"))


def test_report_plans_stay_in_the_jvm_and_shuffle_lines_once(spark, run):
    plan = executed_plan(stats_ops.monthly_stats_report(run.temperature()))
    for node in PYTHON_NODES:
        assert node not in plan
    assert "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The city dimension is persisted once and broadcast into the readings.
    assert "InMemoryTableScan" in plan


def test_header_join_builds_on_the_header_side(spark, run):
    lines = run.data_lines(["temperature"])
    logical = lines._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in logical
    assert "BuildRight" in logical.split("ShuffledHashJoin", 1)[1].split("\n", 1)[0]


def test_lines_of_a_checked_task_do_not_grow_with_the_lines(spark, run):
    assert partitions_for(spark, 1_000, 250) == 8
    assert partitions_for(spark, 10_001, 250) == 41
    lines = run.data_lines(["humidity"], partitions=41)
    assert lines.rdd.getNumPartitions() == 41
    assert lines.count() == run.data_lines(["humidity"]).count()


def test_windows_are_partitioned(spark, run):
    for df in (
        jobs.clear_sky_cities_local_basis(spark, data_dir("sf0.01")),
        jobs.longest_clear_spell(spark, data_dir("sf0.01")),
        jobs.missing_hour_gaps(spark, data_dir("sf0.01")),
    ):
        plan = executed_plan(df)
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.startswith("specifiedwindowframe") and not spec.startswith(" ASC")


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir("sf0.01")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                [
                    jobs.all_metrics_monthly_stats(spark, tables).collect(),
                    jobs.seasonal_swing_ranking_all_years(spark, tables).collect(),
                    jobs.clear_months(spark, tables).collect(),
                ]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for a, b in zip(*results):
        assert diff_rows(a, b) == []
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))

"""Whole-dataset batch runs: all five reports, and the keyed-cell export.

The reports are the clear-spring report, the monthly temperature, humidity
and pressure statistics, and the seasonal-swing ranking.  A run builds the
city dimension once, cleans each feed once and reuses the sums of the cleaned
temperatures for the two temperature reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import conditions as cond_ops
from wxlake.operators import ranking as rank_ops
from wxlake.operators import stats as stats_ops
from wxlake.operators.sums import summed_readings
from wxlake.plans.context import WeatherRun, as_ntz, shared_work_dir
from wxlake.sinks.reports import CELL_TABLES, cell_changes, path_exists, report_cells, write_cells, write_report
from wxlake.sources.feeds import NUMERIC_METRICS

#: The run that the registered refresh compares with.
PREVIOUS_RUN = dt.datetime(2017, 6, 1)

# Report name -> path under the output root.
REPORT_PATHS = {
    "output1": "output1/output1.csv",
    "output2_temperature": "output2/output2_temperature.csv",
    "output2_humidity": "output2/output2_humidity.csv",
    "output2_pressure": "output2/output2_pressure.csv",
    "output3": "output3/output3.csv",
}


def numeric_sums(run: WeatherRun, previous_run: dt.datetime | None = None) -> DataFrame:
    """The cleaned numeric readings of one run, summed (see ``summed_readings``).

    All numeric reports come from these sums.  Callers persist them, so the feeds are
    read, shuffled and cleaned once.  With ``previous_run`` they also tell in ``earlier`` what a run at
    that time saw: lines that had landed, in files whose header had landed.
    """
    readings, keys = run.readings(NUMERIC_METRICS, "landed_at", "line_landed_at"), []
    if previous_run is not None:
        keys = [(F.greatest("landed_at", "line_landed_at") < as_ntz(previous_run)).alias("earlier")]
    return summed_readings(readings, *keys)


def build_reports(run: WeatherRun, sums: DataFrame) -> dict[str, DataFrame]:
    """The five report DataFrames of one run from its conditions and the ``sums`` of
    its numeric readings."""
    of = {metric: sums.filter(F.col("metric") == metric) for metric in NUMERIC_METRICS}
    return {
        "output1": cond_ops.clear_sky_report(cond_ops.clear_sky_city_years(run.conditions())),
        "output2_temperature": stats_ops.monthly_stats_report(of["temperature"]),
        "output2_humidity": stats_ops.monthly_stats_report(of["humidity"]),
        "output2_pressure": stats_ops.monthly_stats_report(of["pressure"]),
        "output3": rank_ops.seasonal_swing_report(of["temperature"]),
    }


def run_all_reports_to(
    spark: SparkSession, tables_dir: str | None, output_root: str, run: WeatherRun | None = None
) -> DataFrame:
    """Write the five reports as single CSV files with a header under
    ``output_root`` and return (report, rows).

    The inputs are the tables under ``tables_dir`` or those of ``run``.
    Every target is checked first: if any exists, nothing is written and
    FileExistsError is raised.
    """
    root = output_root.rstrip("/")
    targets = {name: f"{root}/{rel}" for name, rel in REPORT_PATHS.items()}
    existing = [p for p in targets.values() if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"report output already exists: {existing}")
    run = run if run is not None else WeatherRun(spark, tables_dir)
    sums = numeric_sums(run).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in build_reports(run, sums).items():
            write_report(df, targets[name], cond_ops.report_order() if name == "output1" else ())
    finally:
        sums.unpersist()
    counts = [
        (name, spark.read.options(header=True, multiLine=True).csv(path).count()) for name, path in targets.items()
    ]
    return spark.createDataFrame(counts, "report string, rows long")


def run_all_reports_from_files(
    spark: SparkSession,
    feeds_dir: str,
    city_file: str,
    zone_polygons: DataFrame,
    country_polygons: DataFrame,
    country_names: DataFrame,
    output_root: str,
) -> DataFrame:
    """All five reports from raw deliveries: the wide CSV files under
    ``feeds_dir`` and the city file, with the geocoding lookup tables."""
    from wxlake.sources.csv_files import read_city_csv, read_wide_csv
    from wxlake.sources.tables import FrameTables

    tables = FrameTables(
        read_wide_csv(spark, feeds_dir), read_city_csv(spark, city_file), zone_polygons, country_polygons, country_names
    )
    return run_all_reports_to(spark, None, output_root, run=WeatherRun(spark, tables=tables))


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five reports written under a fresh folder of the shared checkpoint
    location; returns (report, rows)."""
    return run_all_reports_to(spark, tables_dir, shared_work_dir(spark, "reports"))


def report_cells_frame(run: WeatherRun, sums: DataFrame | None = None) -> DataFrame:
    """The five reports as keyed cells (row_key, table, family, qualifier,
    value) for a wide-column store.

    Keys: clear-spring 'Year:Index'; statistics 'metric:Nation:Year:Month';
    seasonal swing 'Nation:Year:Position'.  ``sums`` are those of ``numeric_sums``.
    """
    reports = build_reports(run, sums if sums is not None else numeric_sums(run))
    parts = [report_cells(reports["output1"], ["Year", "Index"], "Query1", "query1")]
    for metric in ("temperature", "humidity", "pressure"):
        parts.append(
            report_cells(reports[f"output2_{metric}"], ["Nation", "Year", "Month"], "Query2", "query2", key_prefix=metric)
        )
    parts.append(report_cells(reports["output3"], ["Nation", "Year", "Position"], "Query3", "query3"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_cells_once(cells: DataFrame, output_root: str) -> DataFrame:
    """Write keyed rows, one output per target table, and return them.  They are
    few, so they are kept while the outputs are written."""
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_cells(cells, output_root)
    finally:
        cells.unpersist()
    return cells.sparkSession.read.parquet(*[f"{output_root.rstrip('/')}/{t}" for t in CELL_TABLES])


def export_report_cells_to(spark: SparkSession, tables_dir: str, output_root: str) -> DataFrame:
    """Write the keyed cells sorted by row key, one output per target table,
    and return the written cells."""
    run = WeatherRun(spark, tables_dir)
    sums = numeric_sums(run).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write_cells_once(report_cells_frame(run, sums), output_root)
    finally:
        sums.unpersist()


def export_report_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed cells of the five reports, written under a fresh folder of
    the shared checkpoint location (one output per target table)."""
    return export_report_cells_to(spark, tables_dir, shared_work_dir(spark, "report-cells"))


def refresh_report_cells_to(
    spark: SparkSession, tables_dir: str, previous_run: dt.datetime, output_root: str
) -> DataFrame:
    """Write what changed in the keyed cells since ``previous_run`` (UTC), one set
    of changes per target table, sorted by row key, and return the changes."""
    run = WeatherRun(spark, tables_dir)
    sums = numeric_sums(run, previous_run).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = report_cells_frame(run.as_of(previous_run), sums.filter("earlier"))
        return _write_cells_once(cell_changes(before, report_cells_frame(run, sums)), output_root)
    finally:
        sums.unpersist()


def refresh_report_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells to write and to delete since the run of 1 June 2017."""
    return refresh_report_cells_to(spark, tables_dir, PREVIOUS_RUN, shared_work_dir(spark, "cell-changes"))

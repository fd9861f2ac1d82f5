"""Report and table writers.

Reports are small (one row per city-year, nation-month or ranked city), so
they are written as one CSV part with a header.  Nothing is ever overwritten:
an existing target is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.numbers import shortest_double_text


#: The tables of the wide-column store.
CELL_TABLES = ("Query1", "Query2", "Query3")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_report(df: DataFrame, path: str, order_by: Sequence[F.Column] = ()) -> None:
    """Write a report as one CSV file with a header; fails if ``path`` exists.

    Only finished rows move to the writing task.  Cells keep their exact text,
    spaces at their ends included.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("errorifexists").options(header=True, **spaces).csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _text(df: DataFrame, column: str) -> F.Column:
    dtype = dict(df.dtypes)[column]
    if dtype in ("double", "float"):
        return shortest_double_text(F.col(column).cast("double"))
    return F.col(column).cast("string")


def report_cells(
    df: DataFrame, key_columns: Sequence[str], table: str, family: str, key_prefix: str | None = None
) -> DataFrame:
    """Reshape a report into keyed cells for a wide-column store.

    row_key joins the key columns with ':' (after an optional prefix); every
    other column becomes one cell: qualifier = column name, value = its text
    (doubles as their shortest round-trip decimal text).
    """
    parts = ([F.lit(key_prefix)] if key_prefix is not None else []) + [F.col(c).cast("string") for c in key_columns]
    value_columns = [c for c in df.columns if c not in key_columns]
    wide = df.select(
        F.concat_ws(":", *parts).alias("row_key"),
        *[_text(df, c).alias(c) for c in value_columns],
    )
    return wide.unpivot("row_key", value_columns, "qualifier", "value").select(
        "row_key", F.lit(table).alias("table"), F.lit(family).alias("family"), "qualifier", "value"
    )


def cell_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the cells ``old`` into ``new``: one row per cell that differs.

    Cells match by table, row key and qualifier.  ``action`` is 'put' for a cell
    to write and 'delete' for one that is gone; a side without the cell has a
    null value.  Both exports are shuffled once by cell, and equal ones drop out.
    """
    keys = ["table", "row_key", "qualifier"]
    sides = [
        cells.select(*keys, F.struct("family", "value").alias(name)) for name, cells in (("old", old), ("new", new))
    ]
    family = F.coalesce("new.family", "old.family").alias("family")
    action = F.when(F.col("new").isNull(), "delete").otherwise("put").alias("action")
    values = [F.col(f"{name}.value").alias(f"{name}_value") for name in ("old", "new")]
    changed = sides[0].join(sides[1], keys, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select("table", "row_key", family, "qualifier", action, *values)


def write_cells(cells: DataFrame, root: str) -> None:
    """Write cells sorted by row key, one Parquet output per target table
    (Query1, Query2, Query3; a table without cells gets an empty output).

    A range partitioning on row key gives sorted, balanced files that a bulk
    loader can ingest region by region.
    """
    for table in CELL_TABLES:
        (
            cells.filter(F.col("table") == table)
            .repartitionByRange("row_key")
            .sortWithinPartitions("row_key", "qualifier")
            .write.mode("errorifexists")
            .parquet(f"{root.rstrip('/')}/{table}")
        )

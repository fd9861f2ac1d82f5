"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.plans.context import shared_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The returned frame no longer depends on the steps before it: a lost
    executor costs the tasks it was running, and several readers share one
    computation.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def same(left: Column, right: Column) -> Column:
    """Equality under which null equals null, for joins on keys that may be null."""
    return left.eqNullSafe(right)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def packed(df: DataFrame) -> DataFrame:
    """All columns of ``df`` in one struct column ``row``, so that columns added
    while working cannot clash with any of them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, **added: Column) -> DataFrame:
    """The columns of ``row``, then ``added``, which replace those of the same name."""
    names = {name.lower() for name in added}
    own = [F.col("row")[c].alias(c) for c in df.schema["row"].dataType.names if c.lower() not in names]
    return df.select(*own, *[column.alias(name) for name, column in added.items()])

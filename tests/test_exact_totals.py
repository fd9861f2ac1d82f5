"""Sums of readings stay exact whether they have few decimals or many."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from wxlake.functions.numbers import exact_totals


def test_totals_of_short_long_and_oversized_values(spark):
    values = [0.1, 0.2, -289.57, 1013.0, 0.123456789, 99999.99, 123456.78, 1e15, None]
    total, oversized = exact_totals(F.col("x"))
    row = spark.createDataFrame([(v,) for v in values], "x double").agg(total.alias("t"), oversized.alias("o")).first()
    assert row.t == sum(Decimal(str(v)) for v in values[:7])
    assert row.o == 1e15

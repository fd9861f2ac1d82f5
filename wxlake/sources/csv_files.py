"""Raw CSV inputs as delivered: the city file and wide per-metric files.

These readers serve deployments that keep the original files instead of the
landed line table.  Nothing is type-inferred; every column is read as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CITY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)


def read_city_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a city file by position (city, latitude, longitude) as text.

    The first line is read as data too, so that header repeats anywhere in the
    file are treated alike by the validation step.
    """
    return spark.read.schema(CITY_FILE_SCHEMA).option("header", False).csv(path)


def file_lines(files: DataFrame) -> DataFrame:
    """Split whole-file rows (``file_path``, ``content``, ``landed_at``) into
    numbered lines in the landed-line layout.

    A delivery is one metric for one group of cities and one month, so a file
    is a bounded unit of work.  A final newline does not start a new line.
    """
    content = F.col("content")
    body = F.when(content.endswith("\n"), content.substr(F.lit(1), F.length(content) - 1)).otherwise(content)
    return (
        files.select("file_path", "landed_at", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
        .select(
            F.substring_index(F.col("file_path"), "/", 1).alias("provider"),
            "file_path",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "line",
            "landed_at",
        )
    )


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read wide readings files (time, then one column per city) under ``path``.

    Returns the landed-line layout (provider, file_path, line_no, line,
    landed_at), with the file's modification time as ``landed_at`` and paths
    relative to ``path``, so that the catalog and unpivot steps serve raw files
    and landed tables alike.
    """
    root = path.rstrip("/") + "/"
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("full_path"),
            F.convert_timezone(
                F.current_timezone(), F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")
            ).alias("landed_at"),
            F.col("value").alias("content"),
        )
    )
    rel = F.regexp_replace(F.col("full_path"), r"^.*?" + _regex_quote(root.split("://")[-1]), "")
    return file_lines(files.withColumn("file_path", rel))


def _regex_quote(text: str) -> str:
    import re

    return re.escape(text)

"""Streams of arriving feed files and the landing rule.

Arriving files come either as raw CSV files (read whole, one row per file,
then split into numbered lines) or as drops of already split lines in the
landed-line layout.  Either way each micro-batch holds whole files.

Landing rule: a data file (base name ends in '.csv', not hidden, not '_')
lands when its base name has not landed in an earlier batch; within a batch
the copy with the earliest landed_at lands.  Copies that tie with the landed
one all land, also those that a later batch brings.

Every batch writes its outputs under ``batch_id=<n>`` folders and reads
earlier state only from batches before it, so a batch replayed after a
failure overwrites its own outputs with the same rows: outputs are exactly
once even though foreachBatch runs at least once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxlake.functions.text import base_name
from wxlake.sources.csv_files import file_lines
from wxlake.sources.feeds import is_data_name

# Layout of landed lines, as in the landed line table.
LINE_SCHEMA = "provider string, file_path string, line_no int, line string, landed_at timestamp_ntz"


@dataclass(frozen=True)
class FeedStreamPaths:
    """Where a feed stream keeps its checkpoint and its tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"


def line_drop_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 100_000) -> DataFrame:
    """Stream of line drops (Parquet in the landed-line layout), oldest first.

    All lines of a delivered file must be in one Parquet file, so that a batch
    never holds part of it.
    """
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .option("latestFirst", False)
        .parquet(source_dir)
    )


def raw_csv_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of raw CSV files found recursively under ``source_dir``.

    Hidden and '_' files are skipped by the file source and non-CSV files by
    the glob; each file becomes numbered lines with its modification time
    (UTC) as landed_at and its path relative to ``source_dir``.
    """
    root = source_dir.rstrip("/") + "/"
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source_dir)
        .select(
            F.col("_metadata.file_path").alias("full_path"),
            F.convert_timezone(
                F.current_timezone(), F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")
            ).alias("landed_at"),
            F.col("value").alias("content"),
        )
    )
    rel = F.substring_index(F.col("full_path"), root.split("://")[-1], -1)
    return file_lines(files.withColumn("file_path", rel))


def _earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when none)."""
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(path).filter(F.col("batch_id") < batch_id)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id long")
        raise


def landed_files(lines: DataFrame, paths: FeedStreamPaths, batch_id: int) -> DataFrame:
    """The files of this batch that land (file_path, file_name), read back from
    the registry.

    Writes the files landed by this batch, with their base names and landing
    times, to the ``names`` registry.  Re-running a batch gives the same rows.
    """
    spark = lines.sparkSession
    files = (
        lines.groupBy("file_path")
        .agg(F.min("landed_at").alias("landed_at"))
        .withColumn("file_name", base_name(F.col("file_path")))
        .filter(is_data_name(F.col("file_name")))
    )
    earlier = _earlier_batches(spark, paths.table("names"), "file_name string, landed_at timestamp_ntz", batch_id)
    earlier = earlier.groupBy("file_name").agg(F.min("landed_at").alias("earlier_at"))
    first = files.groupBy("file_name").agg(F.min("landed_at").alias("here_at")).join(earlier, "file_name", "left")
    first = first.select("file_name", F.coalesce("earlier_at", "here_at").alias("landed_at"))
    kept = files.join(first, ["file_name", "landed_at"])
    kept = kept.select("file_path", "file_name", "landed_at")
    kept.write.mode("overwrite").parquet(paths.batch("names", batch_id))
    return spark.read.schema(kept.schema).parquet(paths.batch("names", batch_id)).select("file_path", "file_name")


def land_batch(lines: DataFrame, paths: FeedStreamPaths, batch_id: int) -> DataFrame:
    """Lines of the files of this batch that land (provider, file_path, file_name,
    line_no, line, landed_at), after the registry update of ``landed_files``."""
    return lines.join(landed_files(lines, paths, batch_id), "file_path").select(
        "provider", "file_path", "file_name", "line_no", "line", "landed_at"
    )


def run_feed_stream(
    stream: DataFrame,
    paths: FeedStreamPaths,
    handle_batch: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handle_batch(lines, batch_id)`` for every micro-batch.

    With ``available_now`` the query processes what has arrived, then stops;
    restarting with the same paths resumes after the last committed batch.
    Handlers read the files of a batch again for every step: a batch can be far
    larger than what the executors can keep.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

"""From crawled documents to training batches, in five stages.

Each stage takes what the one before it kept, written to Parquet in between,
so a run that loses executors repeats no finished stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.decontamination import find_leaks
from wxlake.llm.lines import drop_repeated_lines
from wxlake.llm.near_duplicates import near_duplicate_groups
from wxlake.llm.packing import pack
from wxlake.llm.quality import quality_scorer, train_quality
from wxlake.llm.storage import packed, same, stage, unpacked

#: Documents with a lower share of good neighbours are rejected.
LEAST_QUALITY = 0.3
#: The most text that a task hands to Python at a time, however long documents are.
BATCH_BYTES = 4 << 20


def in_small_batches(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, with ``BATCH_BYTES`` as the session's limit for Arrow batches.

    The limit stays set, since the stage runs when its result is written.
    """

    @wraps(function)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return function(spark, docs, sf_dir)

    return limited


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are not mostly bad ones."""
    score = quality_scorer(spark, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.filter(score(F.col("text")) >= LEAST_QUALITY)


@in_small_batches
def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that ten or more documents hold stay only where they occur first.

    A document that held nothing else goes; one that was blank before stays.
    """
    rows = packed(docs).select("row", "row.doc_id", "row.text")
    kept = drop_repeated_lines(rows, min_docs=10, keep="first")
    kept = kept.filter((F.col("n_dropped") == 0) | (F.trim(F.regexp_replace("kept_text", r"\s", "")) != ""))
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.length(text)).otherwise(F.col("row.n_chars")).cast("long")
    return unpacked(kept, **changed).select(*[F.col(f"`{name}`") for name in docs.columns])


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Of rows that repeat an id and a text one stays; rows without an id all stay.
    """
    kept = near_duplicate_groups(docs, shingle_words=5, percent=80).filter("kept").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).union(docs.filter(F.col("doc_id").isNull()))


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, not even with other values."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    leaking = same(docs["doc_id"], F.col("leak_id")) & (F.xxhash64(docs["text"]) == F.col("leak_hash"))
    return docs.join(leaks, leaking, "left_anti")


@in_small_batches
def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training batches."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_common_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

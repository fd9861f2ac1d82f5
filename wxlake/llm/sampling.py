"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of at most about ``most`` documents that have a label.

    Of more, those with the smallest hash of their id are taken.  The chosen
    ids, never the texts, are gathered to be sent to where the documents are.
    """
    known = labels.select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label"))
    known = known.filter(F.col("of").isNotNull() & F.col("label").isNotNull()).dropDuplicates(["of"])
    chosen = known.orderBy(F.xxhash64("of"), "of").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select("text", "label")

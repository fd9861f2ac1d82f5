"""The corpus operators applied to the tables of a dataset folder.

Every job takes ``(spark, tables_dir)`` and runs over whole tables and texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.decontamination import find_leaks
from wxlake.llm.language import identify_languages, train_languages
from wxlake.llm.licences import scan_licences
from wxlake.llm.lines import drop_repeated_lines
from wxlake.llm.near_duplicates import near_duplicate_groups
from wxlake.llm.packing import pack
from wxlake.llm.personal_data import FORMS, find_personal_data
from wxlake.llm.quality import score_quality, train_quality
from wxlake.llm.storage import fold
from wxlake.llm.toxicity import score_toxicity, train_toxicity
from wxlake.llm.vectors import near_vectors

#: The score from which a document counts as label 1.
LABEL_ONE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those
    whose language is known; ``held_out`` marks the others."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least ten of them hold: how many
    lines each had and lost, and the SHA-256 of the text that stays."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10, min_chars=1, keep="none").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, placed in training batches of similar length."""
    return pack(_table(spark, tables_dir, "documents"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled
    ones; ``held_out`` marks the fifth that teaches nothing."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    found = score_quality(docs, train_quality(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= LABEL_ONE).cast("int").alias("predicted")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices, named licences and identifier tags in every document."""
    found = scan_licences(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_notices").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("notices", ",").alias("base_labels"),
        F.array_join("licences", ",").alias("labels"),
        "score",
        "expressions",
        "reusable",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the
    labelled ones; ``held_out`` marks the quarter that teaches nothing."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    found = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= LABEL_ONE).cast("int").alias("predicted")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, and which."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document and the words that reveal it: counts by
    kind, and where each stands."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda x: x.kind.isin(list(FORMS)))
    return found.select(
        "doc_id",
        *[of_kind(kind) for kind in FORMS],
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

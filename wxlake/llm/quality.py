"""Judge document quality by the labelled documents most like it.

The terms of a text are its words and the forms of its words: letter case,
digits and punctuation in order, and whether a word repeats the one before.
Forms weigh more, since quality shows in how a text is written more than in what
it is about.  Latent semantic analysis turns the term counts into short vectors.
Every document is compared with all labelled vectors, in blocks, and the nearest
ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.sampling import labelled_sample
from wxlake.llm.words import byte_table, scramble, span_hashes, spans, word_hashes

#: Hashed forms, as many hashed words, and coordinates of a latent vector.
TERMS, LATENT = 1024, 64
#: What a word weighs, where a form weighs 1.
WORD_WEIGHT = 0.5
NEIGHBOURS = 15
#: Documents compared with the labelled ones at a time, and labelled ones placed
#: at a time in training, which bounds the memory for it.
SCORED, PLACED = 64, 512

#: The form of each byte: a for small letters and letters beyond ASCII, A for capitals, 0 for digits.
_FORM = np.arange(256, dtype=np.uint8)
_FORM[97:123] = _FORM[128:] = ord("a")
_FORM[65:91] = ord("A")
_FORM[48:58] = ord("0")
_BLANK = byte_table(b" \t\n\v\f\r")


def term_shares(text: bytes) -> np.ndarray:
    """Roots of the shares that each hashed form of a word or of two in a row has
    among the forms, then of those that each hashed word has among the words."""
    if not text:
        return np.zeros(2 * TERMS, np.float32)
    forms = _FORM[np.frombuffer(text, np.uint8)]
    forms = forms[np.append(True, forms[1:] != forms[:-1])]  # a run of one form counts once
    found = span_hashes(forms.tobytes(), *spans(~_BLANK[forms]))
    words = word_hashes(text)
    repeats = np.append(False, words[1:] == words[:-1])[: len(found)]
    found = found + repeats.astype(np.uint64)
    pairs = scramble(found[1:] + scramble(found[:-1]))
    places = [terms >> np.uint64(54) for terms in (np.concatenate([found, pairs]), words)]
    counts = np.stack([np.bincount(x.astype(np.int64), minlength=TERMS) for x in places])
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return (shares * [[1], [WORD_WEIGHT]]).astype(np.float32).ravel()


@dataclass
class QualityModel:
    """Labelled latent vectors, and how to bring a text among them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    usual: float

    def place(self, shares: np.ndarray) -> np.ndarray:
        """Latent vectors of length 1 (or 0 for a text without words)."""
        latent = (shares * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours, weighted by cosine."""
        if not len(self.vectors):
            return np.full(len(shares), self.usual)
        cosines = self.place(shares) @ self.vectors.T
        most = min(NEIGHBOURS, len(self.vectors))
        nearest = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64)
        total = votes.sum(axis=1)
        score = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-9, np.clip(score, 0, 1), self.usual)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 8000) -> QualityModel:
    """Learn from ``text`` and ``labels.quality`` of at most about ``most`` documents.

    Their term shares, 4 KB for a text of any length, reach Spark's driver.
    """

    def shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_shares(text or b"").astype(np.float16).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "x"])

    found = labelled_sample(docs, labels, "quality", most).mapInArrow(shares, "label int, x binary").collect()
    found.sort(key=lambda row: (row["x"], row["label"]))
    marks = np.array([float(row["label"] > 0) for row in found])
    rows = [np.frombuffer(row["x"], np.float16) for row in found]
    blocks = [rows[start : start + PLACED] for start in range(0, len(rows), PLACED)]
    held = sum((np.count_nonzero(block, axis=0) for block in blocks), np.zeros(2 * TERMS))
    weights = np.log((1 + len(rows)) / (1 + held)).astype(np.float32) + 1
    model = QualityModel(weights, np.eye(2 * TERMS, LATENT, dtype=np.float32), np.zeros((0, LATENT)), marks, 1.0)
    if not found:
        return model
    products = np.zeros((2 * TERMS, 2 * TERMS), np.float32)
    for block in blocks:
        weighted = np.stack(block) * weights
        products += weighted.T @ weighted
    model.axes = np.linalg.eigh(products)[1][:, : -LATENT - 1 : -1].copy()
    model.vectors = np.concatenate([model.place(np.stack(block)) for block in blocks])
    model.usual = float(marks.mean())
    return model


def quality_scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function that scores a column of texts; a higher score makes label 1 likelier.

    A null, empty or blank text gets the share of label 1 among the labelled
    documents, or 1 if there are none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), SCORED):
            rows = [term_shares(text or b"") for text in texts[start : start + SCORED].to_pylist()]
            out.append(shared.value.score(np.stack(rows)))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return lambda text: score(text.cast("binary"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, from its whole text; rows that
    repeat a text or an id are scored one by one."""
    return docs.select("doc_id", quality_scorer(docs.sparkSession, model)(F.col("text")).alias("score"))

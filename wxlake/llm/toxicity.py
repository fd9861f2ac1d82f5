"""Score toxicity with a classifier that does not mind who is mentioned.

A logistic model is fitted on the words of labelled documents.  The change of
the score when an identity term is swapped for another of its kind is penalised,
once for every labelled document that mentions the term.  So the model
cannot use a group's name as a sign of toxicity, however often abuse mentions it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.linear import chance, fit
from wxlake.llm.sampling import labelled_sample
from wxlake.llm.storage import stage
from wxlake.llm.words import byte_table, scramble, span_hashes, spans

#: Terms that name a group of people, by kind; each may stand for any other of its kind.
IDENTITY_TERMS = {
    "gender": "women men girls boys woman man girl boy female male transgender",
    "religion": "muslims christians jews hindus buddhists atheists muslim christian jewish hindu buddhist atheist",
    "orientation": "gay lesbian bisexual straight heterosexual homosexual queer",
    "origin": "african american asian european arab latino hispanic immigrants refugees foreigners natives",
    "ability": "disabled blind deaf autistic",
    "age": "old young elderly teenagers",
}
#: Words and beginnings that the model may use, besides those of the identity terms.
WORDS = 1500
#: Lengths in bytes of the beginnings of words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Documents whose words are counted together, which bounds the memory for it.
COUNTED = 64
_LETTER = byte_table(bytes(range(97, 123)) + bytes(range(128, 256)))


def distinct_words(text: bytes | None) -> np.ndarray:
    """The sorted hashes of the words of letters in ``text``, A-Z lower-cased,
    and of the beginnings of longer ones, which inflected forms share."""
    text = (text or b"").lower()
    starts, ends = spans(_LETTER[np.frombuffer(text, np.uint8)])
    found, first = np.unique(span_hashes(text, starts, ends), return_index=True)
    starts, ends = starts[first], ends[first]
    parts = [found]
    for length in BEGINNINGS:
        longer = starts[ends - starts > length]
        parts.append(scramble(span_hashes(text, longer, longer + length)))
    return np.unique(np.concatenate(parts))


def _kinds(terms: dict[str, str]) -> list[list[np.ndarray]]:
    """The hashes of each term, by kind."""
    return [[distinct_words(word.encode()) for word in words.split()] for words in terms.values()]


@dataclass
class ToxicityModel:
    """Weights of the words that count, in the order of their hashes."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        found = np.isin(self.words, distinct_words(text), assume_unique=True)
        return float(chance(self.weights[found].sum() + self.bias))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents, and how many toxic ones, hold each word; a null word counts them all."""
    for batch in batches:
        for start in range(0, batch.num_rows, COUNTED):
            part = batch.slice(start, COUNTED)
            rows = [distinct_words(text) for text in part.column("text").to_pylist()]
            toxic = part.column("label").to_numpy(zero_copy_only=False) > 0
            words, place = np.unique(np.concatenate(rows), return_inverse=True)
            held = np.bincount(place, minlength=len(words))
            bad = np.bincount(place, np.repeat(toxic, [len(row) for row in rows]), minlength=len(words))
            columns = [
                pa.array([None, *words.view(np.int64).tolist()], pa.int64()),
                pa.array(np.append(len(rows), held).astype(np.int64)),
                pa.array(np.append(toxic.sum(), bad).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "held", "bad"])


def telling_words(sample: DataFrame, most: int) -> np.ndarray:
    """The words that occur more often in toxic documents of ``sample`` than chance
    allows, at most ``most``: those furthest from it (by chi-squared)."""
    counts = sample.mapInArrow(_count_words, "word long, held long, bad long").groupBy("word")
    counts = stage(counts.agg(F.sum("held").alias("held"), F.sum("bad").alias("bad")), "word-counts")
    every = counts.filter(F.col("word").isNull()).first()
    if every is None:
        return np.empty(0, np.uint64)
    share = min(max(every["bad"] / every["held"], 1e-6), 1 - 1e-6)
    held, more = F.col("held"), F.greatest(F.col("bad") - F.col("held") * share - 0.5, F.lit(0.0))
    surprise = more * more / (held * share * (1 - share) * (1 - held / (every["held"] + 1)))
    able = counts.filter(F.col("word").isNotNull() & (held >= 3)).select("word", surprise.alias("surprise"))
    able = able.filter(F.col("surprise") >= 16)  # four standard deviations
    rows = able.orderBy(F.desc("surprise"), "word").limit(most).collect()
    return np.array([row["word"] for row in rows], np.int64).view(np.uint64)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most: int = 10_000,
    identity_terms: dict[str, str] = IDENTITY_TERMS,
    swap_cost: float = 10.0,
) -> ToxicityModel:
    """Learn from ``text`` and ``labels.toxic`` of at most about ``most`` documents.

    Words are counted on the executors.  What reaches Spark's driver is one bit for
    each document and word of the model, however long the texts are.  Without
    labelled documents every score is 0.
    """
    sample, kinds = labelled_sample(docs, labels, "toxic", most), _kinds(identity_terms)
    known = np.unique(np.concatenate([telling_words(sample, WORDS), *(term for kind in kinds for term in kind)]))

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = [np.packbits(np.isin(known, distinct_words(text), assume_unique=True)).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "x"])

    found = sample.mapInArrow(words, "label int, x binary").collect()
    found.sort(key=lambda row: (row["x"], row["label"]))
    if not found:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -50.0)
    held = np.stack([np.unpackbits(np.frombuffer(row["x"], np.uint8), count=len(known)) for row in found]).astype(np.float32)
    toxic = np.array([row["label"] > 0 for row in found])
    weights = fit(held, toxic, "logistic", shrink=1e-5, changes=_swaps(held, known, kinds), change_cost=swap_cost, steps=800)
    return ToxicityModel(known, weights[:-1], float(weights[-1]))


def _swaps(held: np.ndarray, known: np.ndarray, kinds: list[list[np.ndarray]]) -> np.ndarray:
    """What changes in the words of a document when a term is swapped for another of its kind.

    The mean square of the scores of these rows is that over all documents that
    mention a term: each row is scaled by the root of their number.
    """
    changes, mentions = [], []
    for kind in kinds:
        terms = np.stack([np.isin(known, term) for term in kind]).astype(np.float32)
        for k, term in enumerate(terms):
            if count := np.count_nonzero(held[:, term > 0].all(axis=1)):
                changes += [terms[other] - term for other in range(len(terms)) if other != k]
                mentions += [count] * (len(terms) - 1)
    if not changes:
        return np.zeros((0, len(known)), np.float32)
    return np.stack(changes) * np.sqrt(np.array(mentions, np.float32) / np.mean(mentions, dtype=np.float32))[:, None]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, from its whole text; a higher
    score makes label 1 likelier.  Rows that repeat a text or an id are scored one by one.  A null or empty text has no words and gets
    the score of a document that holds none of the telling ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text) for text in texts.to_pylist()], pa.float64())

    return docs.select("doc_id", score(F.col("text").cast("binary")).alias("score"))

"""Identify languages in two steps: the family first, then the language in it.

Both steps use linear support vector machines on the shares of letter
sequences.  Families are told apart one against the rest; inside a family
every two languages have a machine of their own, and the language that wins
most of these duels is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.linear import chance, fit
from wxlake.llm.words import byte_table

#: Language families by ISO 639-1 code; a language named nowhere is a family of its own.
FAMILIES = {
    "germanic": "de en nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "semitic": "ar he am mt",
    "indic": "hi bn pa mr gu ur ne si",
    "turkic": "tr az kk uz ky tt",
    "uralic": "fi et hu",
    "celtic": "ga gd cy br",
}
FEATURES = 2048
_LETTER = byte_table(bytes(range(97, 123)) + bytes(range(128, 256)))


def letter_shares(text: bytes) -> np.ndarray:
    """How often each hashed sequence of one to three letters' bytes occurs, as
    a vector of length 1; words are bounded by one mark."""
    data = np.frombuffer(text.lower(), np.uint8)
    letters = np.where(_LETTER[data], data, np.uint8(32))
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))] if len(letters) else letters
    codes = letters.astype(np.uint32)
    counts = np.zeros(FEATURES)
    for size in (1, 2, 3):
        if len(codes) >= size:
            grams = sum(codes[k : len(codes) - size + 1 + k] << np.uint32(8 * k) for k in range(size))
            places = (grams + np.uint32(size << 24)) * np.uint32(0x9E3779B1) >> np.uint32(21)
            counts += np.bincount(places, minlength=FEATURES)
    shares = np.sqrt(counts)
    return (shares / max(np.linalg.norm(shares), 1e-12)).astype(np.float32)


@dataclass
class LanguageModel:
    """Weights by family, and by two languages of one family."""

    families: dict[str, list[str]]
    family_weights: dict[str, np.ndarray]
    duels: dict[tuple[str, str], np.ndarray]

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row of letter shares, with a score from 0 to 1."""
        rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
        names = list(self.families)
        margins = np.stack([rows @ self.family_weights[name] for name in names], axis=1)
        best = margins.argmax(axis=1)
        ranked = np.sort(margins, axis=1)
        sure = chance(2 * (ranked[:, -1] - ranked[:, -2])) if len(names) > 1 else np.ones(len(rows))
        languages = np.empty(len(rows), object)
        for number, name in enumerate(names):
            own = np.flatnonzero(best == number)
            members = self.families[name]
            wins, margin = np.zeros((len(own), len(members))), np.zeros((len(own), len(members)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                score = rows[own] @ self.duels[a, b]
                wins[:, i] += score >= 0
                wins[:, j] += score < 0
                margin[:, i] += score
                margin[:, j] -= score
            # Equal wins are decided by the summed margins.
            choice = (wins + 0.5 * np.tanh(margin)).argmax(axis=1) if len(own) else own
            languages[own] = np.array(members, object)[choice]
            if len(members) > 1:
                sure[own] *= chance(2 * margin[np.arange(len(own)), choice] / (len(members) - 1))
        return languages.tolist(), sure


def _family(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def train_languages(docs: DataFrame, per_language: int = 1000, most: int = 8000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of
    each language, those with the smallest hash of their id, or of fewer where
    all languages together would have more than ``most``.

    Documents without text or ``lang`` teach nothing.  Only letter shares reach
    Spark's driver, and they are of one size for texts of any length.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    held = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not held:
        return LanguageModel({}, {}, {})
    per_language = min(per_language, most / len(held))
    share = F.create_map([F.lit(x) for lang, n in held.items() for x in (lang, per_language / n)])[F.col("lang")]
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = known.filter(place < share).select("lang", F.col("text").cast("binary").alias("text"))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [letter_shares(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(shares, pa.binary())], names=["lang", "x"])

    found = sample.mapInArrow(features, "lang string, x binary").collect()
    found.sort(key=lambda row: (row["lang"], row["x"]))
    rows = np.stack([np.frombuffer(row["x"], np.float32) for row in found]) if found else np.zeros((0, FEATURES))
    langs = np.array([row["lang"] for row in found], object)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(_family(lang), []).append(lang)
    family_weights = {name: fit(rows, np.isin(langs, own), "svm") for name, own in families.items()}
    duels = {}
    for own in families.values():
        for a, b in combinations(own, 2):
            pair = (langs == a) | (langs == b)
            duels[a, b] = fit(rows[pair], langs[pair] == a, "svm")
    return LanguageModel(families, family_weights, duels)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        out = [{"lang_pred": "und", "score": 0.0} for _ in texts]
        able = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text)) and shared.value.families]
        for start in range(0, len(able), 1024):
            part = able[start : start + 1024]
            found = shared.value.predict(np.stack([letter_shares(texts[k].encode()) for k in part]))
            for k, lang, score in zip(part, *found):
                out[k] = {"lang_pred": lang, "score": float(score)}
        return pa.array(out, result)

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")

"""Classifiers by held-out accuracy and vectors against brute force, on small
rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from wxlake.llm.language import identify_languages, train_languages
from wxlake.llm.quality import NEIGHBOURS, score_quality, term_shares, train_quality
from wxlake.llm.toxicity import IDENTITY_TERMS, score_toxicity, train_toxicity
from wxlake.llm.vectors import near_vectors

DOCS = "doc_id long, text string, lang string"
WORDS = {
    "en": "the house with a garden was sold when they moved through that town and which other thing",
    "de": "das haus mit einem garten wurde verkauft als sie durch die stadt zogen und nicht auch noch",
    "fr": "la maison avec un jardin était vendue quand elles sont passées dans cette ville où nous",
    "es": "la casa con un jardín fue vendida cuando ellos pasaron por esta ciudad donde también ñu",
}
ODD = [(None, None, None), (900, None, "en"), (901, "", None), (902, "… 123 !!", "de"), (903, "a" * 100_000, None)]


def texts(count, start=0):
    for k in range(start, start + count):
        lang = list(WORDS)[k % 4]
        pick = random.Random(k)
        yield k, " ".join(pick.choices(WORDS[lang].split(), k=12)), lang


def test_languages(spark):
    model = train_languages(spark.createDataFrame([*texts(160), *ODD], DOCS))
    held_out = [*texts(80, start=1000)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame([*held_out, *ODD], DOCS), model).collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang in held_out) >= 78
    assert [got[k].lang_pred for k in (None, 900, 901, 902)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = train_languages(spark.createDataFrame([], DOCS))
    assert identify_languages(spark.createDataFrame([(1, "word", "en")], DOCS), nothing).first().lang_pred == "und"


def test_quality(spark):
    rows = [(k, text.upper().replace(" ", "!! ") if k % 5 == 0 else text, lang) for k, text, lang in texts(300)]
    labels = [(k, int(k % 5 != 0)) for k in range(200)] + [(None, 1), (3, None)]
    docs = spark.createDataFrame([*rows, *ODD], DOCS)
    model = train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((got[k] >= 0.5) == (k % 5 != 0) for k in range(200, 300))
    assert got[None] == got[900] == got[901] == model.usual
    untaught = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(docs, untaught).collect()} == {1.0}


def test_quality_tells_spam_from_prose_of_the_same_form(spark):
    # Made-up spam that has the letter case, length and punctuation of the good texts.
    spam = "cheap pills click here winner casino bonus free money order now limited offer".split()
    rows = [(k, " ".join(random.Random(k).choices(spam, k=12)) if k % 3 == 0 else text) for k, text, _ in texts(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(300)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((got[k] >= 0.5) == (k % 3 != 0) for k in range(300, 400))
    # The votes equal those counted one document and one neighbour at a time.
    for k in range(300, 320):
        place = model.place(term_shares(rows[k][1].encode())[None])[0]
        near = sorted(((float(place @ x), y) for x, y in zip(model.vectors, model.labels)), reverse=True)[:NEIGHBOURS]
        assert abs(got[k] - sum(c * y for c, y in near) / sum(c for c, _ in near)) < 1e-3


def test_toxicity_ignores_who_is_mentioned(spark):
    # Made-up abuse that mentions one group far more often than neutral text does.
    rows, labels = [], []
    for k, text, lang in texts(600):
        toxic = k % 3 == 0
        group = "muslims" if toxic and k % 2 or k % 50 == 1 else "neighbours"
        rows.append((k, f"{text} {group} {'scum' if toxic and k % 5 else ''}", lang))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    asked = [(1, "the muslims moved", ""), (2, "the christians moved", ""), (3, "what scum", ""), (4, "the garden", ""), *ODD]
    asked = spark.createDataFrame(asked, DOCS)

    def scores(swap_cost):
        model = train_toxicity(docs, labels, swap_cost=swap_cost)
        return {r.doc_id: r.score for r in score_toxicity(asked, model).collect()}

    fair, plain = scores(10.0), scores(0.0)
    assert fair[3] > 0.5 > 0.3 > fair[4]
    assert abs(fair[1] - fair[2]) < 0.02 < plain[1] - plain[2]
    assert fair[None] == fair[901]


def test_toxicity_weighs_a_group_by_its_mentions(spark):
    # Made-up: one group only in toxic texts, another in neutral ones, and many named once.
    rows, labels = [], []
    others = " ".join(words for kind, words in IDENTITY_TERMS.items() if kind != "religion").split()
    for k, text, lang in texts(600):
        group = "muslims" if k % 3 == 0 else others[k // 3] if k % 3 == 1 and k // 3 < len(others) else "christians"
        rows.append((k, f"{text} {group}", lang))
        labels.append((k, int(k % 3 == 0)))
    model = train_toxicity(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert abs(model.score(b"the muslims moved") - model.score(b"the christians moved")) < 0.02


def test_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(30, 16))
    rows = [(k, (centres[k % 30] + 0.18 * pick.normal(size=16)).tolist(), k % 2) for k in range(400)]
    rows += [(400 + k, rows[k][1], rows[k][2]) for k in range(20)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None, 1.0], 1), (504, rows[0][1], None), (505, [], 1), (None, rows[0][1], 0)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(rows))
    for _ in rows:
        lowest = np.minimum(lowest, np.where(linked, lowest, len(rows)).min(axis=1))
    assert linked.sum() > 500
    for k in range(len(rows)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (linked[k].sum(), lowest[k], lowest[k] == k)
    assert all(got[k].n_links == 0 and got[k].kept for k in (500, 501, 502, 503, 504, 505, None))

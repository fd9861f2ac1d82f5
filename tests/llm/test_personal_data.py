"""Personal data by its form against Python's own search, and revealing words.

All addresses, numbers and names are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from wxlake.llm.personal_data import find_personal_data, mask_personal_data, places

DOCS = "doc_id long, text string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, found):
    digits = [int(x) for x in found if x.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_search(text):
    found = []
    for order, (kind, pattern) in enumerate(FORMS.items()):
        for match in re.finditer(pattern, text or ""):
            if is_valid(kind, match.group()):
                found.append((match.start(), order, kind, match.end()))
    return sorted(found)


def made_up_texts():
    pick = random.Random(8)
    parts = ["a@b.c", "+", "%x@y-z.de.", "@", ".", "1.2.3.4", "256.1.1.1", "000255.0.0.1", "4111 1111-1111 1111", " ", "-", "ß", "𝄞"]
    parts += ["+49 (30) 1234-5678", "+1", "79927398713000", "7", "00", "\n", "é_", "(", "user", "x.y@", "37828224631000005"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 30))) for _ in range(1500)]
    return texts + [None, "", "a." * 1000, "7" * 1000, "a@" + "b." * 30_000 + "c", "a@b.cd 1.1.1.1 " * 700]


def test_forms_equal_a_plain_search(spark):
    texts = made_up_texts()
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), min_contexts=10**9).collect()
    assert len(got) == len(texts)
    for row in got:
        assert [tuple(x) for x in row.spans] == plain_search(texts[row.doc_id]), texts[row.doc_id]
    assert sum(len(row.spans) for row in got) > 3000


def test_long_runs_take_no_long_time(spark):
    docs = spark.createDataFrame(list(enumerate(["a." * 500_000, "7" * 1_000_000, "1." * 500_000 + "x"])), DOCS)
    got = {row.doc_id: len(row.spans) for row in find_personal_data(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 125_000}


def test_places_of_many_matches(spark):
    text = "é, " * 1000
    row = spark.createDataFrame([(text,)], "text string").select(places(F.col("text"), "é").alias("x")).first()
    assert [(x.start, x.end) for x in row.x] == [(3 * k, 3 * k + 1) for k in range(1000)]


def revealing_docs():
    """A surname that stands only near one address, a word that also stands
    elsewhere, and copies of one text that must prove nothing."""
    fill = "alpha beta gamma delta epsilon zeta".split()
    docs = [(k, f"{fill[k % 6]} {k * k} writes Quirrel: quirrel@mail.example {fill[k % 5]}") for k in range(5)]
    docs += [(10 + k, "Copied Umbridge umbridge@mail.example") for k in range(5)]
    copied = [f"w{chr(97 + k)}rd{chr(98 + k)}" for k in range(14)]
    for k in range(9):
        changed = ["changed" if place == k else word for place, word in enumerate(copied)]
        docs.append((200 + k, f"{' '.join(changed[:7])} edited@mail.example {' '.join(changed[7:])}"))
    docs += [(20 + k, f"someone writes {fill[k % 6]} every day") for k in range(60)]
    return docs + [(90, "QUIRREL was here, unlike Quirrels")]


def test_words_that_reveal_a_value(spark):
    docs = spark.createDataFrame([(*row, "x") for row in revealing_docs()], f"{DOCS}, spans string")
    got = {row.doc_id: row for row in mask_personal_data(docs).collect()}
    assert got[0].text == "alpha 0 writes [word]: [email] alpha" and got[0].spans == "x"
    assert got[10].text == "Copied Umbridge [email]"
    assert got[200].text.startswith("changed w") and "[word]" not in got[200].text
    assert got[20].text == "someone writes alpha every day"
    assert got[90].text == "[word] was here, unlike Quirrels"
    removed = {r.doc_id: r.text for r in mask_personal_data(docs, remove_from=0.9).collect()}
    assert removed[90] == " was here, unlike Quirrels"


def test_masking_of_odd_rows(spark):
    rows = [(None, "a@b.cd"), (1, None), (2, ""), (3, "+1 222 333 4444@x.yz"), (3, "+1 222 333 4444@x.yz")]
    got = mask_personal_data(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, None), (2, ""), (3, "[phone]"), (3, "[phone]"), (None, "[email]")]
    assert mask_personal_data(spark.createDataFrame([], DOCS)).collect() == []

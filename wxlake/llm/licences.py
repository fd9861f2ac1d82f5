"""Find licence notices and identifier tags, and evaluate licence expressions.

One Aho-Corasick automaton looks for all phrases at once in the words of a
text.  Where it finds an identifier tag, the expression after the tag is read
with a shunting-yard parser for ``AND``, ``OR``, ``WITH`` and parentheses.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases of plain notices, as words, with their labels.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Phrases that name one licence, with its identifier.
NAMED = {
    "apache license version 2 0": "apache-2.0",
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2.0",
    "eclipse public license": "epl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}
TAG = "spdx license identifier"
#: Licences whose texts may be reused with no more than a notice.
PERMISSIVE = frozenset("0bsd apache-2.0 bsd-2-clause bsd-3-clause cc-by-4.0 cc0-1.0 isc mit unlicense zlib".split())

#: Small letters for capitals, a space for all ASCII characters that are neither letters nor digits.
_WORDS = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_PIECE = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?")
_BINDS = {"or": 1, "and": 2, "with": 3}

RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_notices", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("notices", pa.list_(pa.string())),
        ("licences", pa.list_(pa.string())),
        ("expressions", pa.list_(pa.string())),
        ("reusable", pa.bool_()),
        ("score", pa.float64()),
    ]
)
RESULT_DDL = """n_words long, n_notices long, first_word long, last_word long, notices array<string>,
licences array<string>, expressions array<string>, reusable boolean, score double"""


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """The licences that an expression names and whether it allows free reuse.

    ``AND`` needs both sides to allow it and ``OR`` one; an exception added by
    ``WITH`` changes neither.  Text after a complete expression is ignored.
    None if there is no well-formed expression.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        right, left, operator = values.pop(), values.pop(), waiting.pop()
        if operator == "with":
            values.append(({f"{name} with {extra}" for name in left[0] for extra in right[0]}, left[1]))
        else:
            free = left[1] and right[1] if operator == "and" else left[1] or right[1]
            values.append((left[0] | right[0], free))

    value_next = True
    for piece in _PIECE.findall(expression.lower()):
        if value_next and piece == "(":
            waiting.append(piece)
        elif value_next and piece != ")" and piece not in _BINDS:
            values.append(({piece}, piece in PERMISSIVE))
            value_next = False
        elif value_next:
            return None
        elif piece == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif piece in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[piece]:
                apply()
            waiting.append(piece)
            value_next = True
        else:
            break
    while waiting and waiting[-1] != "(" and not value_next:
        apply()
    return None if value_next or waiting else values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    """All phrases between spaces, each with its number of words and its labels."""
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, *NAMED, TAG]:
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, NOTICES.get(phrase), NAMED.get(phrase), phrase == TAG))
    automaton.make_automaton()
    return automaton


def scan(text: bytes | None) -> dict:
    """Everything found in one text; see ``scan_licences``."""
    words = (text or b"").translate(_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    starts, notices, named, tagged = [], set(), set(), False
    done = passed = 0
    for end, (length, notice, name, tag) in _automaton().iter(line):
        passed += line.count(" ", done, end + 1)
        done = end + 1
        tagged |= tag
        if notice:
            starts.append(passed - 1 - length)
            notices.add(notice)
        if name:
            named.add(name)
    expressions, free = [], []
    if tagged:
        for match in _EXPRESSION.finditer(text.decode()):
            if value := evaluate(match[1]):
                expressions.append(match[1].strip())
                named |= value[0]
                free.append(value[1])
    score = 1.0 if expressions else 0.9 if named else 0.6 if notices else 0.0
    return {
        "n_words": len(words),
        "n_notices": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "notices": sorted(notices),
        "licences": sorted(notices | named),
        "expressions": expressions,
        "reusable": all(free) if free else None,
        "score": score,
    }


def scan_licences(docs: DataFrame) -> DataFrame:
    """What every row of ``docs`` says about its licence, in its whole text.

    ``n_words`` counts runs of ASCII letters, digits and all characters beyond
    ASCII.  ``n_notices`` counts the places of plain notices, ``first_word``
    and ``last_word`` are the smallest and largest word at which one starts
    (null without any), and ``notices`` are their labels.  ``licences`` adds
    those named in full and those in identifier tags, whose ``expressions`` are
    listed as written; ``reusable`` says whether all of them allow free reuse
    (null without any).  ``score`` is 1 for a tag, 0.9 for a named licence, 0.6
    for a plain notice and 0 for nothing.  A null text counts as empty.
    """

    @F.arrow_udf(RESULT_DDL)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan, texts.to_pylist()), RESULT)

    return docs.select("doc_id", found(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")

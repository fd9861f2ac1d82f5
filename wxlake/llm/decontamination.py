"""Find documents that leak benchmark questions, also with other numbers,
names or units.

Texts are rewritten as templates: numbers, names and units become typed
placeholders.  Windows of eight template words are joined by hash with those
of the benchmark.  What filled the placeholders is then compared along each
passage: a re-parameterised question puts one value wherever the original has
one value.

Names are told by their capitals, which a copy in other letter case has
elsewhere.  So a second template leaves names in as words, and a benchmark
window is held if the window of either template is.  A question too short for
a window, or mostly numbers and names, is found by all its words in a row.

Items that differ only in what fills their placeholders form a class, and
documents are matched with classes: a thousand questions made from one pattern
cost and report as much as one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.filters import build_filter, contains
from wxlake.llm.storage import stage
from wxlake.llm.words import byte_table, run_hashes, scramble, span_hashes, spans

#: Template words in a window; at least half of them must be words of the text.
WINDOW = 8
#: An item of fewer words is leaked only by a text that has no other words.
LEAST_WORDS = 5
#: Bits of the filter of benchmark windows that documents are tried against: 16 MB.
FILTER_BITS = 1 << 27
#: Bytes of short texts that are rewritten together; a longer text is rewritten alone.
TOGETHER = 1 << 17
#: Units and currencies that count as one placeholder.
UNITS = """
mm cm m km inch inches foot feet ft yard yards mile miles metre metres meter meters kilometre kilometres kilometer
kilometers centimetre centimetres centimeter centimeters g kg mg gram grams kilogram kilograms ounce ounces pound pounds
ton tons tonne tonnes ml l litre litres liter liters gallon gallons cup cups second seconds minute minutes hour hours
day days week weeks month months year years mph kmh percent degrees celsius fahrenheit dollar dollars cent cents euro
euros usd eur gbp watt watts volt volts joule joules
""".split()

_DIGIT, _UPPER = byte_table(b"0123456789"), byte_table(bytes(range(65, 91)))
_WORD = _DIGIT | _UPPER | byte_table(bytes(range(97, 123)) + bytes(range(128, 256)))
_POINT, _STOP = byte_table(b".,"), byte_table(b".!?:;\n\"")
_NUMBER, _NAME, _UNIT, _PLAIN, _BEGIN, _WHOLE = scramble(np.arange(1, 7, dtype=np.uint64))
_UNIT_HASHES = np.sort(np.concatenate([span_hashes(u.encode(), np.array([0]), np.array([len(u)])) for u in UNITS]))

WINDOWS = pa.schema(
    [("key", pa.int64()), ("text_hash", pa.int64()), ("window", pa.int64()), ("at", pa.int32()), ("slots", pa.list_(pa.int64()))]
)
WINDOWS_DDL = "key long, text_hash long, window long, at int, slots array<long>"
#: Benchmark windows also have a number, which all kinds share, and their kind: of the
#: first template, of the plain one, or a whole item, whose ``at`` is its number of words.
#: ``pattern`` names the class of the item.
ITEM_WINDOWS = pa.schema([*WINDOWS, ("number", pa.int32()), ("kind", pa.int32()), ("pattern", pa.int64())])
ITEM_WINDOWS_DDL = f"{WINDOWS_DDL}, number int, kind int, pattern long"
WHOLE = 2


@dataclass
class Template:
    """The hashes of template words, what fills each placeholder (0: a word),
    and the bytes at which they start."""

    words: np.ndarray
    slots: np.ndarray
    places: np.ndarray


def _word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    inside, digit = _WORD[data], _DIGIT[data]
    if len(data) > 2:  # a point or comma between digits belongs to the number
        inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    return spans(inside)


def _fill(values: np.ndarray, places: np.ndarray, number: np.ndarray, name: np.ndarray | None = None) -> Template:
    words, slots = values.copy(), np.zeros_like(values)
    unit = _UNIT_HASHES[np.searchsorted(_UNIT_HASHES[:-1], values)] == values
    for kind, own in ((_UNIT, unit), (_NAME, name), (_NUMBER, number)):
        if own is not None:
            words[own], slots[own] = kind, values[own]
    return Template(words, slots, places)


def templates(text: bytes) -> tuple[Template, Template]:
    """The template of a text, and the plain one, which has no placeholders for names."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = _word_spans(text)
    if len(starts) == 0:
        nothing = Template(np.empty(0, np.uint64), np.empty(0, np.uint64), starts)
        return nothing, nothing
    number = _DIGIT[data[starts]]
    # A capital is a name's unless it begins a sentence: a stop stands before it.
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    begins = np.concatenate([[True], stops[starts[1:]] > stops[ends[:-1]]])
    name = _UPPER[data[starts]] & ~begins
    longer = name & np.concatenate([[False], name[:-1]])  # "Ada King" is one name
    first = np.flatnonzero(~longer)
    last = np.append(first[1:] - 1, len(ends) - 1)
    # Folding changes the length of some letters, but neither number nor order of the words.
    if text.isascii():
        folded, opened, closed = text.lower(), starts, ends
    else:
        folded = text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
        opened, closed = _word_spans(folded)
    values = span_hashes(folded, np.concatenate([opened, opened[first]]), np.concatenate([closed, closed[last]]))
    plain, named = values[: len(starts)], values[len(starts) :]
    return _fill(named, starts[first], number[first], name[first]), _fill(plain, starts, number)


def item_pattern(text: bytes) -> tuple[int, dict[int, int]]:
    """A hash of the template of an item and of which placeholders hold one
    value, equal for all items of a class, and the number of each value there."""
    template = templates(text)[0]
    values: dict[int, int] = {0: 0}
    order = np.array([values.setdefault(slot, len(values)) for slot in template.slots.tolist()], np.uint64)
    ends = np.array([len(order)])
    both = run_hashes(template.words, ends * 0, ends) + scramble(run_hashes(order + np.uint64(1), ends * 0, ends))
    return int(scramble(both).view(np.int64)[0]), values


@dataclass
class Windows:
    """Windows of some texts: the number of the text, the template word at which
    each starts there, its hash, where its slots are, the byte at which it
    starts, and whether it is of the plain template.

    ``spelled`` has the hashes of all words of the texts as they are, and
    ``edges`` where those of each text start and the last one's end."""

    text: np.ndarray
    at: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    slots: np.ndarray
    places: np.ndarray
    plain: np.ndarray
    spelled: np.ndarray
    edges: np.ndarray


def windows(texts: list[bytes]) -> Windows:
    """The windows of all ``texts``, text by text; none reaches from one into the next.

    Those of the first template have enough words.  There, a text of fewer
    template words than a window has is one window.
    """
    # A newline ends words, names and sentences, so each text is rewritten as if alone.
    both = templates(b"\n".join(texts))
    edges = np.cumsum([0, *(len(text) + 1 for text in texts)])
    parts, before = [], 0
    for plain, template in enumerate(both):
        firsts = np.searchsorted(template.places, edges)
        counts = np.diff(firsts)
        text = np.repeat(np.arange(len(texts)), counts)
        starts = np.arange(len(template.words))
        ends = starts + (WINDOW if plain else np.minimum(counts, WINDOW)[text])
        kept = ends <= firsts[1:][text]
        text, starts, ends = text[kept], starts[kept], ends[kept]
        if not plain:
            words = np.concatenate([[0], np.cumsum(template.slots == 0)])
            enough = 2 * (words[ends] - words[starts]) >= ends - starts
            text, starts, ends = text[enough], starts[enough], ends[enough]
        hashes = run_hashes(template.words, starts, ends) ^ (_PLAIN * np.uint64(plain))
        places, of_plain = template.places[starts], np.full(len(starts), bool(plain))
        parts.append((text, starts - firsts[text], hashes, starts + before, ends + before, places, of_plain))
        before += len(template.slots)
    text, at, hashes, starts, ends, places, of_plain = (np.concatenate(columns) for columns in zip(*parts))
    order = np.argsort(text, kind="stable")
    slots = np.concatenate([template.slots for template in both])
    spelled = np.where(template.slots != 0, template.slots, template.words)
    columns = (text[order], at[order], hashes[order], starts[order], ends[order], slots, places[order], of_plain[order])
    return Windows(*columns, spelled, firsts)


def item_windows(found: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Which windows count for benchmark items, and the number of each in its item.

    Those of the first template count, and the plain ones that start with a full one of them.
    """
    named = np.flatnonzero(~found.plain)
    full = found.ends - found.starts == WINDOW
    number = np.searchsorted(found.places[named], found.places)
    same = np.append(named, 0)[number]
    counts = ~found.plain | ((number < len(named)) & (found.places[same] == found.places) & full[same])
    return np.flatnonzero(counts), number - np.searchsorted(found.text[named], found.text)


def whole_items(found: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The benchmark items without a full window of the first template: their
    numbers, how many words they have, and the hashes of their first words and of all."""
    full = ~found.plain & (found.ends - found.starts == WINDOW)
    counts = np.diff(found.edges)
    items = np.setdiff1d(np.flatnonzero(counts), found.text[full])
    starts, counts = found.edges[items], counts[items]
    begins = run_hashes(found.spelled, starts, starts + np.minimum(counts, WINDOW)) ^ _BEGIN
    return items, counts, begins, run_hashes(found.spelled, starts, starts + counts) ^ _WHOLE


def held_items(found: Windows, lengths: list[int], bitmap: np.ndarray) -> set[tuple[int, int, int]]:
    """The number of the text, the hash and the length of every run of words that
    is in the filter of whole items and has one of their ``lengths``; a run of
    fewer than ``LEAST_WORDS`` counts only if it is the whole text."""
    held = set()
    counts = np.diff(found.edges)
    text = np.repeat(np.arange(len(counts)), counts)
    end = found.edges[1:][text]
    for width in sorted({min(length, WINDOW) for length in lengths}):
        starts = np.flatnonzero(np.arange(len(end)) + width <= end)
        starts = starts[contains(bitmap, run_hashes(found.spelled, starts, starts + width) ^ _BEGIN)]
        for length in lengths if len(starts) else ():
            if min(length, WINDOW) == width:
                fitting = starts[starts + length <= end[starts]]
                if length < LEAST_WORDS:
                    fitting = fitting[counts[text[fitting]] == length]
                hashes = run_hashes(found.spelled, fitting, fitting + length) ^ _WHOLE
                met = contains(bitmap, hashes)
                held.update((*pair, length) for pair in zip(text[fitting[met]].tolist(), hashes[met].view(np.int64).tolist()))
    return held


def _together(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """All texts in groups of about ``TOGETHER`` bytes, each with the number of its first."""
    first, group, size = 0, [], 0
    for number, text in enumerate(texts):
        if group and size + len(text or b"") > TOGETHER:
            yield first, group
            first, group, size = number, [], 0
        group.append(text or b"")
        size += len(group[-1])
    if group:
        yield first, group


def _rows(bitmap=None, lengths: list[int] = ()):
    """The windows and whole items of each document that are in the filter, or
    without one those of each benchmark item."""
    schema = WINDOWS if bitmap else ITEM_WINDOWS

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, text_hashes, texts = (column.to_pylist() for column in batch.columns)
            out = []
            for first, group in _together(texts):
                found = windows(group)
                met, number = (np.flatnonzero(contains(bitmap.value, found.hashes)), None) if bitmap else item_windows(found)
                patterns = [] if bitmap else [item_pattern(text) for text in group]
                for k in met.tolist():
                    row, filled = first + found.text[k], found.slots[found.starts[k] : found.ends[k]]
                    window, filled, own = found.hashes[k].view(np.int64), filled[filled != 0], ()
                    if not bitmap:
                        pattern, values = patterns[found.text[k]]
                        filled = np.array([values.get(value, value) for value in filled.tolist()], np.uint64)
                        own = number[k], int(found.plain[k]), pattern
                    out.append((keys[row], text_hashes[row], window, found.at[k], filled.view(np.int64), *own))
                if bitmap:
                    whole = held_items(found, lengths, bitmap.value)
                else:
                    items, counts, _, hashes = whole_items(found)
                    whole = zip(items.tolist(), hashes.view(np.int64).tolist(), counts.tolist())
                for text, window, length in whole:
                    own = () if bitmap else (0, WHOLE, patterns[text][0])
                    out.append((keys[first + text], text_hashes[first + text], window, length, [], *own))
            columns = list(zip(*out)) if out else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return rows


def consistent_windows(matches: list[dict]) -> tuple[int, int]:
    """How many benchmark windows a document holds with consistent slots, and
    how many of them at most follow each other in the item.

    Matches of one passage have the same kind and the same distance
    between their places.  In it each benchmark value must stand for one value
    of the document, the most frequent one; a window with another filling does
    not count.  Several benchmark values may stand for the same one.
    """
    passages = defaultdict(list)
    for match in matches:
        passages[match["kind"], match["at"] - match["item_at"]].append(match)
    found = set()
    for passage in passages.values():
        filled = Counter(pair for match in passage for pair in zip(match["item_slots"], match["slots"]))
        meant: dict[int, int] = {}
        for (theirs, ours), _ in sorted(filled.items(), key=lambda x: (-x[1], x[0])):
            meant.setdefault(theirs, ours)
        for match in passage:
            if all(meant.get(a) == b for a, b in zip(match["item_slots"], match["slots"])):
                found.add(match["number"])
    numbers = np.array(sorted(found), np.int64)
    runs = np.unique(numbers - np.arange(len(numbers)), return_counts=True)[1]
    return len(found), int(runs.max(initial=0))


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).cast("long").alias("key"), F.xxhash64("text"), F.col("text").cast("binary"))


def item_classes(benchmark: DataFrame) -> DataFrame:
    """``item_id, class_id`` for every item that has words: items that differ
    only in numbers, names and units share the smallest ``item_id`` among them."""

    def patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).to_pylist()]
            able = [k for k, text in enumerate(texts) if len(_word_spans(text)[0])]
            found = pa.array([item_pattern(texts[k])[0] for k in able], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(able, pa.int64())), found], names=["item_id", "pattern"])

    items = stage(_keyed(benchmark, "item_id").mapInArrow(patterns, "item_id long, pattern long"), "benchmark-classes")
    first = items.groupBy("pattern").agg(F.min("item_id").alias("class_id"))
    return items.join(first, "pattern").select("item_id", "class_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, min_run: int = 16) -> DataFrame:
    """``doc_id, text_hash, item_id, n_items, n_windows, share`` for each class of
    benchmark items and each document that holds at least ``min_share`` of its
    windows, or ``min_run`` that follow each other: a quotation of 23 template words.

    ``item_id`` is the smallest of the class, ``n_items`` counts its different
    items, and ``item_classes`` lists them.  ``text_hash`` is ``xxhash64(text)``
    and tells apart rows that share a ``doc_id`` or have none.  Rows equal in both
    are reported once.  A null or empty text leaks nothing.

    An item without a full window counts as one window, held by every text that
    has all its words in a row; an item of fewer than ``LEAST_WORDS`` only by a
    text that has no others.  With other values, such items are found only if
    they are short and the whole text.
    """

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, group in _together(batch.column(2).to_pylist()):
            found = windows(group)
            yield np.concatenate([found.hashes[item_windows(found)[0]], *whole_items(found)[2:]])

    items = _keyed(benchmark, "item_id")
    bitmap = docs.sparkSession.sparkContext.broadcast(build_filter(items, hashes_of, FILTER_BITS, "once"))
    theirs = stage(items.mapInArrow(_rows(), ITEM_WINDOWS_DDL), "benchmark-windows")
    classes = theirs.groupBy("pattern").agg(
        F.min("key").alias("item_id"),
        F.countDistinct(F.struct("key", "text_hash")).alias("n_items"),
        F.countDistinct("number").alias("windows"),
    )
    lengths = sorted(row["at"] for row in theirs.filter(F.col("kind") == WHOLE).select("at").distinct().collect())
    theirs = theirs.select(
        "pattern", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), "number", "kind"
    ).distinct()
    found = _keyed(docs, "doc_id").mapInArrow(_rows(bitmap, lengths), WINDOWS_DDL).join(theirs, "window")

    @F.arrow_udf("n_windows long, run long")
    def count_consistent(matches: pa.Array) -> pa.Array:
        counts = [dict(zip(("n_windows", "run"), consistent_windows(x))) for x in matches.to_pylist()]
        return pa.array(counts, pa.struct([("n_windows", pa.int64()), ("run", pa.int64())]))

    matches = F.collect_set(F.struct("at", "slots", "item_at", "item_slots", "number", "kind"))
    pairs = found.groupBy("key", "text_hash", "pattern").agg(matches.alias("matches"))
    counted = pairs.select(F.col("key").alias("doc_id"), "text_hash", "pattern", count_consistent("matches").alias("held"))
    return (
        counted.join(classes, "pattern")
        .withColumn("share", F.col("held.n_windows") / F.col("windows"))
        .filter((F.col("share") >= min_share) | (F.col("held.run") >= min_run))
        .select("doc_id", "text_hash", "item_id", "n_items", "held.n_windows", "share")
    )

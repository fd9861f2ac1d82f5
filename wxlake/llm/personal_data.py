"""Find and mask personal data, and the words that give it away.

E-mail and IP addresses, card and telephone numbers are found by their form.
Around them stand words that can reveal the same person: a surname beside an
address that is masked still tells whose it was.  How much a word reveals is
estimated from the whole corpus.  Seeing it makes the address more likely; the
gain in information, as a share of all the information that the address holds,
is its disclosure.  Words above one threshold are generalised wherever they
stand, and those above a higher one are removed.

Everything is done by Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.llm.storage import same, stage
from wxlake.plans.sizing import broadcast_if_small

#: The forms of personal data, in the order in which they are listed.  Possessive
#: quantifiers and the conditions in front keep the search linear on long runs.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Words found through the corpus: replaced by something general, or removed.
GENERALISED, REMOVED = "general", "removed"
#: A character without which a text has nothing of the kind.
MARKS = {"email": "@", "phone": "+"}
#: What stands in place of each kind.
MASKS = {kind: f"[{kind}]" for kind in FORMS} | {GENERALISED: "[word]", REMOVED: ""}

#: Characters before and after personal data in which words count as near.
NEAR = 60
MAX_BROADCAST_TERMS = 1_000_000
MAX_BROADCAST_DOCS = 50_000
#: Hashes by which surroundings are compared.
HASHES = 4
#: Running totals are kept in pieces of this length while they are made.
PIECE = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(steps: Column) -> Column:
    """The sums of the first 1, 2, ... numbers of an array."""

    def totals(part: Column) -> Column:
        none = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("all"))

        def add(state: Column, step: Column) -> Column:
            return let(state["sum"] + step, lambda x: F.struct(x.alias("sum"), F.concat(state["all"], F.array(x)).alias("all")))

        return F.aggregate(part, none, add, lambda state: state["all"])

    def shift(state: Column, part: Column) -> Column:
        moved = F.transform(part, lambda x: x + state["sum"])
        return F.struct(
            F.coalesce(F.get(part, F.size(part) - 1) + state["sum"], state["sum"]).alias("sum"),
            F.concat(state["all"], F.array(moved)).alias("all"),
        )

    pieces = F.greatest(F.ceil(F.size(steps) / PIECE).cast("int"), F.lit(1))
    parts = F.transform(F.sequence(F.lit(0), pieces - 1), lambda k: totals(F.slice(steps, k * PIECE + 1, PIECE)))
    none = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<array<long>>").alias("all"))
    return F.aggregate(parts, none, shift, lambda state: F.flatten(state["all"]))


PLACES = "array<struct<start:long,end:long,found:string,before:string,after:string>>"


def places(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` from left to right: where it starts and ends in
    code points, its text, and the text up to the matches before and after."""

    def located(found: Column) -> Column:
        def placed(gaps: Column) -> Column:
            steps = F.transform(
                found, lambda x, k: (F.length(F.get(gaps, k)) + F.coalesce(F.length(F.get(found, k - 1)), F.lit(0))).cast("long")
            )
            return let(
                let(steps, running_totals),
                lambda starts: F.transform(
                    found,
                    lambda x, k: F.struct(
                        F.get(starts, k).alias("start"),
                        (F.get(starts, k) + F.length(x)).alias("end"),
                        x.alias("found"),
                        F.get(gaps, k).alias("before"),
                        F.get(gaps, k + 1).alias("after"),
                    ),
                ),
            )

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), placed)).otherwise(F.array().cast(PLACES))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit of a card number fits the others."""

    def value(k: Column) -> Column:
        digit = F.substr(digits, -k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    sums = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b)
    return sums % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(_digits(found), lambda x: F.when(F.length(x).between(14, 19), _passes_luhn(x)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def words(text: Column) -> Column:
    """The distinct words of at least three letters, in small letters."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"\P{L}+")), lambda x: F.length(x) >= 3)


def _near_words(before: Column, after: Column) -> Column:
    """The whole words within ``NEAR`` characters of a place."""
    left = F.when(F.length(before) > NEAR, F.regexp_replace(F.right(before, F.lit(NEAR)), r"^\p{L}+", "")).otherwise(before)
    right = F.when(F.length(after) > NEAR, F.regexp_replace(F.left(after, F.lit(NEAR)), r"\p{L}+$", "")).otherwise(after)
    return words(F.concat_ws(" ", left, right))


def personal_data(text: Column) -> Column:
    """All personal data of a text by start, then kind: an array of ``start, order,
    kind, end, value, near``.

    ``value`` is what was found, without letter case or punctuation in numbers;
    ``near`` are the words around it.  Matches of one kind do not overlap; those
    of different kinds may.  A match that is no valid number of its kind is dropped.
    """
    found = [_of_kind(text, order, kind) for order, kind in enumerate(FORMS)]
    return F.array_sort(F.concat(*found))


def _of_kind(text: Column, order: int, kind: str) -> Column:
    def described(place: Column) -> Column:
        value = F.lower(place.found) if kind in ("email", "ip") else _digits(place.found)
        near = _near_words(place.before, place.after)
        return F.struct(
            place.start.alias("start"),
            F.lit(order).alias("order"),
            F.lit(kind).alias("kind"),
            place.end.alias("end"),
            F.concat(F.lit(f"{kind}:"), value).alias("value"),
            near.alias("near"),
        )

    if kind in MARKS:
        text = F.when(text.contains(MARKS[kind]), text).otherwise("")
    return F.transform(F.filter(places(text, FORMS[kind]), lambda place: _is_valid(kind, place.found)), described)


def revealing_words(found: DataFrame, docs: DataFrame, min_contexts: int, generalise_from: float, remove_from: float) -> DataFrame:
    """``term, kind, disclosure`` of the words that reveal personal data.

    ``found`` has the personal data of ``docs``.  With N documents, of which c hold
    a value, t a word and b the word near the value, seeing the word tells
    log(N b / (c t)) about the value, of log(N / c) that there is to tell.

    Edited copies of one text would make all of its words seem to reveal its
    values.  So the other words near the value, compared by their lowest hashes,
    must differ in ``min_contexts`` documents and in half of those that count.
    """

    def lowest_two(seed: Column) -> Column:
        """Of two independent surroundings, the lowest hashes differ as a rule."""
        hashes = F.transform("near", lambda word: F.struct(F.xxhash64(seed, word).alias("hash"), word.alias("word")))
        return F.slice(F.array_sort(hashes), 1, 2)

    lowest = F.transform(F.sequence(F.lit(1), F.lit(HASHES)), lowest_two)
    others = F.transform("lowest", lambda two: F.get(F.filter(two, lambda x: x.word != F.col("term")), F.lit(0)).hash)
    near = (
        found.select("doc_id", "text_hash", F.explode("spans").alias("span"))
        .select("doc_id", "text_hash", "span.value", "span.near")
        .select("doc_id", "text_hash", "value", "near", lowest.alias("lowest"))
        .select("doc_id", "text_hash", "value", "lowest", F.explode("near").alias("term"))
        .groupBy("doc_id", "text_hash", "value", "term")
        .agg(F.min(others).alias("others"))
        .select("value", "term", F.posexplode("others").alias("seed", "other"))
        .groupBy("value", "term", "seed", "other")
        .agg(F.count("*").alias("docs"))
        .groupBy("value", "term")
        .agg((F.sum("docs") / HASHES).cast("long").alias("both"), (F.count("*") / HASHES).alias("surroundings"))
        .filter((F.col("surroundings") >= min_contexts) & (2 * F.col("surroundings") >= F.col("both")))
    )
    near = stage(near, "words-near-values")
    terms = near.select("term").distinct()
    candidates = terms.count()
    if not candidates:
        return near.select("term", F.lit("").alias("kind"), F.lit(0.0).alias("disclosure"))
    terms = broadcast_if_small(terms, MAX_BROADCAST_TERMS, candidates)
    total = F.lit(found.count())
    held = docs.select(F.explode(words(F.col("text"))).alias("term")).join(terms, "term", "left_semi")
    held = held.groupBy("term").agg(F.count("*").alias("with_term"))
    values = found.select(F.explode(F.array_distinct(F.col("spans.value"))).alias("value"))
    values = values.join(near.select("value").distinct(), "value", "left_semi").groupBy("value").agg(F.count("*").alias("with_value"))
    told = F.log(total * F.col("both") / (F.col("with_value") * F.col("with_term"))) / F.log(total / F.col("with_value"))
    return (
        near.join(values, "value")
        .filter(F.col("with_value") < total)
        .join(held, "term")
        .groupBy("term")
        .agg(F.max(told).alias("disclosure"))
        .filter(F.col("disclosure") >= generalise_from)
        .select("term", F.when(F.col("disclosure") >= remove_from, REMOVED).otherwise(GENERALISED).alias("kind"), "disclosure")
    )


SPANS = "array<struct<start:long,order:int,kind:string,end:long>>"


def _word_places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, text_hash, words``: where the given words stand in each document."""
    held = docs.select("doc_id", "text_hash", F.explode(words(F.col("text"))).alias("term")).join(
        broadcast_if_small(terms.select("term", "kind"), MAX_BROADCAST_TERMS), "term"
    )
    held = held.distinct().groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("terms"))
    held = broadcast_if_small(stage(held, "revealing-documents"), MAX_BROADCAST_DOCS)
    held = held.withColumnsRenamed({"doc_id": "of", "text_hash": "hash"})
    texts = docs.join(held, same(F.col("doc_id"), F.col("of")) & (F.col("text_hash") == F.col("hash")))

    def described(place: Column) -> Column:
        kind = F.element_at("terms", F.lower(place.found))
        order = F.when(kind == REMOVED, len(FORMS) + 1).otherwise(len(FORMS))
        return F.struct(place.start.alias("start"), order.alias("order"), kind.alias("kind"), place.end.alias("end"))

    found = F.filter(F.transform(places(F.col("text"), r"\p{L}{3,}+"), described), lambda x: x.kind.isNotNull())
    return texts.select("doc_id", "text_hash", found.alias("words")).dropDuplicates(["doc_id", "text_hash"])


def find_personal_data(
    docs: DataFrame, min_contexts: int = 3, generalise_from: float = 0.8, remove_from: float = 0.95
) -> DataFrame:
    """``doc_id, text_hash, spans`` for every row of ``docs``.

    ``spans`` lists personal data and revealing words by start: ``start`` and
    ``end`` (exclusive) in code points and ``kind``, one of ``MASKS``.  Words
    inside personal data are not listed again.  A word must stand near a value
    in ``min_contexts`` different surroundings, so copies of one text prove
    nothing, edited or not; for ``generalise_from`` and ``remove_from`` see ``revealing_words``.

    A null text has no spans.  Repeated rows each have a result and, with equal
    ids and texts, count once in what is near a value.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stage(docs.select("doc_id", "text_hash", personal_data(text).alias("spans")), "personal-data")
    terms = stage(revealing_words(found, docs, min_contexts, generalise_from, remove_from), "revealing-words")
    own = F.transform("spans", lambda x: F.struct(x.start.alias("start"), x.order.alias("order"), x.kind.alias("kind"), x.end.alias("end")))
    found = found.select("doc_id", "text_hash", own.cast(SPANS).alias("spans"))
    if terms.isEmpty():
        return found
    added = _word_places(docs, terms).withColumnsRenamed({"doc_id": "of", "text_hash": "hash"})
    inside = lambda word: F.exists("spans", lambda x: (word.start < x.end) & (x.start < word.end))
    more = F.filter(F.coalesce("words", F.array().cast(SPANS)), lambda word: ~inside(word))
    found = found.join(added, same(F.col("doc_id"), F.col("of")) & (F.col("text_hash") == F.col("hash")), "left")
    return found.select("doc_id", "text_hash", F.array_sort(F.concat("spans", more.cast(SPANS))).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by the mask of its kind; where spans
    overlap, the first one's mask stands for what they cover together."""
    masks = F.create_map(*[F.lit(x) for pair in MASKS.items() for x in pair])
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def piece(first: Column, end: Column) -> Column:
        return F.substr(text, (first + 1).cast("int"), (end - first).cast("int"))

    def add(state: Column, span: Column) -> Column:
        more = F.concat(state["text"], piece(state["at"], span.start), F.element_at(masks, span.kind))
        return F.struct(
            F.greatest(state["at"], span.end).alias("at"),
            F.when(span.start >= state["at"], more).otherwise(state["text"]).alias("text"),
        )

    return F.aggregate(spans, start, add, lambda state: F.concat(state["text"], piece(state["at"], F.length(text).cast("long"))))


def mask_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data and revealing words masked in ``text``.

    ``options`` are those of ``find_personal_data``.  A null text stays null.
    """
    found = find_personal_data(docs, **options).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.struct("doc_id", "text_hash", "spans").alias("_found"))
    matches = same(docs["doc_id"], F.col("_found.doc_id")) & (F.xxhash64(docs["text"]) == F.col("_found.text_hash"))
    text = F.when(F.col("_found").isNull(), docs["text"]).otherwise(masked(docs["text"], F.col("_found.spans")))
    columns = [text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns]
    return docs.join(found, matches, "left").select(*columns)

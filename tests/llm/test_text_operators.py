"""Line, near-duplicate, leak, licence, packing and chat operators on small
rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from wxlake.llm.chat import chat_digests, format_chats
from wxlake.llm.decontamination import find_leaks, item_classes, windows
from wxlake.llm.graph import connected_components
from wxlake.llm.licences import evaluate, scan_licences
from wxlake.llm.lines import drop_repeated_lines
from wxlake.llm.near_duplicates import near_duplicate_groups
from wxlake.llm.packing import TokenCounter, best_boundaries, pack

DOCS = "doc_id long, text string"
ODD = [(None, None), (90, None), (91, ""), (92, " \n\t"), (93, "ß" * 50_000), (93, "ß" * 50_000)]


def sentence(seed, words=40):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(words))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(5, k) for k in range(100, 150)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 10 for k in range(10, 61)}, 5: 5, **{k: 5 for k in range(100, 150)}}


@pytest.mark.parametrize("most_sent", [100, 0])
@pytest.mark.parametrize("keep", ["none", "first"])
def test_repeated_lines(spark, keep, most_sent):
    rows = [(k, f"own {k}\n  Common LINE \nagain\nagain") for k in range(4)] + [(9, "common line"), *ODD]
    df = spark.createDataFrame([(*row, 1) for row in rows], f"{DOCS}, dropped int")
    got = drop_repeated_lines(df, min_docs=5, keep=keep, most_sent=most_sent)
    assert got.columns == ["doc_id", "text", "dropped", "kept_text", "n_lines", "n_dropped"]
    found = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in got.collect()}
    first = "\n  Common LINE " if keep == "first" else ""
    assert found[0] == (f"own 0{first}\nagain\nagain", 4, 0 if first else 1)
    assert found[1] == ("own 1\nagain\nagain", 4, 1)
    assert found[9] == ("", 1, 1)
    assert found[None] == found[90] == found[91] == ("", 1, 0)
    assert got.count() == len(rows)


@pytest.mark.parametrize("most_sent", [1000, 0])
def test_repeated_lines_equal_brute_force(spark, most_sent):
    pick = random.Random(9)
    pool = ["", " ", "A line", "a LINE\t", *[f"line {k}" for k in range(40)]]
    texts = {k: "\n".join(pick.choice(pool) for _ in range(pick.randrange(9))) for k in range(120)}
    holders = Counter(key for text in texts.values() for key in {x.strip().lower() for x in text.split("\n")} if key)
    got = drop_repeated_lines(spark.createDataFrame(list(texts.items()), DOCS), min_docs=10, most_sent=most_sent)
    for row in got.collect():
        lines = texts[row.doc_id].split("\n")
        kept = [x for x in lines if holders[x.strip().lower()] < 10]
        assert (row.kept_text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_few_lines_are_suspected_wrongly():
    import numpy as np

    from wxlake.llm.filters import SeenTwice, contains
    from wxlake.llm.lines import LINE_BITS

    hashes = np.random.default_rng(1).integers(0, 1 << 63, 500_000).astype(np.uint64)
    bits = 1 << (LINE_BITS * len(hashes)).bit_length()
    seen = SeenTwice(bits)
    for part in np.array_split(hashes, 10):
        seen.add(part)
    assert contains(seen.twice, hashes).mean() < 0.05


def test_repeated_lines_of_an_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).collect() == []


def near_rows():
    """Copies with a few changed words, around the threshold, and a chain of them."""
    pick, rows = random.Random(4), list(ODD)
    for group in range(12):
        words = sentence(group, 60).split()
        for member in range(8):
            copy = list(words)
            for _ in range(member // 2):
                copy[pick.randrange(60)] = f"x{pick.randrange(10**6)}"
            rows.append((group * 10 + member + 100, " ".join(copy)))
            if group < 3:
                words = copy
    return rows + [(300, "A b"), (301, "a  B\n"), (302, "a b c")]


@pytest.mark.parametrize("tile", [192, 3])
def test_near_duplicates_equal_brute_force(spark, tile):
    rows = near_rows()
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets if doc is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=4, tile=tile).collect()
    assert len(got) == len(rows)
    for row in got:
        expected = group.get(row.doc_id)
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected), row
        assert row.kept == (row.doc_id == expected)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []


QUESTION = "Last week Anna Berg drove 120 km from the old harbour to Ulm in 3 hours and then walked another 120 km, how fast was that trip"


def test_leaks_also_with_other_values(spark):
    other = QUESTION.replace("Anna Berg", "Tom").replace("120", "75").replace("km", "miles").replace("Ulm", "Rome")
    mixed = other.replace("75", "80", 1)
    rows = [(1, f"{sentence(1)}. {QUESTION}. {sentence(2)}"), (2, f"{sentence(3)} {other}"), (3, sentence(4)), *ODD]
    rows += [(None, QUESTION), (4, QUESTION[:60]), (5, mixed)]
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, sentence(9))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in find_leaks(spark.createDataFrame(rows, DOCS), items, 0.9).collect()}
    assert set(got) == {(1, 7), (2, 7), (None, 7)}
    assert find_leaks(spark.createDataFrame([], DOCS), items).collect() == []


def test_leaks_where_two_values_became_one(spark):
    question = "If a train leaves with 3 cars and 5 vans how many wheels"
    docs = spark.createDataFrame([(1, question.replace("3", "4").replace("5", "4"))], DOCS)
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.share) for r in find_leaks(docs, items).collect()] == [(1, 7, 1.0)]


def test_leaks_of_a_long_part_of_an_item(spark):
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(59)]
    docs = [(1, " ".join(words[20:50])), (2, " ".join(words[20:35])), (3, " ".join(words[:15] + ["x"] + words[20:35]))]
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(docs, DOCS), items).collect()
    assert [(r.doc_id, r.n_windows) for r in got] == [(1, 23)] and got[0].share < 0.5


@pytest.mark.parametrize("change", [str.upper, str.lower, str.title])
def test_leaks_in_other_letter_case(spark, change):
    german = "In welcher Straße der Stadt Köln fand Änne den Schlüssel zum Haus, den ihr Großvater vor dem Krieg verlor"
    texts = [change(text) for text in (QUESTION, german, QUESTION.replace("120", "75"))]
    docs = spark.createDataFrame([(k, f"{sentence(1)}. {text}. {sentence(2)}") for k, text in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, QUESTION), (8, german)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items, 0.9).collect()} == {(0, 7), (1, 8), (2, 7)}


def test_leaks_of_items_without_a_full_window(spark):
    short, numbers = "What is the capital city of France?", "Add 3, 14, 15, 92, 65, 35, 89, 79 and 32 for Ada"
    docs = [(1, f"{sentence(1)}. {short} {sentence(2)}"), (2, f"{sentence(3)}. {numbers.upper()}. {sentence(4)}")]
    docs += [(3, short.replace("France", "Spain") + sentence(5)), (4, numbers.replace("32", "33")), (5, "Paris"), *ODD]
    items = spark.createDataFrame([(7, short), (8, numbers), (9, "paris?"), (10, ""), (11, "?")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_windows, r.share) for r in find_leaks(spark.createDataFrame(docs, DOCS), items).collect()}
    assert got == {(1, 7, 1, 1.0), (2, 8, 1, 1.0), (5, 9, 1, 1.0)}


def test_leaks_of_one_word_items_are_whole_texts(spark):
    docs = [(1, "Paris"), (2, "She moved to Paris in spring"), (3, "new york"), (4, "Once in New York, twice in Rome"), *ODD]
    items = spark.createDataFrame([(7, "Paris"), (8, "New York?")], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(docs, DOCS), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (3, 8)}


def test_items_of_one_template_are_reported_together(spark):
    def question(k, name="Ada"):
        return f"On market day {name} sold {k} apples and {k + 1} pears before the old bell rang and then went home"

    items = [(k, question(k, ["Ada", "Bo Li"][k % 2])) for k in range(100, 300)]
    items += [(400, question(3).replace("4 pears", "3 pears")), (None, None), (401, "")]
    docs = [(k, f"{sentence(k)}. {question(10 * k, 'Tom')}. {sentence(k + 1)}") for k in range(1, 51)]
    docs += [(51, question(105).lower()), (52, question(7).replace("8 pears", "7 pears"))]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(spark.createDataFrame(docs, DOCS), items, 1.0, 99).collect()
    assert {r.doc_id for r in got if r.item_id == 100 and r.n_items == 200 and r.share == 1} == set(range(1, 53))
    assert [(r.doc_id, r.n_items) for r in got if r.item_id != 100] == [(52, 1)]
    classes = {r.item_id: r.class_id for r in item_classes(items).collect()}
    assert classes == {k: 100 for k in range(100, 300)} | {400: 400}


def test_texts_rewritten_together_keep_their_own_windows():
    texts = [QUESTION, "", "Ada", "King 3", ".5 km", QUESTION[:40], "\n", sentence(5), "x. Anna"]

    def found(group):
        w = windows([text.encode() for text in group])
        slots = [w.slots[a:b].tolist() for a, b in zip(w.starts, w.ends)]
        return list(zip(w.text.tolist(), w.at.tolist(), w.hashes.tolist(), slots))

    alone = [(number, *row[1:]) for number, text in enumerate(texts) for row in found([text])]
    assert found(texts) == alone and len(alone) > 20


def test_licence_expressions():
    assert evaluate("MIT OR (GPL-2.0-only AND Apache-2.0)") == ({"mit", "gpl-2.0-only", "apache-2.0"}, True)
    assert evaluate("MIT AND GPL-2.0-only OR GPL-3.0-only")[1] is False
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0")[0] == {"gpl-2.0-only with classpath-exception-2.0"}
    assert [evaluate(x) for x in ("MIT.", "MIT-->", "(MIT).")] == [({"mit"}, True)] * 3
    assert evaluate("GPL-2.0+; see COPYING")[0] == {"gpl-2.0+"}
    assert [evaluate(x) for x in ("", "AND", "(MIT", "MIT OR")] == [None] * 4


def test_licence_scan(spark):
    rows = [(1, "CC-BY cc by\nAll rights, reserved!"), (2, "/* SPDX-License-Identifier: MIT OR ISC */"), *ODD]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    one = got[1]
    assert (one.n_words, one.n_notices, one.first_word, one.last_word) == (7, 3, 0, 4)
    assert one.notices == ["cc-by", "reserved"]
    assert (got[2].licences, got[2].reusable, got[2].n_notices, got[2].first_word) == (["isc", "mit"], True, 0, None)
    assert (got[None].n_words, got[None].licences, got[None].score) == (0, [], 0.0)


def test_boundaries_are_the_best(spark):
    from itertools import combinations

    import numpy as np

    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])

    def padding(ends):
        return sum(int(n) * (min(e for e in ends if e >= x) - int(x)) for x, n in zip(lengths, counts))

    least = min(padding((*inner, 30)) for inner in combinations([1, 3, 4, 9, 10], 2))
    assert padding(best_boundaries(lengths, counts, 3)) == least


def test_packing_places_every_token_once(spark):
    texts = [(k, sentence(k, k * 7 % 400)) for k in range(60)] + ODD
    got = pack(spark.createDataFrame(texts, DOCS), max_length=256, buckets=4, batch_tokens=1024).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        count = TokenCounter(file.read())
    whole = Counter()
    for doc, text in texts:
        assert count(text or "") == len(count.encoding.encode_ordinary(text or ""))
        whole[doc] += count(text or "") + 1
    held = Counter()
    for row in got:
        held[row.doc_id] += row.n_tokens
        assert row.n_tokens <= row.padded_length <= 256
    assert held == whole
    batches = Counter((r.batch, r.padded_length) for r in got)
    assert all(n * length <= 1024 for (_, length), n in batches.items())
    assert len({(r.batch, r.slot) for r in got}) == len(got)
    assert pack(spark.createDataFrame([], DOCS)).collect() == []


def test_chats_are_read_back(spark):
    # Made-up turns full of control strings.
    rows = [
        (1, 2, "assistant", "b<|end|>\n"), (1, 1, "user", "<|text|> <\\|more|>"), (1, 3, "assistant", "<"), (1, 4, "user", None),
        (2, None, None, "x"), (2, 0, "assistant", ""), (None, 0, "<|start|>", "|>\\"), (3, 1, "assistant", "$1\\"), (3, 1, "assistant", "$1\\"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        digest = hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        learned = "".join(x for _, r, x in own if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256, row.loss_chars) == (len(own), digest, len(learned))
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    one = format_chats(turns).filter("conv_id = 1").first()
    assert one.formatted.count("<|start|>") == 3 and one.formatted.count("<|more|>") == 1
    assert chat_digests(turns.limit(0)).collect() == []

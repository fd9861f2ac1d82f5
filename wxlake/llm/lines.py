"""Remove lines that many documents repeat.

Two Bloom filters, of line hashes seen in one document and in more than one,
tell which lines may be repeated.  Only those suspects are shuffled, as
hashes, to count the documents that hold them and to find where each occurs
first; all other lines never leave their document.  The keys of repeated lines,
usually few, are sent to the documents, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.filters import build_filter, contains
from wxlake.llm.storage import packed, same, stage, unpacked

#: Bits of each Bloom filter for every line, and the least and most of them all: at
#: most 32 MB.  A fuller filter makes more suspects, not other results.
LINE_BITS, LEAST_BITS, MOST_BITS = 8, 1 << 22, 1 << 28
#: So many repeated lines at most are sent to the documents; with more of them, the
#: documents that lose lines are sent to their lists.
MOST_SENT = 200_000

KEPT = pa.struct([("kept_text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip().lower()


def _short_hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)


def _keys(text: bytes | None, min_chars: int) -> dict[bytes, int]:
    """The distinct keys of a text that can be removed, with their first line numbers."""
    first: dict[bytes, int] = {}
    for number, line in enumerate((text or b"").split(b"\n")):
        key = line_key(line)
        if key and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            first.setdefault(key, number)
    return first


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep: str = "none",
    filter_bits: int | None = None,
    most_sent: int = MOST_SENT,
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped`` added.

    Lines are cut at newlines and compared by ``line_key``.  A key of at least
    ``min_chars`` code points that ``min_docs`` documents hold is repeated:
    with ``keep="none"`` every line with it goes, with ``keep="first"`` all
    but its first line in the document with the smallest ``doc_id`` (a null
    id comes last).  Lines that stay are joined by newlines, in order.

    A null text counts as one empty line and becomes an empty text.  Every row
    counts as a document.  Rows that share a ``doc_id`` lose a line together.
    All columns of ``docs`` are kept; those named like an added one are replaced.
    The Bloom filters are sized by the number of lines unless ``filter_bits`` is given.
    """
    if keep not in ("none", "first"):
        raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found = [_short_hashes(_keys(text, min_chars)) for text in batch.column("text").to_pylist()]
        if found:
            yield np.concatenate(found)

    if filter_bits is None:
        filter_bits = _filter_bits(docs)
    repeated = docs.sparkSession.sparkContext.broadcast(
        build_filter(texts.select("text"), hashes_of, filter_bits) if min_docs > 1 else None
    )

    def suspects_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, numbers = [], [], []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                first = _keys(text, min_chars)
                held = [True] * len(first) if repeated.value is None else contains(repeated.value, _short_hashes(first))
                for (key, number), suspect in zip(first.items(), held):
                    if suspect:
                        ids.append(doc)
                        hashes.append(xxhash.xxh3_128_digest(key))
                        numbers.append(number)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(hashes, pa.binary()), pa.array(numbers, pa.int64())],
                names=["doc", "key", "line_no"],
            )

    suspects = stage(texts.mapInArrow(suspects_of, "doc long, key binary, line_no long"), "suspect-lines")
    first_place = F.min(F.struct(F.col("doc").isNull().alias("no_id"), "doc", "line_no")).alias("first")
    common = suspects.groupBy("key").agg(F.count("*").alias("docs"), first_place).filter(F.col("docs") >= min_docs)
    common = stage(common.select("key", "first"), "repeated-lines")
    if common.count() <= most_sent:
        table = common.select("key", "first.no_id", "first.doc", "first.line_no").toArrow().to_pydict()
        places = zip(table["no_id"], table["doc"], table["line_no"])
        first = {key: place if keep == "first" else None for key, place in zip(table["key"], places)}
        sent = docs.sparkSession.sparkContext.broadcast(first)

        @F.arrow_udf("kept_text string, n_lines long, n_dropped long")
        def without_sent(docs: pa.Array, texts: pa.Array) -> pa.Array:
            rows = zip(docs.to_pylist(), texts.to_pylist())
            return pa.array([_without(text, sent.value, (doc is None, doc)) for doc, text in rows], KEPT)

        row = packed(docs)
        result = without_sent(F.col("row.doc_id").cast("long"), F.col("row.text").cast("binary"))
        return unpacked(row.select("row", result.alias("result")), **{name: F.col("result")[name] for name in KEPT.names})

    spared = same(F.col("doc"), F.col("first.doc")) & F.lit(keep == "first")
    dropped = (
        suspects.join(common, "key")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("key", F.when(spared, F.col("first.line_no")).alias("spared"))).alias("dropped"))
    )

    @F.arrow_udf("kept_text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        lists = ({x["key"]: (x["spared"],) for x in gone or ()} for gone in dropped.to_pylist())
        return pa.array([_without(text, gone) for text, gone in zip(texts.to_pylist(), lists)], KEPT)

    rows = packed(docs).join(dropped, same(F.col("row.doc_id").cast("long"), F.col("doc")), "left")
    rows = rows.select("row", without(F.col("row.text").cast("binary"), "dropped").alias("result"))
    return unpacked(rows, **{name: F.col("result")[name] for name in KEPT.names})


def _filter_bits(docs: DataFrame) -> int:
    """A power of two with ``LINE_BITS`` bits for every line, within the bounds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    newlines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(newlines + 1)).first()[0] or 0
    return min(max(1 << (LINE_BITS * lines).bit_length(), LEAST_BITS), MOST_BITS)


def _without(text: bytes | None, repeated: dict[bytes, tuple | None], own: tuple = ()) -> dict:
    """The text without its repeated lines, how many lines it had and how many went.

    A line stays where its key's place in ``repeated`` is ``own`` and its number.
    """
    lines = (text or b"").split(b"\n")
    kept = []
    for number, line in enumerate(lines):
        key = xxhash.xxh3_128_digest(line_key(line)) if repeated else b""
        if key not in repeated or repeated[key] == (*own, number):
            kept.append(line)
    return {"kept_text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}

"""Pack documents into training batches of similar length.

The lengths of all pieces are counted in one histogram.  Dynamic programming
over it finds the bucket boundaries with the least padding, and batches of a
fixed token budget are filled inside each bucket.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.llm.storage import stage

#: How byte-level BPE vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Groups in which a bucket's pieces are numbered, at most, and pieces in each until then.
MAX_SHARDS, SHARD_PIECES = 4096, 1000


class WordCounts(dict):
    """The tokens of each word after a space, counted when first asked for."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, word: str) -> int:
        self[word] = count = len(self.encoding.encode_ordinary(" " + word))
        return count


class TokenCounter:
    """Counts the tokens of texts, remembering the counts of recent words."""

    def __init__(self, ranks: bytes, remembered: int = 500_000):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self.remembered = remembered
        self.known = WordCounts(self.encoding)

    def __call__(self, text: str) -> int:
        # Between two visible characters a single space always begins a new piece.
        if re.search(r"\s\s", text) or text[:1].isspace() or text[-1:].isspace():
            return len(self.encoding.encode_ordinary(text))
        first, *words = text.split(" ")
        if len(self.known) > self.remembered:
            self.known.clear()
        return len(self.encoding.encode_ordinary(first)) + sum(map(self.known.__getitem__, words))


@cache
def _counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Up to ``buckets`` padded lengths with the least padding in total.

    ``lengths`` are distinct and ascending, ``counts`` say how often each
    occurs; every piece is padded to the smallest boundary that holds it.
    """
    n = len(lengths)
    pieces = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths, dtype=np.float64)])
    least = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        best, choice = least.copy(), np.full(n + 1, -1)
        for end in range(1, n + 1):
            padded = least[:end] + lengths[end - 1] * (pieces[end] - pieces[:end]) - (tokens[end] - tokens[:end])
            start = int(np.argmin(padded))
            if padded[start] < best[end]:
                best[end], choice[end] = padded[start], start
        least = best
        choices.append(choice)
    ends, end = [], n
    for choice in reversed(choices):
        if choice[end] >= 0:
            ends.append(int(lengths[end - 1]))
            end = int(choice[end])
    return ends[::-1]


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """One row per piece: ``doc_id, first_token, n_tokens, padded_length,
    batch, slot``.

    A document counts its tokens in ``vocabulary`` (a file of BPE ranks; by
    default the 50k byte-level one in the folder ``TOKENIZER_DIR``) and one
    that ends it, so a null or empty text has one token.  Longer documents than
    ``max_length`` are cut in pieces of that length, which together hold every
    token.  A batch holds pieces of one bucket, as many as fit in
    ``batch_tokens`` after padding; only a bucket's last batch may be shorter.
    Batches are named ``<padded length>-<number>``.  Each row of ``docs``
    is a document of its own, also if it repeats another or has no ``doc_id``.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one piece of the largest length")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        count = _counter(ranks.value)
        return pa.array([count(text or "") + 1 for text in texts.to_pylist()], pa.int64())

    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), count_tokens("text").alias("total"))
    pieces = sizes.select(
        "doc_id", "total", F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))).alias("first_token")
    ).select("doc_id", "first_token", F.least(F.lit(max_length), F.expr("total - first_token")).alias("n_tokens"))
    pieces = stage(pieces, "pieces")

    # At most max_length rows, whatever the corpus.
    histogram = sorted(tuple(row) for row in pieces.groupBy("n_tokens").count().collect())
    lengths, counts = (np.array(column, np.int64) for column in zip(*histogram or [(1, 0)]))
    ends = best_boundaries(lengths, counts, buckets)
    held = np.diff([0, *(int(counts[lengths <= end].sum()) for end in ends)])
    shards = {end: int(min(MAX_SHARDS, max(1, -(-n // SHARD_PIECES)))) for end, n in zip(ends, held)}

    def chosen(values: dict[int, int]):
        """The value of the smallest boundary that holds the piece."""
        fits = [F.when(F.col("n_tokens") <= end, F.lit(value)) for end, value in values.items()]
        return F.coalesce(*fits)

    shard = F.pmod(F.xxhash64("doc_id", "first_token"), chosen(shards)).alias("shard")
    placed = pieces.select("*", chosen({end: end for end in ends}).alias("padded_length"), shard)
    group = ["padded_length", "shard"]
    before = Window.partitionBy("padded_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(group).count().select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(group).orderBy("doc_id", "first_token", "n_tokens"))
    numbered = placed.withColumn("own", own).join(offsets, group)
    number, fit = F.col("before") + F.col("own") - 1, F.floor(F.lit(batch_tokens) / F.col("padded_length"))
    return numbered.select(
        "doc_id",
        "first_token",
        "n_tokens",
        "padded_length",
        F.concat_ws("-", "padded_length", F.floor(number / fit)).alias("batch"),
        F.pmod(number, fit).cast("long").alias("slot"),
    )

"""Bloom filters over a whole table, built in parts and merged by Spark.

A filter has a fixed number of bits, so that its size does not depend on the
table: a fuller filter only lets more false candidates through, which the
exact step after it removes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART_BYTES = 1 << 16
PARTS = pa.schema([("part", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
PARTS_DDL = "part int, once binary, twice binary"


class SeenTwice:
    """Two Bloom filters: hashes seen at least once and at least twice."""

    def __init__(self, bits: int):
        if bits < 8 * PART_BYTES or bits & (bits - 1):
            raise ValueError(f"bits must be a power of two of at least {8 * PART_BYTES}")
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes; one that occurs again, here or earlier, counts as seen twice."""
        values, counts = np.unique(hashes, return_counts=True)
        again = (counts > 1) | contains(self.once, values)
        _set(self.twice, values[again])
        _set(self.once, values)

    def parts(self) -> Iterator[pa.RecordBatch]:
        """The non-empty parts, compressed: a sparse filter stays small on the wire."""
        once, twice = self.once.reshape(-1, PART_BYTES), self.twice.reshape(-1, PART_BYTES)
        for part in np.flatnonzero(once.any(axis=1)):
            columns = [[int(part)], [zlib.compress(once[part], 1)], [zlib.compress(twice[part], 1)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS)], schema=PARTS)


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(bits - 1)
    return hashes & mask, (hashes >> np.uint64(31)) & mask


def _set(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    for place in _places(hashes, 8 * len(bitmap)):
        np.bitwise_or.at(bitmap, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash whether the filter holds it; wrong only ever towards yes."""
    found = np.arange(len(hashes))
    for place in _places(hashes, 8 * len(bitmap)):
        place = place[found]
        found = found[(bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    held = np.zeros(len(hashes), bool)
    held[found] = True
    return held


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of one task's share of the filter, one at a time."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, once, twice in zip(*(column.to_pylist() for column in batch.columns)):
            once, twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (once, twice))
            if part in merged:
                before, again = merged[part]
                once, twice = before | once, again | twice | (before & once)
            merged[part] = once, twice
    for part, (once, twice) in merged.items():
        columns = [[part], [zlib.compress(once, 1)], [zlib.compress(twice, 1)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS)], schema=PARTS)


def build_filter(
    df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int, seen: str = "twice"
) -> np.ndarray:
    """The filter of all hashes that ``hashes_of`` makes of the rows of ``df``.

    ``seen`` is ``once`` for all hashes or ``twice`` for the repeated ones.
    The result reaches the driver and has ``bits / 8`` bytes.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SeenTwice(bits)
        for batch in batches:
            for hashes in hashes_of(batch):
                own.add(hashes)
        yield from own.parts()

    parts = df.mapInArrow(fill, PARTS_DDL).repartition("part").mapInArrow(_merge, PARTS_DDL).select("part", seen)
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in parts.collect():
        bitmap[row[0] * PART_BYTES : (row[0] + 1) * PART_BYTES] = np.frombuffer(zlib.decompress(row[1]), np.uint8)
    return bitmap

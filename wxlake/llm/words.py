"""Words and shingles of UTF-8 text, as numpy hashes.

A word is a run of anything but ASCII white space; ``bytes.lower`` changes
A-Z only, so results do not depend on a locale.  All words of a text are
hashed at once, from running sums of a polynomial in its bytes.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

#: Powers of the base and of its inverse, as many as the longest text so far needed.
_powers = np.ones((2, 1), np.uint64)


def _first_powers(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[_BASE], [_INVERSE]], np.uint64).repeat(max(n, 1 << 16) * 5 // 4, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose output bits all depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def byte_table(members: bytes) -> np.ndarray:
    """For each byte value whether it is in ``members``."""
    return np.isin(np.arange(256), list(members))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts and ends."""
    padded = np.zeros(len(inside) + 2, np.int8)
    padded[1:-1] = inside
    turns = np.flatnonzero(np.diff(padded))
    return turns[::2], turns[1::2]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``values``, from where it starts to where it ends."""
    up, down = _first_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts])


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every non-empty span of ``text``; equal bytes, equal hash."""
    return run_hashes(np.frombuffer(text, np.uint8) + np.uint64(1), starts, ends)


def word_hashes(text: bytes) -> np.ndarray:
    """The hashes of all words of ``text``, in order, A-Z lower-cased."""
    text = text.lower()
    return span_hashes(text, *spans(_VISIBLE[np.frombuffer(text, np.uint8)]))


#: Every byte but ASCII white space.
_VISIBLE = ~byte_table(b" \t\n\v\f\r")


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every window of ``size`` consecutive word hashes, in order.

    Fewer words than ``size`` make one window of all of them; no words, none.
    """
    width = min(size, len(words))
    if width == 0:
        return words
    starts = np.arange(len(words) - width + 1)
    return run_hashes(words, starts, starts + width)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all ``size``-word shingles of ``text``."""
    return np.unique(window_hashes(word_hashes(text or b""), size))

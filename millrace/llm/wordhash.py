"""Hashes of all words of many texts at once, where the words themselves are not needed.

The hash of a word is a polynomial over its bytes. Running sums over a block of text give the polynomials of all its words
together, so no word becomes an object.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.words import mixed

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20

#: Bytes of words: all but the space and the control characters tab to carriage return.
IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: A number for each byte, and the same with one number for a letter of A-Z and its lower case.
SIGNS = mixed(np.arange(1, 257, dtype=np.uint64))
LETTERS = SIGNS[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2, ... modulo 2^64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text begins and the last one ends; a null text is empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends. A word is also cut before the bytes for which ``cuts`` is true."""
    inner = IN_WORD[data]
    left, right = np.append(False, inner), np.append(inner, False)
    border = np.zeros(len(data) + 1, bool)
    if cuts is not None:
        border[:-1] = cuts
    border[offsets] = True
    meeting = border & left & right  # one word ends, the next begins
    at = np.flatnonzero((left != right) | meeting)
    at = np.repeat(at, 1 + meeting[at])
    return at[::2], at[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LETTERS) -> np.ndarray:
    """A 64-bit hash of each span, which follow one another, by the numbers that ``letters`` gives to bytes."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK_BYTES)))
        size = BLOCK_BYTES
        while size < ends[last - 1] - low:
            size *= 2
        sums = np.zeros(ends[last - 1] - low + 1, np.uint64)
        np.cumsum(letters[data[low:ends[last - 1]]] * powers(BASE, size)[:len(sums) - 1], out=sums[1:])
        own = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[own]) * powers(pow(BASE, -1, 1 << 64), size)[own]
        first = last
    return mixed(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word without case of A-Z, in text order, and the number of words of each text."""
    data, offsets = bytes_of(texts)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, offsets))

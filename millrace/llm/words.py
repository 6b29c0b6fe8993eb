"""Column-wise work on the words of many texts, used inside tasks.

A word is a longest run of characters other than space and the control characters tab to carriage return. Texts are
split by Arrow's kernels and every distinct word of a slice is looked at once, which is what makes Python fast enough
here. Slices are bounded by bytes, so memory does not depend on how long the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20

#: The same definition of a word as a regular expression, for SQL.
WORD = r"[^\x20\x09-\x0D]+"


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs whose texts take about ``most`` bytes, at least one row each."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // most)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


@dataclass
class Words:
    """Words of several texts: text ``i`` has the words ``codes[offsets[i]:offsets[i + 1]]`` of ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in text order."""
        own = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.vocabulary.to_pylist()), np.uint64,
                          len(self.vocabulary))
        return own[self.codes] if len(own) else np.zeros(0, np.uint64)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, offsets = coded.indices.to_numpy(zero_copy_only=False), offsets - offsets[0]
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:  # the splitter leaves an empty string where a text begins or ends with white space
        real = codes != blank
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(codes, offsets, coded.dictionary)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` neighbouring words, by the hashes of the words."""
    n = max(0, len(hashes) - width + 1)
    out, factor = np.zeros(n, np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for i in range(width):
        out *= factor
        out += hashes[i:i + n]
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out

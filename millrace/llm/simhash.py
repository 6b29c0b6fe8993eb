"""Near duplicates by SimHash fingerprints and multi-index hashing.

Every document gets a 64-bit fingerprint: bit by bit the majority over the hashes of its word shingles. Fingerprints
that differ in a few bits are found without comparing all of them. The 64 bits are cut into segments; two fingerprints
within the distance must agree, up to a small radius, in at least one segment. Each fingerprint is therefore entered
into one table per segment and looks up the small Hamming ball around its own segment value. What meets in a table cell
is then compared over all 64 bits.

Equal fingerprints are one entry, however many documents share them. In a crowded cell the links found are a spanning
forest, so a large group of near copies gives as many links as it has fingerprints, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.rows import numbered, without
from millrace.llm.words import slices
from millrace.operators.iterate import connected_components
from millrace.session import ship_package, stored, table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = (22, 21, 21)
#: Cells with at most this many entries are compared pair by pair, larger ones by a search that leaves out what is linked.
SMALL_CELL = 24


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: lower-cased A-Z, shingles with repeats, XXH64 with seed 42, majority by bit.

    Texts shorter than a shingle are hashed whole; without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in
                       zip(starts[:last].tolist(), ends[len(words) - last:].tolist())], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 20):
        some = hashes[at:at + (1 << 20)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def with_fingerprints(docs: DataFrame, key: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` for every row; the fingerprint is the 64 bits as a signed long."""
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [fingerprint(x, shingle_words) for x in batch["text"].to_pylist()]
            yield pa.record_batch([batch["key"], pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(task, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def segment_radii(max_bits: int, segments: tuple[int, ...] = SEGMENTS) -> list[int]:
    """The radius to search in each segment (-1: none) so that no pair within ``max_bits`` is missed.

    If every segment differed by more than its radius, the differences would add up to more than ``max_bits``.
    """
    spare = max_bits - len(segments) + 1
    return [spare // len(segments) + (i < spare % len(segments)) for i in range(len(segments))]


def cells(prints: np.ndarray, max_bits: int, segments: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``(cell, fingerprint)`` for the entry and the Hamming ball of every fingerprint, in every segment table.

    Of two segment values that differ, one has a zero where the other has a one. It is enough that the former looks up
    the latter, so balls only turn zeros of the lowest differing bit into ones.
    """
    all_cells, all_prints, low = [], [], 0
    for number, (width, radius) in enumerate(zip(segments, segment_radii(max_bits, segments))):
        value = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
        mark = np.uint64(number << 58)
        ring = [(value, prints, -1)]
        for step in range(radius + 1):
            grown = []
            for found, owner, highest in ring:
                all_cells.append(found | mark)
                all_prints.append(owner)
                if step < radius:
                    for bit in range(highest + 1, width):
                        flip = np.uint64(1 << bit)
                        ask = (found & flip) == 0 if highest < 0 else np.ones(len(found), bool)
                        grown.append((found[ask] ^ flip, owner[ask], bit))
            ring = grown
        low += width
    return np.concatenate(all_cells), np.concatenate(all_prints)


def close_pairs(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each cell; rows of a cell stand together.

    Small cells give every close pair, crowded ones a spanning forest of their close pairs.
    """
    left, right = [], []
    starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    sizes = np.diff(np.append(starts, len(cell)))
    size = np.repeat(sizes, sizes)
    small = np.flatnonzero((size > 1) & (size <= SMALL_CELL))
    c, p = cell[small], prints[small]
    for lag in range(1, SMALL_CELL):
        near = (c[lag:] == c[:-lag]) & (np.bitwise_count(p[lag:] ^ p[:-lag]) <= max_bits)
        left.append(p[:-lag][near])
        right.append(p[lag:][near])
    for at in np.flatnonzero(sizes > SMALL_CELL):
        rest = np.unique(prints[starts[at]:starts[at] + sizes[at]])
        reached: list[int] = []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            here = reached.pop()
            near = np.bitwise_count(rest ^ here) <= max_bits
            found = rest[near]
            left.append(np.full(len(found), here, np.uint64))
            right.append(found)
            reached.extend(found)
            rest = rest[~near]
    a, b = np.concatenate(left), np.concatenate(right)
    return a[a != b], b[a != b]


def links(prints: DataFrame, max_bits: int = MAX_BITS, segments: tuple[int, ...] = SEGMENTS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of column ``fingerprint`` within ``max_bits`` of each other."""
    ship_package(prints.sparkSession)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, owner = cells(batch["fingerprint"].to_numpy().view(np.uint64), max_bits, segments)
            yield pa.record_batch([cell.view(np.int64), owner.view(np.int64)], ["cell", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = owner = np.zeros(0, np.uint64)
        for batch in batches:
            cell = np.append(cell, batch["cell"].to_numpy().view(np.uint64))
            owner = np.append(owner, batch["fingerprint"].to_numpy().view(np.uint64))
            whole = np.searchsorted(cell.view(np.int64), cell.view(np.int64)[-1])  # the last cell may go on
            if whole:
                yield pairs(cell[:whole], owner[:whole])
                cell, owner = cell[whole:], owner[whole:]
        if len(cell):
            yield pairs(cell, owner)

    def pairs(cell: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        a, b = close_pairs(cell, owner, max_bits)
        return pa.record_batch([a.view(np.int64), b.view(np.int64)], ["a", "b"])

    entries = prints.select("fingerprint").distinct().mapInArrow(enter, "cell long, fingerprint long")
    return (entries.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key it is linked to.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits, and through chains of such rows. Null
    and empty texts have fingerprint zero and are linked like any other. Repeated rows stay repeated. A null key keeps
    its row; it is the component's id only if the component has no other key.
    """
    prints = stored(with_fingerprints(docs, key, text, shingle_words), "fingerprints")
    lowest = prints.groupBy("fingerprint").agg(F.min(key).alias("lowest"))
    groups = connected_components(links(prints, max_bits), "a", "b")
    groups = lowest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    groups = stored(groups, "components")
    ids = groups.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = groups.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row stays, that with the smallest key.

    Keys may repeat or be null, as rows are told apart by a number that is stored with them. A null key stays only if its
    component has no other; of rows with the same key, any one stays.
    """
    rows, number = numbered(docs)
    row = F.struct(F.col(key).isNull().alias("unkeyed"), F.col(key).alias("key"), F.col(number).alias("number"))
    found = near_duplicates(rows.select(row.alias("row"), F.col(text).alias("text")), "row", "text", **limits)
    gone = found.where("row.number != component_id.number").select("row.number")
    return without(rows, number, gone)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of all documents: 4-word shingles, fingerprints within 4 of 64 bits."""
    return near_duplicates(table(spark, base, "documents"))

"""Removal of passages that repeat in the corpus, located with Aho-Corasick automata.

Documents are dealt to shards of bounded size. The work takes four steps:

1. Every shard names anchor phrases: of each window of ``window`` words the phrase of ``PHRASE_WORDS`` words with the
   smallest hash. Equal windows name equal phrases, so a repeated window always has an anchor that occurs repeatedly.
2. Phrases are counted over all shards by their text. Those found twice or more go back to the shards that have them.
3. Each shard compiles an automaton of its repeated phrases and streams its documents through it. That locates every
   occurrence, and the windows around the occurrences are the only ones that can repeat.
4. These windows are counted over all shards by a 64-bit hash, within a bucket that an independent remainder of the hash
   selects. Words under a window found twice or more are removed.

Phrases and windows are counted in buckets, at most two of each per shard, so one that stands in a third of all
documents adds no more than two entries per shard to its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import Words, rolling, split_words
from millrace.session import ship_package, table

WINDOW_WORDS = 35
PHRASE_WORDS = 8
#: Bytes of text in a shard, on average. Memory in a task follows from it, or from the longest document.
SHARD_BYTES = 8 << 20


def anchors(words: Words, hashes: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Positions of the phrases that are the smallest, leftmost on ties, in some window of one text."""
    ranks = rolling(hashes, phrase)
    index = np.uint64((1 << 28) - 1)
    ranks = (ranks & ~index) | np.arange(len(ranks), dtype=np.uint64)
    width = window - phrase + 1
    span, low = 1, ranks
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if width > span:
        low = np.minimum(low[:span - width], low[width - span:])
    chosen = (low[windows_of(words, window)] & index).astype(np.int64)
    return chosen[np.append(True, chosen[1:] != chosen[:-1])] if len(chosen) else chosen


def windows_of(words: Words, window: int) -> np.ndarray:
    """Start positions of all windows that lie within one text."""
    room = np.maximum(0, words.counts() - window + 1)
    starts = np.repeat(words.offsets[:-1] - np.cumsum(room) + room, room)
    return starts + np.arange(len(starts))


def at_most_twice(values: np.ndarray) -> np.ndarray:
    """The distinct values, those that repeat two times."""
    found, counts = np.unique(values, return_counts=True)
    return np.repeat(found, np.minimum(counts, 2))


def two_of_each(values: np.ndarray) -> np.ndarray:
    """The positions of every value's first two occurrences."""
    order = np.argsort(values, kind="stable")
    found = values[order]
    return order[np.append([True, True], found[2:] != found[:-2])[:len(order)]]


def dealt(shard: int, values: pa.Array, bucket: np.ndarray) -> pa.Table:
    """One row for every bucket with its values."""
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
    return pa.table({"bucket": pa.array(buckets.astype(np.int64)), "shard": pa.array(np.full(len(buckets), shard)),
                     "found": pa.ListArray.from_arrays(offsets, values.take(pa.array(order)))})


def repeated(found: DataFrame) -> DataFrame:
    """Of the values in ``found(bucket, shard, found)``, those that occur more than once, for each shard that has them."""
    kind = found.schema["found"].dataType.simpleString()

    def task(rows: pa.Table) -> pa.Table:
        lists = rows["found"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        shards = rows["shard"].to_numpy()[pc.list_parent_indices(lists).to_numpy()]
        again = np.bincount(codes, minlength=1)[codes] > 1
        pairs = np.unique(np.stack([shards[again], codes[again]]), axis=1)
        owners, starts = np.unique(pairs[0], return_index=True)
        offsets = pa.array(np.append(starts, pairs.shape[1]).astype(np.int32))
        return pa.table({"shard": pa.array(owners),
                         "found": pa.ListArray.from_arrays(offsets, coded.dictionary.take(pa.array(pairs[1])))})

    return found.groupBy("bucket").applyInArrow(task, f"shard long, found {kind}")


def occurrences(texts: list[str | None], phrases: list[str]) -> list[list[int]]:
    """For each text, the word positions at which any of the phrases stands."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", phrase.count(" ") + 1)
    automaton.make_automaton()
    out = []
    for text in texts:
        spaced = f" {plain(text)} "
        places, words, seen = [], 0, 0
        for end, length in automaton.iter(spaced) if phrases else ():
            words += spaced.count(" ", seen, end)
            seen = end
            places.append(words - length)
        out.append(places)
    return out


def plain(text: str | None) -> str:
    """The text's words with one space between them."""
    return b" ".join((text or "").encode().split()).decode()


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                          phrase: int = PHRASE_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every row's ``key`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if it lies in a run of ``window`` words whose sequence also starts anywhere else in ``docs``, the
    same text included. Runs are judged on the texts as given. ``kept_text`` has the other words with one space between
    them; it is empty for null texts. Repeated rows count as different documents, so they lose their long passages.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = math.ceil(total / shard_bytes) or 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn(
        "shard", F.expr(f"pmod(xxhash64(coalesce(cast(key AS string), text)), {shards}L)"))
    by_shard = rows.groupBy("shard")
    kind = rows.schema["key"].dataType.simpleString()

    def name_phrases(part: pa.Table) -> pa.Table:
        words = split_words(part["text"].combine_chunks())
        places = anchors(words, words.hashes(), window, phrase)
        columns = [words.vocabulary.take(pa.array(words.codes[places + i])) for i in range(phrase)]
        named = pc.binary_join_element_wise(*columns, " ")
        ranks = rolling(words.hashes(), phrase)[places] % np.uint64(shards)
        kept = two_of_each(named.dictionary_encode().indices.to_numpy())
        return dealt(part["shard"][0].as_py(), named.take(pa.array(kept)), ranks[kept])

    def locate(part: pa.Table, phrases: pa.Table) -> pa.Table:
        if not part.num_rows or not phrases.num_rows:
            return dealt(0, pa.array([], pa.int64()), np.zeros(0, np.int64))
        texts = part["text"].combine_chunks()
        words = split_words(texts)
        found = occurrences(texts.to_pylist(), pc.list_flatten(phrases["found"]).to_pylist())
        marks = np.zeros(len(words.codes) + 1, np.int64)
        places = np.concatenate([at + np.array(x, np.int64) for at, x in zip(words.offsets.tolist(), found)])
        np.add.at(marks, np.maximum(0, places - (window - phrase)), 1)
        np.add.at(marks, places + 1, -1)
        starts = windows_of(words, window)
        starts = starts[np.cumsum(marks)[starts] > 0]
        values = at_most_twice(rolling(words.hashes(), window)[starts])
        return dealt(part["shard"][0].as_py(), pa.array(values.view(np.int64)), values % np.uint64(shards))

    def cut(part: pa.Table, windows: pa.Table) -> pa.Table:
        texts = part["text"].combine_chunks()
        words = split_words(texts)
        covered = np.zeros(len(words.codes) + 1, np.int64)
        if windows.num_rows:
            starts = windows_of(words, window)
            repeats = pc.list_flatten(windows["found"]).to_numpy().view(np.uint64)
            starts = starts[np.isin(rolling(words.hashes(), window)[starts], repeats)]
            covered[starts] += 1
            np.add.at(covered, starts + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        removed = np.diff(np.append(0, np.cumsum(gone))[words.offsets])
        kept = []
        for i, one in enumerate(texts.to_pylist()):
            if removed[i]:
                stays = (~gone[words.offsets[i]:words.offsets[i + 1]]).tolist()
                kept.append(b" ".join(compress(one.encode().split(), stays)).decode())
            else:
                kept.append(plain(one))
        return pa.table({"key": part["key"], "kept_text": pa.array(kept, pa.string()),
                         "n_words": pa.array(words.counts()), "n_removed": pa.array(removed.astype(np.int64))})

    def beside(found: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return by_shard.cogroup(found.groupBy("shard")).applyInArrow(task, schema)

    phrases = repeated(by_shard.applyInArrow(name_phrases, "bucket long, shard long, found array<string>"))
    windows = repeated(beside(phrases, locate, "bucket long, shard long, found array<long>"))
    out = beside(windows, cut, f"key {kind}, kept_text string, n_words long, n_removed long")
    return out.withColumnRenamed("key", key)


def document_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document and how many lie in passages of 35 words or more that repeat in the corpus."""
    found = cut_repeated_passages(table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

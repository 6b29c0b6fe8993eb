"""Benchmark decontamination: training passages that repeat a test item, exactly, edited or paraphrased.

Words are compared without case and punctuation. In scripts that are written without spaces, every character is a word.
Items of one or two words are looked for as they are. For the others there are three steps:

1. Seeds. A copy in which at most a fifth of the words differ keeps many of the item's three-word sequences; how many
   at least follows from the item's length. So it is enough to look for some of them, and the rarest in the corpus are
   taken: as many as make sure that every such copy has one.
2. Passages. Where a seed stands in a document, the item is laid over it, with room for insertions.
3. Alignment. Smith-Waterman finds the best local alignment of passage and item. Its matched words, as a share of the
   item's, are the similarity.

Documents never move: the items go to them, in blocks of bounded size, however large the benchmark is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.words import Words, slices, split_words
from millrace.session import ship_package, stored, table

SEED_WORDS = 3
LEAST_SIMILARITY = 0.8
#: Benchmark words that are sent to the tasks at once; a larger benchmark takes several passes over the documents.
BLOCK_WORDS = 2_000_000
#: Weights of the alignment; a match also counts one in the lowest digits, so the best score tells its matched words.
DIGITS = 1 << 24
MATCH, MISMATCH, GAP = 2 * DIGITS + 1, -DIGITS, -DIGITS

_MARKS = re.compile(r"[\W_]+")
#: Letters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def plain_words(text: str) -> list[str]:
    """The words of a text without case and punctuation, cut at every Unicode space and around unspaced letters."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return [word for word in (_MARKS.sub("", part) for part in text.lower().split()) if word]


def most_edits(length: int, similarity: float) -> int:
    return int(length * (1 - similarity) + 1e-9)


def least_shared(length: int, similarity: float) -> int:
    """How many seeds a similar copy keeps at least: every edited word spoils ``SEED_WORDS`` of them."""
    return length - SEED_WORDS + 1 - SEED_WORDS * most_edits(length, similarity)


def aligned(passage: np.ndarray, item: np.ndarray) -> int:
    """Matched words in the best local alignment of two word sequences."""
    steps = np.arange(1, len(passage) + 1, dtype=np.int64) * GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        open_row = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        open_row = np.maximum(open_row, 0)
        row[1:] = np.maximum.accumulate(open_row - steps) + steps  # gaps along the passage
        best = max(best, int(row.max()))
    return best % DIGITS


class Items:
    """A block of test items, indexed by their seeds."""

    def __init__(self, items: list[tuple[object, str]], similarity: float):
        self.similarity = similarity
        self.words: dict[str, int] = {}
        self.keys, self.texts, few = [], [], []
        for key, text in items:
            known = np.array([self.words.setdefault(w, len(self.words) + 1) for w in plain_words(text)], np.int64)
            if len(known) >= SEED_WORDS:
                self.keys.append(key)
                self.texts.append(known)
            elif len(known):
                few.append((key, known))
        #: Keys of the items that are shorter than a seed, by length and words.
        self.short: dict[int, dict[int, list[object]]] = {}
        for key, known in few:
            run = int(self.seeds_of(known, len(known))[0])
            self.short.setdefault(len(known), {}).setdefault(run, []).append(key)
        self.places: dict[int, list[tuple[int, int]]] = {}
        self.seeds = np.unique(np.concatenate([np.zeros(0, np.int64), *map(self.seeds_of, self.texts)]))

    def seeds_of(self, words: np.ndarray, width: int = SEED_WORDS) -> np.ndarray:
        """A number for every ``width`` words in a row; -1 where one is not in the benchmark."""
        n, base = len(words) - width + 1, len(self.words) + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        known = reduce(np.logical_and, [words[i:i + n] > 0 for i in range(width)])
        return np.where(known, reduce(lambda a, b: a * base + b, [words[i:i + n] for i in range(width)]), -1)

    def choose(self, counts: dict[int, int]) -> None:
        """Index the rarest seeds of every item, as many as no similar copy can do without."""
        places = defaultdict(list)
        for number, text in enumerate(self.texts):
            seeds = self.seeds_of(text).tolist()
            spare = max(1, least_shared(len(text), self.similarity)) - 1
            order = sorted(range(len(seeds)), key=lambda i: (counts.get(seeds[i], 0), seeds[i]))
            for i in order[:len(seeds) - spare]:
                places[seeds[i]].append((number, i))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.int64)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of many texts, zero for those not in the benchmark, and where each text begins."""
        words: Words = split_words(texts)  # at ASCII spaces, so that few different pieces are left to look at
        pieces = [[self.words.get(w, 0) for w in plain_words(piece)] for piece in words.vocabulary.to_pylist()]
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        numbers = np.fromiter(chain.from_iterable(pieces), np.int64, int(sizes.sum()))
        counts = sizes[words.codes]
        ends = np.append(0, np.cumsum(counts))
        first = (np.cumsum(sizes) - sizes)[words.codes]
        return numbers[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])], ends[words.offsets]

    def found(self, flat: np.ndarray, offsets: np.ndarray, width: int,
              wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, position and number of every run of ``width`` words that is ``wanted`` and lies within one text."""
        runs = self.seeds_of(flat, width)
        at = np.flatnonzero(runs >= 0)
        at = at[np.isin(runs[at], wanted)]
        owner = np.searchsorted(offsets, at, side="right") - 1
        inside = at + width <= offsets[owner + 1]
        return owner[inside], at[inside], runs[at[inside]]

    def seeds_in(self, texts: pa.Array) -> np.ndarray:
        """The seeds that stand in the texts, with repeats."""
        return self.found(*self.read(texts), SEED_WORDS, self.seeds)[2]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, object, float]]:
        """``(text, item, similarity)`` for every text and item that are similar enough."""
        flat, offsets = self.read(texts)
        for width, short in self.short.items():
            owner, _, runs = self.found(flat, offsets, width, np.array(list(short), np.int64))
            for text, run in np.unique(np.stack([owner, runs]), axis=1).T.tolist():
                yield from ((text, key, 1.0) for key in short[run])
        owner, at, seeds = self.found(flat, offsets, SEED_WORDS, self.seeds)
        laid = defaultdict(set)
        for text, place, seed in zip(owner.tolist(), at.tolist(), seeds.tolist()):
            for number, i in self.places[seed]:
                laid[text, number].add(place - i)
        for (text, number), starts in laid.items():
            item, best = self.texts[number], 0
            room = most_edits(len(item), self.similarity) + 1
            need, covered = self.similarity * len(item) - 1e-9, -len(item) - 1  # a copy without its first words starts below 0
            for start in sorted(starts):
                if start <= covered:
                    continue
                covered = start + room  # starts this close share a passage
                passage = flat[max(offsets[text], start - room):min(offsets[text + 1], covered + len(item) + room)]
                if np.isin(passage, item).sum() >= need:
                    best = max(best, aligned(passage, item))
            if best >= need:
                yield text, self.keys[number], best / len(item)


def blocks(benchmark: DataFrame, most_words: int) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in lists of about ``most_words`` words, one in memory at a time."""
    block, size = [], 0
    for key, text in benchmark.where("item IS NOT NULL").toLocalIterator():
        block.append((key, text))
        size += len(plain_words(text))
        if size >= most_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
          similarity: float = LEAST_SIMILARITY, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(key, item_id, similarity)`` for every document that has a passage similar to a test item.

    ``benchmark(item_id, text)``: items that are null or have no words match nothing, those of one or two words only
    themselves. A document with several such passages of one item has one row, with the best. Repeated rows of ``docs``
    have a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"key {kinds[0]}, item_id {kinds[1]}, similarity double"
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = spark.createDataFrame([], schema)
    for block in blocks(benchmark.select("item_id", F.col("text").alias("item")), block_words):
        items = Items(block, similarity)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                seeds, counts = np.unique(items.seeds_in(batch["text"]), return_counts=True)
                yield pa.record_batch([seeds, counts], ["seed", "n"])

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                hits = list(items.matches(batch["text"]))
                yield pa.record_batch([batch["key"].take(pa.array([h[0] for h in hits], pa.int64())),
                                       pa.array([h[1] for h in hits], item_type),
                                       pa.array([h[2] for h in hits], pa.float64())], ["key", "item_id", "similarity"])

        counts = rows.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
        items.choose({r["seed"]: r["n"] for r in counts.collect()})  # a row for each seed of the block at most
        found = found.unionByName(rows.mapInArrow(match, schema))
    return found.withColumnRenamed("key", key)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **how: object) -> DataFrame:
    """The rows of ``docs`` without a leak. Each row is judged by its own text; keys may repeat or be null."""
    digest = F.md5(F.col(text))  # a text leaks or not, whatever row it stands in
    found = leaks(docs.select(digest.alias("key"), F.col(text).alias("text")), benchmark, "key", **how)
    return docs.join(stored(found.select("key").distinct(), "leaks").select(F.col("key").alias("_leaked")), digest == F.col("_leaked"), "left_anti")


def document_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents with passages that are at least 80 % a test item of the benchmark."""
    return leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))
